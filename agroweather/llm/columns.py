"""Column helpers that several text jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Texts that a task turns into Python objects at a time, and characters after
# which it takes no more.
PART_TEXTS, PART_CHARACTERS = 500, 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it; an expression repeated inside a lambda is otherwise computed
    again for every element."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column, pattern: str = WORD) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def count_words(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(taken, base: str) -> str:
    """``base``, lengthened until no column of ``taken`` has that name."""
    names = {c.lower() for c in taken}
    while base.lower() in names:
        base += "_"
    return base


def small_parts(batches: Iterable[pa.Array]) -> Iterator[list[str | None]]:
    """The texts of Arrow batches, a few at a time.  What a task makes of them
    then takes little memory, however many texts Spark sends at once."""
    for batch in batches:
        part, held = [], 0
        for text in batch:
            part.append(text.as_py())
            held += len(part[-1] or "")
            if len(part) == PART_TEXTS or held >= PART_CHARACTERS:
                yield part
                part, held = [], 0
        if part:
            yield part


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """An Arrow list for each array; all must have one type."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays))
