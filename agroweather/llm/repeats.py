"""Removing passages that occurred before: every byte covered by a string of
100 bytes that also starts earlier in the corpus.

Suffixes are ordered only as deep as the 100 bytes and by most significant
digits first, and a group that a digit leaves with one member drops out, so
groups that are still equal at full depth are the repeated strings:

1. Of each text only the suffixes at its *anchors* enter the sort.  Anchors
   are the positions whose 56-byte gram hashes smallest within some 100-byte
   window.  Equal windows have equal anchors, so no repeat can hide.
2. First digit: the gram at the anchor.  Second digit: everything a window
   over that gram can cover.  Occurrences that equal an earlier one here are
   repeated as a whole.
3. Only where one gram has several surroundings, which is at the ends of
   repeated passages, the first occurrence of each surrounding is opened into
   its single windows, and these are the last digit.

Tasks first drop repeats within their own batch, so a passage that a large
share of the documents holds sends a few rows into the shuffle, not one per
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import agroweather
from agroweather.llm.columns import free_name
from agroweather.session import new_run_dir, ship_package

WINDOW, GRAM = 100, 56
REACH = WINDOW - GRAM
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
# Anchors gathered before repeats among them are looked for.
GATHERED = 500_000


@cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    def run(base: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return run(BASE), run(pow(BASE, -1, 1 << 64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


class RollingHash:
    """Hashes of any stretch of a byte string from one pass over it."""

    def __init__(self, data: bytes) -> None:
        codes = _byte_codes()[np.frombuffer(data, dtype=np.uint8)]
        up, self._down = _powers(1 << max(16, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:len(data)], out=self._sums[1:])

    def stretch(self, start, stop) -> np.ndarray:
        return _mixed((self._sums[stop] - self._sums[start]) * self._down[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` bytes."""
        sums = self._sums[length:] - self._sums[:len(self._sums) - length]
        return _mixed(sums * self._down[:len(sums)])


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def find_anchors(rolling: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions, gram hashes, smallest gram hash of each window)."""
    grams = rolling.every(GRAM)
    least = _sliding(np.minimum, grams, REACH + 1)
    reached = _sliding(np.maximum, np.pad(least, REACH), REACH + 1)
    places = np.nonzero(reached == grams)[0]
    return places, grams[places], least


SORTED_ROWS = "digit long, next_digit long, id long, place long"


def _batch(digit, next_digit, ids, places) -> Iterator[pa.RecordBatch]:
    """Rows for the shuffle.  Of equal digits only the first occurrence goes
    on; the others are known to be repeated and carry no second digit."""
    if not digit:
        return
    digit, next_digit, ids, places = map(np.concatenate, (digit, next_digit, ids, places))
    order = np.lexsort((places, ids, next_digit, digit))
    rows = np.stack([digit, next_digit, ids.astype(np.uint64), places.astype(np.uint64)])[:, order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)  # not the same place of a repeated row
    digit, next_digit, ids, places = (column[order][fresh] for column in (digit, next_digit, ids, places))
    repeated = np.zeros(len(digit), dtype=bool)
    repeated[1:] = (digit[1:] == digit[:-1]) & (next_digit[1:] == next_digit[:-1])
    # Known repeats are spread by their document, not by their common digit.
    digit = np.where(repeated, _mixed(ids.astype(np.uint64)), digit)
    yield pa.RecordBatch.from_arrays(
        [pa.array(digit.view(np.int64)), pa.array(next_digit.view(np.int64), mask=repeated), pa.array(ids),
         pa.array(places)], names=["digit", "next_digit", "id", "place"])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, size = ([], [], [], []), 0
    for batch in batches:
        for row_id, version, text in zip(*(batch.column(i) for i in range(3))):
            data = text.as_py().encode("utf-8", "surrogatepass")
            if len(data) < WINDOW:
                continue
            rolling = RollingHash(data)
            at, grams, _ = find_anchors(rolling)
            start, stop = np.maximum(at - REACH, 0), np.minimum(at + WINDOW, len(data))
            around = rolling.stretch(start, stop) ^ _mixed(((at - start) << 8 | stop - at).astype(np.uint64))
            for column, values in zip(found, (grams, around, np.full(len(at), row_id.as_py()),
                                              version.as_py() << 32 | at)):
                column.append(values)
            size += len(at)
            if size >= GATHERED:
                yield from _batch(*found)
                found, size = ([], [], [], []), 0
    yield from _batch(*found)


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows whose anchor is one of the given positions."""
    found, size = ([], [], [], []), 0
    for batch in batches:
        for row_id, version, text, opened in zip(*(batch.column(i) for i in range(4))):
            rolling = RollingHash(text.as_py().encode("utf-8", "surrogatepass"))
            least, last = find_anchors(rolling)[2], len(rolling._sums) - 1 - WINDOW
            at = np.array(opened.as_py())
            starts = at[:, None] + np.arange(-REACH, 1)
            grams = np.broadcast_to(rolling.stretch(at, at + GRAM)[:, None], starts.shape)
            inside = (starts >= 0) & (starts <= last)
            inside &= least[np.where(inside, starts, 0)] == grams
            starts, first = np.unique(starts[inside], return_index=True)
            for column, values in zip(found, (grams[inside][first], rolling.stretch(starts, starts + WINDOW),
                                              np.full(len(starts), row_id.as_py()), version.as_py() << 32 | starts)):
                column.append(values)
            size += len(starts)
            if size >= GATHERED:
                yield from _batch(*found)
                found, size = ([], [], [], []), 0
    yield from _batch(*found)


def _occurrence(rows: DataFrame) -> DataFrame:
    """Adds ``repeated``: whether the same two digits occur at an earlier
    place.  Repeated rows share their place, so they do not count twice."""
    equal = Window.partitionBy("digit", "next_digit").orderBy("id", "place")
    return rows.withColumn("repeated", F.col("next_digit").isNull() | (F.rank().over(equal) > 1))


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    """Positions gathered per document; a document has at most one per byte."""
    return rows.groupBy("id", F.shiftright("place", 32).alias("version")).agg(
        F.collect_list(F.col("place").bitwiseAND(0xFFFFFFFF)).alias(name))


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, str, str]:
    """Documents with an id that is never NULL (a NULL comes last) and a part
    of the text's hash, which tells apart texts under one id."""
    row_id, version = (free_name(documents.columns, n) for n in ("repeat_id", "repeat_version"))
    return documents.withColumns({
        row_id: F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)),
        version: F.shiftrightunsigned(F.xxhash64(text_column), 33)}), row_id, version


def repeated_positions(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, version, anchors, windows): per document the anchors whose whole
    surroundings, and the windows that themselves, start earlier elsewhere."""
    spark = documents.sparkSession
    ship_package(spark, agroweather)
    run_dir = new_run_dir(spark, "repeats")
    keyed, row_id, version = _keyed(documents, id_column, text_column)
    texts = keyed.select(F.col(row_id).alias("id"), F.col(version).alias("version"), F.col(text_column).alias("text"))
    texts = texts.filter(F.octet_length("text") >= WINDOW)

    several = Window.partitionBy("digit")
    anchors = _occurrence(texts.mapInArrow(_anchor_rows, SORTED_ROWS))
    anchors = anchors.withColumn("mixed", F.min("next_digit").over(several) != F.max("next_digit").over(several))
    anchors.filter("repeated or mixed").select("id", "place", "repeated").write.parquet(f"{run_dir}/anchors")
    anchors = spark.read.parquet(f"{run_dir}/anchors")

    opened = _by_document(anchors.filter("not repeated"), "opened")
    windows = texts.join(opened, ["id", "version"]).select("id", "version", "text", "opened")
    windows = _occurrence(windows.mapInArrow(_window_rows, SORTED_ROWS)).filter("repeated")
    windows.select("id", "place").write.parquet(f"{run_dir}/windows")
    windows = spark.read.parquet(f"{run_dir}/windows")
    return _by_document(anchors.filter("repeated"), "anchors").join(
        _by_document(windows, "windows"), ["id", "version"], "full")


def _whole_characters(data: bytes, covered: np.ndarray) -> np.ndarray:
    """Covers every byte of the UTF-8 characters that are covered in part."""
    starts = np.nonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)[0]
    return np.repeat(np.logical_or.reduceat(covered, starts), np.diff(starts, append=len(data)))


def _without_repeats(text: Column, anchors: Column, windows: Column, whole_characters: bool) -> Column:
    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, anchor_lists: pd.Series, window_lists: pd.Series) -> pd.DataFrame:
        rows = []
        for value, wide, narrow in zip(texts, anchor_lists, window_lists):
            data = (value or "").encode("utf-8", "surrogatepass")
            steps = np.zeros(len(data) + 1, dtype=np.int64)
            for places, before in ((wide, REACH), (narrow, 0)):
                if places is not None:
                    places = np.asarray(places, dtype=np.int64)
                    np.add.at(steps, np.maximum(places - before, 0), 1)
                    np.add.at(steps, np.minimum(places + WINDOW, len(data)), -1)
            covered = np.cumsum(steps[:-1]) > 0
            if whole_characters and covered.any():
                covered = _whole_characters(data, covered)
            spans = int(np.count_nonzero(np.diff(covered, prepend=False) & covered))
            kept = np.frombuffer(data, dtype=np.uint8)[~covered].tobytes() if spans else data
            rows.append((kept, len(data), len(data) - len(kept), spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return cut(text, anchors, windows)


def cut_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                into: str = "cut", whole_characters: bool = False) -> DataFrame:
    """The documents with a column ``into``: a struct of the ``kept`` bytes,
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    Earlier means a smaller id (NULL ids last), then the smaller text hash,
    then the smaller position in one text.  Rows that are equal in id and text
    count as one document and get the same result.  NULL texts are empty, and
    texts under 100 bytes are kept whole.  Matches never cross documents.  With
    ``whole_characters``, characters cut in half are removed too."""
    found = repeated_positions(documents, id_column, text_column)
    keyed, row_id, version = _keyed(documents, id_column, text_column)
    anchors, windows = (free_name(keyed.columns, n) for n in ("repeat_anchors", "repeat_windows"))
    found = found.toDF(row_id, version, anchors, windows)
    return keyed.join(found, [row_id, version], "left").withColumn(
        into, _without_repeats(F.col(text_column), F.col(anchors), F.col(windows), whole_characters)).drop(
            row_id, version, anchors, windows)


def drop_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with their text cut as in ``cut_repeats``; a character
    cut in half goes as a whole.  Texts without repeats stay as they are."""
    into = free_name(documents.columns, "cut")
    changed = F.when(F.col(into)["n_removed"] > 0, F.col(into)["kept"].cast("string")).otherwise(F.col(text_column))
    cut = cut_repeats(documents, id_column, text_column, into, whole_characters=True)
    return cut.withColumn(text_column, changed).select(documents.columns)
