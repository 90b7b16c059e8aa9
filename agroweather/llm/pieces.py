"""SentencePiece encoding and decoding with a public byte-pair model.

Pieces never reach from one word into the next, so a task encodes each word
once, keeps its pieces, and puts texts together from them.  Memory then
follows the words a task has met and not the length of a text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

import agroweather
from agroweather.llm.columns import lists, small_parts
from agroweather.session import ship_package

SPACE = "▁"
WORDS = re.compile(f"[ {SPACE}]+[^ {SPACE}\n]*|[^ {SPACE}\n]+|\n")
# Characters of words that a task remembers before it starts afresh.
REMEMBERED = 4_000_000


class PieceModel:
    """A model file with the pieces of the words met so far."""

    def __init__(self, path: str) -> None:
        self.model = source = sentencepiece.SentencePieceProcessor(model_file=path)
        # What each id adds to a text; control pieces add nothing.
        self.spelled = []
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i):
                self.spelled.append(b"")
            elif "\n" in piece or re.search(f"[^{SPACE}]{SPACE}", piece):
                raise ValueError(f"piece {piece!r} spans words")
            else:
                self.spelled.append(piece.encode())
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; none for an empty one."""
        if not text:
            return np.empty(0, np.int32)
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        words = WORDS.findall(" " + text)
        self.learn(list(set(words).difference(self.known)))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def learn(self, words: list[str]) -> None:
        """Keeps the pieces of new words.  The model puts a space before
        whatever it encodes; a line break between keeps it off the word."""
        lead = len(self.model.encode("\n"))
        coded = self.model.encode(["\n" + w for w in words], num_threads=1)
        self.known.update((w, array("i", ids[lead:]).tobytes()) for w, ids in zip(words, coded))
        self.held += sum(map(len, words))

    def decode(self, ids) -> str:
        """The text of piece ids; bytes that are no character become U+FFFD."""
        text = b"".join([self.spelled[i] for i in ids])
        return text.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@cache
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _on_tasks(path: str) -> str:
    """Sends the model file to the executors; tasks find it by its name."""
    spark = SparkSession.getActiveSession()
    ship_package(spark, agroweather)
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode(text: Column, model_path: str) -> Column:
    """Piece ids (``array<int>``) of each whole text.  NULL and empty texts
    have none."""
    name = _on_tasks(model_path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from pyspark import SparkFiles
        model = _model(SparkFiles.get(name))
        for texts in small_parts(batches):
            yield lists([model.encode(t) for t in texts])

    return ids(text)


def encode_checked(text: Column, model_path: str) -> Column:
    """A struct of the ``pieces`` of each whole text and whether they decode to
    it again (``round_trip``), with each text encoded once."""
    name = _on_tasks(model_path)

    @F.arrow_udf("pieces array<int>, round_trip boolean")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from pyspark import SparkFiles
        model = _model(SparkFiles.get(name))
        for texts in small_parts(batches):
            ids = [model.encode(t) for t in texts]
            same = [model.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
            yield pa.StructArray.from_arrays([lists(ids), pa.array(same, pa.bool_())], ["pieces", "round_trip"])

    return checked(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text that piece ids stand for; empty for none, NULL for NULL."""
    name = _on_tasks(model_path)

    @F.pandas_udf(StringType())
    def texts(lists: pd.Series) -> pd.Series:
        from pyspark import SparkFiles
        model = _model(SparkFiles.get(name))
        return pd.Series([None if x is None else model.decode(x.tolist()) for x in lists], dtype=object)

    return texts(ids)
