"""Packing documents into training sequences, like next to like.

Each document's tokens are hashed into a small vector, which a fixed random
projection brings down to a few dimensions.  A Hilbert curve through these
visits near places one after another, so documents sorted by their place on it
stand beside similar ones.  Along the curve they are joined end to end and cut
into sequences.

The curve is range-partitioned and each task packs its own stretch of it.
Copies share one place on the curve; the id's hash, the second sort key, lets
Spark split them over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import agroweather
from agroweather.llm.byte_tokens import byte_tokens
from agroweather.session import new_run_dir, ship_package

SEQUENCE = 1024
FEATURES = 512
DIMENSIONS, BITS = 4, 12
SEED = 11
PIECE_SHAPE = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole-number coordinates
    below ``2 ** bits``.  Rows with neighbouring keys differ by one step in one
    coordinate."""
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    # From the coarsest bit down, undo the turn and the mirroring that the
    # curve makes inside each half cube.
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in range(axes):
            mirrored = (x[axis] >> level & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(mirrored, lower, swapped)
            x[axis] ^= swapped
    # Gray decoding over the axes, then over the bits of the last axis.
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turns = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turns ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turns
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            keys = keys << 1 | x[axis] >> level & 1
    return keys


class Places:
    """Places of documents on the curve, from their token ids."""

    def __init__(self, vocabulary: int, seed: int = SEED) -> None:
        random = np.random.default_rng(seed)
        self.feature = random.integers(0, FEATURES, vocabulary)
        self.directions = random.standard_normal((FEATURES, DIMENSIONS))

    def vector(self, ids: np.ndarray) -> np.ndarray:
        """Damped counts of hashed tokens, centred and of length 1 (of length 0
        for a text without tokens), in few dimensions."""
        counts = np.log1p(np.bincount(self.feature[ids], minlength=FEATURES))
        counts -= counts.mean()
        return counts @ self.directions / (np.sqrt(counts @ counts) or 1.0)

    def keys(self, documents: list[np.ndarray]) -> np.ndarray:
        vectors = np.array([self.vector(ids) for ids in documents]).reshape(-1, DIMENSIONS)
        # Projections are close to normal; the logistic curve spreads them
        # evenly over the cube.
        spread = 1 / (1 + np.exp(-1.7 * vectors))
        return hilbert_keys(np.minimum(spread * (1 << BITS), (1 << BITS) - 1))


def placed_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """(doc_id, place, ids): each document's place on the curve and its token
    ids with the closing 0, as little-endian numbers of 2 bytes, or 4 for a
    large vocabulary."""
    spark = documents.sparkSession
    ship_package(spark, agroweather)
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(SparkFiles.get(name))
        places, kind = Places(tokens.size), id_type(tokens.size)
        for batch in batches:
            ids = [tokens.encode(text.as_py()) for text in batch.column("text")]
            stored = [np.append(i, 0).astype(kind).tobytes() for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(places.keys(ids)), pa.array(stored, pa.binary()),
                 pa.array([np.dtype(kind).itemsize] * len(ids), pa.int32())],
                names=["doc_id", "place", "ids", "width"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, place long, ids binary, width int")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class Sequences:
    """Joins documents end to end and cuts them into numbered sequences."""

    def __init__(self, first_id: int, size: int = SEQUENCE) -> None:
        self.next_id, self.size = first_id, size
        self.waiting: list[tuple] = []  # pieces of the sequence being filled
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        at = 0
        while at < len(ids):
            part = ids[at:at + self.size - self.filled]
            self.waiting.append((doc_id, at, part, len(ids)))
            self.filled += len(part)
            at += len(part)
            if self.filled == self.size:
                self.close()

    def close(self) -> None:
        """Ends the sequence with what is waiting."""
        offset = 0
        for doc_id, start, part, total in self.waiting:
            self.done.append((doc_id, start, len(part), part.astype("<u4").tobytes(), total, self.next_id, offset))
            offset += len(part)
        self.next_id += bool(self.waiting)
        self.waiting, self.filled = [], 0

    def finish(self) -> None:
        """Deals what is left into sequences whose lengths are powers of two,
        which need no padding."""
        rest, left = self.waiting, self.filled
        self.waiting, self.filled = [], 0
        for doc_id, start, part, total in rest:
            while len(part):
                length = 1 << left.bit_length() - 1
                taken = part[:length - self.filled]
                self.waiting.append((doc_id, start, taken, total))
                self.filled += len(taken)
                start, part = start + len(taken), part[len(taken):]
                if self.filled == length:
                    self.close()
                    left -= length

    def take(self) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*self.done) if self.done else [[]] * len(kinds)
        names = [field.split()[0] for field in PIECE_SHAPE.split(", ")]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
        self.done = []
        return batch


def packed_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text", size: int = SEQUENCE) -> DataFrame:
    """The pieces of all sequences: (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset), ``ids`` as little-endian 32-bit numbers.

    A document is its token ids and a closing 0; NULL and empty texts are the 0
    alone.  Sequences hold ``size`` tokens without padding.  Only the end of
    each task's stretch is shorter, and is dealt into lengths that are powers
    of two (``size`` should be one).  Rows that share an id are packed one by
    one.  Tokens are worked out once and stored under the checkpoint folder."""
    spark = documents.sparkSession
    path = new_run_dir(spark, "packing")
    placed_documents(documents, tokenizer_path, id_column, text_column).write.parquet(path)
    placed = spark.read.parquet(path)
    spread = F.xxhash64("doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(TaskContext.get().partitionId() << 40, size)
        for batch in batches:
            for doc_id, ids, width in zip(*(batch.column(c) for c in ("doc_id", "ids", "width"))):
                sequences.add(doc_id.as_py(), np.frombuffer(ids.as_py(), f"<u{width.as_py()}"))
            yield sequences.take()
        sequences.finish()
        yield sequences.take()

    along = placed.withColumn("spread", spread).repartitionByRange("place", "spread").sortWithinPartitions(
        "place", "spread", "doc_id", "ids")
    return along.select("doc_id", "ids", "width").mapInArrow(pack, PIECE_SHAPE)
