"""Exact search for the vectors with the largest inner product.

Each vector is cut into segments, and mean and deviation of each segment bound
the distance of two vectors from below, and with their lengths the inner
product from above.  Going from coarse to fine, ever more segments are cut into
single components; candidates whose bound stays under a query's current k-th
score drop out, and only the survivors are scored in full.

Queries and candidates are dealt into blocks of bounded size, and every pair
of blocks is one small task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import agroweather
from agroweather.session import ship_package

# Components of a block.  Every row is sent once for each block of queries, so
# those are as large as a task can well hold.
QUERY_VALUES, ROW_VALUES = 1 << 21, 1 << 19
SEGMENTS = 16
# Share of the segments that a level knows component by component.
LEVELS = (0, 3 / 4, 7 / 8)
# Queries compared with a block at a time.
TILE = 128


def scaled(vector: Column, scale: int = 64) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; NULL when the vector
    or any component is NULL, NaN or infinite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    return F.when(usable, whole)


def segment_statistics(vectors: np.ndarray) -> np.ndarray:
    """Mean and deviation of each segment in turn, times the root of the
    segment's length, so that products of rows bound inner products."""
    parts = np.array_split(vectors, min(SEGMENTS, vectors.shape[1]), axis=1)
    return np.stack([f(p, axis=1) * math.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)], axis=1)


def survivors(queries: np.ndarray, rows: np.ndarray, query_statistics: np.ndarray, row_statistics: np.ndarray,
              own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of every pair that no level's bound rules out of the
    query's ``k`` best; ``own`` marks pairs that do not count."""
    segments, width = query_statistics.shape[1] // 2, queries.shape[1]
    ends = np.cumsum([0] + [len(p) for p in np.array_split(np.arange(width), segments)])
    alive, least = np.arange(len(rows)), np.full(len(queries), -np.inf)
    known, done = np.zeros((len(queries), len(rows))), 0
    for share in LEVELS:
        fine = int(segments * share)
        known += queries[:, done:ends[fine]] @ rows[alive, done:ends[fine]].T
        done = ends[fine]
        bound = known + query_statistics[:, 2 * fine:] @ row_statistics[alive, 2 * fine:].T
        if len(alive) > k + 1:
            # The most promising rows, scored in full, give a score to beat.
            seeds = alive[np.argpartition(bound, -k - 1, axis=1)[:, -k - 1:]]
            scores = np.einsum("qd,qsd->qs", queries, rows[seeds])
            scores[np.take_along_axis(own, seeds, axis=1)] = -np.inf
            least = np.maximum(least, np.sort(scores, axis=1)[:, -k])
        # Bounds are rounded; whole-number scores differ by at least one.
        open_pairs = (bound >= least[:, None] - 0.5) & ~own[:, alive]
        kept = open_pairs.any(axis=0)
        alive, known, open_pairs = alive[kept], known[:, kept], open_pairs[:, kept]
    which, where = np.nonzero(open_pairs)
    rest = np.einsum("pd,pd->p", queries[which, done:], rows[alive[where], done:])
    return which, alive[where], known[which, where] + rest


def best_in_block(queries: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, row_ids: np.ndarray,
                  k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, row ids, scores): for each query its k best rows here and
    any that tie with the last of them; a query is no candidate of its own."""
    of_queries, of_rows = segment_statistics(queries), segment_statistics(rows)
    for at in range(0, len(queries), TILE):
        tile = slice(at, at + TILE)
        which, where, scores = survivors(queries[tile], rows, of_queries[tile], of_rows,
                                         query_ids[tile, None] == row_ids, k)
        order = np.lexsort((-scores, which))
        which, where, scores = which[order], where[order], scores[order]
        first = np.searchsorted(which, which)
        last = np.minimum(first + k, np.searchsorted(which, which, "right")) - 1
        best = scores >= scores[last]
        yield query_ids[tile][which[best]], row_ids[where[best]], scores[best]


def top_products(queries: DataFrame, rows: DataFrame, k: int = 20, id_column: str = "vec_id",
                 vector_column: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` rows with the
    largest inner product, ties to the smaller id; all if there are fewer.

    Vectors hold whole numbers whose products stay exact in double precision.
    A query is no candidate of itself.  NULL vectors and NULL ids take no
    part, and vectors only meet others of their length.  Rows that share an id
    are separate candidates; queries should have distinct ids."""
    spark = rows.sparkSession
    ship_package(spark, agroweather)

    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")).filter(
            "id is not null and size(v) > 0")

    queries, rows = prepared(queries), prepared(rows)

    def blocks_of(df: DataFrame, values: int) -> int:
        count, longest = df.agg(F.count("*"), F.max(F.size("v"))).first()
        return max(1, math.ceil(count * (longest or 0) / values))

    query_blocks, row_blocks = blocks_of(queries, QUERY_VALUES), blocks_of(rows, ROW_VALUES)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("id", "v", F.size("v").alias("length"),
                         F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), every)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = list(best_in_block(np.stack(left["v"]).astype(float), np.stack(right["v"]).astype(float),
                                       left["id"].to_numpy(), right["id"].to_numpy(), k))
        columns = zip(*found) if found else ([np.array([], dtype=np.int64)],) * 3
        return pd.DataFrame({n: np.concatenate(c).astype(np.int64) for n, c in zip(("query_id", "id", "score"), columns)})

    blocks = ["query_block", "row_block", "length"]
    found = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*blocks).cogroup(
        dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*blocks)).applyInPandas(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
