"""Centroid clustering of vectors, with nearest centroids found exactly by the
threshold algorithm.

Every dimension keeps its own sorted list of centroid values.  From a vector's
value the list is walked outward, nearest value first, in all dimensions at
once; a centroid met for the first time gets its exact distance.  Whatever no
list has shown yet is at least as far away in every dimension as that list's
frontier, so the walk ends once the squared frontier distances add up to more
than the best exact distance.

Vectors stay in their partitions: a round sends one sum per centroid and
dimension out of each task, and the centroids, a table of fixed size, back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import agroweather
from agroweather.session import new_run_dir, ship_package

SCALE = 64
# Whole-number components stay under this size, so that squared distances fit
# in 64 bits.
LARGEST = 1 << 27
# Vectors that walk the lists together.
BLOCK = 2048
FAR = np.iinfo(np.int64).max


def usable_vectors(column: pa.ListArray, length: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """(rows, vectors): the rows that hold exactly ``length`` finite numbers
    and their components as whole numbers, ``floor(scale * x)``."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    scaled = values.astype(np.float64).reshape(-1, length) * scale
    fine = (np.abs(scaled) < LARGEST).all(axis=1)
    return rows[fine], np.floor(scaled[fine]).astype(np.int64)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the centroid nearest to each vector, the
    smaller number on ties.  All values are whole numbers."""
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    found = [_walk(vectors[at:at + BLOCK], centroids, order, lists) for at in range(0, len(vectors), BLOCK)]
    numbers, distances = zip(*found) if found else ([np.empty(0, np.int64)],) * 2
    return np.concatenate(numbers), np.concatenate(distances)


def _walk(vectors: np.ndarray, centroids: np.ndarray, order: np.ndarray,
          lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count, length = centroids.shape
    dimensions = np.arange(length)
    distances = np.full((len(vectors), count), FAR)
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dimensions], axis=1)
    below = above - 1
    walking = np.arange(len(vectors))
    for _ in range(count):
        here = vectors[walking]
        up = np.where(above < count, lists[np.minimum(above, count - 1), dimensions] - here, FAR)
        down = np.where(below >= 0, here - lists[np.maximum(below, 0), dimensions], FAR)
        goes_up = up < down
        met = order[np.where(goes_up, above, below), dimensions]
        fresh = np.zeros((len(walking), count), dtype=bool)
        fresh[np.arange(len(walking))[:, None], met] = True
        row, number = np.nonzero(fresh & (distances[walking] == FAR))
        distances[walking[row], number] = ((here[row] - centroids[number]) ** 2).sum(axis=1)
        frontier = (np.minimum(up, down) ** 2).sum(axis=1)
        open_ = frontier <= distances[walking].min(axis=1)
        walking = walking[open_]
        if not len(walking):
            break
        above, below = (above + goes_up)[open_], (below - ~goes_up)[open_]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(vectors)), best]


def first_centroids(vectors: DataFrame, count: int, length: int, seed: int, scale: int = SCALE) -> np.ndarray:
    """The ``count`` usable vectors whose ids have the smallest SHA-256 of
    ``seed:id``, in hash order."""
    vector = F.col("vector")
    usable = (F.size(vector) == length) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = vectors.filter(F.col("id").isNotNull() & usable).orderBy(key, "vector").limit(count).collect()
    values = np.array([row["vector"] for row in starts], dtype=np.float64).reshape(-1, length)
    return np.floor(values * scale).astype(np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors
    stays where it is."""
    count, length = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros(count, np.int64), np.zeros((count, length), np.int64)
        for batch in batches:
            _, rows = usable_vectors(batch.column("vector"), length, scale)
            numbers, _ = nearest_centroids(rows, centroids)
            members += np.bincount(numbers, minlength=count)
            np.add.at(totals, numbers, rows)
        cluster, dimension = np.divmod(np.arange(count * length), length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(dimension), pa.array(totals.ravel()), pa.array(members[cluster])],
            names=["cluster", "dimension", "total", "members"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, dimension long, total long, members long")
    # One row per centroid and dimension comes back, however many vectors there are.
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dimension").agg(
            F.sum("total").alias("total"), F.sum("members").alias("members")).filter("members > 0").collect():
        moved[row["cluster"], row["dimension"]] = row["total"] // row["members"]
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray, scale: int = SCALE) -> DataFrame:
    """(id, cluster, distance): the nearest centroid of every usable vector
    and the squared distance to it."""
    length = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = usable_vectors(batch.column("vector"), length, scale)
            numbers, distances = nearest_centroids(values, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(numbers.astype(np.int32)), pa.array(distances)],
                names=["id", "cluster", "distance"])

    return vectors.select("id", "vector").mapInArrow(assign, "id long, cluster int, distance long")


def cluster_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", count: int = 16,
                    length: int = 64, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """((id, cluster, distance), final centroids) after ``rounds`` rounds of
    assigning vectors and moving centroids, with a last assignment after them.

    Components count as whole numbers, ``floor(64 * x)``, so results do not
    depend on the order in which Spark adds them up.  Rows that share an id,
    or have none, count one by one; a row without an id starts no centroid.
    Vectors that are NULL, of another length, or hold a component that is
    NULL, not finite or beyond two million in size take no part.  With fewer
    vectors than ``count`` each starts a centroid; without any the result is
    empty."""
    ship_package(rows.sparkSession, agroweather)
    vectors = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    centroids = first_centroids(vectors, count, length, seed)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return assigned(vectors, centroids), centroids


def with_inertia(members: DataFrame) -> DataFrame:
    """Adds ``cluster_inertia`` and ``inertia``: the squared distances added up
    over the row's cluster and over all rows.  The assignment is stored once
    under the checkpoint folder and read for both."""
    spark = members.sparkSession
    path = new_run_dir(spark, "clusters")
    members.write.parquet(path)
    members = spark.read.parquet(path)
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    # One row per cluster.
    return members.join(F.broadcast(sums), "cluster").withColumn("inertia", F.lit(total).cast("long"))


def by_cluster(cluster: Column, values: list) -> Column:
    """The element of ``values`` that belongs to each row's cluster."""
    return F.element_at(F.array(*map(F.lit, values)), cluster + 1) if values else F.lit(None).cast("string")
