"""Near-duplicate groups by 64-bit SimHash and Golay-code fuzzy hashing.

A text's fingerprint takes, bit by bit, the majority of the hashes of its
word shingles, so similar texts differ in few bits.  Fingerprints that differ
in at most 2 bits are linked, and links chain into groups.

Links are found without comparing all pairs.  The 64 bits are cut into two
Golay words A and B (23 bits) and a rest C (18 bits).  Two differing bits
leave A, B or C untouched, so a fingerprint is filed under: A with the fuzzy
indices of B, B with those of A, and C with those of A.  Any linked pair
meets in at least one of these buckets, where the exact distance decides.
Buckets with many different fingerprints are not compared pairwise: there
each fingerprint meets its partners at the words one bit away from it, which
finds the same links with work in proportion to the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import agroweather
from agroweather.llm.columns import free_name
from agroweather.llm.golay import LENGTH, fuzzy_indices
from agroweather.operators.components import connected_components
from agroweather.session import new_run_dir, ship_package

MAX_BITS = 2
# Shingle hashes counted at once, which bounds memory for very long texts.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text: ASCII letters lower-cased, words split at ASCII
    white space, shingles of ``shingle`` words (the whole sequence if shorter)
    hashed with XXH64.  0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = [0, *(ends[:-1] + 1).tolist()][: len(words) - size + 1]
    stops = ends[size - 1:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[at:at + BLOCK], stops[at:at + BLOCK])],
                          dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, text_hash, fingerprint) per row.  The text's hash tells apart rows
    that share an id."""
    ship_package(documents.sparkSession, agroweather)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             names=["id", "text_hash", "fingerprint"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"),
                            F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, text_hash long, fingerprint long")


def bucket_keys(distinct: DataFrame) -> DataFrame:
    """(key, fingerprint): the buckets each fingerprint is filed under."""
    ship_package(distinct.sparkSession, agroweather)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = (1 << LENGTH) - 1
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            a, b, c = prints & mask, prints >> LENGTH & mask, prints >> 2 * LENGTH & (1 << 18) - 1
            near_a, near_b = fuzzy_indices(a), fuzzy_indices(b)
            for kind, exact, (rows, index) in ((0, a, near_b), (1, b, near_a), (2, c, near_a)):
                key = (kind << LENGTH | exact[rows]) << 12 | index
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[rows])],
                                                 names=["key", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(run, "key long, fingerprint long")


def links(distinct: DataFrame, pairs_up_to: int = 64) -> DataFrame:
    """(a, b): links between distinct fingerprints, enough to connect exactly
    those that a chain of at most ``MAX_BITS`` differing bits connects.
    Buckets of up to ``pairs_up_to`` fingerprints are compared pairwise."""
    spark = distinct.sparkSession
    path = new_run_dir(spark, "simhash-buckets")
    shared = bucket_keys(distinct).withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
    shared.write.parquet(path)
    shared = spark.read.parquet(path)
    small = shared.filter(F.col("n") <= pairs_up_to).select("key", F.col("fingerprint").alias("a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = small.join(small.withColumnRenamed("a", "b"), "key").filter((F.col("a") < F.col("b")) & near)
    large = shared.filter(F.col("n") > pairs_up_to).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -1 << 63).cast("long") for i in range(64)])
    meeting = large.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word"))
    first = meeting.groupBy("word").agg(F.min("a").alias("b"), F.count("*").alias("n")).filter("n > 1")
    hubs = meeting.join(first, "word").filter("a != b")
    return pairs.select("a", "b").unionByName(hubs.select("a", "b"))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 3) -> DataFrame:
    """One row per document: (id, text_hash, fingerprint, component), where
    ``component`` is the smallest id reachable over links.

    Exact copies share a fingerprint and count once in the search.  A NULL or
    wordless text has fingerprint 0 and is linked like any other.  Rows with a
    NULL id take part and get their group's smallest id, NULL if it has none.
    An empty table gives an empty result."""
    spark = documents.sparkSession
    path = new_run_dir(spark, "simhash")
    fingerprints(documents, id_column, text_column, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    members = connected_components(links(classes), "a", "b")
    rooted = (classes.join(members, classes["fingerprint"] == members["vertex"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component"), "fingerprint").select(
        "id", "text_hash", "fingerprint", "component")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = 3) -> DataFrame:
    """The documents with one row of each near-duplicate group: the one with
    the smallest id (then the smallest text hash).  All columns are kept."""
    groups = near_duplicate_groups(documents, id_column, text_column, shingle)
    kept = groups.groupBy("component", F.when(F.col("component").isNull(), F.col("fingerprint")).alias("own")).agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("row")).select("row.id", "row.text_hash")
    id_key, hash_key = (free_name(documents.columns, n) for n in ("kept_id", "kept_hash"))

    def keyed(rows: DataFrame, row_id: str, text_hash) -> DataFrame:
        return rows.withColumns({id_key: F.coalesce(F.col(row_id).cast("long"), F.lit(0)),
                                 hash_key: F.xxhash64(F.col(row_id).isNull(), text_hash)})

    kept = keyed(kept, "id", F.col("text_hash")).select(id_key, hash_key)
    rows = keyed(documents, id_column, F.xxhash64(text_column))
    return rows.join(kept, [id_key, hash_key], "left_semi").dropDuplicates([id_key, hash_key]).drop(id_key, hash_key)
