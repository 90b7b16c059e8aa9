"""Sharding documents by extendible hashing.

A document's shard is named by the leading bits of its hash.  All documents
start in one bucket; only a bucket over the byte limit splits, on one more
bit, until every bucket fits.  Shards thus have even sizes without a sort, and
a growing corpus splits full shards and leaves the others as they are.

Several bits are counted per pass over a table of hashes and sizes, so
hundreds of thousands of shards take a few passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.llm.columns import free_name
from agroweather.session import new_run_dir

BYTE_LIMIT = 32 << 20
BITS_PER_PASS = 8
# A directory of up to this many shards is sent to every task.
SENT_SHARDS = 1_000_000


def document_hash(row_id: Column, text: Column) -> Column:
    return F.xxhash64(row_id, text)


def leading_bits(value: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(value, 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(sizes: DataFrame, byte_limit: int = BYTE_LIMIT) -> DataFrame:
    """(depth, prefix, shard_bytes, shard_documents) for a table of ``hash``
    and ``bytes``.  A bucket whose documents all have one hash cannot split
    and is kept as it is."""
    done = []
    depth, full = 0, None
    while True:
        inside = sizes if full is None else sizes.join(
            full, leading_bits(sizes["hash"], depth) == full["prefix"], "left_semi")
        last = min(64, depth + BITS_PER_PASS)
        cells = inside.groupBy(leading_bits(F.col("hash"), last).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        levels = F.array(*[F.struct(F.lit(d).alias("depth"), F.shiftrightunsigned("cell", last - d).alias("prefix"))
                           for d in range(depth, last + 1)])
        buckets = cells.select(F.inline(levels), "bytes", "n", "low", "high").groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_documents"),
            (F.min("low") == F.max("high")).alias("one_hash"))
        path = new_run_dir(sizes.sparkSession, "shard-buckets")
        buckets.withColumn("fits", (F.col("shard_bytes") <= byte_limit) | F.col("one_hash")).write.parquet(path)
        buckets = sizes.sparkSession.read.parquet(path)
        over = buckets.filter("not fits")
        parents = over.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        fitting = buckets.filter("fits").withColumn("parent", F.shiftrightunsigned("prefix", 1))
        found = fitting.join(parents, ["depth", "parent"], "left_semi")
        if depth == 0:
            found = found.unionByName(fitting.filter("depth = 0"))
        done.append(found.select("depth", "prefix", "shard_bytes", "shard_documents"))
        full = over.filter(F.col("depth") == last).select("prefix")
        if last == 64 or full.isEmpty():
            return reduce(DataFrame.unionByName, done)
        depth = last


def with_shards(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                byte_limit: int = BYTE_LIMIT, into: str = "shard") -> DataFrame:
    """The documents with a struct ``into``: ``name`` (the shard's leading
    bits as text, empty while one shard holds all), ``shard_bytes`` and
    ``shard_documents``.

    Bytes are those of the UTF-8 text; NULL and empty texts have none.  No
    shard exceeds the limit, except one whose documents are a single one or
    repeats equal in id and text, which no hash can part."""
    spark = documents.sparkSession
    sizes = new_run_dir(spark, "shard-sizes")
    documents.select(document_hash(F.col(id_column), F.col(text_column)).alias("hash"),
                     F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes")).write.parquet(sizes)
    directory = build_directory(spark.read.parquet(sizes), byte_limit)
    path = new_run_dir(spark, "shard-directory")
    directory.write.parquet(path)
    directory = spark.read.parquet(path)
    depths = sorted(r[0] for r in directory.select("depth").distinct().collect()) or [0]
    depth, prefix, value = (free_name(documents.columns, n) for n in ("shard_depth", "shard_prefix", "shard_hash"))
    bits = F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    name = F.when(F.col("depth") == 0, "").otherwise(bits).alias("name")
    directory = directory.select(F.col("depth").alias(depth), F.col("prefix").alias(prefix),
                                 F.struct(name, "shard_bytes", "shard_documents").alias(into))
    sent = directory.count() <= SENT_SHARDS
    if sent:
        directory = F.broadcast(directory)
    places = F.array(*[F.struct(F.lit(d).alias(depth), leading_bits(F.col(value), d).alias(prefix)) for d in depths])

    def placed(hashed: DataFrame) -> DataFrame:
        return hashed.select("*", F.inline(places)).join(directory, [depth, prefix])

    rows = documents.withColumn(value, document_hash(F.col(id_column), F.col(text_column)))
    if sent:
        return placed(rows).select(*documents.columns, into)
    # Hashes alone are looked up at every depth, so each text moves only once.
    hashes = spark.read.parquet(sizes).select(F.col("hash").alias(value)).distinct()
    return rows.join(placed(hashes), value).select(*documents.columns, into)


def write_shards(documents: DataFrame, path: str, **options) -> None:
    """Write each shard as one folder ``shard=<leading bits>`` of Parquet."""
    name = free_name(documents.columns, "shard")
    place = free_name([*documents.columns, name], "place")
    rows = with_shards(documents, into=place, **options).withColumn(name, F.concat(F.lit("b"), F.col(place)["name"]))
    rows.drop(place).repartition(name).write.partitionBy(name).parquet(path)
