"""The text jobs over a data folder's tables, each with its usual settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.llm import (centroids, divergence, extendible_shards, licenses, mixing, packing, page_text,
                             pieces, quality, repeats, segment_search, simhash)
from agroweather.llm.columns import count_words
from agroweather.sources.landed import read_table


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none over the byte limit."""
    docs = read_table(spark, data_dir, "documents")
    return extendible_shards.with_shards(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("shard.name").alias("shard"), "shard.shard_bytes", "shard.shard_documents")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every 20th vector."""
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", segment_search.scaled(F.col("embedding")).alias("vector"))
    found = segment_search.top_products(rows.filter("vec_id % 20 = 0"), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", page_text.main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.with_mix_plan(docs).withColumn("size", count_words(F.col("text")))
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target",
                        (F.col("size") * F.size("mix.shards")).alias("taken"), "source", "mix.shards")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    scored = quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    cut = repeats.cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                      F.sha2("cut.kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses whose notice a document holds."""
    return licenses.find_notices(read_table(spark, data_dir, "documents"))


def piece_model() -> str:
    """The model file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(docs: DataFrame) -> DataFrame:
    """The piece ids of every document."""
    return docs.select("doc_id", "source", pieces.encode(F.col("text"), piece_model()).alias("pieces"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and hash of every document's pieces, and whether they decode to
    its text again."""
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", pieces.encode_checked(F.col("text"), piece_model()).alias("coded"))
    return coded.select("doc_id", F.size("coded.pieces").cast("long").alias("n_pieces"),
                        F.xxhash64("coded.pieces").alias("pieces_hash"), "coded.round_trip")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = packing.packed_documents(read_table(spark, data_dir, "documents"), path)
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                          "sequence_id", "offset")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every source's use of words departs from the other sources of
    its language, and the words that set it apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with the clusters' spread and centroids."""
    members, found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.tolist()]
    return centroids.with_inertia(members).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        centroids.by_cluster(F.col("cluster"), hashes).alias("centroid_sha256"))
