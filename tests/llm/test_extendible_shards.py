"""Shards against buckets split one bit at a time."""

import pytest
from pyspark.sql import functions as F

from agroweather.llm import extendible_shards


def split(documents, limit, name=""):
    """{hash: shard} for (hash bits, bytes) rows."""
    if sum(size for _, size in documents) <= limit or len({bits for bits, _ in documents}) < 2:
        return {bits: name for bits, _ in documents}
    shards = {}
    for bit in "01":
        inside = [d for d in documents if d[0][len(name)] == bit]
        if inside:
            shards |= split(inside, limit, name + bit)
    return shards


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_only_buckets_over_the_limit_split(spark, monkeypatch, sent):
    monkeypatch.setattr(extendible_shards, "SENT_SHARDS", sent)
    texts = [(i * i, "é" * (i * 37 % 90), "x") for i in range(300)] + [(7, None, "x"), (8, "", "x"), (9, "a" * 900, "x")]
    texts += [(1_000_000, "b" * 60, "x")] * 12
    df = spark.createDataFrame(texts, "doc_id long, text string, shard_hash string")
    bits = F.lpad(F.bin(extendible_shards.document_hash(F.col("doc_id"), F.col("text"))), 64, "0")
    rows = extendible_shards.with_shards(df, byte_limit=700).withColumn("bits", bits).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i, t or "") for i, t, _ in texts)
    sizes = [(r.bits, len((r.text or "").encode())) for r in rows]
    want = split(sizes, 700)
    for row in rows:
        inside = [size for b, size in sizes if want[b] == want[row.bits]]
        assert (row.shard.name, row.shard.shard_bytes, row.shard.shard_documents) == (
            want[row.bits], sum(inside), len(inside))
