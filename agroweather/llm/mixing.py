"""Mixing the documents of several sources to target weights.

Every source gets a target number of words.  Its documents fall into blocks by
a seeded hash, which is a random permutation that needs no sort.  The mix
takes a source's blocks as many whole times as its target allows, then single
blocks that fill up the rest.  All taken blocks are dealt to the output shards
by a splitting tree: each node splits its count of blocks per source between
its two halves by a multivariate hypergeometric draw, just as if all blocks had
been shuffled together, so every shard is a fair sample of the whole mix.

Sources are named collections, thousands at most, so the plan (``BLOCKS`` rows
per source) is made on Spark's driver.  Documents never pass through it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.llm.columns import count_words, free_name

BLOCKS = 512
MOST_COPIES = 3
WEIGHTS = (1.0, 2.0, 3.0)


@dataclass(frozen=True)
class Source:
    name: str | None
    blocks: np.ndarray  # words in each block
    weight: float


def share_out(total: float, sizes: list[int], weights: list[float], most: int = MOST_COPIES) -> list[float]:
    """Targets by weight that add up to ``total``, none above ``most`` times
    its size: what is above goes to the others by weight, again and again."""
    targets = [0.0] * len(sizes)
    left, free = float(total), list(range(len(sizes)))
    while free:
        each = left / sum(weights[i] for i in free)
        full = [i for i in free if each * weights[i] > most * sizes[i]]
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else each * weights[i]
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)] if full else []
    return targets


def copies_of_blocks(blocks: np.ndarray, target: float, most: int = MOST_COPIES) -> np.ndarray:
    """How often to take each block for the words to come near the target."""
    size = int(blocks.sum())
    rounds = min(most, int(target // size)) if size else 0
    copies = np.full(len(blocks), rounds if size else 0)
    if size and rounds < most:
        # Blocks are in random order; of several starting points the one that
        # fills the rest best is used.
        fills = (filled(np.roll(blocks, -at), target - rounds * size, at) for at in range(0, len(blocks), 16))
        copies[min(fills, key=lambda f: f[0])[1]] += 1
    return copies


def filled(blocks: np.ndarray, left: float, offset: int) -> tuple[float, list[int]]:
    """(words missing, blocks taken): each block that still fits, in order."""
    taken = []
    for i in np.nonzero(blocks)[0]:
        if blocks[i] <= left:
            taken.append((int(i) + offset) % len(blocks))
            left -= blocks[i]
    return left, taken


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> list[np.ndarray]:
    """Blocks per source for each shard, by halving the shards recursively."""
    if shards == 1:
        return [quotas]
    first = shards // 2
    taken = random.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * first / shards), method="marginals")
    return split_quotas(taken, first, random) + split_quotas(quotas - taken, shards - first, random)


def _in_order(names) -> list:
    return sorted(names, key=lambda n: (n is None, n or ""))


def _block(row_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(BLOCKS)).cast("int")


def plan_mix(documents: DataFrame, id_column: str, text_column: str, source_column: str, shards: int,
             weights: tuple[float, ...], seed: int) -> DataFrame:
    """(source, block, source_size, target, shards): where each block goes,
    one array element per copy."""
    spark = documents.sparkSession
    sums = documents.groupBy(F.col(source_column).alias("source"), _block(F.col(id_column), seed).alias("block")).agg(
        F.sum(count_words(F.col(text_column))).alias("words")).collect()
    blocks = {}
    for row in sums:
        blocks.setdefault(row["source"], np.zeros(BLOCKS, dtype=np.int64))[row["block"]] = row["words"]
    sources = [Source(n, blocks[n], weights[i % len(weights)]) for i, n in enumerate(_in_order(blocks))]
    sizes = [int(s.blocks.sum()) for s in sources]
    targets = share_out(sum(sizes), sizes, [s.weight for s in sources])
    copies = [copies_of_blocks(s.blocks, t) for s, t in zip(sources, targets)]
    random = np.random.default_rng(seed)
    quotas = split_quotas(np.array([c.sum() for c in copies], dtype=np.int64), shards, random) if sources else []
    rows = []
    for i, source in enumerate(sources):
        draws = np.repeat(np.arange(BLOCKS), copies[i])
        random.shuffle(draws)
        homes = [[] for _ in range(BLOCKS)]
        for block, shard in zip(draws, np.repeat(np.arange(shards), [q[i] for q in quotas])):
            homes[block].append(int(shard))
        rows += [{"source": source.name, "block": b, "source_size": sizes[i], "target": targets[i], "shards": h}
                 for b, h in enumerate(homes)]
    shape = "array<struct<source:string,block:int,source_size:bigint,target:double,shards:array<int>>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), shape)))


def with_mix_plan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source", shards: int = 64, weights: tuple[float, ...] = WEIGHTS,
                  seed: int = 7, into: str = "mix") -> DataFrame:
    """The documents with a struct column ``into``: ``source_size`` and
    ``target`` in words, and ``shards``, the output shard of each copy taken
    (none, or up to three).

    ``weights`` repeat over the sources in code-point order.  Documents without
    a source form one of their own, which comes last.  NULL texts have no
    words.  Rows that share an id are taken together.  The same input and seed
    give the same mix."""
    plan = plan_mix(documents, id_column, text_column, source_column, shards, weights, seed)
    block, source = free_name(documents.columns, "mix_block"), free_name(documents.columns, "mix_source")
    plan = plan.select(F.col("source").alias(source), F.col("block").alias(block),
                       F.struct("source_size", "target", "shards").alias(into))
    rows = documents.withColumn(block, _block(F.col(id_column), seed))
    same = (rows[block] == plan[block]) & rows[source_column].eqNullSafe(plan[source])
    # The plan was made on the driver, so it is small enough to send around.
    return rows.join(F.broadcast(plan), same).select(*[rows[c] for c in documents.columns], into)


def mixed_documents(documents: DataFrame, shards: int = 64, seed: int = 7, **columns) -> DataFrame:
    """The mix itself: one row per copy taken, with the documents' columns,
    gathered by shard and shuffled within each."""
    into, shard, order = (free_name(documents.columns, n) for n in ("mix", "mix_shard", "mix_order"))
    planned = with_mix_plan(documents, shards=shards, seed=seed, into=into, **columns)
    rows = planned.select(*documents.columns, F.posexplode(f"{into}.shards").alias(order, shard))
    key = F.xxhash64(F.lit(seed), order, columns.get("id_column", "doc_id"))
    return (rows.withColumn(order, key).repartition(shards, shard).sortWithinPartitions(shard, order)
            .select(documents.columns))
