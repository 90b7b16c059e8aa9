"""Connected components of a graph given as a table of links.

Alternating star contractions (each vertex links its larger neighbours, then
its smaller ones, to the smallest it knows) reach the final labels in a
number of steps that grows with the logarithm of the graph.  Each step is
written to the shared checkpoint folder, so lineage stays short and a lost
executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.session import new_run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Takes and returns links from a larger to a smaller vertex."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(vertex, component): the smallest vertex reachable from each vertex
    that has a link to another.  Links are undirected and may repeat; links
    with NULL or from a vertex to itself are ignored, so an empty table gives
    an empty result."""
    spark = edges.sparkSession
    run_dir = new_run_dir(spark, "components")
    a, b = F.col(left), F.col(right)
    current = (edges.filter(a != b)
               .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    step, before = 0, None
    while True:
        path = f"{run_dir}/step-{step}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        mark = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before or mark[0] == 0:
            return current.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
                current.select("b", F.col("b").alias("c")).distinct().toDF("vertex", "component"))
        before = mark
        current = _small_star(_large_star(current).distinct()).distinct()
        step += 1
