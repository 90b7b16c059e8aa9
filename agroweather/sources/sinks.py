"""Writing report tables.

Tables are written whole with overwrite semantics, so writing again to the
same path leaves exactly one copy.  Display labels hold characters that
Parquet column names accept but CSV readers may not expect; both formats keep
them as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=(), sort_within=()) -> str:
    """Overwrite ``path`` with ``df`` as Parquet or CSV (with a header row)."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def read_table_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def report_sink(summary: DataFrame, dictionary: DataFrame, path: str, fmt: str = "parquet") -> dict[str, str]:
    """Store the weekly summary and its column dictionary side by side."""
    return {
        "summary": write_table(summary, f"{path.rstrip('/')}/weekly_summary", fmt),
        "dictionary": write_table(dictionary.coalesce(1), f"{path.rstrip('/')}/dictionary", fmt),
    }
