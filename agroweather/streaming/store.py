"""Stored tables that grow run by run and can be made small again.

A table is a folder.  Each run adds a part, a folder of rows with the run's
number, and the newest run that has rows for a key holds that key's result.
Compaction writes what is still valid once more, as a part with a negative
number, and then a small file under ``versions`` that names the parts it
replaces.

Readers take the part of the newest finished version and all finished runs it
does not name.  Spark marks a folder as finished in one step, so a reader sees
each run and each compaction whole or not at all, and a stop at any point
leaves the table as it was.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN = "run"
FINISHED = "_SUCCESS"
# Folders that this process wrote; only these are ever removed.
_written: set[str] = set()


def new_run() -> int:
    """A number larger than that of any earlier run."""
    return time.time_ns() // 1000


def _files(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, files = _files(spark, path)
    return bool(files.exists(p))


def _numbers(spark: SparkSession, pattern: str, finished: bool = True) -> list[int]:
    """Numbers that folders matching ``pattern`` end with, in order."""
    p, files = _files(spark, f"{pattern}/{FINISHED}" if finished else pattern)
    found = [s.getPath() for s in files.globStatus(p) or []]
    return sorted(int((f.getParent() if finished else f).getName().split("=")[-1]) for f in found)


def _part(path: str, number: int | str) -> str:
    return f"{path}/rows/part={number}"


def _parts(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """(parts that make up the table, runs that are replaced)."""
    version = max(_numbers(spark, f"{path}/versions/*"), default=None)
    replaced = [] if version is None else spark.read.parquet(f"{path}/versions/{version}").first()["runs"]
    runs = [n for n in _numbers(spark, _part(path, "*")) if n > 0 and n not in set(replaced)]
    return runs if version is None else [-version, *runs], replaced


def _read(spark: SparkSession, path: str, parts: list[int], shape: DataFrame) -> DataFrame:
    columns = shape.withColumn(RUN, F.lit(0).cast("long"))
    if not parts:
        return columns.limit(0)
    reader = spark.read.schema(columns.schema).option("basePath", f"{path}/rows")
    return reader.parquet(*[_part(path, n) for n in parts]).select(*columns.columns)


def read_log(spark: SparkSession, path: str, shape: DataFrame) -> DataFrame:
    """All valid rows of a table, and some outdated ones, with the columns of
    ``shape`` and the run number; no rows when nothing has been stored."""
    return _read(spark, path, _parts(spark, path)[0], shape)


def _write(rows: DataFrame, folder: str, partition_by: tuple[str, ...]) -> None:
    """Few files, each for one partition where there are any."""
    writer = rows.hint("rebalance", *partition_by).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    _written.add(folder)


def append(rows: DataFrame, path: str, run: int, *partition_by: str) -> None:
    _write(rows.withColumn(RUN, F.lit(run).cast("long")), _part(path, run), partition_by)


def compact(spark: SparkSession, path: str, shape: DataFrame, valid: Callable[[DataFrame], DataFrame],
            *partition_by: str) -> None:
    """Write the rows that ``valid`` keeps of the table as its new version and
    remove what that replaces.

    Runs that finish meanwhile are not touched and stay part of the table.  A
    table without new runs is left alone.  Readers that began before may still
    need the old files, so compact while no long read is under way."""
    parts, replaced = _parts(spark, path)
    runs = [n for n in parts if n > 0]
    if runs:
        number = new_run()
        _write(valid(_read(spark, path, parts, shape)), _part(path, -number), partition_by)
        row = spark.createDataFrame([([*replaced, *runs],)], "runs array<bigint>")
        row.coalesce(1).write.parquet(f"{path}/versions/{number}")
    for folder in _written.intersection(outdated(spark, path)):
        p, files = _files(spark, folder)
        files.delete(p, True)
        _written.discard(folder)


def outdated(spark: SparkSession, path: str) -> list[str]:
    """Folders that the table does not need: replaced runs, earlier versions
    and what stopped compactions left.  Compaction removes those that its own
    process wrote; the rest can go once nobody reads them."""
    parts, replaced = _parts(spark, path)
    kept = min(parts, default=0)
    return [_part(path, n) for n in _numbers(spark, _part(path, "*"), finished=False)
            if n in set(replaced) or kept < n < 0]


def newest(log: DataFrame, keys) -> DataFrame:
    """The rows of the newest run for each key."""
    return newest_runs(log, keys).drop(RUN)


def newest_runs(log: DataFrame, keys) -> DataFrame:
    """:func:`newest`, with the run number."""
    last = log.groupBy(*keys).agg(F.max(RUN).alias(RUN))
    return log.join(last, [*keys, RUN]).select(*log.columns)


def read_progress(spark: SparkSession, state_dir: str):
    """The last recorded load time, or None."""
    path = f"{state_dir.rstrip('/')}/progress"
    if not exists(spark, path):
        return None
    return spark.read.schema("last_loaded_at timestamp_ntz").parquet(path).agg(F.max("last_loaded_at")).first()[0]


def write_progress(spark: SparkSession, state_dir: str, last_loaded_at) -> None:
    """Record the load time up to which every row has been merged."""
    row = spark.createDataFrame([(last_loaded_at,)], "last_loaded_at timestamp_ntz")
    row.coalesce(1).write.mode("append").parquet(f"{state_dir.rstrip('/')}/progress")
