"""Session helpers: the shared folder for written intermediate tables.

Jobs that store tables, or cut a long lineage by writing and re-reading, use
the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for local sessions that lack one."""
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions.  Given to ``repartition``,
    it keeps them apart; Spark otherwise merges them to about one for each core,
    and a task that sorts or groups then holds that share of all rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


_SHIPPED: dict[int, set[str]] = {}


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable by the executors' Python workers by
    zipping it once per session and adding it with ``addPyFile``; needed only
    by jobs that run Python code in tasks (workbook decoding)."""
    import os
    import zipfile

    sc = spark.sparkContext
    done = _SHIPPED.setdefault(id(sc), set())
    name = package.__name__
    if name in done:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    base = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    done.add(name)
