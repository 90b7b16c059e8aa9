"""Compare a Spark result with the same job's reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb

from agroweather.plans import oracles
from agroweather.sources.landed import table_path

TABLES = ("readings_raw", "stations", "upload_files")


def duckdb_rows(data_dir: str, name: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    cur = con.execute(oracles.job_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((1, v if isinstance(v, (int, str)) else str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_df, data_dir: str, name: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the reference rows (empty when
    they agree on columns, row count and values within float tolerance)."""
    cols, ref = duckdb_rows(data_dir, name)
    if list(spark_df.columns) != cols:
        return [f"columns differ: spark {spark_df.columns} vs reference {cols}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    problems = []
    if len(got) != len(ref):
        problems.append(f"row count: spark {len(got)} vs reference {len(ref)}")
    got.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    for a, b in zip(got, ref):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   ref {b}")
            if len(problems) >= limit:
                break
    return problems
