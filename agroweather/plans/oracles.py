"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``sql/<job>.sql`` file holds the final query of one job.  The shared
fragments define the typed readings (``_readings.sql``), the weekly summary
in the report's own step-by-step shape (``_weekly.sql``) and the water use of
days and weeks (``_water.sql``); they are prefixed as common table expressions.  The SQL runs over the landing tables
registered under their names (readings_raw, stations, upload_files) and is
used by the tests to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def job_sql(name: str) -> str:
    """Complete SQL for one job."""
    body = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    head = "WITH " + _fragment("readings") + ",\n" + _fragment("weekly")
    if "weekwater" in body:
        head += "\n" + _fragment("water")
    return head + "\n" + body


def job_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_sql() -> dict[str, str]:
    return {name: job_sql(name) for name in job_names()}
