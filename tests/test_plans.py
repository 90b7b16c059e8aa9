"""Physical plans: what the optimizer must and must not produce."""

from agroweather.operators import uploads
from agroweather.plans import report
from agroweather.sources import landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_summary_has_no_join_and_no_python(spark, sf001):
    plan = _plan(report.weekly_summary_frame(spark, sf001))
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # Deduplication, daily aggregate and the per-station windows: three shuffles.
    assert plan.count("Exchange hashpartitioning") == 3


def test_scan_reads_only_needed_columns(spark, sf001):
    df = report.daily_rolling_totals(spark, sf001)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan and "humidity" not in scan and "wind_speed" not in scan


def test_reupload_filter_is_pushed_to_the_scan(spark, sf001):
    df = report.readings(spark, sf001)
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "source_file" in scan and "PushedFilters" in scan


def test_copies_are_looked_for_after_the_shuffle(spark, sf001):
    lines = _plan(report.readings(spark, sf001)).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert not [line for line in lines[shuffle:] if "Aggregate" in line or "Sort" in line]


def test_only_reuploaded_workbooks_are_shuffled(spark, sf001):
    # As for tables whose estimated size is over the limit for sending.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(uploads.reupload_differences(landed.readings_raw(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftSemi" in plan
    assert "Exchange hashpartitioning(source_file" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    from agroweather.plans import analysis

    plan = _plan(analysis.top_energy_stations_weekly(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_landed_table_paths(tmp_path):
    assert landed.table_path("/data/x/", "stations") == "/data/x/stations.parquet"
