"""Stored results must equal the batch job's whatever a run met or where it
stopped.  The landed rows are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from agroweather.operators.history import weekly_summary_as_of
from agroweather.operators.quality import bad_cells, flatline_runs, reading_gaps, station_last_seen
from agroweather.operators.readings import clean_readings, untimed_rows
from agroweather.operators.weekly import weekly_climate_summary
from agroweather.plans import history
from agroweather.plans.report import build_weekly_report
from agroweather.operators.report import DISPLAY_LABELS
from agroweather.sources.landed import READINGS_RAW_SCHEMA
from agroweather.streaming import jobs, store

START = datetime(2021, 5, 3)


def landed(spark, rows):
    """(station, minutes after START or a text, temperature, loaded day)."""
    out = []
    for i, (station, at, temperature, day) in enumerate(rows):
        text = at if isinstance(at, str) or at is None else str(START + timedelta(minutes=at))
        out.append((station, f"s{station}-{day}.xlsx", i, text, temperature, "50", "0", "0,1", "300", "2",
                    START + timedelta(days=day)))
    return spark.createDataFrame(out, READINGS_RAW_SCHEMA)


def batches(spark):
    first = landed(spark, [(1, "not a date", "5", 1), (2, None, "5", 1)])
    second = landed(spark, [(s, m, f"{m % 13},1", 20) for s in (1, 2) for m in range(0, 20000, 700)])
    third = landed(spark, [(1, m, "0,1", 60) for m in range(30, 3000, 900)])
    return [first, second, third]


def summary(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("stop_after", [None, "readings", "daily"])
def test_weekly_summary_survives_empty_repeated_and_stopped_batches(spark, tmp_path, monkeypatch, stop_after):
    state = str(tmp_path)
    parts = batches(spark)
    for number, part in enumerate(parts):
        if stop_after and number == 2:
            real = store.append

            def failing(rows, path, run, *columns):
                real(rows, path, run, *columns)
                if path.endswith(stop_after):
                    raise RuntimeError("stopped")

            monkeypatch.setattr(store, "append", failing)
            with pytest.raises(RuntimeError):
                jobs.update_weekly_summary(spark, state, part)
            monkeypatch.undo()
        jobs.update_weekly_summary(spark, state, part)
    jobs.update_weekly_summary(spark, state, parts[1])
    everything = clean_readings(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert summary(jobs.stored(spark, state, "weekly")) == summary(weekly_climate_summary(everything))


def test_current_readings_start_from_nothing(spark, tmp_path):
    parts = batches(spark)
    jobs.upsert_current_readings(spark, str(tmp_path), parts[0])
    assert jobs.stored(spark, str(tmp_path), "current").count() == 0
    for part in (parts[2], parts[1]):
        jobs.upsert_current_readings(spark, str(tmp_path), part)
    assert jobs.stored(spark, str(tmp_path), "current").count() == 62


def files(path):
    return sorted(p for p in path.rglob("*.parquet"))


@pytest.mark.parametrize("name, update", [("current", jobs.upsert_current_readings), ("daily", jobs.update_daily_totals)])
def test_compaction_changes_no_row_and_survives_a_stop(spark, tmp_path, monkeypatch, name, update):
    parts, state = batches(spark), str(tmp_path)
    for part in (parts[1], parts[2], parts[1]):
        update(spark, state, part)
    before, many = summary(jobs.stored(spark, state, name)), len(files(tmp_path / name))

    # A stop after the rows are written and before readers change over.
    with monkeypatch.context() as m:
        m.setattr(spark.__class__, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.compact(spark, f"{state}/{name}", jobs.stored(spark, state, name), lambda log: log)
    assert summary(jobs.stored(spark, state, name)) == before

    jobs.compact(spark, state, name)
    few = files(tmp_path / name / "rows")
    assert summary(jobs.stored(spark, state, name)) == before and len(few) < many
    jobs.compact(spark, state, name)
    assert files(tmp_path / name / "rows") == few
    update(spark, state, landed(spark, [(5, 7, "1,5", 70)]))
    assert len(summary(jobs.stored(spark, state, name))) == len(before) + 1
    jobs.compact(spark, state, name)
    assert len(summary(jobs.stored(spark, state, name))) == len(before) + 1


def test_compacted_months_equal_the_current_readings(spark, odd_dir):
    found = history.stored_readings_compaction(spark, odd_dir, ("2021-01-01", "2022-06-01", "2100-01-01"))
    current = history.current_readings_upsert(spark, odd_dir, ("2100-01-01",))
    months = current.groupBy(F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count("*"), F.count_distinct("station_id"), F.max("loaded_at"), F.sum("temp_c"))
    rounded = lambda rows: sorted((*r[:4], None if r[4] is None else round(r[4], 6)) for r in rows)
    rows = found.collect()
    assert rounded(rows) == rounded(months.collect()) and rows
    assert all(1 <= r.files_after <= r.files_before for r in rows)


def test_unreached_weeks_never_count_as_changed(spark):
    rows = [(1, m, "0,1", 1 + m % 3) for m in range(0, 30000, 30)] + [(1, 29990, "9", 90)]
    raw = landed(spark, rows).repartition(16)
    changed = {r.week_start.isoformat(): r.changed for r in weekly_summary_as_of(raw, START + timedelta(days=50)).collect()}
    assert list(changed.values()).count(True) == 1 and changed["2021-05-17"]


def test_gap_minutes_do_not_depend_on_the_session_zone(spark):
    readings = spark.sql("""select 1L station_id, timestamp_ntz'2022-09-10 22:00:00' ts
                            union all select 1L, timestamp_ntz'2022-09-11 00:30:00'""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        assert [r.gap_minutes for r in reading_gaps(readings).collect()] == [150.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stuck_sensor_runs(spark):
    def run(station, start, values, step=15):
        return [(station, START + timedelta(minutes=start + i * step), "f", i, v) for i, v in enumerate(values)]

    rows = (run(1, 0, [7.0] * 11 + [8.0]) + run(2, 50, [7.0] * 12 + [8.0])
            + run(3, 0, [5.0] * 6 + [None] + [5.0] * 6) + run(4, 1, [9.0] + [3.0] * 20 + [9.0], step=1)
            + run(5, 0, [2.0] * 12, step=0))
    readings = spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, source_file string, row_no long, temp_c double")
    assert sorted((r.station_id, r.readings, r.value_c) for r in flatline_runs(readings).collect()) == [
        (2, 12, 7.0), (4, 20, 3.0), (5, 12, 2.0)]


def test_rows_without_a_time_are_set_aside(spark):
    raw = batches(spark)[0]
    assert sorted(str(r.fecha) for r in untimed_rows(raw.unionByName(raw)).collect()) == ["None", "not a date"]
    assert [(r.column, r.raw_text) for r in bad_cells(raw.unionByName(raw)).collect()] == [("fecha", "not a date")]


def test_quarantine_sorts_no_text_and_last_seen_scans_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/readings_raw.parquet")
    assert "SortAggregate" not in bad_cells(raw)._jdf.queryExecution().toString()
    plan = station_last_seen(clean_readings(raw, keep=("loaded_at",)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_published_report_has_labels_in_order(spark, odd_dir, tmp_path):
    paths = build_weekly_report(spark, odd_dir, str(tmp_path))
    published = spark.read.parquet(paths["published"])
    assert published.columns == ["station_id", *DISPLAY_LABELS.values()]
    assert all(f.metadata.get("comment") for f in published.schema.fields[1:])
    assert published.count() == spark.read.parquet(paths["summary"]).select(F.count("*")).first()[0]
