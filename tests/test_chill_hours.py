"""Chill hours per cycle equal a direct count of readings below the
threshold on the cycle's days."""

from collections import defaultdict
from datetime import datetime

import pytest

from agroweather.operators.climate import chill_hours_by_cycle
from agroweather.plans import analysis
from agroweather.plans.report import cycle_week_assignment, readings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chill_hours_match_direct_count(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    cycle_of = {(r.station_id, r.day): r.cycle for r in cycle_week_assignment(spark, d).collect()}
    expected = defaultdict(int)
    cycles = set()
    for r in readings(spark, d).select("station_id", "ts", "temp_c").collect():
        cycle = cycle_of[(r.station_id, r.ts.date())]
        if cycle is None:
            continue
        cycles.add((r.station_id, cycle))
        expected[(r.station_id, cycle)] += r.temp_c is not None and r.temp_c < 7.0
    got = {(r.station_id, r.cycle): r for r in analysis.chill_hours_by_cycle(spark, d).collect()}
    assert set(got) == cycles
    for key, row in got.items():
        assert row.chill_readings == expected[key], key
        assert row.chill_hours == pytest.approx(expected[key] * 0.25)


def test_threshold_is_strict_and_nulls_do_not_count(spark):
    rows = [(1, datetime(2021, 8, 2, 3, 0), 6.9), (1, datetime(2021, 8, 2, 3, 15), 7.0),
            (1, datetime(2021, 8, 2, 3, 30), None), (1, datetime(2021, 8, 3, 4, 0), -2.0),
            (1, datetime(2021, 7, 1, 4, 0), 1.0)]
    df = spark.createDataFrame(rows, "station_id bigint, ts timestamp_ntz, temp_c double")
    out = chill_hours_by_cycle(df).collect()
    # 2021-07-01 lies before the first cycle start of the station's years
    # (the Monday on or after 18 July 2021), so it has no cycle.
    assert [(r.cycle, r.chill_readings, r.chill_hours) for r in out] == [(1, 2, 0.5)]
    assert str(out[0].cycle_start) == "2021-07-19"
