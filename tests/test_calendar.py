from datetime import date

import pytest
from pyspark.sql import functions as F

from agroweather.config import ReportConfig
from agroweather.functions.calendar import cycle_start, cycle_year, week_start
from agroweather.operators.cycles import assign_cycle, cycle_calendar, with_cycles
from agroweather.operators.rolling import trailing_sums

# Station, day, cycle, cycle_week, cycle_year.  Station 2 has no 2022 data and
# only January data in 2021.
CALENDAR_CASES = [
    (1, date(2022, 7, 17), None, None, 2021),
    (1, date(2022, 7, 18), 1, 1, 2022),
    (1, date(2022, 7, 25), 1, 2, 2022),
    (1, date(2023, 1, 1), 1, 24, 2022),
    (1, date(2023, 7, 16), 1, 52, 2022),
    (1, date(2023, 7, 17), None, None, None),
    (1, date(2023, 7, 24), 2, 1, 2023),
    (1, date(2024, 2, 29), 2, 32, 2023),
    (1, date(2024, 7, 22), 3, 1, 2024),
    (2, date(2021, 1, 15), None, None, 2020),
    (2, date(2023, 3, 1), None, None, 2022),
    (2, date(2023, 8, 1), 2, 2, 2023),
]


def _days(spark):
    return spark.createDataFrame([(s, d) for s, d, *_ in CALENDAR_CASES], "station_id bigint, day date")


def test_cycle_assignment(spark):
    got = {(r.station_id, r.day): (r.cycle, r.cycle_week, r.cycle_year)
           for r in with_cycles(_days(spark)).collect()}
    for s, d, cycle, week, year in CALENDAR_CASES:
        assert got[(s, d)] == (cycle, week, year), (s, d)


def test_interval_join_matches_window_form(spark):
    days = _days(spark)
    cal = cycle_calendar(days)
    joined = {(r.station_id, r.day): (r.cycle, r.cycle_week) for r in assign_cycle(days, cal).collect()}
    for s, d, cycle, week, _ in CALENDAR_CASES:
        assert joined[(s, d)] == (cycle, week)


@pytest.mark.parametrize("year,start", [(2022, date(2022, 7, 18)), (2023, date(2023, 7, 24)),
                                        (2000, date(2000, 7, 24)), (2021, date(2021, 7, 19))])
def test_cycle_start_on_or_after_anchor(spark, year, start):
    assert spark.range(1).select(cycle_start(F.lit(year)).alias("s")).first().s == start


def test_prose_anchor_is_the_monday_after(spark):
    cfg = ReportConfig(anchor_day=19)
    assert spark.range(1).select(cycle_start(F.lit(2022), cfg).alias("s")).first().s == date(2022, 7, 25)


def test_gap_week_and_week_start(spark):
    row = spark.range(1).select(cycle_year(F.lit(date(2000, 7, 17))).alias("y"),
                                week_start(F.lit(date(2022, 7, 24))).alias("w")).first()
    assert row.y is None and row.w == date(2022, 7, 18)


def test_too_long_cycles_are_rejected():
    with pytest.raises(ValueError):
        ReportConfig(cycle_weeks=53)


def _series(spark, days):
    return spark.createDataFrame([(1, d, 1.0) for d in days], "station_id bigint, day date, value double")


def test_row_and_calendar_frames(spark):
    from datetime import timedelta

    start = date(2022, 1, 1)
    dense = [start + timedelta(days=i) for i in range(70)]
    sparse = [start + timedelta(days=2 * i) for i in range(70)]
    for days, calendar_cap in ((dense, 60), (sparse, 30)):
        df = _series(spark, days)
        rows = trailing_sums(df, ["station_id"], "day", {"r": "value"}, 60, "rows")
        rows = trailing_sums(rows, ["station_id"], "day", {"c": "value"}, 60, "calendar")
        got = sorted((r.day, r.r, r.c) for r in rows.collect())
        for i, (_, r, c) in enumerate(got, start=1):
            assert r == min(i, 60)
            assert c == min(i, calendar_cap)


def test_eight_week_row_frame(spark):
    from datetime import timedelta

    mondays = [date(2022, 1, 3) + timedelta(weeks=w) for w in (0, 1, 2, 5, 6, 7, 9, 12, 13, 20)]
    df = spark.createDataFrame([(1, d, 1.0) for d in mondays], "station_id bigint, week_start date, value double")
    got = sorted((r.week_start, r.s) for r in
                 trailing_sums(df, ["station_id"], "week_start", {"s": "value"}, 8).collect())
    assert [s for _, s in got] == [min(i, 8) for i in range(1, 11)]
