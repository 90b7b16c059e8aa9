"""Properties that hold for any readings: row order and partitioning do not
change results, stations are independent, weekly figures add up from days."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agroweather.operators.daily import daily_aggregates
from agroweather.operators.readings import clean_readings
from agroweather.operators.weekly import weekly_climate_summary
from agroweather.sources.landed import READINGS_RAW_SCHEMA

CELL = st.one_of(st.none(), st.sampled_from(["--", "", "nan", "1.234,5"]),
                 st.integers(-200, 400).map(lambda v: f"{v / 4:.2f}".replace(".", ",") + " °C"))
READING = st.tuples(st.integers(1, 3), st.integers(0, 2000), CELL, CELL)


def _raw(spark, readings):
    start = datetime(2022, 6, 1)
    rows = []
    for i, (station, minutes15, temp, rate) in enumerate(readings):
        ts = (start + timedelta(minutes=15 * minutes15 * 7)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((station, f"s{station}.xlsx", i + 2, ts, temp, "50 %", "1,0 mm",
                     rate.replace(" °C", " mm") if rate else rate, "100", "5 km/h", datetime(2025, 1, 1)))
    return spark.createDataFrame(rows, READINGS_RAW_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(READING, min_size=1, max_size=60))
def test_weekly_invariants(spark, readings):
    raw = _raw(spark, readings)
    readings_df = clean_readings(raw)
    summary = {(r.station_id, r.week_start): r for r in weekly_climate_summary(readings_df).collect()}
    shuffled = clean_readings(raw.repartition(5).orderBy("row_no", ascending=False))
    again = {(r.station_id, r.week_start): r for r in weekly_climate_summary(shuffled).collect()}
    assert summary.keys() == again.keys()
    for key, row in summary.items():
        assert 0 <= row.frost_days <= 7 and 0 <= row.sunny_days <= 7
        assert row.cycle is None or row.cycle >= 1
        for col in ("rain_mm", "energy_whm2", "thermal_ch", "temp_mean_c"):
            a, b = row[col], again[key][col]
            assert (a is None and b is None) or abs(a - b) < 1e-6
    daily = daily_aggregates(readings_df).groupBy("station_id", "week_start").sum("rain_mm").collect()
    for r in daily:
        assert abs(summary[(r.station_id, r.week_start)].rain_mm - r["sum(rain_mm)"]) < 1e-6
    # A station's summary does not depend on other stations.
    alone = weekly_climate_summary(readings_df.filter("station_id = 1")).collect()
    for r in alone:
        assert r.thermal_8w_ch == summary[(1, r.week_start)].thermal_8w_ch
