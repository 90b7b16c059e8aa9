"""The weekly summary of nine hand-made readings, checked value by value."""

from datetime import date

import pytest

from agroweather.config import ReportConfig
from agroweather.operators.readings import clean_readings
from agroweather.operators.weekly import weekly_climate_summary
from rows import landed_rows

NINE_READINGS = [
    ("2022-07-17 23:45:00", "12,0 °C", "80 %", "0,0 mm", "0,0 mm", "0", "4,0 km/h"),
    ("2022-07-18 00:00:00", "2,0 °C", "90 %", "0,5 mm", "2,0 mm", "0", "2,0 km/h"),
    ("2022-07-18 12:00:00", "18,0 °C", "50 %", "1,5 mm", "4,0 mm", "400", "10,0 km/h"),
    ("2022-07-19 12:00:00", "4,0 °C", "70 %", "0,0 mm", "0,0 mm", "200 w/m²", "6,0 km/h"),
    ("2022-07-24 23:45:00", "--", None, "3,0 mm", "8,0 mm/hr", "100 W/m²", None),
    ("2022-08-01 00:00:00", None, None, None, None, None, None),
    ("2023-07-16 12:00:00", "-2,0 °C", "60 %", "1,0 mm", "4,0 mm", "80", "8,0 km/h"),
    ("2023-07-17 12:00:00", "10,0 °C", "60 %", "0,0 mm", "0,0 mm", "0", "8,0 km/h"),
    ("2023-07-24 00:00:00", "14,0 °C", "60 %", "0,0 mm", "0,0 mm", "0", "8,0 km/h"),
]

WEEKS = [date(2022, 7, 11), date(2022, 7, 18), date(2022, 8, 1), date(2023, 7, 10), date(2023, 7, 17),
         date(2023, 7, 24)]
N = None
DEFAULT_EXPECTED = {
    "cycle": [N, 1, 1, 1, N, 2],
    "temp_mean_c": [12, 8, N, -2, 10, 14],
    "temp_min_c": [12, 2, N, -2, 10, 14],
    "temp_max_c": [12, 18, N, -2, 10, 14],
    "humidity_mean_pct": [80, 70, N, 60, 60, 60],
    "wind_mean_kmh": [4, 6, N, 8, 8, 8],
    "rain_daily_max_mm": [0, 3, N, 1, 0, 0],
    "solar_mean_wm2": [0, 200, N, 80, 0, 0],
    "rain_mm": [0, 1.5, 0, 1, 0, 0],
    "rain_60d_mm": [0, 1.5, 1.5, 2.5, 2.5, 2.5],
    "energy_whm2": [0, 125, 0, 20, 0, 0],
    "energy_60d_whm2": [0, 125, 125, 145, 145, 145],
    "thermal_ch": [0.5, -1.5, 0, -3, 0, 1],
    "thermal_8w_ch": [0.5, -1, -1, -4, -4, -3],
    "frost_days": [0, 1, 0, 1, 0, 0],
    "sunny_days": [0, 2, 0, 1, 0, 0],
}
# With heating degree-hours and lenient units only these columns change.
PROSE_CHANGES = {
    "solar_mean_wm2": [0, 175, N, 80, 0, 0],
    "rain_mm": [0, 3.5, 0, 1, 0, 0],
    "rain_60d_mm": [0, 3.5, 3.5, 4.5, 4.5, 4.5],
    "energy_whm2": [0, 175, 0, 20, 0, 0],
    "energy_60d_whm2": [0, 175, 175, 195, 195, 195],
    "thermal_ch": [0, 3.5, 0, 3, 0, 0],
    "thermal_8w_ch": [0, 3.5, 3.5, 6.5, 6.5, 6.5],
    "sunny_days": [0, 3, 0, 1, 0, 0],
}


def _summary(spark, config):
    raw = landed_rows(spark, NINE_READINGS)
    rows = weekly_climate_summary(clean_readings(raw, config), ["station_id"], config).orderBy("week_start").collect()
    assert [r.week_start for r in rows] == WEEKS
    return rows


def _check(rows, expected):
    for column, values in expected.items():
        got = [r[column] for r in rows]
        for g, e in zip(got, values):
            if e is None:
                assert g is None, column
            else:
                assert g == pytest.approx(e, abs=1e-9), (column, got)


def test_golden_defaults(spark):
    _check(_summary(spark, ReportConfig()), DEFAULT_EXPECTED)


def test_golden_written_definitions(spark):
    rows = _summary(spark, ReportConfig(thermal="heating", units="lenient"))
    _check(rows, {**DEFAULT_EXPECTED, **PROSE_CHANGES})


def test_output_schema(spark):
    raw = landed_rows(spark, NINE_READINGS)
    df = weekly_climate_summary(clean_readings(raw))
    assert df.schema.simpleString() == (
        "struct<station_id:bigint,week_start:date,cycle:bigint,temp_mean_c:double,temp_min_c:double,"
        "temp_max_c:double,humidity_mean_pct:double,wind_mean_kmh:double,rain_daily_max_mm:double,"
        "solar_mean_wm2:double,rain_mm:double,rain_60d_mm:double,energy_whm2:double,energy_60d_whm2:double,"
        "thermal_ch:double,thermal_8w_ch:double,frost_days:bigint,sunny_days:bigint>")


def test_copies_reuploads_and_bad_times(spark):
    from datetime import datetime

    from agroweather.sources.landed import READINGS_RAW_SCHEMA

    base = landed_rows(spark, NINE_READINGS[:4])
    # Made-up landing faults: a retried load, a re-upload and unreadable times.
    extra = spark.createDataFrame([
        (1, "test.xlsx", 3, "2022-07-18 00:00:00", "2,0 °C", "90 %", "0,5 mm", "2,0 mm", "0", "2,0 km/h",
         datetime(2025, 1, 2)),
        (1, "test (1).xlsx", 3, "2022-07-18 00:00:00", "2,0 °C", "90 %", "0,5 mm", "2,0 mm", "0", "2,0 km/h",
         datetime(2025, 1, 3)),
        (1, "test.xlsx", 90, "not a date", "50,0 °C", None, None, None, None, None, datetime(2025, 1, 1)),
        (1, "test.xlsx", 91, None, "50,0 °C", None, None, None, None, None, datetime(2025, 1, 1)),
    ], READINGS_RAW_SCHEMA)
    readings = clean_readings(base.unionByName(extra))
    assert readings.count() == 4
    week = weekly_climate_summary(readings).filter("week_start = date'2022-07-18'").first()
    assert week.temp_mean_c == pytest.approx(8.0)
    assert week.rain_mm == pytest.approx(1.5)
