import pytest
from pyspark.sql import functions as F

from agroweather.functions.cleaning import clean_numeric, parse_reading_time
from agroweather.operators.readings import clean_readings
from rows import landed_rows

NBSP = " "

# Cell, unit, expected value.
NUMERIC_CASES = [
    ("-3,5 °C", "°C", -3.5),
    ("21.5", "°C", 21.5),
    ("mm5mm", "mm", 5.0),
    (f"\t5{NBSP}°C", "°C", 5.0),
    ("1e3", "mm", 1000.0),
    ("1,234", "mm", 1.234),
    ("1.234,5", "mm", None),
    ("200 W/m²", "w/m²", None),
    ("8 mm/hr", "mm", None),
    ("--", "°C", None),
    ("", "°C", None),
    (None, "°C", None),
    ("nan", "°C", None),
    ("12F", "°C", None),
    ("inf", "°C", None),
    ("1e999", "°C", None),
    ("-9999", "%", -9999.0),
    ("   ", "%", None),
    (".5", "mm", 0.5),
    ("+7.", "mm", 7.0),
    ("0x1p3", "mm", None),
]


def test_clean_numeric_cases(spark):
    df = spark.createDataFrame(NUMERIC_CASES, "cell string, unit string, expected double")
    out = df.select("cell", "unit", "expected",
                    F.when(F.col("unit") == "°C", clean_numeric("cell", "°C"))
                    .when(F.col("unit") == "mm", clean_numeric("cell", "mm"))
                    .when(F.col("unit") == "%", clean_numeric("cell", "%"))
                    .when(F.col("unit") == "w/m²", clean_numeric("cell", "w/m²")).alias("value")).collect()
    assert len(out) == len(NUMERIC_CASES)
    for r in out:
        assert r.value == r.expected, (r.cell, r.unit, r.value)


def test_lenient_units(spark):
    df = spark.createDataFrame([("200 W/m²",), ("200 w/m²",), ("8,0 mm/hr",), ("8,0 MM",)], "cell string")
    out = df.select(clean_numeric("cell", "w/m²", lenient=True).alias("solar"),
                    clean_numeric("cell", "mm", lenient=True, extra_units=("mm/hr",)).alias("rate")).collect()
    assert [r.solar for r in out[:2]] == [200.0, 200.0]
    assert [r.rate for r in out[2:]] == [8.0, 8.0]


@pytest.mark.parametrize("text,expected", [
    ("2021-05-03 14:15:00", "2021-05-03 14:15:00"),
    ("2021-05-03T14:15:00", "2021-05-03 14:15:00"),
    ("2021-05-03 14:15", "2021-05-03 14:15:00"),
    ("  2021-05-03 14:15:00 ", "2021-05-03 14:15:00"),
    ("2021-02-30 10:00:00", None),
    ("2021-05-03T14:15", None),
    ("2021-05-03", None),
    ("not a date", None),
    ("", None),
    (None, None),
])
def test_parse_reading_time(spark, text, expected):
    row = spark.createDataFrame([(text,)], "fecha string").select(
        parse_reading_time("fecha").cast("string").alias("ts")).first()
    assert row.ts == expected


def test_trim_removes_only_unicode_white_space(spark):
    # Every White_Space character around a value is trimmed; a zero-width
    # space (not white space) is kept, so the cell is not a number.
    edges = "\x0b\x0c\x85\u1680\u2007\u2028\u2029\u202f\u205f\u3000"
    df = spark.createDataFrame([(f"{edges}4,5{edges}",), ("\u200b4,5",)], "cell string")
    out = [r.v for r in df.select(clean_numeric("cell", "°C").alias("v")).collect()]
    assert out == [4.5, None]


def test_readings_with_any_white_space_around_their_cells(spark):
    # Cells made up for the test.
    rows = [(f"{e}2022-07-18 12:0{i}:00 {e}", f" {e}12,5{e} °C", f"{e} 80{e}%{e}", None, f"-{e}-", "9 w/m²", f"1{e}2 km/h")
            for i, e in enumerate(["", " ", "\t", NBSP, " ", "　"])]
    found = clean_readings(landed_rows(spark, rows)).orderBy("ts").collect()
    assert [r.ts.minute for r in found] == list(range(6))
    assert {(r.temp_c, r.humidity_pct, r.rain_accum_mm, r.rain_mm, r.solar_wm2) for r in found} == {(12.5, 80.0, None, None, 9.0)}
    assert [r.wind_kmh for r in found] == [12.0] + [None] * 5
