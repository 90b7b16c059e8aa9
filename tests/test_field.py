"""Field planning on days made up for the tests, and against plain Python."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from agroweather.operators import field, frost_forecast, neighbours
from agroweather.plans import field as jobs
from agroweather.plans.report import readings

DAYS = "station_id long, day date, temp_min_c double, temp_max_c double, temp_mean_c double, rain_mm double"


def days_of(spark, lows, start=date(2021, 8, 2), station=1):
    """One day per entry; None stands for a day without readings."""
    rows = [(station, start + timedelta(i), float(t), t + 10.0, t + 5.0, 0.0) for i, t in enumerate(lows) if t is not None]
    return spark.createDataFrame(rows, DAYS)


def test_frost_window_takes_the_earliest_longest_run(spark):
    # Exactly 4 °C is no frost; the missing day splits a run of five.
    lows = [9, 9, 9, 9, 3.9, 4, 5, 6, 3, 7, 7, None, 7, 7, 7, 0, 9, 9, 9, 9, 9]
    row = field.frost_window_by_cycle(days_of(spark, lows)).collect()
    first = date(2021, 8, 2)
    assert [tuple(r) for r in row] == [(1, 2021, 3, first + timedelta(4), first + timedelta(15),
                                        first + timedelta(5), first + timedelta(7), 3)]


def test_cycle_without_frost_has_no_window(spark):
    row = field.frost_window_by_cycle(days_of(spark, [8, 9])).collect()
    assert [tuple(r) for r in row] == [(1, 2021, 0, None, None, None, None, 0)]


def test_hours_are_clipped_after_averaging(spark):
    rows = [(1, datetime(2021, 8, 2, 3, m), t) for m, t in ((0, 0.0), (15, 30.0), (30, -9999.0))]
    rows += [(1, datetime(2021, 8, 2, 4), 45.0), (1, datetime(2021, 8, 2, 5), 2.0), (1, datetime(2021, 8, 9), None)]
    out = field.capped_degree_hours_weekly(spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, temp_c double"))
    assert sorted(map(tuple, out.collect())) == [(1, date(2021, 8, 2), 3, 25.0), (1, date(2021, 8, 9), 0, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_irrigation_follows_a_day_by_day_account(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    water = field.with_evapotranspiration(field.field_days(readings(spark, folder)),
                                          spark.read.parquet(f"{folder}/stations.parquet"))
    water = water.withColumn("cycle_year", field.cycle_year("day"))
    soil, count, want = defaultdict(float), defaultdict(int), []
    for r in water.filter("et0_mm IS NOT NULL AND cycle_year IS NOT NULL").orderBy("station_id", "day").collect():
        key = r.station_id, r.cycle_year
        soil[key] = max(soil[key] + r.et0_mm - r.rain_mm, 0.0)
        if soil[key] > 50:
            count[key] += 1
            want.append((r.station_id, r.day, r.cycle_year, count[key], round(soil.pop(key), 6)))
    got = jobs.irrigation_schedule(spark, folder).withColumn("amount_mm", F.round("amount_mm", 6))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_rain_beyond_wet_soil_drains_away(spark):
    rows = [(1, date(2021, 8, 2) + timedelta(i), et, rain) for i, (et, rain) in
            enumerate([(10.0, 500.0), (30.0, 0.0), (20.0, 0.0), (None, 90.0), (0.5, 0.0), (50.0, 0.0), (1.0, 0.0)])]
    df = spark.createDataFrame(rows, "station_id long, day date, et0_mm double, rain_mm double")
    got = [tuple(r) for r in field.irrigation_schedule(df).collect()]
    assert got == [(1, date(2021, 8, 6), 2021, 1, 50.5), (1, date(2021, 8, 8), 2021, 2, 51.0)]


def test_forecast_beats_the_overall_share(spark, data_root):
    days = field.field_days(readings(spark, f"{data_root}/sf0.1"))
    share = days.filter("day < '2023-01-01' AND temp_min_c IS NOT NULL").agg(
        F.avg((F.col("temp_min_c") < 4).cast("int"))).first()[0]
    asked = jobs.next_day_frost_forecast(spark, f"{data_root}/sf0.1").toPandas()
    assert asked.frost_probability.between(0, 1).all() and not asked.duplicated(["station_id", "day"]).any()
    known = asked.dropna(subset=["is_frost"])
    outcome = known.is_frost.astype(float)
    assert len(known) > 2000
    assert ((known.frost_probability - outcome) ** 2).mean() < 0.5 * ((share - outcome) ** 2).mean()


def test_forecast_ignores_the_day_itself_and_later_ones(spark):
    cutoff = date(2021, 8, 12)
    lows = [0, 1, 9, 2, 0, 7, 8, 1, 3, 9, 2, 5, None, 1]

    def forecast(values):
        rows = frost_forecast.next_day_frost_forecast(days_of(spark, values), cutoff).collect()
        return {r.day: (r.frost_probability, r.is_frost) for r in rows}

    one, other = forecast(lows), forecast([*lows[:11], -9, None, 20])
    assert sorted(one) == [date(2021, 8, 12), date(2021, 8, 13), date(2021, 8, 14), date(2021, 8, 16)]
    assert one[date(2021, 8, 12)][0] == other[date(2021, 8, 12)][0]
    assert one[date(2021, 8, 14)][1] is None and one[date(2021, 8, 16)][1] is None
    assert not frost_forecast.next_day_frost_forecast(days_of(spark, lows).limit(0), cutoff).collect()


def test_outages_take_the_nearest_reporting_station(spark):
    # Station 1 lacks three days.  2 is nearest but lacks one of them too; 3 and
    # 4 share a place across the date line; 5 is an unconfigured logger.
    places = [(1, "A", 0.0, 179.99), (2, "B", 0.0, 179.95), (3, "C", 0.0, -179.5), (4, "D", 0.0, -179.5),
              (5, "EM-000000", 0.0, 179.99), (6, "F", 0.0, 175.0), (7, "G", None, 179.99)]
    stations = spark.createDataFrame(places, "station_id long, station_code string, latitude double, longitude double")
    gone = {1: {1, 2, 3}, 2: {2}, 3: {3}, 4: set(), 5: set(), 6: {1}, 7: {3}}
    rows = [(s, date(2021, 1, 1) + timedelta(i), float(s), None, None, 0.0)
            for s in gone for i in range(5) if i not in gone[s]]
    out = neighbours.outage_filled_daily_series(spark.createDataFrame(rows, DAYS), stations).collect()
    assert len(out) == 5 * len(gone)
    filled = {(r.station_id, r.day.day - 1): (r.filled_from, r.temp_min_c) for r in out
              if r.day.day - 1 in gone[r.station_id]}
    assert filled == {(1, 1): (2, 2.0), (1, 2): (3, 3.0), (1, 3): (2, 2.0), (2, 2): (3, 3.0), (3, 3): (4, 4.0),
                      (6, 1): (None, None), (7, 3): (None, None)}


def test_departure_from_the_regional_median(spark):
    stations = spark.createDataFrame([(1, "R"), (2, "R"), (3, "R"), (4, "r"), (5, None)], "station_id long, region_code string")
    days = spark.createDataFrame([(s, date(2021, 1, 1), t) for s, t in
                                  ((1, 10.0), (2, 15.0), (3, -9999.0), (4, 50.0), (5, 1.0), (6, 2.0))],
                                 "station_id long, day date, temp_mean_c double")
    out = neighbours.temperature_departures(days, stations).collect()
    assert [tuple(r) for r in out] == [("R", date(2021, 1, 1), 3, -9999.0, 10.0, -10009.0, 3)]
