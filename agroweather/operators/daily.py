"""Daily grain: one row per station (or other keys) and observed day.

Every daily figure the reports need comes out of one aggregate, so readings
are scanned once.  Means are carried as sums and counts so that weekly and
monthly means stay means over readings, not means of daily means.  Spark
computes the aggregate partially before the shuffle, so a station-day with a
very large number of readings still moves one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.calendar import day_of, week_start
from agroweather.functions.measures import frost_day_flag, sum_or_zero, sunny_day_flag

DAILY_SUMMARY_COLUMNS = (
    "station_id", "day", "week_start", "readings", "temp_min_c", "temp_max_c", "temp_mean_c",
    "humidity_mean_pct", "wind_mean_kmh", "rain_accum_max_mm", "solar_max_wm2",
    "rain_mm", "energy_whm2", "thermal_ch", "is_frost", "is_sunny",
)

# What a day's aggregates hold before means and flags are derived.
DAILY_PARTS = (
    "readings", "temp_sum", "temp_n", "temp_min_c", "temp_max_c", "humidity_sum", "humidity_n", "wind_sum", "wind_n",
    "solar_sum", "solar_n", "solar_max_wm2", "rain_accum_max_mm", "rain_mm", "energy_whm2", "thermal_ch",
)


def with_day(readings: DataFrame, ts: str = "ts") -> DataFrame:
    return readings.withColumn("day", day_of(ts))


def daily_aggregates(readings: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sums, counts, extremes and flags per ``keys`` and day of ``ts``.

    Columns: keys, day, readings, temp/humidity/wind/solar sums and counts
    (``*_sum``, ``*_n``), temp_min_c, temp_max_c, solar_max_wm2,
    rain_accum_max_mm, rain_mm, energy_whm2, thermal_ch (0 when all values are
    NULL), then week_start, the four means, is_frost and is_sunny.
    """
    daily = (
        with_day(readings)
        .groupBy(*keys, "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("temp_c").alias("temp_sum"),
            F.count("temp_c").alias("temp_n"),
            F.min("temp_c").alias("temp_min_c"),
            F.max("temp_c").alias("temp_max_c"),
            F.sum("humidity_pct").alias("humidity_sum"),
            F.count("humidity_pct").alias("humidity_n"),
            F.sum("wind_kmh").alias("wind_sum"),
            F.count("wind_kmh").alias("wind_n"),
            F.sum("solar_wm2").alias("solar_sum"),
            F.count("solar_wm2").alias("solar_n"),
            F.max("solar_wm2").alias("solar_max_wm2"),
            F.max("rain_accum_mm").alias("rain_accum_max_mm"),
            sum_or_zero("rain_mm").alias("rain_mm"),
            sum_or_zero("energy_whm2").alias("energy_whm2"),
            sum_or_zero("thermal_ch").alias("thermal_ch"),
        )
    )
    return with_daily_figures(daily, config)


def merged_daily(daily: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily aggregates of parts of the readings added up to one row per
    ``keys`` and day.  A day that has one part keeps its exact figures."""
    whole = daily.groupBy(*keys, "day").agg(*[
        (F.min if c == "temp_min_c" else F.max if "_max_" in c else F.sum)(c).alias(c) for c in DAILY_PARTS])
    return with_daily_figures(whole, config)


def with_daily_figures(daily: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The week, means and flags that follow from a day's sums and extremes."""
    return daily.withColumns({
        "week_start": week_start("day"),
        "temp_mean_c": F.try_divide("temp_sum", "temp_n"),
        "humidity_mean_pct": F.try_divide("humidity_sum", "humidity_n"),
        "wind_mean_kmh": F.try_divide("wind_sum", "wind_n"),
        "solar_mean_wm2": F.try_divide("solar_sum", "solar_n"),
        "is_frost": frost_day_flag("temp_min_c", config.frost_below_c),
        "is_sunny": sunny_day_flag("solar_max_wm2", config.sunny_above_wm2),
    })


def daily_station_summary(daily: DataFrame) -> DataFrame:
    """The published daily table: aggregates and the flags behind the weekly
    frost and sunny counts."""
    return daily.select(*DAILY_SUMMARY_COLUMNS)
