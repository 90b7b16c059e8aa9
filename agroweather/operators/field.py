"""Field planning for growers: degree-hours, frost-free windows, the water a
crop uses, and when to irrigate.

Sentinels such as -9999 would swamp these figures, so readings outside a
plausible range count as missing.  All of it rests on one daily aggregate per
station; what follows handles one row per station and day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.calendar import cycle_year, day_of, week_start
from agroweather.functions.measures import frost_day_flag, sum_or_zero
from agroweather.operators.rolling import by

TEMPERATURE_RANGE_C = (-40.0, 55.0)
RAIN_RANGE_MM = (0.0, 50.0)


def within(value, limits: tuple[float, float]) -> Column:
    """The value, or NULL outside the limits."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.between(*limits), value)


def field_days(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per ``keys`` and day with a reading: lowest, highest and mean plausible
    temperature (NULL without one) and the sum of plausible rain (then 0)."""
    temp = within("temp_c", TEMPERATURE_RANGE_C)
    return readings.groupBy(*keys, day_of("ts").alias("day")).agg(
        F.min(temp).alias("temp_min_c"), F.max(temp).alias("temp_max_c"), F.avg(temp).alias("temp_mean_c"),
        sum_or_zero(within("rain_mm", RAIN_RANGE_MM)).alias("rain_mm"))


def hourly_temperatures(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Mean plausible temperature per ``keys``, day and clock hour that has a
    reading (NULL if none is plausible)."""
    return readings.groupBy(*keys, day_of("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        F.avg(within("temp_c", TEMPERATURE_RANGE_C)).alias("temp_c"))


def capped_degree_hours_weekly(readings: DataFrame, keys=("station_id",), lower_c: float = 10.0,
                               upper_c: float = 30.0) -> DataFrame:
    """Growing degree-hours above ``lower_c`` per week.  Each clock hour counts
    once, by its mean temperature clipped to the two thresholds."""
    keys = list(keys)
    hourly = hourly_temperatures(readings, keys)
    # greatest and least skip NULL, so an hour without temperature needs the check.
    clipped = F.when(F.col("temp_c").isNotNull(), F.least(F.greatest("temp_c", F.lit(lower_c)), F.lit(upper_c)))
    return hourly.groupBy(*keys, week_start("day").alias("week_start")).agg(
        F.count("temp_c").alias("hours"), sum_or_zero(clipped - lower_c).alias("capped_ch"))


def frost_window_by_cycle(days: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last frost day per agricultural cycle, and the longest run of
    observed frost-free days between them (the earliest on ties).

    ``days`` comes from :func:`field_days`.  A day without temperature ends a
    run, as does a day without readings.
    """
    keys = [*keys, "cycle_year"]
    seen = days.filter(F.col("temp_min_c").isNotNull()).withColumns({
        "cycle_year": cycle_year("day", config), "frost": frost_day_flag("temp_min_c", config.frost_below_c)})
    seen = seen.filter(F.col("cycle_year").isNotNull())
    island = F.unix_date("day") - F.row_number().over(by([*keys, "frost"], "day"))
    runs = seen.withColumn("island", island).groupBy(*keys, "frost", "island").agg(
        F.min("day").alias("start"), F.max("day").alias("end"), F.count(F.lit(1)).cast("int").alias("days"))
    clear = F.when(~F.col("frost"), F.struct("days", (-F.unix_date("start")).alias("earliness"), "start", "end"))
    cycles = runs.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("frost"), F.col("days"))), F.lit(0)).cast("long").alias("frost_days"),
        F.min(F.when(F.col("frost"), F.col("start"))).alias("first_frost"),
        F.max(F.when(F.col("frost"), F.col("end"))).alias("last_frost"),
        F.collect_list(clear).alias("clear"))
    between = F.filter("clear", lambda r: (r["start"] > F.col("first_frost")) & (r["end"] < F.col("last_frost")))
    best = cycles.withColumn("best", F.array_max(between))
    return best.select(*keys, "frost_days", "first_frost", "last_frost", F.col("best.start").alias("frost_free_start"),
                       F.col("best.end").alias("frost_free_end"),
                       F.coalesce("best.days", F.lit(0)).alias("frost_free_days"))


def sky_radiation(day, latitude) -> Column:
    """Radiation above the atmosphere over a day, in MJ/m², at a latitude in
    degrees."""
    phi = F.radians(latitude)
    turn = F.dayofyear(day) * (2 * math.pi / 365)
    distance = 1 + 0.033 * F.cos(turn)
    tilt = 0.409 * F.sin(turn - 1.39)
    sunset = F.acos(F.greatest(F.least(-F.tan(phi) * F.tan(tilt), F.lit(1.0)), F.lit(-1.0)))
    height = sunset * F.sin(phi) * F.sin(tilt) + F.cos(phi) * F.cos(tilt) * F.sin(sunset)
    return 1440 / math.pi * 0.0820 * distance * height


def with_evapotranspiration(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds ``et0_mm``, the day's reference evapotranspiration by Hargreaves,
    NULL on days without temperature.  Stations without a registered, valid
    latitude are left out."""
    places = stations.filter(F.col("latitude").between(-90, 90)).select("station_id", "latitude")
    used = (0.0023 * 0.408 * sky_radiation("day", "latitude") * (F.col("temp_mean_c") + 17.8)
            * F.sqrt(F.col("temp_max_c") - F.col("temp_min_c")))
    et0 = F.when(F.col("temp_mean_c").isNotNull(), F.greatest(used, F.lit(0.0)))
    return days.join(places, "station_id").withColumn("et0_mm", et0).drop("latitude")


def weekly_water(water_days: DataFrame) -> DataFrame:
    """Evapotranspiration and rain per station and week that has a day with
    evapotranspiration; not scaled up for missing days."""
    weekly = water_days.groupBy("station_id", week_start("day").alias("week_start")).agg(
        F.count("et0_mm").alias("days"), F.sum("et0_mm").alias("et0_mm"), F.sum("rain_mm").alias("rain_mm"))
    return weekly.filter("days > 0")


def weekly_water_balance(water_days: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly rain minus evapotranspiration, with its running total since the
    start of the agricultural cycle (NULL in weeks between two cycles)."""
    weekly = weekly_water(water_days).withColumns({
        "cycle_year": cycle_year("week_start", config), "balance_mm": F.col("rain_mm") - F.col("et0_mm")})
    so_far = by(["station_id", "cycle_year"], "week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = F.when(F.col("cycle_year").isNotNull(), F.sum("balance_mm").over(so_far))
    return weekly.select("station_id", "week_start", "cycle_year", "rain_mm", "et0_mm", "balance_mm",
                         to_date.alias("balance_to_date_mm"))


def irrigation_schedule(water_days: DataFrame, allowed_mm: float = 50.0,
                        config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The days on which soil water has fallen by more than ``allowed_mm`` and
    is refilled.

    Each cycle starts with wet soil.  A day's depletion depends on the day
    before, so the days of one station and cycle, 364 at most, are folded in
    date order.
    """
    days = water_days.filter(F.col("et0_mm").isNotNull()).withColumn("cycle_year", cycle_year("day", config))
    cycles = days.filter(F.col("cycle_year").isNotNull()).groupBy("station_id", "cycle_year").agg(
        F.array_sort(F.collect_list(F.struct("day", "et0_mm", "rain_mm"))).alias("days"))

    def next_day(soil: Column, today: Column) -> Column:
        depletion = F.greatest(soil["depletion"] + today["et0_mm"] - today["rain_mm"], F.lit(0.0))
        refill = F.struct(today["day"].alias("day"), depletion.alias("amount_mm"))
        dry = depletion > allowed_mm
        return F.struct(F.when(dry, 0.0).otherwise(depletion).alias("depletion"),
                        F.when(dry, F.array_append(soil["refills"], refill)).otherwise(soil["refills"]).alias("refills"))

    wet = F.struct(F.lit(0.0).alias("depletion"),
                   F.array().cast("array<struct<day: date, amount_mm: double>>").alias("refills"))
    refills = F.aggregate("days", wet, next_day, lambda soil: soil["refills"])
    numbered = cycles.select("station_id", "cycle_year", F.posexplode(refills).alias("position", "refill"))
    return numbered.select("station_id", "refill.day", "cycle_year", (F.col("position") + 1).alias("irrigation_no"),
                           "refill.amount_mm")
