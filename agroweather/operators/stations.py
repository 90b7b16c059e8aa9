"""Station registry views and joins of station results with the registry.

The registry grows with the number of stations, so it is joined like any
other table and Spark's adaptive execution picks a broadcast only when the
measured side is small; nothing is broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.functions.cleaning import unicode_trim
from agroweather.operators.climate import top_k_per_group


def clean_name(c="station_name"):
    """Station name without leading and trailing Unicode white space."""
    return unicode_trim(c)


def station_directory(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Every registered station with its cleaned name, a case-free lookup key
    and its reporting span."""
    span = readings.groupBy("station_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                              F.count(F.lit(1)).alias("readings"))
    reg = stations.select("station_id", "station_code", clean_name().alias("name"), "region_code")
    j = reg.join(span, "station_id", "left")
    return j.select("station_id", "station_code", "name", F.lower(F.upper("name")).alias("name_key"), "region_code",
                    "first_ts", "last_ts", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))


def with_registry(weekly: DataFrame, stations: DataFrame) -> DataFrame:
    """Weekly rows with the station's code, cleaned name and region; stations
    missing from the registry keep their rows with NULLs."""
    reg = stations.select("station_id", "station_code", clean_name().alias("station_name"), "region_code")
    return weekly.join(reg, "station_id", "left")


def regional_weekly_summary(weekly: DataFrame, stations: DataFrame) -> DataFrame:
    """Registered stations' weekly figures combined per region (a NULL region
    is its own group), each station weighted equally."""
    reg = stations.select("station_id", "region_code")
    j = weekly.join(reg, "station_id", "inner")
    return j.groupBy("region_code", "week_start").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("temp_mean_c").alias("temp_mean_c"),
        F.min("temp_min_c").alias("temp_min_c"),
        F.avg("rain_mm").alias("rain_mm_mean"),
        F.count_if(F.col("frost_days") > 0).alias("frost_stations"),
    )


def region_cycle_thermal_ranking(cycle_totals: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` stations by degree-hours per region and cycle year.

    ``cycle_totals`` holds station_id, cycle_year and thermal_ch.  Stations
    without a registered region are left out; ties go to the smaller id.
    """
    reg = stations.filter(F.col("region_code").isNotNull()).select("station_id", "station_name", "region_code")
    j = cycle_totals.join(reg, "station_id", "inner")
    top = top_k_per_group(j, ["region_code", "cycle_year"],
                          [F.col("thermal_ch").desc(), F.col("station_id").asc()], k)
    return top.select("region_code", "cycle_year", "rank", "station_id", "station_name", "thermal_ch")
