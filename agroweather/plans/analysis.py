"""Climate analyses and registry views over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.functions.calendar import cycle_year
from agroweather.functions.measures import sum_or_zero
from agroweather.operators import climate, quality, stations
from agroweather.operators.cycles import with_cycles
from agroweather.operators.daily import daily_aggregates
from agroweather.plans.report import KEYS, readings, weekly_summary_frame
from agroweather.sources import landed


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_aggregates(readings(spark, data_dir), KEYS)


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.frost_spells(_daily(spark, data_dir), KEYS).select(
        *KEYS, "spell_start", "spell_end", "days", "min_temp_c")


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.dry_spells(_daily(spark, data_dir), KEYS).select(*KEYS, "spell_start", "spell_end", "days")


def rain_gauge_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rain_gauge_consistency(_daily(spark, data_dir), KEYS)


def weekly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly means with cycle year and week taken from the daily rows (the
    station's observed years come from its days, not its Mondays)."""
    daily = with_cycles(_daily(spark, data_dir), KEYS)
    weekly = daily.groupBy(*KEYS, "week_start").agg(
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n")).alias("temp_mean_c"),
        F.max("cycle_year").alias("cycle_year"), F.max("cycle_week").alias("cycle_week"))
    return climate.weekly_temperature_anomalies(weekly, KEYS)


def cycle_week_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.cycle_week_year_over_year(_daily(spark, data_dir), KEYS)


def weekly_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.weekly_temperature_percentiles(readings(spark, data_dir), KEYS)


def approx_weekly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.approx_weekly_temperature_quantiles(readings(spark, data_dir), KEYS)


def hourly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.hourly_temperature_profile(readings(spark, data_dir), KEYS)


def daily_sunshine_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.daily_sunshine_hours(readings(spark, data_dir), KEYS)


def coldest_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.coldest_station_daily(_daily(spark, data_dir))


def approx_daily_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.approx_daily_active_stations(readings(spark, data_dir))


def top_energy_stations_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.top_energy_stations_weekly(weekly_summary_frame(spark, data_dir), 10)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_directory(landed.stations(spark, data_dir), readings(spark, data_dir))


def station_weekly_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = weekly_summary_frame(spark, data_dir).select(*KEYS, "week_start", "temp_mean_c", "rain_mm", "frost_days")
    j = stations.with_registry(weekly, landed.stations(spark, data_dir))
    return j.select(*KEYS, "week_start", "station_code", "station_name", "region_code", "temp_mean_c",
                    "rain_mm", "frost_days")


def regional_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.regional_weekly_summary(weekly_summary_frame(spark, data_dir), landed.stations(spark, data_dir))


def region_cycle_thermal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _daily(spark, data_dir).withColumn("cycle_year", cycle_year("day"))
    totals = daily.filter(F.col("cycle_year").isNotNull()).groupBy(*KEYS, "cycle_year").agg(
        sum_or_zero("thermal_ch").alias("thermal_ch"))
    return stations.region_cycle_thermal_ranking(totals, landed.stations(spark, data_dir), 3)


def chill_hours_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter chill per station and agricultural cycle: hours below 7 °C."""
    return climate.chill_hours_by_cycle(readings(spark, data_dir), KEYS)
