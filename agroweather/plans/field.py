"""Jobs for growers over the landed tables: frost-free windows, degree-hours,
water use, irrigation, frost warnings, and series completed from neighbours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from agroweather.operators import field, frost_forecast, neighbours
from agroweather.operators.daily import daily_aggregates
from agroweather.plans.report import KEYS, readings
from agroweather.session import new_run_dir
from agroweather.sources import landed, sinks


def capped_degree_hours_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly growing degree-hours between 10 and 30 °C."""
    return field.capped_degree_hours_weekly(readings(spark, data_dir), KEYS)


def frost_window_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last frost of each cycle and the frost-free run between."""
    return field.frost_window_by_cycle(field.field_days(readings(spark, data_dir), KEYS), KEYS)


def _water_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return field.with_evapotranspiration(field.field_days(readings(spark, data_dir)), landed.stations(spark, data_dir))


def weekly_reference_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The water a reference crop uses, per station and week."""
    return field.weekly_water(_water_days(spark, data_dir)).drop("rain_mm")


def weekly_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rain minus water use, and the balance since the cycle began."""
    return field.weekly_water_balance(_water_days(spark, data_dir))


def irrigation_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station's field needs water, and how much."""
    return field.irrigation_schedule(_water_days(spark, data_dir)).select(
        *KEYS, "day", "cycle_year", "irrigation_no", "amount_mm")


def next_day_frost_forecast(spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)) -> DataFrame:
    """The chance of frost a day ahead, learned from the days before ``cutoff``."""
    return frost_forecast.next_day_frost_forecast(field.field_days(readings(spark, data_dir), KEYS), cutoff, KEYS)


def station_pair_temperature_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days more than 5 °C away from their region's median."""
    return neighbours.temperature_departures(daily_aggregates(readings(spark, data_dir), KEYS),
                                             landed.stations(spark, data_dir))


def outage_filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily series, outages filled from the nearest station.  The
    daily rows are stored first, as the search reads them several times."""
    path = sinks.write_table(daily_aggregates(readings(spark, data_dir), KEYS), new_run_dir(spark, "daily"))
    return neighbours.outage_filled_daily_series(spark.read.parquet(path), landed.stations(spark, data_dir))
