"""Jobs that tell growers and station keepers what stands out: rain events,
blight periods, normals, heavy rain, and sensors or clocks that are off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroweather.operators import field, network, normals, outbreaks, spells
from agroweather.plans.report import KEYS, readings
from agroweather.session import new_run_dir
from agroweather.sources import landed, sinks


def _stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Rows that a job reads several times, written once."""
    return spark.read.parquet(sinks.write_table(rows, new_run_dir(spark, label)))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rain event of every station, ended by six hours without rain."""
    return spells.rain_events(readings(spark, data_dir))


def late_blight_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of mild, humid days on which late blight infects potatoes."""
    return spells.late_blight_periods(readings(spark, data_dir))


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a sensor was moved, replaced or began to read wrongly."""
    days = field.field_days(readings(spark, data_dir), KEYS)
    return network.sensor_level_shifts(_stored(spark, days, "daily"))


def station_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many hours each logger's clock was off, month by month."""
    return network.station_clock_offsets(_stored(spark, field.hourly_temperatures(readings(spark, data_dir)), "hourly"))


def seasonal_temperature_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature that is normal for a station on each day of the year."""
    return normals.seasonal_temperature_normals(field.field_days(readings(spark, data_dir), KEYS))


def calendar_day_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is unusually cold or warm for the date, from stored summaries of
    each day, to which new days can be added."""
    sketches = _stored(spark, normals.temperature_sketches(readings(spark, data_dir)), "temperature_sketches")
    return normals.calendar_day_percentiles(sketches)


def heavy_rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rain in 1, 6 and 24 hours to expect once in 2, 10 and 50 years."""
    maxima = normals.yearly_rain_maxima(readings(spark, data_dir))
    return normals.heavy_rain_return_levels(maxima, landed.stations(spark, data_dir))


def similar_past_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five past weeks most like each station's latest one."""
    return normals.similar_past_weeks(field.hourly_temperatures(readings(spark, data_dir)))


def frost_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost that spread from station to station and day to day, with its
    extent, length and lowest temperature."""
    return outbreaks.frost_outbreaks(field.field_days(readings(spark, data_dir)), landed.stations(spark, data_dir))
