"""Data-quality and landing-zone jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroweather.operators import quality, uploads
from agroweather.plans.report import KEYS, readings
from agroweather.session import new_run_dir
from agroweather.sources import landed, sinks
from agroweather.operators.readings import READING_COLUMNS


def clean_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_numeric_cells(landed.readings_raw(spark, data_dir))


def parse_timestamp_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_timestamp_cells(landed.readings_raw(spark, data_dir))


def build_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the typed readings and, beside them, every landed cell that
    cleaning could not read, with its raw text."""
    raw = landed.readings_raw(spark, data_dir)
    return {
        "readings": sinks.write_table(readings(spark, data_dir).select(*READING_COLUMNS), f"{out_dir}/readings"),
        "quarantine": sinks.write_table(quality.bad_cells(raw), f"{out_dir}/quarantine"),
    }


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = build_quarantine(spark, data_dir, new_run_dir(spark, "quarantine"))
    return spark.read.parquet(paths["quarantine"])


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_gaps(readings(spark, data_dir), KEYS)


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_timestamps(readings(spark, data_dir), KEYS)


def station_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_daily_completeness(readings(spark, data_dir), KEYS)


def off_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.off_grid_readings(readings(spark, data_dir), KEYS)


def measure_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measure_range_violations(readings(spark, data_dir), KEYS)


def measure_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measure_null_rates(readings(spark, data_dir), KEYS)


def flatline_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flatline_runs(readings(spark, data_dir), KEYS, "temp_c", 12)


def late_rows_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows_weekly(readings(spark, data_dir, keep=("loaded_at",)), KEYS)


def station_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_last_seen(readings(spark, data_dir, keep=("loaded_at",)), KEYS)


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_weeks(readings(spark, data_dir), KEYS)


def validate_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.validate_upload_headers(landed.upload_files(spark, data_dir))


def invalid_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names of workbooks that lack a required header."""
    checked = validate_upload_headers(spark, data_dir)
    return checked.filter(~checked["is_valid"]).select("source_file", "station_id", "missing")


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.header_layouts(landed.upload_files(spark, data_dir))


def upload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_duplicates(landed.readings_raw(spark, data_dir))


def empty_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.empty_uploads(landed.upload_files(spark, data_dir), landed.readings_raw(spark, data_dir))


def file_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.file_load_latency(landed.upload_files(spark, data_dir), landed.readings_raw(spark, data_dir))


def upload_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_volume_daily(landed.upload_files(spark, data_dir), landed.readings_raw(spark, data_dir))


def reupload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.reupload_differences(landed.readings_raw(spark, data_dir))


def station_registry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.station_registry_gaps(landed.stations(spark, data_dir), landed.upload_files(spark, data_dir),
                                         landed.readings_raw(spark, data_dir))
