"""The landing-zone tables and their layout.

``readings_raw`` holds one text row per workbook sheet row, ``upload_files``
one row per workbook load and ``stations`` the station registry.  Each table
is a Parquet dataset ``<folder>/<name>.parquet``; readers select only the
columns a job needs, so Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_RAW = "readings_raw"
UPLOAD_FILES = "upload_files"
STATIONS = "stations"

# Landed text column of readings_raw and the workbook header it comes from, in
# the order the report expects them.
LANDED_HEADERS = {
    "fecha": "Fecha",
    "temperature": "Temperature (°C)",
    "humidity": "Humidity (%)",
    "precip_accum": "Precip. Accum. (mm)",
    "precip_rate": "Precip. Rate. (mm/hr)",
    "solar_radiation": "Solar Radiation (W/m²)",
    "wind_speed": "Speed (km/h)",
}
REQUIRED_HEADERS = tuple(LANDED_HEADERS.values())
MEASURE_CELLS = tuple(c for c in LANDED_HEADERS if c != "fecha")

READINGS_RAW_SCHEMA = (
    "station_id bigint, source_file string, row_no bigint, fecha string, temperature string, "
    "humidity string, precip_accum string, precip_rate string, solar_radiation string, "
    "wind_speed string, loaded_at timestamp_ntz"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def readings_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS_RAW)


def upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_FILES)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATIONS)
