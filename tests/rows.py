"""Builders of small landed tables for tests."""

from agroweather.sources.landed import READINGS_RAW_SCHEMA


def landed_rows(spark, rows, station_id=1, source_file="test.xlsx", loaded_at=None):
    """Landed text rows: each item is (fecha, temperature, humidity,
    precip_accum, precip_rate, solar_radiation, wind_speed)."""
    from datetime import datetime

    loaded = loaded_at or datetime(2025, 1, 1)
    data = [(station_id, source_file, i + 2, *r, loaded) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, READINGS_RAW_SCHEMA)
