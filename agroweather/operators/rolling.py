"""Trailing totals over observed days, calendar days or observed weeks.

Windows run on the daily or weekly grain, never on readings: a station has at
most one row per day, so a window partition holds a few thousand rows however
many readings the station sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def by(keys, *order) -> WindowSpec:
    """Window partitioned by ``keys`` (the whole table when empty), ordered."""
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return spec.orderBy(*order)


def trailing_sums(df: DataFrame, keys, order_col: str, columns: dict, n: int, frame: str = "rows") -> DataFrame:
    """Add ``out = sum(in)`` over this row and the previous ``n - 1`` rows
    (``frame="rows"``) or the previous ``n - 1`` days (``frame="calendar"``,
    for a date ``order_col``), per ``keys``.  Short frames are allowed."""
    if frame == "rows":
        w = by(keys, order_col).rowsBetween(-(n - 1), 0)
    elif frame == "calendar":
        w = by(keys, F.unix_date(F.col(order_col))).rangeBetween(-(n - 1), 0)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    return df.withColumns({out: F.sum(src).over(w) for out, src in columns.items()})


DAILY_TOTALS = {"thermal_60d_ch": "thermal_ch", "rain_60d_mm": "rain_mm", "energy_60d_whm2": "energy_whm2"}


def daily_rolling_totals(daily: DataFrame, keys=("station_id",), days: int = 60, frame: str = "rows") -> DataFrame:
    """Trailing degree-hour, rain and energy totals of each observed day."""
    return trailing_sums(daily, list(keys), "day", DAILY_TOTALS, days, frame)


def weekly_rolling(weekly: DataFrame, keys, columns: dict, weeks: int = 8) -> DataFrame:
    """Trailing sums over the last ``weeks`` observed weeks."""
    return trailing_sums(weekly, list(keys), "week_start", columns, weeks, "rows")
