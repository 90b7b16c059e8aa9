"""The weekly climate summary, the report's main table.

Plan: clean readings, one daily aggregate (shuffled on key and day after a
partial aggregate), then per key the 60-day windows and cycle numbers on
daily rows, the weekly aggregate and the 8-week window.  Those last steps
share one partitioning by key, so the plan has no join and the shuffles after
the deduplication move only daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.measures import sum_or_zero
from agroweather.operators.cycles import with_cycles
from agroweather.operators.daily import daily_aggregates
from agroweather.operators.rolling import daily_rolling_totals, weekly_rolling

WEEKLY_MEASURES = (
    "cycle", "temp_mean_c", "temp_min_c", "temp_max_c", "humidity_mean_pct", "wind_mean_kmh",
    "rain_daily_max_mm", "solar_mean_wm2", "rain_mm", "rain_60d_mm", "energy_whm2",
    "energy_60d_whm2", "thermal_ch", "thermal_8w_ch", "frost_days", "sunny_days",
)


def daily_report_rows(readings: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily aggregates with cycles and the trailing 60-day totals."""
    return report_rows(daily_aggregates(readings, keys, config), keys, config)


def report_rows(daily: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily aggregates, new or stored, with cycles and trailing totals."""
    keys = list(keys)
    daily = with_cycles(daily, keys, config)
    return daily_rolling_totals(daily, keys, config.rolling_days, config.frame)


def weekly_from_daily(daily: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly aggregate of daily report rows plus the 8-week degree-hour total.

    Means divide summed sums by summed counts, so they are means over
    readings.  The trailing rain and energy totals are those of the week's
    last observed day.  Frost and sunny days count flagged days.
    """
    keys = list(keys)
    weekly = daily.groupBy(*keys, "week_start").agg(
        F.max("cycle").alias("cycle"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n")).alias("temp_mean_c"),
        F.min("temp_min_c").alias("temp_min_c"),
        F.max("temp_max_c").alias("temp_max_c"),
        F.try_divide(F.sum("humidity_sum"), F.sum("humidity_n")).alias("humidity_mean_pct"),
        F.try_divide(F.sum("wind_sum"), F.sum("wind_n")).alias("wind_mean_kmh"),
        F.max("rain_accum_max_mm").alias("rain_daily_max_mm"),
        F.try_divide(F.sum("solar_sum"), F.sum("solar_n")).alias("solar_mean_wm2"),
        sum_or_zero("rain_mm").alias("rain_mm"),
        F.max_by("rain_60d_mm", "day").alias("rain_60d_mm"),
        sum_or_zero("energy_whm2").alias("energy_whm2"),
        F.max_by("energy_60d_whm2", "day").alias("energy_60d_whm2"),
        sum_or_zero("thermal_ch").alias("thermal_ch"),
        F.count_if("is_frost").alias("frost_days"),
        F.count_if("is_sunny").alias("sunny_days"),
    )
    weekly = weekly_rolling(weekly, keys, {"thermal_8w_ch": "thermal_ch"}, config.rolling_weeks)
    return weekly.select(*keys, "week_start", *WEEKLY_MEASURES)


def weekly_summary_of_days(daily: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The weekly summary from daily aggregates that are already there."""
    return weekly_from_daily(report_rows(daily, keys, config), keys, config)


def weekly_climate_summary(readings: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ``keys`` and Monday week: the 17 report columns of the weekly
    summary (``keys=[]`` pools every reading into one series)."""
    return weekly_from_daily(daily_report_rows(readings, keys, config), keys, config)
