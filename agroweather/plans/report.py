"""Jobs of the weekly climate report and its variants.

Each job takes a Spark session and the folder holding the landing tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.calendar import month_start
from agroweather.functions.measures import heating_increment, sum_or_zero
from agroweather.operators import report as rep
from agroweather.operators.cycles import cycle_calendar as build_cycle_calendar
from agroweather.operators.cycles import with_cycles
from agroweather.operators.daily import daily_aggregates, daily_station_summary as daily_summary_table
from agroweather.operators.readings import READING_COLUMNS, clean_readings as clean, untimed_rows
from agroweather.operators.rolling import by, daily_rolling_totals as rolling_totals, weekly_rolling
from agroweather.operators.weekly import daily_report_rows, weekly_climate_summary as weekly_summary
from agroweather.session import new_run_dir
from agroweather.sources import landed, sinks

KEYS = ["station_id"]


def readings(spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG, keep=()) -> DataFrame:
    return clean(landed.readings_raw(spark, data_dir), config, keep)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings, stored as a table under the checkpoint root and read
    back.  Rows whose time cannot be read are set aside in a table beside it,
    with their text as landed."""
    out = new_run_dir(spark, "clean_readings")
    sinks.write_table(readings(spark, data_dir), f"{out}/readings")
    sinks.write_table(untimed_rows(landed.readings_raw(spark, data_dir)), f"{out}/set_aside")
    return spark.read.parquet(f"{out}/readings").select(*READING_COLUMNS)


def build_weekly_report(spark: SparkSession, data_dir: str, out_dir: str,
                        config: ReportConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> dict[str, str]:
    """The report job: store clean readings, then the weekly summary (with
    column descriptions), its dictionary, and the summary as published, with
    display labels in report order, beside them."""
    readings_path = sinks.write_table(readings(spark, data_dir, config), f"{out_dir}/readings")
    stored = spark.read.parquet(readings_path)
    summary = rep.with_descriptions(weekly_summary(stored, KEYS, config), config)
    paths = sinks.report_sink(summary, rep.data_dictionary(spark, summary, config), out_dir, fmt)
    published = rep.published(spark.read.parquet(paths["summary"]) if fmt == "parquet" else summary)
    return {"readings": readings_path, "published": sinks.write_table(published, f"{out_dir}/published", fmt), **paths}


def weekly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the 17-column weekly summary per station, built by the report
    job and read back from the stored table."""
    paths = build_weekly_report(spark, data_dir, new_run_dir(spark, "weekly_report"))
    return spark.read.parquet(paths["summary"])


def weekly_summary_frame(spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The weekly summary as a lazy DataFrame (no table written)."""
    return weekly_summary(readings(spark, data_dir, config), KEYS, config)


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary_table(daily_aggregates(readings(spark, data_dir), KEYS))


def daily_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_aggregates(readings(spark, data_dir), KEYS)
    return rolling_totals(daily, KEYS, 60, "rows").select(
        *KEYS, "day", "thermal_60d_ch", "rain_60d_mm", "energy_60d_whm2")


def calendar_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_aggregates(readings(spark, data_dir), KEYS)
    return rolling_totals(daily, KEYS, 60, "calendar").select(
        *KEYS, "day", "thermal_60d_ch", "rain_60d_mm", "energy_60d_whm2")


def _observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).select(*KEYS, F.col("ts").cast("date").alias("day")).distinct()


def cycle_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = build_cycle_calendar(_observed_days(spark, data_dir), KEYS)
    return cal.select(*KEYS, F.col("cycle_year").cast("int"), "cycle", "cycle_start", "cycle_end")


def cycle_week_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    days = with_cycles(_observed_days(spark, data_dir), KEYS)
    return days.select(*KEYS, "day", "cycle", "cycle_week", "cycle_year")


def weekly_summary_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    ordered = rep.chronological(weekly_summary_frame(spark, data_dir), KEYS)
    return ordered.select(*KEYS, "week_start", "position", "temp_mean_c", "rain_60d_mm", "thermal_8w_ch")


def series_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.series_weekly(weekly_summary_frame(spark, data_dir), KEYS)


def series_accumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.series_accumulated(weekly_summary_frame(spark, data_dir), KEYS)


def series_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.series_comparison(weekly_summary_frame(spark, data_dir), KEYS)


def network_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations pooled into one series, as the single-station report does.

    Readings are pre-aggregated per day in parallel; only the daily and weekly
    rows of the one series (bounded by the calendar span) share a partition.
    """
    summary = weekly_summary(readings(spark, data_dir), [])
    return summary.select("week_start", "cycle", "temp_mean_c", "temp_min_c", "temp_max_c", "rain_mm",
                          "rain_60d_mm", "energy_whm2", "energy_60d_whm2", "thermal_ch", "thermal_8w_ch",
                          "frost_days", "sunny_days")


def weekly_summary_lenient_units(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = weekly_summary_frame(spark, data_dir, DEFAULT_CONFIG.with_options(units="lenient"))
    return summary.select(*KEYS, "week_start", "solar_mean_wm2", "rain_mm", "rain_60d_mm", "energy_whm2",
                          "energy_60d_whm2", "sunny_days")


def _heating_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heating and deficit degree-hours per station."""
    r = readings(spark, data_dir)
    r = r.withColumns({
        "heating_ch": heating_increment("temp_c", 10.0, 0.25, "heating"),
        "deficit_ch": heating_increment("temp_c", 10.0, 0.25, "deficit"),
        "day": F.col("ts").cast("date"),
    })
    return r.groupBy(*KEYS, "day").agg(sum_or_zero("heating_ch").alias("heating_ch"),
                                       sum_or_zero("deficit_ch").alias("deficit_ch"))


def weekly_heating_degree_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _heating_daily(spark, data_dir).withColumn("week_start", F.trunc("day", "week"))
    weekly = daily.groupBy(*KEYS, "week_start").agg(F.sum("heating_ch").alias("heating_ch"),
                                                    F.sum("deficit_ch").alias("deficit_ch"))
    weekly = weekly_rolling(weekly, KEYS, {"heating_8w_ch": "heating_ch"}, 8)
    return weekly.select(*KEYS, "week_start", "heating_ch", "deficit_ch", "heating_8w_ch")


def weekly_summary_readme_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly figures under the report's written definitions: heating
    degree-hours, 60 calendar-day totals and cycles labelled by start year."""
    config = DEFAULT_CONFIG.with_options(thermal="heating", frame="calendar")
    daily = daily_aggregates(readings(spark, data_dir, config), KEYS, config)
    daily = with_cycles(rolling_totals(daily, KEYS, config.rolling_days, "calendar"), KEYS, config)
    weekly = daily.groupBy(*KEYS, "week_start").agg(
        F.max("cycle_year").alias("cycle_year"),
        F.max("cycle_week").alias("cycle_week"),
        sum_or_zero("thermal_ch").alias("heating_ch"),
        F.max_by("thermal_60d_ch", "day").alias("heating_60d_ch"),
        F.max_by("rain_60d_mm", "day").alias("rain_60d_mm"),
        F.max_by("energy_60d_whm2", "day").alias("energy_60d_whm2"),
    )
    return weekly.select(*KEYS, "week_start", "cycle_year", "cycle_week", "heating_ch", "heating_60d_ch",
                         "rain_60d_mm", "energy_60d_whm2")


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_aggregates(readings(spark, data_dir), KEYS).withColumn("month", month_start("day"))
    return daily.groupBy(*KEYS, "month").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n")).alias("temp_mean_c"),
        F.min("temp_min_c").alias("temp_min_c"),
        F.max("temp_max_c").alias("temp_max_c"),
        F.sum("rain_mm").alias("rain_mm"),
        F.sum("energy_whm2").alias("energy_whm2"),
        F.sum("thermal_ch").alias("thermal_ch"),
        F.count_if("is_frost").alias("frost_days"),
        F.count_if("is_sunny").alias("sunny_days"),
    )


def cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = with_cycles(daily_aggregates(readings(spark, data_dir), KEYS), KEYS)
    return daily.filter(F.col("cycle").isNotNull()).groupBy(*KEYS, "cycle").agg(
        F.min("cycle_start").alias("cycle_start"),
        F.count_distinct("week_start").alias("weeks_observed"),
        F.count(F.lit(1)).alias("days_observed"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n")).alias("temp_mean_c"),
        F.sum("rain_mm").alias("rain_mm"),
        F.sum("energy_whm2").alias("energy_whm2"),
        F.sum("thermal_ch").alias("thermal_ch"),
        F.count_if("is_frost").alias("frost_days"),
        F.count_if("is_sunny").alias("sunny_days"),
    )


def cycle_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-to-date sums of the weekly figures through each cycle."""
    daily = daily_report_rows(readings(spark, data_dir), KEYS)
    weekly = daily.filter(F.col("cycle").isNotNull()).groupBy(*KEYS, "cycle", "week_start").agg(
        F.min("cycle_week").alias("cycle_week"),
        F.sum("rain_mm").alias("rain_mm"),
        F.sum("energy_whm2").alias("energy_whm2"),
        F.sum("thermal_ch").alias("thermal_ch"),
        F.count_if("is_frost").alias("frost_days"),
    )
    w = by([*KEYS, "cycle"], "week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        *KEYS, "cycle", "cycle_week", "week_start",
        F.sum("rain_mm").over(w).alias("rain_to_date_mm"),
        F.sum("energy_whm2").over(w).alias("energy_to_date_whm2"),
        F.sum("thermal_ch").over(w).alias("thermal_to_date_ch"),
        F.sum("frost_days").over(w).cast("long").alias("frost_days_to_date"),
    )
