"""Spells that readings form in time: rain events and late blight periods.

One logger id can send a large share of all readings, so readings are first
reduced to one row per station and clock hour.  Only these rows, whose number
is bounded by the calendar, are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.functions.calendar import day_of, wall_seconds
from agroweather.operators.climate import day_runs
from agroweather.operators.field import RAIN_RANGE_MM, TEMPERATURE_RANGE_C, within

HUMIDITY_RANGE_PCT = (0.0, 100.0)

EVENT_FIGURES = {
    "event_start": lambda: F.min("first_ts"), "event_end": lambda: F.max("last_ts"), "wet_readings": lambda: F.sum("n"),
    "depth_mm": lambda: F.sum("mm"), "peak": lambda: F.max("peak"),
}


def wet_readings(readings: DataFrame) -> DataFrame:
    """Readings with plausible rain, as events of one reading each."""
    wet = readings.withColumn("mm", within("rain_mm", RAIN_RANGE_MM)).filter("mm > 0")
    # The greatest rain, and of equal ones the earliest.
    peak = F.struct(F.col("mm"), (-wall_seconds("ts")).alias("earliness"), F.col("ts").alias("at"))
    return wet.select("station_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"),
                      F.lit(1).cast("long").alias("n"), "mm", peak.alias("peak"))


def joined_events(parts: DataFrame, pause_hours: float = 6.0) -> DataFrame:
    """Parts of events joined while each begins at most ``pause_hours`` after
    the one before has ended."""
    # Reading times are whole seconds, so half a second more lets a pause of
    # exactly that length join.
    seconds = wall_seconds("last_ts") - wall_seconds("first_ts") + pause_hours * 3600 + 0.5
    lasts = F.make_interval(secs=seconds.cast("decimal(18,6)"))
    window = F.session_window("first_ts", lasts)
    events = parts.groupBy("station_id", window).agg(*[f().alias(c) for c, f in EVENT_FIGURES.items()])
    return events.select("station_id", "event_start", "event_end", "wet_readings", "depth_mm",
                         (F.col("peak.mm") * 4).alias("peak_mm_h"), F.col("peak.at").alias("peak_at"))


def rain_events(readings: DataFrame, pause_hours: float = 6.0) -> DataFrame:
    """Each station's rain events: wet readings at most ``pause_hours`` apart,
    with depth and the highest rate of a quarter hour."""
    if pause_hours < 1:
        raise ValueError("readings of one clock hour count as one event, so pauses last an hour at least")
    hours = wet_readings(readings).groupBy("station_id", F.date_trunc("hour", "first_ts").alias("hour")).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("n"),
        F.sum("mm").alias("mm"), F.max("peak").alias("peak"))
    return joined_events(hours, pause_hours)


def late_blight_periods(readings: DataFrame, min_temp_c: float = 10.0, humid_pct: float = 90.0, humid_hours: int = 6,
                        min_days: int = 2) -> DataFrame:
    """Runs of days on which late blight infects: never below ``min_temp_c``,
    with ``humid_hours`` clock hours at ``humid_pct`` or more."""
    hours = readings.groupBy("station_id", day_of("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        F.avg(within("humidity_pct", HUMIDITY_RANGE_PCT)).alias("humidity_pct"),
        F.min(within("temp_c", TEMPERATURE_RANGE_C)).alias("temp_min_c"))
    days = hours.groupBy("station_id", "day").agg(
        F.min("temp_min_c").alias("temp_min_c"), F.count_if(F.col("humidity_pct") >= humid_pct).alias("humid_hours"))
    days = days.withColumn("risk", (F.col("temp_min_c") >= min_temp_c) & (F.col("humid_hours") >= humid_hours))
    runs = day_runs(days, ["station_id"], "risk", min_days, [F.sum("humid_hours").alias("humid_hours")])
    return runs.toDF("station_id", "period_start", "period_end", "days", "humid_hours")
