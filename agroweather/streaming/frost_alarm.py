"""Frost alarms kept up to date while readings land.

An alarm is raised once a station has stayed below the frost limit for two
hours and is cleared by its next warmer reading.  Loads arrive late and out of
order, so a batch can begin, join, split or end cold runs of the past.

A cold run can only reach from one day into the next if the earlier one is a
frost day.  A batch therefore works alarms out again for the days it touches
and the unbroken frost days around them, from the stored readings of just
those days.  The alarms are the same in whatever order readings land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG
from agroweather.functions.calendar import wall_seconds
from agroweather.operators.field import TEMPERATURE_RANGE_C, within
from agroweather.operators.rolling import by
from agroweather.streaming import jobs, store
from agroweather.streaming.store import RUN

ALARMS = ("station_id bigint, day date, alarms array<struct<cold_since: timestamp_ntz, raised_at: timestamp_ntz, "
          "cleared_at: timestamp_ntz, lowest_c: double>>")
NOTICE = "station_id bigint, cold_since timestamp_ntz, kind string, at timestamp_ntz"
CONTACT_LOST = 3600  # seconds without a reading
COLD_FOR = 7200


def frost_alarms(readings: DataFrame, keys=("station_id",), below_c: float = DEFAULT_CONFIG.frost_below_c) -> DataFrame:
    """One alarm per run of successive readings below ``below_c``, at most an
    hour apart, that lasts two hours or more.  Readings of one time count by
    the lowest."""
    keys = list(keys)
    temp = within("temp_c", TEMPERATURE_RANGE_C)
    times = readings.filter(temp.isNotNull()).groupBy(*keys, "ts").agg(F.min(temp).alias("temp_c"))
    times = times.withColumns({"at": wall_seconds("ts"), "cold": F.col("temp_c") < below_c})
    in_order = by(keys, "ts")
    follows = F.lag("cold").over(in_order) & (F.col("at") - F.lag("at").over(in_order) <= CONTACT_LOST)
    begins = F.col("cold") & ~F.coalesce(follows, F.lit(False))
    soon = F.lead("at").over(in_order) - F.col("at") <= CONTACT_LOST
    times = times.withColumns({"begins": begins.cast("int"), "following": F.when(soon, F.lead("ts").over(in_order))})
    cold = times.withColumn("cold_run", F.sum("begins").over(in_order)).filter("cold")
    cold = cold.withColumn("since", F.min("at").over(Window.partitionBy(*keys, "cold_run")))
    runs = cold.groupBy(*keys, "cold_run").agg(
        F.min("ts").alias("cold_since"), F.min(F.when(F.col("at") - F.col("since") >= COLD_FOR, F.col("ts"))).alias("raised_at"),
        F.max(F.struct("ts", "following"))["following"].alias("cleared_at"), F.min("temp_c").alias("lowest_c"))
    return runs.filter("raised_at IS NOT NULL").drop("cold_run")


def _touched_days(spark: SparkSession, state_dir: str, run: int) -> DataFrame:
    """(station_id, day, spell): the days a run touched and the unbroken frost
    days around them, each with the day that ends its spell."""
    days = jobs.stored_log(spark, state_dir, "daily")
    touched = days.filter(F.col(RUN) == run).select("station_id", "day").distinct()
    days = store.newest(days.join(touched.select("station_id").distinct(), "station_id", "left_semi"), ["station_id", "day"])
    in_order = by(["station_id"], "day")
    follows = (F.lag("day").over(in_order) == F.date_sub("day", 1)) & F.lag("is_frost").over(in_order)
    days = days.withColumn("begins", (~F.coalesce(follows, F.lit(False))).cast("int"))
    days = days.select("station_id", "day", F.sum("begins").over(in_order).alias("spell"))
    days = days.join(touched.withColumn("touched", F.lit(True)), ["station_id", "day"], "left")
    reached = F.max("touched").over(Window.partitionBy("station_id", "spell"))
    return days.withColumn("reached", reached).filter("reached").select("station_id", "day", "spell")


def _table(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    return store.read_log(spark, f"{state_dir.rstrip('/')}/{name}", spark.createDataFrame([], schema))


def update_frost_alarms(spark: SparkSession, state_dir: str, raw_batch: DataFrame) -> None:
    """Add one batch of landed rows, work out again the alarms of the days it
    reaches, and note which alarms are newly raised or cleared."""
    run = store.new_run()
    jobs.update_daily_totals(spark, state_dir, raw_batch, run=run)
    days = _touched_days(spark, state_dir, run)
    months = [r[0] for r in days.select(F.year("day") * 100 + F.month("day")).distinct().collect()]
    readings = jobs.stored_log(spark, state_dir, "readings").filter(F.col("month").isin(months))
    alarms = frost_alarms(readings.join(days, ["station_id", "day"]), ["station_id", "spell"])
    # A day without alarms gets an empty list, which replaces any it had.
    by_day = alarms.groupBy("station_id", F.to_date("cold_since").alias("day")).agg(
        F.collect_list(F.struct("cold_since", "raised_at", "cleared_at", "lowest_c")).alias("alarms"))
    store.append(days.join(by_day, ["station_id", "day"], "left").select("station_id", "day", "alarms"),
                 f"{state_dir.rstrip('/')}/alarms", run)
    news = stored_alarms(spark, state_dir, run).select("station_id", "cold_since", F.inline(F.array(
        F.struct(F.lit("raised").alias("kind"), F.col("raised_at").alias("at")),
        F.struct(F.lit("cleared").alias("kind"), F.col("cleared_at").alias("at"))))).filter("at IS NOT NULL")
    told = _table(spark, state_dir, "notices", NOTICE)
    store.append(news.join(told, ["station_id", "cold_since", "kind"], "left_anti"), f"{state_dir.rstrip('/')}/notices", run)


def stored_alarms(spark: SparkSession, state_dir: str, run: int | None = None) -> DataFrame:
    """All alarms as they stand, or those that one run worked out."""
    days = _table(spark, state_dir, "alarms", ALARMS)
    days = store.newest(days, ["station_id", "day"]) if run is None else days.filter(F.col(RUN) == run)
    return days.select("station_id", F.inline("alarms"))


def notices(spark: SparkSession, state_dir: str) -> DataFrame:
    """(station_id, cold_since, kind, at): what growers were told, each alarm
    raised once and cleared once."""
    return _table(spark, state_dir, "notices", NOTICE).drop(RUN)
