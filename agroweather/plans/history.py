"""Jobs that follow the landing zone over load time: the summary as of a
past load, incremental refresh of the stored summary, and the table of
current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.operators import history
from agroweather.operators.readings import clean_readings_first_load
from agroweather.plans.report import KEYS
from agroweather.session import new_run_dir
from agroweather.sources import landed, sinks
from agroweather.streaming import jobs

# Default past load time for the as-of report.
DEFAULT_AS_OF = "2022-07-01 00:00:00"

# Default schedule of refresh runs: successive load-time cutoffs, the last one
# after every load, and a repeated final run (which must change nothing).
DEFAULT_CUTOFFS = ("2020-07-01 00:00:00", "2022-01-01 00:00:00", "2023-07-01 00:00:00",
                   "2100-01-01 00:00:00", "2100-01-01 00:00:00")


def weekly_summary_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The summary as of a past load and whether each week has changed since.

    Daily figures, split by whether the readings were loaded by then, are
    written once under the checkpoint root.  The past and the present summary
    both read that small table.
    """
    out = new_run_dir(spark, "days_by_load")
    readings = clean_readings_first_load(landed.readings_raw(spark, data_dir))
    sinks.write_table(history.days_by_load(readings, as_of, KEYS), out)
    return history.summary_as_of(spark.read.parquet(out), KEYS)


def refresh_weekly_summary(spark: SparkSession, data_dir: str, state_dir: str, cutoff) -> DataFrame:
    """One refresh run: merge loads up to ``cutoff`` into the stored summary
    kept in ``state_dir`` and return the stored summary."""
    raw = landed.readings_raw(spark, data_dir)
    jobs.run_by_load_time(spark, raw, state_dir, cutoff, jobs.update_weekly_summary)
    return jobs.stored(spark, state_dir, "weekly")


def incremental_weekly_refresh(spark: SparkSession, data_dir: str, cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Runs the refresh once per cutoff against one stored summary."""
    state_dir = new_run_dir(spark, "weekly_refresh")
    out = None
    for cutoff in cutoffs:
        out = refresh_weekly_summary(spark, data_dir, state_dir, cutoff)
    return out


def upsert_current_readings(spark: SparkSession, data_dir: str, state_dir: str, cutoff) -> DataFrame:
    raw = landed.readings_raw(spark, data_dir)
    jobs.run_by_load_time(spark, raw, state_dir, cutoff, jobs.upsert_current_readings)
    return jobs.stored(spark, state_dir, "current")


def current_readings_upsert(spark: SparkSession, data_dir: str, cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Merges the loads in several runs into one table of current readings."""
    state_dir = new_run_dir(spark, "current_readings")
    out = None
    for cutoff in cutoffs:
        out = upsert_current_readings(spark, data_dir, state_dir, cutoff)
    return out


# Twice a year until everything is loaded: the merges after which the stored
# readings are compacted.
HALF_YEARLY = (*[f"{year}-{month}-01 00:00:00" for year in range(2019, 2025) for month in ("01", "07")],
               "2100-01-01 00:00:00")


def stored_readings_compaction(spark: SparkSession, data_dir: str, cutoffs=HALF_YEARLY) -> DataFrame:
    """Merges the loads run by run into the table of current readings,
    compacts it and describes each month of it, with the number of files its
    readers had to open before and have to open now."""
    state_dir = new_run_dir(spark, "compacted_readings")
    for cutoff in cutoffs:
        upsert_current_readings(spark, data_dir, state_dir, cutoff)
    before = sinks.write_table(jobs.files_by_month(spark, state_dir), f"{state_dir}/files_before")
    jobs.compact(spark, state_dir, "current")
    months = jobs.stored(spark, state_dir, "current").groupBy(
        (F.year("ts") * 100 + F.month("ts")).alias("month")).agg(
        F.count("*").alias("readings"), F.count_distinct("station_id").alias("stations"),
        F.max("loaded_at").alias("last_loaded_at"), F.sum("temp_c").alias("temp_sum_c"))
    files = spark.read.parquet(before).withColumnRenamed("files", "files_before").join(
        jobs.files_by_month(spark, state_dir).withColumnRenamed("files", "files_after"), "month")
    first_day = F.make_date(F.floor(F.col("month") / 100), F.col("month") % 100, F.lit(1))
    return months.join(files, "month").withColumn("month", first_day)
