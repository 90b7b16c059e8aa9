"""Keeping stored results current as workbook loads land.

Every batch of landed rows is typed and added to a log of readings, partitioned
by month.  From there only what the batch can change is worked out again, and
added to the log of its table under the number of the run:

* daily aggregates of the (station, day) pairs the batch touches, from the
  readings of their months;
* the weekly summary of the stations it touches, from their stored days, as a
  late row can change trailing totals, cycle numbers and day counts of all
  later weeks;
* current readings: the latest copy of each (station, ts) in the batch.

A batch never rewrites what is stored, so it costs what it touches, and a run
that stops anywhere leaves all earlier results in place.  Repeating it adds a
newer version of the same results.  After many batches, :func:`compact` rewrites
a table into few files without its outdated rows.

The batch comes either from a Structured Streaming file source (each micro
batch through ``foreachBatch``, with the stream checkpoint recording which
files were processed) or from a load-time range of the landing table (with a
progress marker recording the last merged load time).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.operators.daily import daily_aggregates
from agroweather.operators.readings import clean_readings
from agroweather.operators.weekly import weekly_summary_of_days
from agroweather.sources.landed import READINGS_RAW_SCHEMA
from agroweather.streaming import store
from agroweather.streaming.store import RUN

KEYS = ["station_id"]
DAILY_TOTAL_COLUMNS = ("station_id", "day", "readings", "temp_min_c", "temp_max_c", "rain_mm", "energy_whm2",
                       "thermal_ch", "solar_max_wm2")
CURRENT_COLUMNS = ("station_id", "ts", "source_file", "row_no", "loaded_at", "temp_c", "humidity_pct",
                   "rain_accum_mm", "solar_wm2", "wind_kmh", "rain_mm", "energy_whm2", "thermal_ch")


def _path(state_dir: str, name: str) -> str:
    return f"{state_dir.rstrip('/')}/{name}"


def typed_batch(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Landed rows to typed readings with their load time, day and month."""
    day = F.col("ts").cast("date")
    return clean_readings(raw, config, keep=("loaded_at",)).withColumns({
        "day": day, "month": F.year(day) * 100 + F.month(day)})


def _shape(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the columns of a stored one."""
    readings = typed_batch(spark.createDataFrame([], READINGS_RAW_SCHEMA))
    if name == "readings":
        return readings
    if name == "current":
        return readings.select(*CURRENT_COLUMNS, "month")
    days = daily_aggregates(readings, KEYS)
    return weekly_summary_of_days(days, KEYS) if name == "weekly" else days


def stored_log(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The rows of a stored table, outdated ones among them."""
    return store.read_log(spark, _path(state_dir, name), _shape(spark, name))


def _add_readings(spark: SparkSession, state_dir: str, raw: DataFrame, config: ReportConfig, run: int) -> DataFrame:
    """Add the batch's readings to their log and return them."""
    store.append(typed_batch(raw, config), _path(state_dir, "readings"), run, "month")
    return stored_log(spark, state_dir, "readings").filter(F.col(RUN) == run)


def update_daily_totals(spark: SparkSession, state_dir: str, raw_batch: DataFrame,
                        config: ReportConfig = DEFAULT_CONFIG, run: int | None = None) -> None:
    """Add one batch of landed rows and refresh the days it touches."""
    run = run or store.new_run()
    batch = _add_readings(spark, state_dir, raw_batch, config, run)
    months = [r[0] for r in batch.select("month").distinct().collect()]
    readings = stored_log(spark, state_dir, "readings").filter(F.col("month").isin(months))
    readings = readings.join(batch.select("station_id", "day").distinct(), ["station_id", "day"], "left_semi")
    days = daily_aggregates(readings.dropDuplicates(["source_file", "row_no"]), KEYS, config)
    store.append(days, _path(state_dir, "daily"), run)


def update_weekly_summary(spark: SparkSession, state_dir: str, raw_batch: DataFrame,
                          config: ReportConfig = DEFAULT_CONFIG) -> None:
    """Add one batch of landed rows and rebuild the summary of the stations it
    touches from their stored days."""
    run = store.new_run()
    update_daily_totals(spark, state_dir, raw_batch, config, run)
    days = stored_log(spark, state_dir, "daily")
    touched = days.filter(F.col(RUN) == run).select("station_id").distinct()
    days = store.newest(days.join(touched, "station_id", "left_semi"), ["station_id", "day"])
    store.append(weekly_summary_of_days(days, KEYS, config), _path(state_dir, "weekly"), run)


def _latest_reading(df: DataFrame, keys) -> DataFrame:
    """One row per key: the latest load, ties to the greater file name, then
    the greater row number (a total order, so merge order does not matter)."""
    order = F.struct("loaded_at", "source_file", "row_no")
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*cols), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def upsert_current_readings(spark: SparkSession, state_dir: str, raw_batch: DataFrame) -> None:
    """Add the batch's latest copy of each (station, ts) to the table of
    current readings; reading it picks the latest over all batches."""
    batch = _latest_reading(typed_batch(raw_batch).select(*CURRENT_COLUMNS, "month"), ["station_id", "ts"])
    store.append(batch.select(*CURRENT_COLUMNS, "month"), _path(state_dir, "current"), store.new_run(), "month")


def run_by_load_time(spark: SparkSession, raw: DataFrame, state_dir: str, cutoff, update) -> None:
    """Merge the landed rows loaded after the recorded progress and not after
    ``cutoff``, then record ``cutoff``.  Repeating a run changes nothing."""
    previous = store.read_progress(spark, state_dir)
    cut = F.lit(str(cutoff)).cast("timestamp_ntz")
    rows = raw.filter(F.col("loaded_at") <= cut)
    if previous is not None:
        rows = rows.filter(F.col("loaded_at") > F.lit(str(previous)).cast("timestamp_ntz"))
    update(spark, state_dir, rows)
    cutoff = cutoff if isinstance(cutoff, datetime) else datetime.fromisoformat(str(cutoff))
    store.write_progress(spark, state_dir, cutoff if previous is None else max(previous, cutoff))


def stream_landing(spark: SparkSession, landing_dir: str, state_dir: str, update,
                   max_files_per_batch: int = 1) -> StreamingQuery:
    """Process every landed file not yet processed, one micro batch per
    ``max_files_per_batch`` files in arrival order, and stop.  The stream
    checkpoint under ``state_dir`` makes a later call resume after the last
    committed batch."""
    stream = (spark.readStream.schema(READINGS_RAW_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_batch).parquet(landing_dir))
    query = (stream.writeStream
             .foreachBatch(lambda batch, _batch_id: update(spark, state_dir, batch))
             .option("checkpointLocation", _path(state_dir, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def stored(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The stored ``daily``, ``weekly`` or ``current`` table as it stands."""
    log = stored_log(spark, state_dir, name)
    if name == "current":
        return _latest_reading(log.drop(RUN), ["station_id", "ts"]).select(*CURRENT_COLUMNS)
    return store.newest(log, ["station_id", "day"] if name == "daily" else KEYS)


def compact(spark: SparkSession, state_dir: str, name: str) -> None:
    """Rewrite the stored ``readings``, ``daily``, ``weekly`` or ``current``
    table into few files that hold each result once.  Its rows stay the same,
    readers change over in one step, and later batches go on as before."""
    valid = {
        "readings": lambda log: log.dropDuplicates(["source_file", "row_no"]),
        "current": lambda log: _latest_reading(log, ["station_id", "ts"]),
        "daily": lambda log: store.newest_runs(log, ["station_id", "day"]),
        "weekly": lambda log: store.newest_runs(log, KEYS),
    }[name]
    by_month = ("month",) if name in ("readings", "current") else ()
    store.compact(spark, _path(state_dir, name), _shape(spark, name), valid, *by_month)


def files_by_month(spark: SparkSession, state_dir: str, name: str = "current") -> DataFrame:
    """(month, files): how many data files hold rows of each month."""
    return stored_log(spark, state_dir, name).groupBy("month").agg(
        F.count_distinct("_metadata.file_path").alias("files"))
