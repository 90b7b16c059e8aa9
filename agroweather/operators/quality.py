"""Data-quality checks on landed rows and typed readings.

Checks that need readings in time order (gaps, stuck sensors) never sort a
whole station in one task: one logger id can carry a large share of all rows.
They work on fixed time buckets instead (an hour of readings per station),
aggregate or segment inside each bucket in parallel, and stitch only the
bucket edges, whose number is bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroweather.functions.calendar import day_of, month_start, wall_seconds, week_start
from agroweather.functions.cleaning import (decimal_value, finite, number_text, parse_number, parse_reading_time,
                                            time_value, unicode_trim, unitless)
from agroweather.operators.readings import MEASURE_RULES, MEASURES, is_reupload
from agroweather.operators.rolling import by
from agroweather.session import shuffle_partitions

# Physical range of each cleaned measure, bounds included.
MEASURE_RANGES = (
    ("temp_c", -40.0, 55.0),
    ("humidity_pct", 0.0, 100.0),
    ("rain_accum_mm", 0.0, 500.0),
    ("rain_mm", 0.0, 50.0),
    ("solar_wm2", 0.0, 1500.0),
    ("wind_kmh", 0.0, 250.0),
)

# Landed measure cell, the rule that judges it in quarantine, and its unit.
QUARANTINE_RULES = (
    ("temperature", "°C"),
    ("humidity", "%"),
    ("precip_accum", "mm"),
    ("precip_rate", "mm"),
    ("solar_radiation", "W/m²"),
    ("wind_speed", "km/h"),
)


def clean_numeric_cells(raw: DataFrame) -> DataFrame:
    """Every distinct non-null measure cell per cleaning rule and the number it
    cleans to (before any factor).  Cells are deduplicated before cleaning,
    with a partial aggregate on each side of the shuffle."""
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(col).alias("cell"), F.lit(unit).alias("unit"))
        for rule, col, unit, _ in MEASURE_RULES
    ])).alias("c")).select("c.rule", "c.cell", "c.unit").filter(F.col("cell").isNotNull())
    distinct = cells.groupBy("rule", "cell").agg(F.any_value("unit").alias("unit"))
    return distinct.select("rule", "cell",
                           parse_number(F.replace(F.col("cell"), F.col("unit"), F.lit(""))).alias("value"))


def parse_timestamp_cells(raw: DataFrame) -> DataFrame:
    """Every distinct non-null date text, what it parses to, and its row count."""
    texts = raw.filter(F.col("fecha").isNotNull()).groupBy("fecha").agg(F.count(F.lit(1)).alias("rows"))
    return texts.select("fecha", parse_reading_time("fecha").alias("ts"), "rows")


def bad_cells(raw: DataFrame) -> DataFrame:
    """One row per distinct landed row and cell that is not NULL but cleans to
    NULL: the time text (reason 'time') or a measure (reason 'number').

    Cells are trimmed in a projection of their own, so each is trimmed once,
    and only the bad ones are shuffled.  They are placed before retried copies
    are removed, so no task holds all bad cells of a file split."""
    cells = ["fecha", *(column for column, _ in QUARANTINE_RULES)]
    keys = ["source_file", "row_no", "station_id"]
    trimmed = raw.filter(~is_reupload("source_file")).select(
        *keys, *cells, unicode_trim("fecha").alias("_fecha"),
        *[number_text(unitless(column, unit)).alias(f"_{column}") for column, unit in QUARANTINE_RULES])
    judged = [F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_text"),
                       F.lit("time" if c == "fecha" else "number").alias("reason"),
                       (time_value("_fecha") if c == "fecha" else finite(decimal_value(f"_{c}"))).isNull().alias("bad"))
              for c in cells]
    found = trimmed.select(*keys, F.inline(F.array(*judged)))
    bad = found.filter("bad AND raw_text IS NOT NULL").drop("bad")
    return bad.repartition(shuffle_partitions(raw.sparkSession), "row_no", "source_file").distinct()


def _hour_bucket(ts: str = "ts"):
    return F.unix_date(day_of(ts)).cast("long") * 24 + F.hour(ts)


def reading_gaps(readings: DataFrame, keys=("station_id",), min_minutes: float = 60.0) -> DataFrame:
    """Intervals longer than ``min_minutes`` between consecutive distinct
    reading times of each key.

    With hour buckets, two times in one bucket are less than an hour apart,
    so every such gap runs from one bucket's last time to the next non-empty
    bucket's first time.  Buckets are aggregated in parallel and only their
    edges are ordered per key.
    """
    if min_minutes < 60:
        raise ValueError("hour buckets find gaps of at least 60 minutes")
    keys = list(keys)
    buckets = readings.groupBy(*keys, _hour_bucket().alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    nxt = F.lead("first_ts").over(by(keys, "bucket"))
    edges = buckets.select(*keys, F.col("last_ts").alias("gap_start"), nxt.alias("gap_end"))
    minutes = (wall_seconds("gap_end") - wall_seconds("gap_start")) / 60.0
    gaps = edges.filter(F.col("gap_end").isNotNull()).withColumn("gap_minutes", minutes.cast("double"))
    return gaps.filter(F.col("gap_minutes") > min_minutes).withColumn(
        "slots_missed", (F.floor(F.col("gap_minutes") / 15) - 1).cast("long"))


def duplicate_timestamps(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Times held by two or more readings, and whether all copies agree (a
    NULL equals only a NULL).  Uses only decomposable aggregates."""
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("copies")]
    for m in MEASURES:
        aggs += [F.count(m).alias(f"{m}__n"), F.min(m).alias(f"{m}__lo"), F.max(m).alias(f"{m}__hi")]
    grouped = readings.groupBy(*keys, "ts").agg(*aggs).filter(F.col("copies") >= 2)
    same = F.lit(True)
    for m in MEASURES:
        n = F.col(f"{m}__n")
        same = same & ((n == 0) | ((n == F.col("copies")) & (F.col(f"{m}__lo") == F.col(f"{m}__hi"))))
    return grouped.select(*keys, "ts", "copies", same.alias("same_values"))


def station_daily_completeness(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Quarter-hour slots filled per key and day, counted with two 48-bit
    masks so the aggregate stays decomposable (no distinct shuffle)."""
    keys = list(keys)
    slot = (F.hour("ts") * 4 + F.floor(F.minute("ts") / 15)).cast("int")
    r = readings.select(*keys, day_of("ts").alias("day"), slot.alias("slot"), "temp_c")
    low = F.expr("CASE WHEN slot < 48 THEN shiftleft(1L, slot) ELSE 0L END")
    high = F.expr("CASE WHEN slot >= 48 THEN shiftleft(1L, slot - 48) ELSE 0L END")
    daily = r.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.bit_or(low).alias("lo"), F.bit_or(high).alias("hi"),
        F.count("temp_c").alias("temp_filled"),
    )
    slots = (F.bit_count("lo") + F.bit_count("hi")).cast("long")
    return daily.select(*keys, "day", "readings", slots.alias("slots_filled"),
                        (slots / 96.0).alias("completeness"), "temp_filled")


def off_grid_readings(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Readings whose clock has seconds or a minute off 0, 15, 30, 45."""
    keys = list(keys)
    off = (F.second("ts") != 0) | (F.minute("ts") % 15 != 0)
    agg = readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("readings"), F.count_if(off).alias("off_grid"))
    return agg.withColumn("share", F.col("off_grid") / F.col("readings"))


def measure_range_violations(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per key and measure: non-null values, values outside the physical
    range, and the extremes.  Aggregated wide, then unpivoted."""
    keys = list(keys)
    aggs = []
    for m, lo, hi in MEASURE_RANGES:
        aggs += [F.count(m).alias(f"{m}__n"), F.count_if((F.col(m) < lo) | (F.col(m) > hi)).alias(f"{m}__out"),
                 F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max")]
    wide = readings.groupBy(*keys).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("non_null"),
                 F.col(f"{m}__out").alias("out_of_range"), F.col(f"{m}__min").alias("min_value"),
                 F.col(f"{m}__max").alias("max_value"))
        for m, _, _ in MEASURE_RANGES
    ])
    return wide.select(*keys, F.explode(rows).alias("r")).select(*keys, "r.*")


def measure_null_rates(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Monthly share of NULL values per key and measure."""
    keys = list(keys)
    wide = readings.groupBy(*keys, month_start(day_of("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES])
    long = wide.unpivot([*keys, "month", "readings"], list(MEASURES), "measure", "nulls")
    return long.select(*keys, "month", "measure", "readings", "nulls",
                       (F.col("nulls") / F.col("readings")).alias("null_share"))


def flatline_runs(readings: DataFrame, keys=("station_id",), value: str = "temp_c", min_length: int = 12) -> DataFrame:
    """Maximal runs of at least ``min_length`` consecutive readings (ordered
    by ts, source_file, row_no) with the same non-null value.

    Readings are segmented inside hour buckets in parallel.  A run can only
    continue across buckets through the last segment of one bucket and the
    first of the next non-empty bucket, so only those edge segments are
    stitched per key; long runs inside a bucket are complete as they are.
    """
    keys = list(keys)
    order = ("ts", "source_file", "row_no")
    part = [*keys, "bucket"]
    r = readings.select(*keys, *order, F.col(value).alias("v"), _hour_bucket().alias("bucket"))
    w = by(part, *order)
    changed = ~F.lag("v").over(w).eqNullSafe(F.col("v")) | F.col("v").isNull() | F.lag("v").over(w).isNull()
    r = r.withColumn("seg", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segs = r.groupBy(*part, "seg").agg(
        F.any_value("v").alias("v"), F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"))
    segs = segs.withColumns({
        "is_first": F.col("seg") == 1,
        "is_last": F.col("seg") == F.max("seg").over(Window.partitionBy(*part)),
    })
    at_edge = F.col("is_first") | F.col("is_last")
    inside = segs.filter(F.col("v").isNotNull() & ~at_edge & (F.col("n") >= min_length)).select(
        *keys, F.col("n").alias("readings"), F.col("v").alias("value_c"), "first", "last")
    # Edge segments that are NULL still break runs, so they stay in.
    stitched = segs.filter(at_edge)
    ws = by(keys, "bucket", "seg")
    prev_v, prev_last = F.lag("v").over(ws), F.lag("is_last").over(ws)
    joins_prev = F.coalesce(prev_last & F.col("is_first") & (prev_v == F.col("v")), F.lit(False))
    stitched = stitched.withColumn("run", F.sum((~joins_prev).cast("int")).over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    runs = stitched.filter(F.col("v").isNotNull()).groupBy(*keys, "run").agg(
        F.sum("n").alias("readings"), F.any_value("v").alias("value_c"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    runs = runs.filter(F.col("readings") >= min_length).drop("run").unionByName(inside)
    return runs.select(
        *keys, F.col("first.ts").alias("run_start"), F.col("last.ts").alias("run_end"),
        F.col("readings").cast("long"), "value_c")


def rain_gauge_consistency(daily: DataFrame, keys=("station_id",)) -> DataFrame:
    """Daily gauge maximum against rain estimated from rates."""
    return daily.select(*keys, "day", F.col("rain_accum_max_mm").alias("gauge_mm"),
                        F.col("rain_mm").alias("estimated_mm"),
                        (F.col("rain_accum_max_mm") - F.col("rain_mm")).alias("difference_mm"))


def late_rows_weekly(readings: DataFrame, keys=("station_id",), late_after_days: int = 7) -> DataFrame:
    """Readings per week that were loaded more than ``late_after_days`` after
    they were taken (``readings`` must carry loaded_at)."""
    keys = list(keys)
    late = F.col("loaded_at") > F.col("ts") + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
    return readings.groupBy(*keys, week_start(day_of("ts")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(late).alias("late_readings"),
        F.max("loaded_at").alias("last_loaded_at"))


def station_last_seen(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Latest reading and load per key, and days since the network's newest
    reading, which is taken from the one row per key."""
    keys = list(keys)
    per = readings.groupBy(*keys).agg(F.max("ts").alias("last_ts"), F.max("loaded_at").alias("last_loaded_at"))
    newest = F.max(day_of("last_ts")).over(Window.partitionBy(F.lit(1)))
    return per.withColumn("days_silent", F.datediff(newest, day_of("last_ts")).cast("int"))


def missing_weeks(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Mondays between each key's first and last observed week that hold no
    reading.  The observed weeks of a key are bounded by the calendar span,
    so they are gathered in one aggregate and compared as arrays."""
    keys = list(keys)
    weeks = readings.select(*keys, week_start(day_of("ts")).alias("week_start"))
    per = weeks.groupBy(*keys).agg(F.collect_set("week_start").alias("seen"),
                                   F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    every = F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 7 DAYS"))
    return per.select(*keys, F.explode(F.array_except(every, F.col("seen"))).alias("week_start"))
