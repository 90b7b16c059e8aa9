"""Checks on the upload manifest and on how workbooks landed.

Per-file figures are aggregated from readings_raw first (one row per file),
so joins with the manifest are between tables of one row per workbook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.functions.calendar import wall_seconds
from agroweather.functions.cleaning import parse_reading_time
from agroweather.operators.readings import is_reupload, original_file
from agroweather.sources.landed import MEASURE_CELLS, REQUIRED_HEADERS


def validate_upload_headers(uploads: DataFrame, required=REQUIRED_HEADERS) -> DataFrame:
    """Required headers missing (in the required order), extra headers (in
    file order), whether the present required headers are out of order, the
    sheet that is read, and validity (nothing missing)."""
    req = F.array(*[F.lit(h) for h in required])
    cells = F.col("header_cells")
    missing = F.filter(req, lambda h: ~F.array_contains(cells, h))
    extra = F.filter(cells, lambda h: ~F.array_contains(req, h))
    present_in_file = F.filter(cells, lambda h: F.array_contains(req, h))
    present_in_order = F.filter(req, lambda h: F.array_contains(cells, h))
    return uploads.select(
        "source_file", "station_id",
        missing.alias("missing"), extra.alias("extra"),
        (present_in_file != present_in_order).alias("reordered"),
        F.get(F.col("sheet_names"), 0).alias("first_sheet"),
        (F.size(missing) == 0).alias("is_valid"),
    )


def header_layouts(uploads: DataFrame) -> DataFrame:
    """Distinct header rows (order and text matter) and who uses them."""
    return uploads.groupBy("header_cells").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("station_id").alias("stations"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))


def file_row_counts(raw: DataFrame) -> DataFrame:
    """Landed rows per source_file, repeats included."""
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_landed"))


def upload_duplicates(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct row numbers, repeats, and whether it is
    a re-upload whose original also landed.  Row numbers are deduplicated in
    a first aggregate keyed by (file, row), which spreads evenly."""
    per_row = raw.groupBy("source_file", "row_no").agg(F.count(F.lit(1)).alias("n"))
    files = per_row.groupBy("source_file").agg(F.sum("n").alias("landed_rows"),
                                               F.count(F.lit(1)).alias("distinct_rows"))
    files = files.withColumns({
        "repeated_rows": F.col("landed_rows") - F.col("distinct_rows"),
        "is_reupload": is_reupload("source_file"),
        "original_file": original_file("source_file"),
    })
    names = files.select(F.col("source_file").alias("_name"))
    joined = files.join(names, files["original_file"] == names["_name"], "left")
    return joined.select("source_file", "landed_rows", "distinct_rows", "repeated_rows", "is_reupload",
                         "original_file", F.col("_name").isNotNull().alias("original_landed"))


def empty_uploads(uploads: DataFrame, raw: DataFrame) -> DataFrame:
    """Manifest rows whose workbook landed no rows."""
    landed = raw.select("source_file").distinct()
    return uploads.join(landed, "source_file", "left_anti").select(
        "source_file", "station_id", "loaded_at", "file_bytes")


def file_load_latency(uploads: DataFrame, raw: DataFrame, backfill_hours: float = 720.0) -> DataFrame:
    """Hours from each workbook's last readable reading to its load, flagging
    loads later than ``backfill_hours`` as backfills."""
    ts = parse_reading_time("fecha")
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_landed"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    j = uploads.join(per_file, "source_file", "left")
    # Reading times are whole seconds, load times need not be.
    fraction = (F.date_part(F.lit("SECOND"), "loaded_at") - F.second("loaded_at")).cast("double")
    delay = (wall_seconds("loaded_at") - wall_seconds("last_ts") + fraction) / 3600.0
    return j.select(
        "source_file", "station_id", "loaded_at", "first_ts", "last_ts",
        F.coalesce("rows_landed", F.lit(0)).cast("long").alias("rows_landed"),
        delay.cast("double").alias("delay_hours"),
        F.coalesce(delay > F.lit(backfill_hours), F.lit(False)).alias("is_backfill"),
    )


def upload_volume_daily(uploads: DataFrame, raw: DataFrame) -> DataFrame:
    """Workbooks, bytes, landed rows and stations per load date."""
    j = uploads.join(file_row_counts(raw), "source_file", "left")
    return j.groupBy(F.col("loaded_at").cast("date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_bytes").alias("bytes"),
        F.coalesce(F.sum("rows_landed"), F.lit(0)).cast("long").alias("rows_landed"),
        F.count_distinct("station_id").alias("stations"))


def reupload_differences(raw: DataFrame) -> DataFrame:
    """Compare each re-uploaded workbook with its original row by row.

    Only files of a re-upload pair are shuffled (a semi-join with the small set
    of original names comes first).  Both sides then meet in one aggregate keyed
    by (original file, row number): no join of reading rows.  Retried copies of
    a row are equal and meet there too, where they count once.
    """
    cells = ["fecha", *MEASURE_CELLS]
    names = raw.filter(is_reupload("source_file")).select(original_file("source_file").alias("original")).distinct()
    rows = raw.withColumn("original", original_file("source_file")).join(F.broadcast(names), "original", "left_semi")
    content = F.struct(*cells)
    per_row = rows.groupBy("original", "row_no").agg(
        F.max(F.when(is_reupload("source_file"), F.col("source_file"))).alias("reupload_file"),
        F.count_if(is_reupload("source_file")).alias("in_re"),
        F.count_if(~is_reupload("source_file")).alias("in_orig"),
        F.max(F.when(is_reupload("source_file"), content)).alias("re"),
        F.max(F.when(~is_reupload("source_file"), content)).alias("orig"),
    )
    paired = (F.col("in_re") > 0) & (F.col("in_orig") > 0)
    per_file = per_row.groupBy("original").agg(
        F.max("reupload_file").alias("source_file"),
        F.count_if(paired).alias("rows_paired"),
        F.count_if(paired & ~F.col("re").eqNullSafe(F.col("orig"))).alias("rows_differing"),
        F.count_if((F.col("in_re") > 0) & (F.col("in_orig") == 0)).alias("only_in_reupload"),
        F.count_if((F.col("in_re") == 0) & (F.col("in_orig") > 0)).alias("only_in_original"),
    )
    per_file = per_file.filter(F.col("source_file").isNotNull()
                               & ((F.col("rows_paired") + F.col("only_in_original")) > 0))
    return per_file.select("source_file", F.col("original").alias("original_file"), "rows_paired",
                           "rows_differing", "only_in_reupload", "only_in_original")


def station_registry_gaps(stations: DataFrame, uploads: DataFrame, raw: DataFrame) -> DataFrame:
    """Stations that send data but are not registered ('unregistered') and
    registered stations without any landed row ('silent')."""
    readings = raw.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"))
    files = uploads.groupBy("station_id").agg(F.count(F.lit(1)).alias("files"))
    reg = stations.select("station_id", "station_code", F.lit(True).alias("_registered"))
    seen = readings.join(files, "station_id", "full")
    j = seen.join(reg, "station_id", "full")
    issue = (F.when(F.col("_registered").isNull(), F.lit("unregistered"))
             .when(F.col("readings").isNull(), F.lit("silent")))
    return j.select(
        "station_id", issue.alias("issue"), "station_code",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
    ).filter(F.col("issue").isNotNull())
