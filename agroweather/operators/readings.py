"""Landed workbook rows to typed readings.

A reading is one distinct (source_file, row_no): a retried load lands the same
rows twice and they count once.  A workbook uploaded again comes back as
``name (1).xlsx`` with the same rows and is skipped.  Rows whose time cannot
be read are left out (and listed by :func:`bad_cells`).

At scale the deduplication is the only full shuffle of reading rows.  It runs
after cleaning, so it moves doubles rather than the landed text, and it places
blocks of successive rows of a workbook, which spread evenly even when one
station sends a large share of all rows.  A day's readings mostly stay together,
so later aggregates find them in one task.  Nearly all (source_file, row_no)
occur once, so rows are placed before copies are dropped: looking for copies
earlier would find few and hold every row of a file split in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.cleaning import decimal_value, finite, parse_reading_time, time_value, unicode_trim, unitless
from agroweather.functions.measures import rain_depth, solar_energy, thermal_for
from agroweather.session import shuffle_partitions

REUPLOAD_SUFFIX = " (1).xlsx"
# Successive rows of a workbook that are placed together: some ten days.
BLOCK_ROWS = 1024

# Cleaned measure, landed column, unit text removed, extra units removed first
# when units are lenient.  The solar cell is read twice: lower-case unit for
# the irradiance mean, upper-case unit for the energy estimate.
MEASURE_RULES = (
    ("temp_c", "temperature", "°C", ()),
    ("humidity_pct", "humidity", "%", ()),
    ("rain_accum_mm", "precip_accum", "mm", ()),
    ("solar_wm2", "solar_radiation", "w/m²", ()),
    ("wind_kmh", "wind_speed", "km/h", ()),
    ("rain_rate", "precip_rate", "mm", ("mm/hr",)),
    ("irradiance", "solar_radiation", "W/m²", ()),
)

MEASURES = ("temp_c", "humidity_pct", "rain_accum_mm", "solar_wm2", "wind_kmh", "rain_mm", "energy_whm2")

READING_COLUMNS = (
    "station_id", "source_file", "row_no", "ts",
    "temp_c", "humidity_pct", "rain_accum_mm", "solar_wm2", "wind_kmh",
    "rain_mm", "energy_whm2", "thermal_ch",
)


def is_reupload(source_file="source_file") -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return c.endswith(REUPLOAD_SUFFIX)


def original_file(source_file="source_file") -> Column:
    """Name of the workbook a re-upload copies (the name itself otherwise)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    stem = c.substr(F.lit(1), F.length(c) - F.lit(len(REUPLOAD_SUFFIX)))
    return F.when(is_reupload(c), F.concat(stem, F.lit(".xlsx"))).otherwise(c)


def without_copies(rows: DataFrame) -> DataFrame:
    """One row for each (source_file, row_no).  Copies stand side by side in a
    sorted partition, which takes less memory than a table of all its keys."""
    placed = rows.withColumn("_block", F.floor(F.col("row_no") / BLOCK_ROWS)).repartition(
        shuffle_partitions(rows.sparkSession), "_block", "source_file")
    copies = Window.partitionBy("row_no", "_block", "source_file").orderBy("row_no")
    return placed.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy", "_block")


def typed_rows(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG, keep=()) -> DataFrame:
    """Parse and clean every landed row (no filtering, no deduplication).

    Nearly all cells are readable once ordinary spaces are gone, so the costly
    removal of other white space is left to those that are not.

    Three projections: the cleaned text of each cell, then its number, then
    the finite check and the per-reading energies.  Each step reads the
    previous one's columns more than once, so Catalyst keeps the projections
    apart (all inside one codegen stage) and every cell is trimmed and parsed
    exactly once per row.
    """
    lenient = config.units == "lenient"
    h = config.interval_hours
    texts = raw.select(
        "station_id", "source_file", "row_no", *keep,
        F.trim("fecha").alias("ts"),
        *(F.trim(F.replace(unitless(column, unit, lenient=lenient, extra_units=extra), F.lit(","), F.lit("."))).alias(name)
          for name, column, unit, extra in MEASURE_RULES),
    )
    numbers = texts.select(
        "station_id", "source_file", "row_no", *keep,
        F.coalesce(time_value("ts"), parse_reading_time("ts")).alias("ts"),
        *(F.coalesce(decimal_value(name), decimal_value(unicode_trim(name))).alias(name) for name, _, _, _ in MEASURE_RULES),
    )
    typed = numbers.select(
        "station_id", "source_file", "row_no", *keep, "ts",
        finite("temp_c").alias("temp_c"),
        finite("humidity_pct").alias("humidity_pct"),
        finite("rain_accum_mm").alias("rain_accum_mm"),
        finite("solar_wm2").alias("solar_wm2"),
        finite("wind_kmh").alias("wind_kmh"),
        rain_depth(finite("rain_rate"), h).alias("rain_mm"),
        solar_energy(finite("irradiance"), h).alias("energy_whm2"),
    )
    return typed.withColumn("thermal_ch", thermal_for("temp_c", config))


def clean_readings(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG, keep=()) -> DataFrame:
    """One typed reading per distinct (source_file, row_no) of the first upload
    of each workbook, with a readable time.

    ``keep`` names extra landed columns to carry along (for example
    ``loaded_at``); copies are identical, so any copy's value is kept.
    """
    typed = typed_rows(raw.filter(~is_reupload("source_file")), config, keep).drop("thermal_ch")
    typed = typed.filter(F.col("ts").isNotNull())
    # Degree-hours follow from temperature, so they are derived after the
    # deduplication shuffle rather than carried through it.
    distinct = without_copies(typed)
    return distinct.withColumn("thermal_ch", thermal_for("temp_c", config)).select(*READING_COLUMNS, *keep)


def untimed_rows(raw: DataFrame) -> DataFrame:
    """Distinct landed rows that are no readings because their time is NULL or
    cannot be read."""
    return distinct_landed_rows(raw.filter(parse_reading_time("fecha").isNull()))


def distinct_landed_rows(raw: DataFrame, skip_reuploads: bool = True) -> DataFrame:
    """Landed rows with retried copies removed, text left as landed."""
    rows = raw.filter(~is_reupload("source_file")) if skip_reuploads else raw
    return without_copies(rows)


def clean_readings_first_load(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`clean_readings` plus ``first_loaded_at``, the earliest load of
    any copy of the reading.  Copies differ only in load time, so the readings
    the landing zone held at time T are exactly those whose first load is at
    or before T; one deduplication then serves every past load time."""
    typed = typed_rows(raw.filter(~is_reupload("source_file")), config, ("loaded_at",)).drop("thermal_ch")
    typed = typed.filter(F.col("ts").isNotNull())
    values = [c for c in READING_COLUMNS if c not in ("source_file", "row_no", "thermal_ch")]
    distinct = typed.groupBy("source_file", "row_no").agg(
        *[F.any_value(c).alias(c) for c in values], F.min("loaded_at").alias("first_loaded_at"))
    return distinct.withColumn("thermal_ch", thermal_for("temp_c", config)).select(*READING_COLUMNS, "first_loaded_at")
