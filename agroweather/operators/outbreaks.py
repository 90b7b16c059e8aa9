"""Frost followed across the country: frost days of stations that lie close
together in space and time form one outbreak.

Stations are gathered in grid cubes much smaller than the reach of a link, so
all frost in one cube on one day belongs together, and cubes instead of
stations are linked.  Only where two cubes could be linked, but need not be,
and other links have not joined them yet, are single stations compared.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.measures import frost_day_flag
from agroweather.operators.components import connected_components
from agroweather.operators.neighbours import cube, distance_km, usable_places
from agroweather.session import new_run_dir
from agroweather.sources import sinks

# Cubes along the reach of a link; two places in one cube are at most 0.44
# reaches apart.
CUBES = 4


def cube_steps() -> tuple[list[tuple], list[tuple]]:
    """Steps from a cube to those all of whose places are within reach, and to
    those that may hold a place within reach."""
    sure, open_ = [], []
    for step in product(range(-CUBES - 1, CUBES + 2), repeat=3):
        farthest = sum((abs(s) + 1) ** 2 for s in step)
        nearest = sum(max(abs(s) - 1, 0) ** 2 for s in step)
        # Chords are a little shorter than ways on the globe, cubes a little
        # wider than planned: a margin of 1% covers both.
        if farthest < (0.99 * CUBES) ** 2:
            sure.append(step)
        elif nearest <= CUBES ** 2:
            open_.append(step)
    return sure, open_


def cube_pairs(cubes: DataFrame, steps: list[tuple]) -> DataFrame:
    """(cube, other) for cubes that are one of ``steps`` apart."""
    to = F.explode(F.array(*[F.struct(*[F.lit(s).alias(axis) for s, axis in zip(step, "xyz")]) for step in steps]))
    moved = cubes.select("cube", to.alias("step")).select("cube", F.struct(
        *[(F.col(f"cube.{axis}") + F.col(f"step.{axis}")).alias(axis) for axis in "xyz"]).alias("other"))
    return moved.join(cubes.withColumnRenamed("cube", "other"), "other")


def met(frosts: DataFrame, pairs: DataFrame, carried: str) -> DataFrame:
    """``frosts`` (one row per cube and day) with the ``carried`` column of
    frosts in paired cubes on the same or the next day, as ``other_<carried>``."""
    later = frosts.select(F.col("cube").alias("other"), F.col("day").alias("other_day"),
                          F.col(carried).alias(f"other_{carried}"))
    near = frosts.join(pairs, "cube").withColumn("other_day", F.explode(F.array("day", F.date_add("day", 1))))
    return near.join(later, ["other", "other_day"])


def _labelled(frosts: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """``frosts`` with ``column`` replaced by the smallest value that its links
    lead to."""
    found = connected_components(links, column, f"other_{column}").withColumnRenamed("vertex", column)
    return (frosts.join(found, column, "left")
            .withColumn(column, F.coalesce("component", column)).drop("component"))


def frost_outbreaks(days: DataFrame, stations: DataFrame, reach_km: float = 100.0,
                    config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per outbreak: the largest set of frost days that are linked,
    directly or through others.  Two are linked if their stations are the same
    or at most ``reach_km`` apart and their days the same or consecutive.

    ``days`` comes from ``field_days``.  Days without temperature have no
    frost.  Stations without valid coordinates and unconfigured loggers take no
    part.
    """
    spark = days.sparkSession

    def stored(rows: DataFrame, label: str) -> DataFrame:
        return spark.read.parquet(sinks.write_table(rows, new_run_dir(spark, label)))

    places = usable_places(stations).withColumn("cube", cube(reach_km / CUBES))
    frosts = days.filter(frost_day_flag("temp_min_c", config.frost_below_c)).select("station_id", "day", "temp_min_c")
    frosts = stored(frosts.join(places, "station_id"), "frosts")

    # An outbreak is named after its first day and that day's smallest station.
    cold = stored(frosts.groupBy("cube", "day").agg(F.min(F.struct("day", "station_id")).alias("outbreak")), "cold")
    cubes = cold.select("cube").distinct()
    sure, open_ = cube_steps()
    cold = stored(_labelled(cold, met(cold, cube_pairs(cubes, sure), "outbreak"), "outbreak"), "cold")

    # Cubes at the edge of the reach, if still apart: one close pair of
    # stations links them.
    apart = met(cold, cube_pairs(cubes, open_), "outbreak").filter("outbreak != other_outbreak")
    there = frosts.select(F.col("cube").alias("other"), F.col("day").alias("other_day"),
                          F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"))
    close = (apart.join(frosts.select("cube", "day", "latitude", "longitude"), ["cube", "day"])
             .join(there, ["other", "other_day"])
             .filter(distance_km("latitude", "longitude", "other_latitude", "other_longitude") <= reach_km))
    cold = _labelled(cold, close.select("outbreak", "other_outbreak"), "outbreak")

    return summary(stored(frosts.join(cold, ["cube", "day"]), "outbreaks"))


def summary(frosts: DataFrame) -> DataFrame:
    """Span, extent and lowest temperature of each outbreak.  Days and stations
    are added up first, so no task sees a whole outbreak."""
    daily = frosts.groupBy("outbreak", "day").agg(
        F.count(F.lit(1)).alias("station_days"), F.min("temp_min_c").alias("min_temp_c"),
        F.avg("latitude").alias("latitude"))
    spans = daily.groupBy("outbreak").agg(
        F.max("day").alias("last_day"), F.sum("station_days").alias("station_days"),
        F.min("min_temp_c").alias("min_temp_c"), F.min_by("latitude", "day").alias("start_latitude"),
        F.max_by("latitude", "day").alias("end_latitude"))
    members = frosts.select("outbreak", "station_id").distinct().groupBy("outbreak").agg(
        F.count(F.lit(1)).alias("stations"))
    return spans.join(members, "outbreak").select(
        F.col("outbreak.day").alias("first_day"), F.col("outbreak.station_id").alias("first_station"), "last_day",
        "stations", "station_days", "min_temp_c", "start_latitude", "end_latitude")
