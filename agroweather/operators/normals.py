"""What is normal for a station or region: yearly temperature curves,
percentiles around each calendar day, heavy rain, and past weeks like the
latest one."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import agroweather
from agroweather.functions.calendar import day_of, wall_seconds
from agroweather.operators.field import RAIN_RANGE_MM, TEMPERATURE_RANGE_C, within
from agroweather.operators.rolling import by
from agroweather.session import ship_package, shuffle_partitions

# Size of the quantile sketches: rank errors stay near 0.3%.
SKETCH = 1000


def yearly_terms(day_of_year: Column) -> list[Column]:
    """The constant, the yearly and the half-yearly wave on a day."""
    w = day_of_year * (2 * math.pi / 365.25)
    return [F.lit(1.0), F.cos(w), F.sin(w), F.cos(2 * w), F.sin(2 * w)]


def seasonal_temperature_normals(days: DataFrame) -> DataFrame:
    """A smooth yearly curve through each station's daily mean temperatures, by
    least squares, for stations with days in all twelve months.

    ``days`` holds one row per station and day with temp_mean_c.  The products
    that determine the curve add up across the cluster; only one row per
    station reaches Python."""
    ship_package(days.sparkSession, agroweather)
    terms = yearly_terms(F.dayofyear("day"))
    seen = days.filter(F.col("temp_mean_c").isNotNull()).select(
        "station_id", F.month("day").alias("month"), F.col("temp_mean_c").alias("y"),
        *[t.alias(f"t{i}") for i, t in enumerate(terms)])
    products = [F.array(*[F.sum(F.col(f"t{i}") * F.col(f"t{j}")) for j in range(5)]) for i in range(5)]
    stations = seen.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days"), F.bit_or(F.expr("shiftleft(1, month - 1)")).alias("months"),
        F.array(*products).alias("products"), F.array(*[F.sum(F.col(f"t{i}") * F.col("y")) for i in range(5)]).alias("with_y"),
        F.sum(F.col("y") * F.col("y")).alias("squares")).filter(f"months = {(1 << 12) - 1}").drop("months")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                a = np.array([[list(r) for r in m] for m in rows["products"]])
                b = np.array([list(v) for v in rows["with_y"]])
                curve = np.linalg.solve(a, b[:, :, None])[:, :, 0]
                left = rows["squares"].to_numpy() - (curve * b).sum(axis=1)
                yield pd.DataFrame({"station_id": rows["station_id"], "curve": list(curve),
                                    "spread_c": np.sqrt(np.maximum(left / rows["days"].to_numpy(), 0)), "days": rows["days"]})

    fitted = stations.mapInPandas(fit, "station_id long, curve array<double>, spread_c double, days long")
    each = fitted.withColumn("day_of_year", F.explode(F.sequence(F.lit(1), F.lit(366))))
    normal = sum(F.col("curve")[i] * t for i, t in enumerate(yearly_terms(F.col("day_of_year"))))
    return each.select("station_id", "day_of_year", normal.alias("normal_c"), "spread_c", "days")


def temperature_sketches(readings: DataFrame) -> DataFrame:
    """(station_id, day, n, sketch): how a day's plausible temperatures are
    distributed, in a form that adds up with other days."""
    seen = readings.withColumn("temp_c", within("temp_c", TEMPERATURE_RANGE_C)).filter("temp_c IS NOT NULL")
    return seen.groupBy("station_id", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("temp_c", F.lit(SKETCH)).alias("sketch"))


def calendar_day_percentiles(sketches: DataFrame, around: int = 15) -> DataFrame:
    """The 10th, 50th and 90th temperature percentile within ``around`` days of
    each calendar day, over all years.

    Years are first added up, leap years and common ones apart, since the days
    around the end of February differ.  So a station brings two calendars of
    sketches, whatever its past, and a window merges those of a month.
    29 February has no row but counts for the days around it."""
    leap = F.dayofyear(F.make_date(F.year("day"), F.lit(12), F.lit(31))) == 366
    year = F.when(leap, 2004).otherwise(2001)
    dates = sketches.groupBy("station_id", year.alias("year"), F.make_date(year, F.month("day"), F.dayofmonth("day")).alias("date")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
    # The calendar closes on itself, so its ends stand on both sides.
    length = F.when(F.col("year") == 2004, 366).otherwise(365)
    turns = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("turn")
    place = F.dayofyear("date") + F.col("turn") * F.col("length")
    dates = dates.select("*", length.alias("length"), turns).withColumn("place", place).filter(
        (F.col("place") > -around) & (F.col("place") <= F.col("length") + around))
    dates = dates.select("station_id", "year", "place", "n", "sketch")
    # A day may have values around it and none of its own.
    days = dates.select("station_id", "year").distinct().withColumn("place", F.explode(F.sequence(
        F.lit(1), F.when(F.col("year") == 2004, 366).otherwise(365))))
    asked = days.withColumns({"n": F.lit(None).cast("long"), "sketch": F.lit(None).cast("binary"), "asked": F.lit(True)})
    near = by(["station_id", "year"], "place").rangeBetween(-around, around)
    found = dates.withColumn("asked", F.lit(False)).unionByName(asked).withColumns({
        "total": F.sum("n").over(near), "merged": F.kll_merge_agg_double("sketch", F.lit(SKETCH)).over(near)})
    day = F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("place") - 1)
    found = found.filter("asked AND total > 0").withColumn("date", day).groupBy(
        "station_id", F.month("date").alias("month_of_year"), F.dayofmonth("date").alias("day_of_month")).agg(
        F.sum("total").alias("n"), F.kll_merge_agg_double("merged", F.lit(SKETCH)).alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return found.filter("NOT (month_of_year = 2 AND day_of_month = 29)").select(
        "station_id", "month_of_year", "day_of_month", "n",
        *[quantile(q).alias(f"p{int(q * 100)}_c") for q in (0.1, 0.5, 0.9)])


def yearly_rain_maxima(readings: DataFrame, hours=(1, 6, 24), least_days: int = 300) -> DataFrame:
    """(station_id, year, duration_h, most_mm): the greatest rain that fell in
    so many hours, for years with rain readings on ``least_days`` days.

    Sums run along each station's months, and every month also holds the last
    readings before it, so no task orders a whole station."""
    rain = within("rain_mm", RAIN_RANGE_MM)
    times = readings.filter(rain.isNotNull()).groupBy("station_id", "ts").agg(F.max(rain).alias("mm"))
    covered = times.groupBy("station_id", F.year("ts").alias("year")).agg(
        F.count_distinct(day_of("ts")).alias("days")).filter(F.col("days") >= least_days).drop("days")
    month, later = (F.date_trunc("month", t) for t in (F.col("ts"), F.col("ts") + F.make_dt_interval(hours=F.lit(max(hours)))))
    times = times.select("station_id", "ts", "mm", month.alias("own"), F.explode(F.array_distinct(
        F.array(month, later))).alias("month")).withColumn("second", wall_seconds("ts"))
    times = times.repartition(shuffle_partitions(readings.sparkSession), "station_id", "month")
    in_order = by(["station_id", "month"], "second")
    sums = times.select("station_id", F.year("ts").alias("year"), (F.col("own") == F.col("month")).alias("counts"), *[
        F.sum("mm").over(in_order.rangeBetween(1 - h * 3600, 0)).alias(str(h)) for h in hours])
    most = sums.filter("counts").groupBy("station_id", "year").agg(*[F.max(str(h)).alias(str(h)) for h in hours])
    most = most.join(covered, ["station_id", "year"]).unpivot(
        ["station_id", "year"], [str(h) for h in hours], "duration_h", "most_mm")
    return most.withColumn("duration_h", F.col("duration_h").cast("int"))


def heavy_rain_return_levels(maxima: DataFrame, stations: DataFrame, years=(2, 10, 50), least: int = 5) -> DataFrame:
    """The rain to expect once in so many ``years`` in each region, from a
    Gumbel distribution with the mean and deviation of its yearly maxima."""
    regions = stations.filter(F.col("region_code").isNotNull()).select("station_id", "region_code")
    pooled = maxima.join(regions, "station_id").groupBy("region_code", "duration_h").agg(
        F.count(F.lit(1)).alias("station_years"), F.avg("most_mm").alias("mean"), F.stddev_samp("most_mm").alias("deviation"))
    each = pooled.filter(F.col("station_years") >= least).withColumn("return_years", F.explode(F.array(*map(F.lit, years))))
    scale = F.col("deviation") * (math.sqrt(6) / math.pi)
    level = F.col("mean") - 0.5772157 * scale - scale * F.log(-F.log(1 - 1 / F.col("return_years")))
    return each.select("region_code", "duration_h", "return_years", "station_years", level.alias("depth_mm"))


def similar_past_weeks(hourly: DataFrame, matches: int = 5) -> DataFrame:
    """For each station's latest seven complete days, the past weeks that ran
    most like them, none sharing a day with a better one.

    ``hourly`` holds station_id, day, hour and temp_c.  Each day is compared
    with the seven days of the latest week once, and a week adds up seven of
    these figures, so work grows with the days and not with pairs of weeks."""
    hours = F.array_sort(F.collect_list(F.when(F.col("temp_c").isNotNull(), F.struct("hour", "temp_c"))))
    days = hourly.groupBy("station_id", "day").agg(hours.alias("hours"), F.min("temp_c").alias("min_c"))
    days = days.select("station_id", "day", "min_c", F.when(F.size("hours") == 24, F.col("hours.temp_c")).alias("temps"))
    number, in_order = F.unix_date("day"), by(["station_id"], F.unix_date("day"))
    week = in_order.rangeBetween(0, 6)
    days = days.withColumns({"whole": F.count("temps").over(week) == 7, "week": F.collect_list("temps").over(week),
                             "min_after": F.min("min_c").over(in_order.rangeBetween(7, 7))})
    latest = days.filter("whole").groupBy("station_id").agg(F.max_by(F.struct("day", "week"), "day").alias("latest"))
    squares = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
    apart = F.transform("latest.week", lambda temps: squares(F.col("temps"), temps))
    past = days.join(latest, "station_id").select(
        "station_id", "day", "whole", "min_after", F.col("latest.day").alias("latest_start"), number.alias("at"),
        F.when(F.col("temps").isNotNull(), apart).alias("apart"))
    total = sum(F.max(F.col("apart")[i]).over(by(["station_id"], "at").rangeBetween(i, i)) for i in range(7))
    past = past.withColumn("total", total).filter(F.col("whole") & (F.date_add("day", 6) < F.col("latest_start")))
    # A chosen week rules out itself and six starts on each side, so the
    # matches are among the first 13 for each one before them, and one more.
    best_first = by(["station_id"], "total", F.desc("day"))
    past = past.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= 13 * (matches - 1) + 1)
    weeks = past.groupBy("station_id", "latest_start").agg(
        F.array_sort(F.collect_list(F.struct("place", "at", "day", "total", "min_after"))).alias("weeks"))
    free = lambda chosen, w: (F.size(chosen) < matches) & F.forall(chosen, lambda c: F.abs(c["at"] - w["at"]) >= 7)
    none = F.filter("weeks", lambda w: F.lit(False))
    chosen = F.aggregate("weeks", none, lambda c, w: F.when(free(c, w), F.array_append(c, w)).otherwise(c))
    found = weeks.select("station_id", "latest_start", F.posexplode(chosen).alias("position", "match"))
    return found.select("station_id", (F.col("position") + 1).alias("match_no"), "latest_start",
                        F.col("match.day").alias("match_start"), F.sqrt(F.col("match.total") / 168).alias("difference_c"),
                        F.col("match.min_after").alias("next_day_min_c"))
