"""Agricultural cycles per station.

Every calendar year present in a station's readings opens one cycle, and the
cycle's number is that year's rank among the station's years.  A year with
only January readings still takes a number, and older data arriving later
renumbers the cycles.  Days between two cycles, and days of a cycle whose start
year has no readings, get no cycle number.

The interval match "cycle_start <= day < cycle_end" becomes an equi-match:
the only cycle that can hold a day is the one of :func:`cycle_year`, so no
range join or broadcast of a calendar that grows with the station count is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.calendar import cycle_end, cycle_number, cycle_start, cycle_week, cycle_year
from agroweather.operators.rolling import by


def observed_years(days: DataFrame, keys=("station_id",), day: str = "day") -> DataFrame:
    """Distinct calendar years with readings, per ``keys``."""
    return days.select(*keys, F.year(day).alias("cycle_year")).distinct()


def cycle_calendar(days: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG, day: str = "day") -> DataFrame:
    """One cycle per ``keys`` and observed year: cycle_year, cycle (rank of the
    year, from 1), cycle_start and cycle_end (excluded)."""
    years = observed_years(days, keys, day)
    return years.select(
        *keys,
        "cycle_year",
        F.row_number().over(by(list(keys), "cycle_year")).cast("long").alias("cycle"),
        cycle_start("cycle_year", config).alias("cycle_start"),
    ).withColumn("cycle_end", cycle_end("cycle_start", config))


def with_cycles(daily: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG, day: str = "day") -> DataFrame:
    """Add cycle_year (start year of the cycle holding the day, readings or
    not), cycle (that year's rank among the keys' observed years), cycle_start
    and cycle_week (1 to 52), the last three NULL outside numbered cycles.

    ``daily`` must hold every observed day of each key: the set of observed
    years is gathered with a window over the key, which reuses the key
    partitioning of the surrounding windows instead of joining a calendar.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    years = F.array_sort(F.collect_set(F.year(day)).over(whole))
    out = daily.withColumn("cycle_year", cycle_year(day, config))
    out = out.withColumn("cycle", cycle_number(years, F.col("cycle_year")))
    out = out.withColumn("cycle_start", F.when(F.col("cycle").isNotNull(), cycle_start("cycle_year", config)))
    return out.withColumn("cycle_week", cycle_week(day, "cycle_start"))


def assign_cycle(days: DataFrame, calendar: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG, day: str = "day") -> DataFrame:
    """Left match of each row to the calendar cycle with
    cycle_start <= day < cycle_end, as an equi-join on (keys, cycle_year)."""
    keys = list(keys)
    left = days.withColumn("_cy", cycle_year(day, config))
    cal = calendar.select(*[F.col(k).alias(f"_cal_{k}") for k in keys],
                          F.col("cycle_year").alias("_cal_year"), "cycle", "cycle_start", "cycle_end")
    cond = [left[k].eqNullSafe(cal[f"_cal_{k}"]) for k in keys] + [left["_cy"] == cal["_cal_year"]]
    joined = left.join(cal, cond, "left")
    return joined.drop(*[f"_cal_{k}" for k in keys], "_cal_year", "_cy").withColumn(
        "cycle_week", cycle_week(day, "cycle_start"))
