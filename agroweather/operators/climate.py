"""Climate analyses built on the daily and weekly grains: spells, anomalies,
year-over-year cycle weeks, percentiles, hourly profiles and network views.

Every window here is keyed by station (or station and cycle week) over daily
or weekly rows, whose count per key is bounded by the calendar span.  Rankings
across stations filter ``row_number() <= k``, which Spark plans as a group
limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.calendar import cycle_start, cycle_week, cycle_year, day_of, week_start
from agroweather.functions.measures import sum_or_zero
from agroweather.operators.cycles import with_cycles
from agroweather.operators.rolling import by


def day_runs(days: DataFrame, keys, flag: str, min_days: int = 1, extra_aggs=()) -> DataFrame:
    """Maximal runs of consecutive calendar days where ``flag`` holds, per key.

    Flagged days minus their rank is constant within a run (gaps and
    islands); a missing day or an unflagged day ends the run.
    """
    keys = list(keys)
    flagged = days.filter(F.col(flag))
    island = F.unix_date("day") - F.row_number().over(by(keys, "day"))
    runs = flagged.withColumn("_island", island).groupBy(*keys, "_island").agg(
        F.min("day").alias("spell_start"), F.max("day").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("days"), *extra_aggs)
    return runs.filter(F.col("days") >= min_days).drop("_island")


def frost_spells(daily: DataFrame, keys=("station_id",)) -> DataFrame:
    """Runs of consecutive frost days with the lowest temperature of the run."""
    return day_runs(daily, keys, "is_frost", 1, [F.min("temp_min_c").alias("min_temp_c")])


def dry_spells(daily: DataFrame, keys=("station_id",), min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days without estimated rain."""
    return day_runs(daily.withColumn("_dry", F.col("rain_mm") == 0), keys, "_dry", min_days)


def weekly_temperature_anomalies(weekly: DataFrame, keys=("station_id",)) -> DataFrame:
    """Each week's mean temperature against the mean of the same cycle week in
    the key's other cycles (each week weighted equally).

    ``weekly`` holds keys, week_start, cycle_year, cycle_week and temp_mean_c.
    A key and cycle week has at most one row per cycle year, so the others
    are gathered in a bounded window and averaged without the row itself.
    """
    keys = list(keys)
    rows = weekly.filter(F.col("cycle_week").isNotNull() & F.col("temp_mean_c").isNotNull())
    group = F.collect_list(F.struct("cycle_year", "temp_mean_c")).over(Window.partitionBy(*keys, "cycle_week"))
    rows = rows.withColumn("_others", F.filter(group, lambda s: s["cycle_year"] != F.col("cycle_year")))
    n = F.size("_others")
    total = F.aggregate(F.col("_others"), F.lit(0.0), lambda acc, s: acc + s["temp_mean_c"])
    baseline = F.when(n > 0, total / n)
    return rows.select(*keys, "week_start", "cycle_year", "cycle_week", "temp_mean_c",
                       baseline.alias("baseline_c"), (F.col("temp_mean_c") - baseline).alias("anomaly_c"),
                       n.cast("long").alias("other_cycles"))


def cycle_week_year_over_year(daily: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per key, cycle year and cycle week: mean temperature, rain and
    degree-hours, beside the same cycle week one cycle year earlier."""
    keys = list(keys)
    d = daily.withColumn("cycle_year", cycle_year("day", config)).filter(F.col("cycle_year").isNotNull())
    d = d.withColumn("cycle_week", cycle_week("day", cycle_start("cycle_year", config)))
    wk = d.groupBy(*keys, "cycle_year", "cycle_week").agg(
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n")).alias("temp_mean_c"),
        F.sum("rain_mm").alias("rain_mm"), F.sum("thermal_ch").alias("thermal_ch"))
    w = by([*keys, "cycle_week"], "cycle_year")
    prev = F.lag(F.struct("cycle_year", "temp_mean_c", "rain_mm", "thermal_ch")).over(w)
    wk = wk.withColumn("_prev", F.when(prev["cycle_year"] == F.col("cycle_year") - 1, prev))
    return wk.select(
        *keys, "cycle_year", "cycle_week", "temp_mean_c", "rain_mm", "thermal_ch",
        F.col("_prev.temp_mean_c").alias("prev_temp_mean_c"),
        F.col("_prev.rain_mm").alias("prev_rain_mm"),
        F.col("_prev.thermal_ch").alias("prev_thermal_ch"),
        (F.col("rain_mm") - F.col("_prev.rain_mm")).alias("rain_change_mm"),
        (F.col("thermal_ch") - F.col("_prev.thermal_ch")).alias("thermal_change_ch"),
    )


def weekly_temperature_percentiles(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Exact, linearly interpolated 10th, 50th and 90th percentiles of the
    week's temperatures.  The aggregate keeps a value-to-count map, so its
    size follows the number of distinct temperatures, not of readings."""
    keys = list(keys)
    agg = readings.groupBy(*keys, week_start(day_of("ts")).alias("week_start")).agg(
        F.count("temp_c").alias("n_temp"), F.percentile("temp_c", [0.1, 0.5, 0.9]).alias("p"))
    return agg.select(*keys, "week_start", "n_temp",
                      F.col("p")[0].alias("p10_c"), F.col("p")[1].alias("p50_c"), F.col("p")[2].alias("p90_c"))


def approx_weekly_temperature_quantiles(readings: DataFrame, keys=("station_id",), accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles from a
    mergeable quantile sketch (rank error about 1 / accuracy)."""
    keys = list(keys)
    agg = readings.filter(F.col("temp_c").isNotNull()).groupBy(
        *keys, week_start(day_of("ts")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return agg.select(*keys, "week_start", "n", F.col("q")[0].alias("temp_p10_c"),
                      F.col("q")[1].alias("temp_p50_c"), F.col("q")[2].alias("temp_p90_c"))


def hourly_temperature_profile(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Mean temperature per key, calendar month and hour of day, all years."""
    keys = list(keys)
    agg = readings.filter(F.col("temp_c").isNotNull()).groupBy(
        *keys, F.month("ts").alias("month_of_year"), F.hour("ts").alias("hour_of_day")).agg(
        F.avg("temp_c").alias("temp_mean_c"), F.count(F.lit(1)).alias("temp_readings"))
    return agg.select(*keys, F.col("month_of_year").cast("int"), F.col("hour_of_day").cast("int"),
                      "temp_mean_c", "temp_readings")


def daily_sunshine_hours(readings: DataFrame, keys=("station_id",), hours: float = 0.25) -> DataFrame:
    """Hours of readings with positive irradiance per key and day."""
    keys = list(keys)
    agg = readings.groupBy(*keys, day_of("ts").alias("day")).agg(
        (F.count_if(F.col("solar_wm2") > 0) * F.lit(hours)).alias("sunshine_hours"))
    return agg.withColumn("is_sunny", F.col("sunshine_hours") > 0)


def coldest_station_daily(daily: DataFrame) -> DataFrame:
    """The station with the day's lowest temperature (smallest id on ties)
    and how many stations reported a temperature that day."""
    with_temp = daily.filter(F.col("temp_n") > 0)
    agg = with_temp.groupBy("day").agg(
        F.min(F.struct("temp_min_c", "station_id")).alias("m"),
        F.count(F.lit(1)).alias("stations_reporting"))
    return agg.select("day", F.col("m.station_id").alias("station_id"),
                      F.col("m.temp_min_c").alias("temp_min_c"), "stations_reporting")


def approx_daily_active_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per day and an estimate of distinct reporting stations from a
    mergeable HyperLogLog++ sketch."""
    return readings.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("station_id", rsd).alias("approx_stations"))


def top_k_per_group(df: DataFrame, group, order, k: int) -> DataFrame:
    """Rows ranked 1..k per group (ties already broken by ``order``)."""
    rank = F.row_number().over(by(list(group), *order))
    return df.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)


def top_energy_stations_weekly(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most estimated solar energy per week."""
    top = top_k_per_group(weekly, ["week_start"], [F.col("energy_whm2").desc(), F.col("station_id").asc()], k)
    return top.select("week_start", "rank", "station_id", "energy_whm2")


def chill_hours_by_cycle(readings: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG,
                         below_c: float = 7.0) -> DataFrame:
    """Hours below ``below_c`` per key and agricultural cycle: each reading
    colder than the threshold stands for ``interval_hours`` of chill.

    Cold readings are counted per key and day in the daily aggregate, the
    days take the report's cycle numbers, and days outside a numbered cycle
    are left out.
    """
    keys = list(keys)
    daily = readings.groupBy(*keys, day_of("ts").alias("day")).agg(
        F.count_if(F.col("temp_c") < F.lit(below_c)).alias("chill_readings"))
    days = with_cycles(daily, keys, config).filter(F.col("cycle").isNotNull())
    per_cycle = days.groupBy(*keys, "cycle", "cycle_start").agg(
        F.sum("chill_readings").alias("chill_readings"))
    return per_cycle.withColumn("chill_hours", F.col("chill_readings") * F.lit(config.interval_hours))
