"""The weekly summary as it stood at a past load time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.operators.daily import daily_aggregates, merged_daily
from agroweather.operators.readings import clean_readings_first_load
from agroweather.operators.weekly import WEEKLY_MEASURES, weekly_summary_of_days


def loaded_by(raw: DataFrame, as_of) -> DataFrame:
    """Landed rows whose load ran at or before ``as_of`` (zone-free text or
    datetime), as the landing zone held them then."""
    return raw.filter(F.col("loaded_at") <= F.lit(str(as_of)).cast("timestamp_ntz"))


def days_by_load(readings: DataFrame, as_of, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily aggregates in two parts: readings first loaded by ``as_of``
    (``held``) and later ones."""
    held = F.col("first_loaded_at") <= F.lit(str(as_of)).cast("timestamp_ntz")
    return daily_aggregates(readings.withColumn("held", held), [*keys, "held"], config)


def summary_as_of(days: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The weekly summary over the held part of ``days`` (see
    :func:`days_by_load`), with ``changed`` set where any figure differs from
    the summary over both parts.  Days without late readings have the same sums
    in both versions to the last bit, so weeks that late loads do not reach
    never count as changed."""
    keys = list(keys)
    then = weekly_summary_of_days(merged_daily(days.filter("held"), keys, config), keys, config)
    now = weekly_summary_of_days(merged_daily(days, keys, config), keys, config)
    now = now.select(*keys, "week_start", *[F.col(c).alias(f"_now_{c}") for c in WEEKLY_MEASURES])
    joined = then.join(now, [*keys, "week_start"], "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_now_{c}")) for c in WEEKLY_MEASURES])
    return joined.select(*keys, "week_start", *WEEKLY_MEASURES, (~same).alias("changed"))


def weekly_summary_as_of(raw: DataFrame, as_of, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`summary_as_of` straight from landed rows, as one lazy plan."""
    return summary_as_of(days_by_load(clean_readings_first_load(raw, config), as_of, keys, config), keys, config)
