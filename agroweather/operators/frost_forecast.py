"""Chance of frost tomorrow, learned from past days.

The forecast for a day is how often frost followed nights as cold as the one
before, in the same month.  The model is a table of whole counts, at most one
row per month and degree, so it is the same however the data is partitioned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.functions.measures import frost_day_flag
from agroweather.operators.rolling import by

# Days of evidence that the month's share of frost weighs beside the days as
# cold as yesterday.
PRIOR_DAYS = 5


def day_pairs(days: DataFrame, keys=("station_id",), config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The day after each day with a temperature: its month, whether it brought
    frost (NULL if it has no temperature) and the whole degrees of the lowest
    temperature before it."""
    following = F.lead(F.struct("day", "temp_min_c")).over(by(list(keys), "day"))
    seen = days.filter(F.col("temp_min_c").isNotNull()).withColumn("following", following)
    tomorrow = F.date_add("day", 1)
    frost = F.when(F.col("following.day") == tomorrow, frost_day_flag("following.temp_min_c", config.frost_below_c))
    return seen.select(*keys, tomorrow.alias("day"), F.month(tomorrow).alias("month"),
                       F.floor("temp_min_c").alias("degrees_before"), frost.alias("is_frost"))


def next_day_frost_forecast(days: DataFrame, cutoff: date, keys=("station_id",),
                            config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecasts from ``cutoff`` on, for every day whose previous day has a
    temperature, by a model of the days before ``cutoff``.

    ``days`` holds one row per ``keys`` and day with temp_min_c, NULL where
    there is no plausible temperature.  A month without past days starts from
    an even chance.
    """
    pairs = day_pairs(days, keys, config)
    past = pairs.filter((F.col("day") < F.lit(cutoff)) & F.col("is_frost").isNotNull())
    alike = past.groupBy("month", "degrees_before").agg(
        F.count_if("is_frost").alias("frosts"), F.count(F.lit(1)).alias("nights"))
    months = alike.groupBy("month").agg(((F.sum("frosts") + 0.5) / (F.sum("nights") + 1)).alias("month_share"))
    asked = pairs.filter(F.col("day") >= F.lit(cutoff)).join(months, "month", "left").join(
        alike, ["month", "degrees_before"], "left")
    chance = ((F.coalesce("frosts", F.lit(0)) + PRIOR_DAYS * F.coalesce("month_share", F.lit(0.5)))
              / (F.coalesce("nights", F.lit(0)) + PRIOR_DAYS))
    return asked.select(*keys, "day", chance.alias("frost_probability"), "is_frost")
