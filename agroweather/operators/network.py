"""Stations compared with the rest of the network: level shifts of sensors and
clocks that are hours off.

Both need, for every station, the median of all others at the same time.  That
median only depends on the few values in the middle and on which side of them
the station's own value lies.  So each time's middle is looked up once, from
counts of rounded values, and no task ever sorts the whole network.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import agroweather
from agroweather.functions.calendar import month_start
from agroweather.operators.rolling import by
from agroweather.session import ship_package

# Values are first counted in steps of this size.
STEP = 0.1


def middle_values(rows: DataFrame, keys, value: str) -> DataFrame:
    """Per ``keys`` the number of values ``n`` and ``middle``, the values at
    places n // 2 to n // 2 + 2 in ascending order, counted from 1 (fewer at
    the ends; place 0 is NULL)."""
    keys = list(keys)
    rows = rows.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"), F.floor(F.col(value) / STEP).alias("step"))
    steps = rows.groupBy(*keys, "step").agg(F.count(F.lit(1)).alias("in_step"))
    in_order = by(keys, "step")
    steps = steps.withColumn("up_to", F.sum("in_step").over(in_order))
    steps = steps.withColumn("n", F.max("up_to").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    first = F.floor(F.col("n") / 2)
    holds_middle = (F.col("up_to") >= first) & (F.col("up_to") - F.col("in_step") < first + 3)
    steps = steps.filter(holds_middle).withColumn("before", F.col("up_to") - F.col("in_step"))
    place = F.col("before") + F.row_number().over(by([*keys, "step"], "v"))
    near = rows.join(steps, [*keys, "step"]).withColumn("place", place - first)
    at = [F.max(F.when(F.col("place") == i, F.col("v"))).alias(f"v{i}") for i in range(3)]
    return near.groupBy(*keys).agg(F.max("n").alias("n"), *at).select(*keys, "n", F.array("v0", "v1", "v2").alias("middle"))


def median_of_others(own, n="n", middle="middle") -> Column:
    """The median of all values but ``own``, from :func:`middle_values`; of all
    values where ``own`` is NULL, and NULL where there is no other."""
    own, n, middle = F.col(own), F.col(n), F.col(middle)
    # Without its own value, every value from there on moves up one place.
    other = lambda i: F.when(own <= middle[i], middle[i + 1]).otherwise(middle[i])
    odd = n % 2 == 1
    without = F.when(n == 1, None).when(odd, (other(0) + other(1)) / 2).otherwise(other(0))
    return F.when(own.isNotNull(), without).when(odd, middle[1]).otherwise((middle[0] + middle[1]) / 2)


def shifts_of_series(q: np.ndarray, least_days: int, least_t: float, least_shift: float) -> list[tuple[int, int, int]]:
    """(start, split, end) of every split of a series at a jump of its level."""
    found, open_ = [], [(0, len(q))]
    while open_:
        start, end = open_.pop()
        part = q[start:end]
        n = len(part)
        if n < 2 * least_days or not part.std() > 0:
            continue
        sums = np.cumsum((part - part.mean()) / part.std())
        k = np.arange(least_days, n - least_days + 1)
        t = sums[k - 1] ** 2 / k + (sums[-1] - sums[k - 1]) ** 2 / (n - k)
        best = int(t.argmax())
        at = start + int(k[best])
        if t[best] > least_t and abs(q[at:end].mean() - q[start:at].mean()) >= least_shift:
            found.append((start, at, end))
            open_ += [(start, at), (at, end)]
    return found


def sensor_level_shifts(days: DataFrame, least_days: int = 30, least_t: float = 20.0, least_shift_c: float = 1.0) -> DataFrame:
    """The days on which a station's mean temperature jumps against the median
    of the other stations.

    ``days`` holds one row per station and day with temp_mean_c.  A series
    splits where the squared standard scores of its two parts' means, weighted
    by their days, are greatest, and its parts are searched again.  A group is
    one station's days, a few thousand at most."""
    ship_package(days.sparkSession, agroweather)
    days = days.filter(F.col("temp_mean_c").isNotNull()).select("station_id", "day", "temp_mean_c")
    departures = days.join(middle_values(days, ["day"], "temp_mean_c"), "day").select(
        "station_id", "day", (F.col("temp_mean_c") - median_of_others("temp_mean_c")).alias("q")).filter("q IS NOT NULL")

    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        q, day = series["q"].to_numpy(), series["day"].to_numpy()
        rows = [(series["station_id"].iloc[0], day[at], q[start:at].mean(), q[at:end].mean())
                for start, at, end in shifts_of_series(q, least_days, least_t, least_shift_c)]
        return pd.DataFrame(rows, columns=["station_id", "shift_day", "before_c", "after_c"])

    found = departures.groupBy("station_id").applyInPandas(
        split, "station_id long, shift_day date, before_c double, after_c double")
    return found.withColumn("shift_c", F.col("after_c") - F.col("before_c"))


def _correlation(x: Column, y: Column) -> Column:
    """Pearson's correlation over rows that have both, NULL if one is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def station_clock_offsets(hourly: DataFrame, furthest: int = 12, least_pairs: int = 240) -> DataFrame:
    """Per station and month the number of hours by which its temperatures run
    behind those of the network, where their correlation is highest.

    ``hourly`` holds station_id, day, hour and temp_c, one row per clock hour,
    and should be a stored table, as it is read several times.  Only months in
    which every shift has enough pairs and neither side is constant count."""
    clock = F.unix_date("day").cast("long") * 24 + F.col("hour")
    hourly = hourly.filter(F.col("temp_c").isNotNull()).select("station_id", clock.alias("at"), "temp_c")
    # Every hour of a station's months, and of the half day around them, so a
    # shift by hours is a shift by rows.
    months = hourly.groupBy("station_id", month_start(F.date_from_unix_date((F.col("at") / 24).cast("int"))).alias("month")).agg(
        F.count(F.lit(1)).alias("own_hours")).filter(F.col("own_hours") >= least_pairs)
    first, last = F.unix_date("month") * 24, F.unix_date(F.add_months("month", 1)) * 24
    hours = months.select("station_id", "month", F.explode(F.sequence(
        (first - furthest).cast("long"), (last + furthest - 1).cast("long"))).alias("at"), first.alias("first"), last.alias("last"))
    rows = hours.join(hourly, ["station_id", "at"], "left").join(middle_values(hourly, ["at"], "temp_c"), "at", "left")
    inside = (F.col("at") >= F.col("first")) & (F.col("at") < F.col("last"))
    rows = rows.select("station_id", "month", "at", F.when(inside, F.col("temp_c")).alias("own"),
                       median_of_others("temp_c").alias("network"))
    in_order = by(["station_id", "month"], "at")
    shifts = range(-furthest, furthest + 1)
    rows = rows.select("station_id", "month", "own", *[
        F.when(F.col("own").isNotNull(), F.lag("network", s).over(in_order)).alias(f"n{s + furthest}") for s in shifts])
    both = [F.struct(_correlation(F.col("own"), F.col(f"n{s + furthest}")).alias("correlation"), F.lit(-abs(s)).alias("closeness"),
                     F.lit(-s).alias("earliness"), F.lit(s).alias("shift")) for s in shifts]
    found = rows.groupBy("station_id", "month").agg(
        F.least(*[F.count(f"n{s + furthest}") for s in shifts]).alias("pairs"), F.array(*both).alias("tried"))
    sound = F.forall("tried", lambda t: t["correlation"].isNotNull())
    best = F.array_max("tried")
    return found.filter((F.col("pairs") >= least_pairs) & sound).select(
        "station_id", "month", best["shift"].alias("offset_hours"), best["correlation"].alias("correlation"),
        F.col("tried")[furthest]["correlation"].alias("correlation_unshifted"))
