"""Calendar expressions: days, Monday weeks and 52-week agricultural cycles.

A cycle of start year y begins on the first Monday on or after the anchor day
(18 July by default) of y and lasts ``cycle_weeks`` whole weeks, end excluded.
Starts fall 364 or 371 days apart, so a week can lie between two cycles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts) -> Column:
    """Calendar day of a zone-free reading time."""
    return _col(ts).cast("date")


def week_start(day) -> Column:
    """Monday of the Monday-to-Sunday week holding ``day``."""
    return F.trunc(_col(day), "week")


def month_start(day) -> Column:
    return F.trunc(_col(day), "month")


def cycle_start(year, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """First Monday on or after the anchor day of ``year``.

    ``next_day`` is strictly after its argument, so it starts from the day
    before the anchor.
    """
    anchor = F.make_date(_col(year), F.lit(config.anchor_month), F.lit(config.anchor_day))
    return F.next_day(F.date_sub(anchor, 1), "Mon")


def cycle_end(start, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """First day after the cycle (excluded)."""
    return F.date_add(_col(start), 7 * config.cycle_weeks)


def cycle_year(day, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Start year of the cycle holding ``day``, whether or not that year has
    readings; NULL for a day between two cycles."""
    d = _col(day)
    y = F.year(d)
    candidate = F.when(d >= cycle_start(y, config), y).otherwise(y - 1)
    return F.when(d < cycle_end(cycle_start(candidate, config), config), candidate).cast("int")


def cycle_week(day, start) -> Column:
    """Week of the cycle, from 1, for a day on or after ``start``."""
    return (F.floor(F.datediff(_col(day), _col(start)) / 7) + 1).cast("int")


def cycle_number(years_sorted, year) -> Column:
    """Rank of ``year`` among a station's sorted distinct years, NULL when the
    year has no readings."""
    pos = F.array_position(_col(years_sorted), _col(year))
    return F.when(pos > 0, pos).cast("long")


def wall_seconds(ts) -> Column:
    """Seconds on a zone-free clock since 1970.  Differences of these are right
    whatever the session's time zone, in hours that the zone skips too."""
    return (F.unix_date(day_of(ts)).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))
