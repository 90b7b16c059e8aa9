"""Sketch-based figures checked against exact answers computed here from
the same readings: quantile ranks within the promised rank error, distinct
station counts within the promised relative error."""

import bisect
import math
from collections import defaultdict
from datetime import timedelta

from agroweather.operators.climate import approx_daily_active_stations, approx_weekly_temperature_quantiles
from agroweather.plans.report import readings


def _monday(d):
    return d - timedelta(days=d.weekday())


def test_weekly_quantiles_within_rank_error(spark, sf001):
    rows = readings(spark, sf001).select("station_id", "ts", "temp_c").collect()
    weeks = defaultdict(list)
    for r in rows:
        if r.temp_c is not None:
            weeks[(r.station_id, _monday(r.ts.date()))].append(r.temp_c)
    for values in weeks.values():
        values.sort()
    got = approx_weekly_temperature_quantiles(readings(spark, sf001)).collect()
    assert {(r.station_id, r.week_start) for r in got} == set(weeks)
    for r in got:
        values = weeks[(r.station_id, r.week_start)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.temp_p10_c), (0.5, r.temp_p50_c), (0.9, r.temp_p90_c)):
            # 1-based ranks held by v; one rank of rounding on top of 1% of n,
            # since q * n need not be a whole rank.
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, (r, q)
            slack = 0.01 * n + 1
            assert lo - slack <= q * n <= hi + slack, (r.station_id, r.week_start, q, v, lo, hi, n)


def test_daily_active_stations_within_relative_error(spark, sf001):
    rows = readings(spark, sf001).select("station_id", "ts").collect()
    stations, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        day = r.ts.date()
        stations[day].add(r.station_id)
        counts[day] += 1
    got = approx_daily_active_stations(readings(spark, sf001)).collect()
    assert {r.day for r in got} == set(stations)
    close = 0
    for r in got:
        exact = len(stations[r.day])
        assert r.readings == counts[r.day]
        err = abs(r.approx_stations - exact) / exact
        assert err <= 0.15, (r.day, r.approx_stations, exact)
        close += err <= 0.05
    assert close >= math.ceil(0.95 * len(got))
