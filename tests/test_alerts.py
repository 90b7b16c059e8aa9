"""Network comparisons, normals and similar weeks on readings made up for the
tests, against plain Python."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from agroweather.operators import network, normals, spells

DAYS = "station_id long, day date, temp_mean_c double"
HOURLY = "station_id long, day date, hour int, temp_c double"
READINGS = "station_id long, ts timestamp_ntz, temp_c double, rain_mm double"
START = date(2019, 11, 3)


def test_median_of_the_others(spark):
    random.seed(1)
    rows = [(g, s, random.choice([None, round(random.gauss(5, 2), 1), random.gauss(5, 0.01), -3.0]))
            for g in range(60) for s in range(random.randint(1, 9))]
    df = spark.createDataFrame(rows, "g int, s int, v double")
    found = df.join(network.middle_values(df, ["g"], "v"), "g", "left").withColumn("m", network.median_of_others("v"))
    for r in found.collect():
        others = [v for g, s, v in rows if g == r.g and s != r.s and v is not None]
        assert r.m == (pytest.approx(statistics.median(others)) if others else None)


def test_level_shifts_are_found_where_they_were_made(spark):
    random.seed(2)
    rows = []
    for s in range(6):
        for i in range(500):
            moved = 3.0 * (s == 1 and i >= 200) - 2.5 * (s == 1 and i >= 350) + 0.4 * (s == 2 and i > 250)
            rows.append((s, START + timedelta(i), 15 + 8 * math.sin(i / 58) + random.gauss(0, 0.5) + moved))
    rows += [(9, START, 1.0), (3, START + timedelta(900), None)]
    found = sorted(network.sensor_level_shifts(spark.createDataFrame(rows, DAYS)).collect())
    assert [(r.station_id, r.shift_day) for r in found] == [(1, START + timedelta(200)), (1, START + timedelta(350))]
    assert found[0].shift_c > 1 and found[1].shift_c < -2
    assert all(r.shift_c == r.after_c - r.before_c for r in found)


def test_clock_offsets_of_fast_and_slow_loggers(spark):
    random.seed(3)
    clocks = {1: 0, 2: 0, 3: 3, 4: -5, 5: 0}
    rows = []
    for s, fast in clocks.items():
        for i in range(24 * 80):
            true = i - fast  # what the sun does when this logger's clock shows hour i
            if random.random() < 0.9:
                rows.append((s, START + timedelta(i // 24), i % 24,
                             10 + 7 * math.sin(true / 24 * 2 * math.pi) + 3 * math.sin(true / 40) + random.gauss(0, 0.2)))
    rows += [(6, START + timedelta(i // 24), i % 24, 7.0) for i in range(24 * 60)]  # constant
    found = network.station_clock_offsets(spark.createDataFrame(rows, HOURLY)).collect()
    assert {r.station_id for r in found} == set(clocks)
    for r in found:
        assert r.offset_hours == clocks[r.station_id] and r.correlation >= r.correlation_unshifted
    assert {r.month for r in found if r.station_id == 1} == {date(2019, 11, 1), date(2019, 12, 1), date(2020, 1, 1)}


def test_normals_are_the_least_squares_curve(spark):
    random.seed(4)
    rows = [(1, START + timedelta(i), 12 + 6 * math.cos(i / 58) + random.gauss(0, 2)) for i in range(0, 1000, 3)]
    rows += [(2, START + timedelta(i), 5.0) for i in range(200)]  # not all months
    found = sorted(normals.seasonal_temperature_normals(spark.createDataFrame(rows, DAYS)).collect(), key=lambda r: r.day_of_year)

    def terms(j):
        w = 2 * math.pi * j / 365.25
        return [1, math.cos(w), math.sin(w), math.cos(2 * w), math.sin(2 * w)]

    own = rows[:-200]
    x, y = np.array([terms(d.timetuple().tm_yday) for _, d, _ in own]), np.array([t for *_, t in own])
    curve = np.linalg.lstsq(x, y, rcond=None)[0]
    assert len(found) == 366 and {r.station_id for r in found} == {1} and found[0].days == len(own)
    assert [r.normal_c for r in found] == pytest.approx([float(np.dot(terms(j), curve)) for j in range(1, 367)])
    assert found[0].spread_c == pytest.approx(float(np.sqrt(((y - x @ curve) ** 2).mean())))


def test_percentiles_around_each_calendar_day(spark):
    random.seed(5)
    days = [date(2019, 12, 20) + timedelta(i) for i in range(0, 900, 2) if i % 100 < 70]
    rows = [(1, datetime(d.year, d.month, d.day, h), round(random.gauss(10, 5), 1), 0.0) for d in days for h in range(0, 24, 5)]
    rows += [(1, datetime(2020, 2, 29, 12), -9999.0, 0.0), (2, datetime(2020, 2, 14, 12), 3.0, 0.0), (3, datetime(2021, 6, 1), None, 0.0)]
    sketches = normals.temperature_sketches(spark.createDataFrame(rows, READINGS))
    found = {(r.station_id, r.month_of_year, r.day_of_month): r for r in normals.calendar_day_percentiles(sketches).collect()}
    near = defaultdict(list)
    for s, ts, t, _ in rows:
        if t is not None and t > -40:
            for i in range(-15, 16):
                d = ts.date() + timedelta(i)
                near[s, d.month, d.day].append(t)
    near = {k: sorted(v) for k, v in near.items() if k[1:] != (2, 29)}
    assert found.keys() == near.keys()
    for key, values in near.items():
        r, n = found[key], len(values)
        assert r.n == n
        for q, value in ((0.1, r.p10_c), (0.5, r.p50_c), (0.9, r.p90_c)):
            places = [i for i, v in enumerate(values, 1) if v == value]
            assert places and min(abs(p - q * n) for p in places) <= 0.01 * n + 1


def test_similar_weeks_share_no_day(spark):
    random.seed(6)
    days = [START + timedelta(i) for i in range(150) if i != 60]
    temps = {d: [10 + random.gauss(0, 3) + 5 * math.sin(h / 4) for h in range(24)] for d in days}
    rows = [(1, d, h, t) for d, ts in temps.items() for h, t in enumerate(ts) if (d, h) != (days[30], 7)]
    rows += [(1, START + timedelta(151), 3, -1.0), (2, START, 1, 1.0)]
    found = normals.similar_past_weeks(spark.createDataFrame(rows, HOURLY)).collect()

    whole = {d for d in days if d != days[30]}
    starts = [d for d in days if all(d + timedelta(i) in whole for i in range(7))]
    latest = max(starts)
    far = lambda a, b: math.sqrt(sum((x - y) ** 2 for i in range(7) for x, y in zip(temps[a + timedelta(i)], temps[b + timedelta(i)])) / 168)
    left = sorted((far(latest, d), -d.toordinal(), d) for d in starts if d + timedelta(6) < latest)
    chosen = []
    for difference, _, d in left:
        if len(chosen) < 5 and all(abs((d - c).days) >= 7 for _, c in chosen):
            chosen.append((difference, d))
    assert [(r.match_no, r.latest_start, r.match_start) for r in found] == [(i, latest, d) for i, (_, d) in enumerate(chosen, 1)]
    for r, (difference, d) in zip(found, chosen):
        after = [t for s, day, _, t in rows if s == 1 and day == d + timedelta(7)]
        assert r.difference_c == pytest.approx(difference) and r.next_day_min_c == (min(after) if after else None)


def test_a_pause_of_exactly_six_hours_joins(spark):
    noon = datetime(2021, 7, 1, 12)
    rows = [(1, noon, 0.0, 1.0), (1, noon + timedelta(hours=6), 0.0, 2.0), (1, noon + timedelta(hours=12, seconds=1), 0.0, 2.0),
            (1, noon + timedelta(hours=12, seconds=1), 0.0, 0.5), (1, noon + timedelta(hours=13), 0.0, 0.0),
            (1, noon + timedelta(hours=14), 0.0, 51.0), (1, noon + timedelta(hours=15), 0.0, None), (2, noon, 0.0, None)]
    found = sorted(spells.rain_events(spark.createDataFrame(rows, READINGS)).collect())
    second = noon + timedelta(hours=12, seconds=1)
    assert [tuple(r) for r in found] == [(1, noon, noon + timedelta(hours=6), 2, 3.0, 8.0, noon + timedelta(hours=6)),
                                         (1, second, second, 2, 2.5, 8.0, second)]
