"""Frost outbreaks against a search over all pairs of station-days."""

import math
import random
from datetime import date, timedelta

import pytest

from agroweather.operators import field, outbreaks
from agroweather.plans import alerts
from agroweather.plans.report import readings

DAYS = "station_id long, day date, temp_min_c double"
STATIONS = "station_id long, station_code string, latitude double, longitude double"


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def by_all_pairs(days, stations):
    place = {s: (lat, lon) for s, code, lat, lon in stations
             if code != "EM-000000" and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180}
    cold = {(d, s): t for s, d, t in days if t is not None and t < 4 and s in place}
    near = {s: [o for o in place if o == s or km(place[s], place[o]) <= 100] for s in place}
    left, found = set(cold), []
    while left:
        group, ahead = set(), [left.pop()]
        while ahead:
            day, station = now = ahead.pop()
            group.add(now)
            linked = {(day + timedelta(k), o) for k in (-1, 0, 1) for o in near[station]} & left
            left -= linked
            ahead += linked
        first, last = min(group), max(group)

        def latitude(on):
            rows = [place[s][0] for d, s in group if d == on]
            return round(sum(rows) / len(rows), 9)

        found.append((*first, last[0], len({s for _, s in group}), len(group), min(cold[g] for g in group),
                      latitude(first[0]), latitude(last[0])))
    return sorted(found)


def rows_of(result):
    return sorted((*r[:6], round(r[6], 9), round(r[7], 9)) for r in result.collect())


def test_outbreaks_of_scattered_stations(spark):
    chance = random.Random(3)
    stations = [(i, f"EM-{i + 1}", chance.uniform(-40, -34), chance.uniform(-74, -69)) for i in range(60)]
    # Across the date line, at a pole, without coordinates, and unconfigured.
    stations += [(100, "a", 10.0, 179.9), (101, "b", 10.0, -179.9), (102, "c", 90.0, 0.0), (103, "d", 89.5, 170.0),
                 (104, "e", None, 1.0), (105, "f", 95.0, 1.0), (106, "EM-000000", 10.0, 179.9)]
    days = [(s[0], date(2022, 6, 1) + timedelta(d), chance.choice([3.9, -2.0]) if chance.random() < 0.12 else
             chance.choice([4.0, 9.0, None])) for s in stations for d in range(40)]
    got = outbreaks.frost_outbreaks(spark.createDataFrame(days, DAYS), spark.createDataFrame(stations, STATIONS))
    want = by_all_pairs(days, stations)
    assert len(want) > 20 and max(r[3] for r in want) > 3
    assert rows_of(got) == want


def test_no_days_make_no_outbreaks(spark):
    assert outbreaks.frost_outbreaks(spark.createDataFrame([], DAYS), spark.createDataFrame([], STATIONS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outbreaks_of_the_landed_readings(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    days = field.field_days(readings(spark, folder)).select("station_id", "day", "temp_min_c").collect()
    stations = spark.read.parquet(f"{folder}/stations.parquet").select("station_id", "station_code", "latitude", "longitude")
    assert rows_of(alerts.frost_outbreaks(spark, folder)) == by_all_pairs(days, stations.collect())
