"""Frost alarms must not depend on the order in which loads land.  The landed
rows are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest

from agroweather.operators.readings import clean_readings
from agroweather.sources.landed import READINGS_RAW_SCHEMA
from agroweather.streaming import frost_alarm

START = datetime(2021, 6, 30, 18)


def alarms(rows):
    return sorted((r.station_id, r.cold_since, r.raised_at, r.cleared_at, r.lowest_c) for r in rows.select(
        "station_id", "cold_since", "raised_at", "cleared_at", "lowest_c").collect())


def test_alarm_limits(spark):
    def night(station, temps):
        return [(station, START + timedelta(minutes=m), t) for m, t in temps]

    rows = (night(1, [(0, 3.9), (60, 2.0), (60, 5.0), (120, 3.0), (121, 4.0)])  # two hours, then exactly 4 °C
            + night(2, [(0, 3.0), (60, 3.0), (119, 3.0), (179, 9.0)])  # too short
            + night(3, [(0, 3.0), (60, 3.0), (130, 3.0), (190, 1.0), (250, 1.0), (311, 9.0)])  # contact lost twice
            + night(4, [(0, 3.0), (30, -9999.0), (60, 3.0), (90, None), (120, 3.0)]))
    found = alarms(frost_alarm.frost_alarms(spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, temp_c double")))
    at = lambda m: START + timedelta(minutes=m)
    assert found == [(1, at(0), at(120), at(121), 2.0), (3, at(130), at(250), None, 1.0), (4, at(0), at(120), None, 3.0)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_loads_in_any_order_give_the_same_alarms(spark, tmp_path, order):
    random.seed(7)
    rows = [(s, START + timedelta(minutes=15 * i)) for s in (1, 2) for i in range(500) if random.random() < 0.9]
    parts = [[], [], []]
    for n, (s, ts) in enumerate(rows):
        temp = 3.5 + 4 * ((n // 37) % 3 - 1) + random.choice((0, 0, 0.6))
        parts[random.randrange(3)].append((s, "a.xlsx", n, str(ts), f"{temp:.1f}", None, None, None, None, None, START))
    parts = [spark.createDataFrame(p, READINGS_RAW_SCHEMA) for p in parts]
    for i in (*order, order[0]):
        frost_alarm.update_frost_alarms(spark, str(tmp_path), parts[i])
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    expected = alarms(frost_alarm.frost_alarms(clean_readings(everything)))
    assert alarms(frost_alarm.stored_alarms(spark, str(tmp_path))) == expected and expected
    told = [(r.station_id, r.cold_since, r.kind) for r in frost_alarm.notices(spark, str(tmp_path)).collect()]
    assert len(told) == len(set(told)) and {(s, since, "raised") for s, since, *_ in expected} <= set(told)
