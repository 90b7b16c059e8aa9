"""The as-of summary equals the plain summary over the rows loaded by then,
with ``changed`` marking weeks whose figures differ from today's."""

import math

import pytest

from agroweather.operators.history import loaded_by, weekly_summary_as_of
from agroweather.operators.readings import clean_readings
from agroweather.operators.weekly import WEEKLY_MEASURES, weekly_climate_summary
from agroweather.sources import landed


def _rows(df):
    return {(r.station_id, r.week_start): tuple(r[c] for c in WEEKLY_MEASURES) for r in df.collect()}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("as_of", ["2021-01-01 00:00:00", "2022-07-01 00:00:00"])
def test_as_of_matches_summary_of_rows_loaded_by_then(spark, data_root, folder, as_of):
    raw = landed.readings_raw(spark, f"{data_root}/{folder}")
    then = _rows(weekly_climate_summary(clean_readings(loaded_by(raw, as_of))))
    now = _rows(weekly_climate_summary(clean_readings(raw)))
    got = {(r.station_id, r.week_start): r for r in weekly_summary_as_of(raw, as_of).collect()}
    assert set(got) == set(then)
    for key, expected in then.items():
        row = got[key]
        assert all(_same(row[c], v) for c, v in zip(WEEKLY_MEASURES, expected)), key
        changed = not all(_same(a, b) for a, b in zip(expected, now[key]))
        assert row.changed == changed, key


def test_stored_job_matches_lazy_plan(spark, data_root):
    from agroweather.plans import history as jobs

    folder = f"{data_root}/sf0.01"
    raw = landed.readings_raw(spark, folder)
    lazy = {(r.station_id, r.week_start): tuple(r) for r in weekly_summary_as_of(raw, jobs.DEFAULT_AS_OF).collect()}
    stored = {(r.station_id, r.week_start): tuple(r) for r in jobs.weekly_summary_as_of(spark, folder).collect()}
    assert lazy and set(lazy) == set(stored)
    for key, row in lazy.items():
        assert all(_same(a, b) for a, b in zip(row, stored[key])), key
