"""Every job with reference SQL agrees with it when DuckDB runs the SQL over
the same tables: same columns, same rows, values equal within float noise."""

import pytest

from agroweather.plans import alerts, analysis, checks, field, history, oracles, report
from compare import diff

MODULES = (report, checks, analysis, field, history, alerts)


def _job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


JOBS = [n for n in oracles.job_names() if _job(n) is not None]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_sf001(spark, sf001, name):
    problems = diff(_job(name)(spark, sf001), sf001, name)
    assert not problems, "\n".join(problems)
