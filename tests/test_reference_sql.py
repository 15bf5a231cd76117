"""Every job with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same

MODULES = [
    "tallyspark.plans.feeds",
    "tallyspark.plans.warehouse",
    "tallyspark.plans.rankings",
    "tallyspark.plans.statistics",
    "tallyspark.plans.loading",
    "tallyspark.plans.series",
    "tallyspark.plans.reports",
    "tallyspark.streaming.jobs",
]


def _cases():
    cases = []
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[:-4].lower(), None)
                if job is not None:
                    cases.append(pytest.param(job, getattr(module, attr), id=attr[:-4].lower()))
    return cases


CASES = _cases()


def test_every_job_module_has_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_reference_sql_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_reference_sql_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
