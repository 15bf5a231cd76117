"""Incidence and case fatality rates on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyspark.plans import warehouse
from tallyspark.sources.tables import STORED_DDL


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, STORED_DDL[name]).repartition(3).write.parquet(
        f"{root}/{name}.parquet")


@pytest.fixture
def tables(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, "department", [(1, "Norte"), (2, "Sur"), (3, "Vacio")])
    _write(spark, root, "municipality", [
        (10, "Capital", 300_000, 1), (11, "Aldea", 100_000, 1),
        (20, "Puerto", None, 2),          # population unknown
        (30, "Desierto", 0, 3),           # population zero
    ])
    d = dt.date
    _write(spark, root, "daily_record", [
        (1, d(2020, 6, 1), 4, 0, 10), (2, d(2020, 6, 2), 4, 0, 10), (3, d(2020, 6, 30), 2, 0, 11),
        (4, d(2020, 7, 1), None, 0, 10),                       # null count
        (5, d(2020, 6, 5), 7, 0, 20), (6, d(2020, 6, 5), 3, 0, 30),
        (7, d(2020, 6, 5), 99, 5, None),                       # country-level fact
        (8, d(2020, 6, 6), 1, 0, 99),                          # unknown municipality
    ])
    return root


def test_rates_per_department_and_month(spark, tables):
    rows = {(r.department_id, r.month): r
            for r in warehouse.monthly_department_incidence(spark, tables).collect()}
    assert set(rows) == {(1, dt.date(2020, 6, 1)), (1, dt.date(2020, 7, 1)),
                         (2, dt.date(2020, 6, 1)), (3, dt.date(2020, 6, 1))}
    june = rows[(1, dt.date(2020, 6, 1))]
    assert (june.department_name, june.cases, june.population) == ("Norte", 10, 400_000)
    assert june.incidence_per_100k == pytest.approx(2.5)
    july = rows[(1, dt.date(2020, 7, 1))]
    assert july.cases is None and july.incidence_per_100k is None
    assert rows[(2, dt.date(2020, 6, 1))].population is None
    assert rows[(2, dt.date(2020, 6, 1))].incidence_per_100k is None
    assert rows[(3, dt.date(2020, 6, 1))].population == 0
    assert rows[(3, dt.date(2020, 6, 1))].incidence_per_100k is None


def test_case_fatality_to_date(spark, tmp_path):
    root = str(tmp_path)
    d = dt.date
    _write(spark, root, "daily_record", [
        (1, d(2020, 3, 1), None, 0, None),     # no case counted yet
        (2, d(2020, 3, 2), 10, 1, None),
        (3, d(2020, 3, 3), None, None, None),  # missing counts keep the totals
        (5, d(2020, 3, 4), 10, 3, None),
        (4, d(2020, 3, 4), 0, 0, None),        # same date, lower id first
        (6, d(2020, 3, 2), 500, 50, 10),       # municipal fact, not national
    ])
    got = [(r.id, r.cases_to_date, r.deaths_to_date, r.case_fatality)
           for r in warehouse.national_case_fatality(spark, root)
           .orderBy("report_date", "id").collect()]
    assert got == [(1, 0, 0, None), (2, 10, 1, 0.1), (3, 10, 1, 0.1),
                   (4, 10, 1, 0.1), (5, 20, 4, 0.2)]
