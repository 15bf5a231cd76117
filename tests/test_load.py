"""Batched loading: batch counts, retry, rejects, resume and whole-or-nothing
dimension writes. Fact rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import duck_rows, same_rows, spark_rows
from tallyspark.operators import load
from tallyspark.plans import feeds, loading

FACT_DDL = "id BIGINT, report_date DATE, cases BIGINT, deaths BIGINT, municipality_id BIGINT"


def _facts(spark, n, unknown_at=None):
    day = dt.date(2020, 5, 1)
    rows = [(i, day, i % 7, 0, 999 if i == unknown_at else 101) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, FACT_DDL)


def _munis(spark):
    return spark.createDataFrame([(101,)], "id BIGINT")


@pytest.mark.parametrize("n, batches", [(0, 0), (50, 1), (51, 2), (120, 3)])
def test_batch_count(spark, n, batches):
    batched = load.assign_batches(_facts(spark, n))
    assert batched.select(F.count_distinct("batch_id")).first()[0] == batches
    if n:
        assert batched.agg(F.min("batch_id"), F.max("batch_id")).first() == (1, batches)


def test_batch_failing_once_is_reloaded(spark, tmp_path):
    outcome = load.load_with_retry(load.assign_batches(_facts(spark, 120)), _munis(spark),
                                   f"{tmp_path}/daily_record.parquet", f"{tmp_path}/run",
                                   fail_once=[2])
    report = load.load_report(outcome).first().asDict()
    assert report == {"batches": 3, "loaded_first": 2, "failed_first": 1, "reloaded": 1,
                      "rejected": 0, "rows_loaded": 120, "rows_rejected": 0}
    loaded = spark.read.parquet(f"{tmp_path}/daily_record.parquet")
    assert loaded.count() == 120 and loaded.select("id").distinct().count() == 120


def test_unknown_municipality_rejects_its_batch(spark, tmp_path):
    outcome = load.load_with_retry(load.assign_batches(_facts(spark, 120, unknown_at=60)),
                                   _munis(spark), f"{tmp_path}/daily_record.parquet",
                                   f"{tmp_path}/run")
    report = load.load_report(outcome).first()
    assert (report["rows_loaded"], report["rows_rejected"], report["rejected"]) == (70, 50, 1)
    rejected = spark.read.parquet(f"{tmp_path}/run/rejects/rows")
    assert rejected.count() == 50
    assert spark.read.parquet(f"{tmp_path}/daily_record.parquet").count() == 70


def test_out_of_range_counts_fail(spark, tmp_path):
    rows = [(1, dt.date(2020, 1, 1), 2**31, 0, None), (2, dt.date(2020, 1, 1), 1, 0, None)]
    batched = load.assign_batches(spark.createDataFrame(rows, FACT_DDL), batch_size=1)
    status = {r["batch_id"]: r["status"] for r in load.first_pass(
        batched, _munis(spark), f"{tmp_path}/t", f"{tmp_path}/a").collect()}
    assert status == {1: "failed", 2: "loaded"}


def test_resume_completes_a_half_written_batch(spark, tmp_path):
    batched = load.assign_batches(_facts(spark, 120))
    target = f"{tmp_path}/target"
    # A run that wrote batch 1, reported it, and stopped half-way through batch 2.
    batched.where("id <= 70").select(*load.FACT_COLUMNS).write.parquet(target)
    for _ in range(2):
        out = load.resume_load(batched, target, f"{tmp_path}/status", committed=[1])
        assert sorted(map(tuple, out.select("id", "batch_id").collect())) == [
            (i, (i - 1) // 50 + 1) for i in range(1, 121)]
    status = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/status").collect()))
    assert status == [(1, 50, "skipped"), (2, 50, "committed"), (3, 20, "committed")]


def test_resume_repairs_a_batch_wrongly_reported_as_done(spark, tmp_path):
    batched = load.assign_batches(_facts(spark, 60))
    out = load.resume_load(batched, f"{tmp_path}/target", f"{tmp_path}/status", committed=[2])
    assert out.count() == 60
    status = {r["batch_id"]: r["status"] for r in spark.read.parquet(f"{tmp_path}/status").collect()}
    assert status == {1: "committed", 2: "repaired"}


def test_second_load_into_a_created_table_adds_nothing(spark, tmp_path):
    load.create_tables(spark, str(tmp_path))
    target = f"{tmp_path}/daily_record.parquet"
    for run in ("first", "second"):
        load.load_with_retry(load.assign_batches(_facts(spark, 120)), _munis(spark), target,
                             f"{tmp_path}/{run}", fail_once=[1])
        loaded = spark.read.parquet(target)
        assert loaded.count() == 120 and loaded.columns == load.FACT_COLUMNS
    assert load.resume_load(load.assign_batches(_facts(spark, 130)), target,
                            f"{tmp_path}/status").count() == 130


def test_dimension_conflict_keeps_old_tables(spark, tmp_path):
    root = str(tmp_path)
    depts = spark.createDataFrame([(1, "NORTE")], "id BIGINT, name STRING")
    good = spark.createDataFrame([(101, "ALFA", 10, 1)],
                                 "id BIGINT, name STRING, population BIGINT, department_id BIGINT")
    load.dimension_load(depts, good, root)
    bad = spark.createDataFrame([(101, "ALFA", 10, 1), (101, "ALFA", 20, 1)], good.schema)
    status = {r["table_name"]: (r["rows"], r["status"])
              for r in load.dimension_load(depts, bad, root).collect()}
    assert status == {"department": (1, "written"), "municipality": (0, "rejected")}
    kept = spark.read.parquet(f"{root}/municipality.parquet").collect()
    assert [tuple(r) for r in kept] == [(101, "ALFA", 10, 1)]


def test_department_conflict_writes_nothing(spark, tmp_path):
    depts = spark.createDataFrame([(1, "NORTE"), (1, "Norte ")], "id BIGINT, name STRING")
    munis = spark.createDataFrame([(101, "ALFA", 10, 1)],
                                  "id BIGINT, name STRING, population BIGINT, department_id BIGINT")
    status = {r["table_name"]: r["status"]
              for r in load.dimension_load(depts, munis, str(tmp_path)).collect()}
    assert status == {"department": "rejected", "municipality": "rejected"}
    assert not any(tmp_path.iterdir())


def test_refresh_loads_or_rejects_every_fact(spark, small_dir, tmp_path):
    root = str(tmp_path)
    out = loading.etl_full_refresh(spark, small_dir, root=root, fail_once=[1], fail_always=[3])
    edition = load.current_edition(spark, root)
    tables = {n: spark.read.parquet(f"{edition}/{n}.parquet")
              for n in ("department", "municipality", "daily_record", "rejected", "feed_rejects")}
    facts = feeds.assign_record_ids(spark, small_dir)
    placed = tables["daily_record"].union(tables["rejected"].select(*load.FACT_COLUMNS))
    assert placed.exceptAll(facts).isEmpty() and facts.exceptAll(placed).isEmpty()
    assert tables["rejected"].where("id BETWEEN 101 AND 150").count() == 50
    assert tables["daily_record"].where("id <= 50").count() > 0
    assert same_rows(spark_rows(tables["feed_rejects"]),
                     duck_rows(small_dir, feeds.QUARANTINE_REJECTS_SQL))
    assert out.count() == sum(tables[n].count() for n in tables if n != "feed_rejects")


def test_failed_refresh_keeps_the_current_tables(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path)
    loading.etl_full_refresh(spark, small_dir, root=root)
    before = load.current_edition(spark, root)

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped while loading")

    monkeypatch.setattr(load, "load_with_retry", stop)
    with pytest.raises(RuntimeError):
        loading.etl_full_refresh(spark, small_dir, root=root)
    assert load.current_edition(spark, root) == before


def test_cleaning_writes_both_kinds_of_reject(spark, small_dir, tmp_path):
    path = f"{tmp_path}/rejects"
    feeds.clean_municipal_feed(spark, small_dir, rejects=path)
    assert same_rows(spark_rows(spark.read.parquet(path)),
                     duck_rows(small_dir, feeds.QUARANTINE_REJECTS_SQL))


def test_create_tables_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    assert sorted(load.create_tables(spark, root)) == ["daily_record", "department", "municipality"]
    assert load.create_tables(spark, root) == []
    load.clear_tables(spark, root)
    assert spark.read.parquet(f"{root}/daily_record.parquet").columns == [
        "id", "report_date", "cases", "deaths", "municipality_id"]
