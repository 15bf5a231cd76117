"""Physical-plan checks: filters and projections reach the Parquet scan, no
job runs Python per row, and ordered operators never window a fact-sized
input without a partition key."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from tallyspark.operators import load, model, ordered
from tallyspark.operators.ordered import with_running_sums
from tallyspark.plans import feeds, rankings, reports, statistics, warehouse
from tallyspark.sources.tables import read_stored_tables, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    warehouse.located_records, warehouse.national_records, warehouse.merged_by_date,
    warehouse.monthly_department_summary, warehouse.duplicate_fact_report,
    rankings.department_overview, rankings.comparison_panels, statistics.describe_located,
    statistics.histograms, statistics.spearman_matrix, feeds.clean_municipal_feed,
    feeds.combine_feeds, feeds.coerce_counts,
], ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_country_level_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan_text(warehouse.national_records(spark, small_dir))
    assert "PushedFilters: [IsNull(municipality_id)]" in text


def test_unused_columns_are_not_read(spark, small_dir):
    text = plan_text(warehouse.monthly_department_summary(spark, small_dir))
    fact_scan = [line for line in text.splitlines() if "ReadSchema" in line and "cases" in line]
    assert fact_scan and all("deaths" not in line for line in fact_scan)
    dim_scan = [line for line in text.splitlines()
                if "ReadSchema" in line and "population" in line]
    assert not dim_scan


def test_top_k_is_bounded(spark, small_dir):
    text = plan_text(rankings.top_municipalities_by_records(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_bucketed_running_sum_windows_by_bucket(spark, small_dir):
    facts = read_table(spark, small_dir, "daily_record")
    out = with_running_sums(facts, {"cum": "cases"}, ["report_date", "municipality_id", "id"],
                            buckets=8)
    text = plan_text(out)
    windows = [line for line in text.splitlines() if "windowspecdefinition" in line]
    assert windows
    # Only the totals of the buckets are windowed; the facts are not shuffled a second time.
    assert all("_off" in line and "windowspecdefinition(_bucket" in line for line in windows)
    assert text.count("hashpartitioning(_bucket") == 1 and "SortMergeJoin" not in text


@pytest.mark.parametrize("job", [
    reports.case_report_levels, warehouse.stored_table_profile, warehouse.monthly_department_summary,
], ids=lambda f: f.__name__)
def test_facts_are_dealt_out_before_they_are_grouped(spark, small_dir, job):
    # Their number of tasks is fixed, so none is merged to hold millions of groups.
    assert "REPARTITION_BY_NUM" in plan_text(job(spark, small_dir))


def test_report_levels_shuffle_months_of_municipalities(spark, small_dir, monkeypatch):
    dealt, spread = [], reports.spread

    def watched(df, *keys):
        dealt.append(df.where("municipality_id IS NOT NULL").count())
        return spread(df, *keys)

    monkeypatch.setattr(reports, "spread", watched)
    reports.case_report_levels(spark, small_dir)
    _, dates, months = dealt
    assert 10 * months < dates


def test_merged_rankings_never_build_merged_rows(spark, small_dir):
    t = read_stored_tables(spark, small_dir)
    located = model.located_records(t.daily_record, t.municipality, t.department)
    national = model.with_national_cum_deaths(model.national_records(t.daily_record))
    text = plan_text(model.merged_measures(located, national, "department_name"))
    # Both sides are reduced to per-date totals before the join on date, so
    # the plan aggregates three times (partial and final each).
    assert text.count("HashAggregate") >= 6


def test_constraint_audit_reads_the_facts_at_most_twice(spark, small_dir):
    # One aggregation for duplicate ids, one pass for every row-level rule.
    text = plan_text(warehouse.stored_constraint_audit(spark, small_dir))
    scans = [line for line in text.splitlines()
             if line.startswith("(") and "Scan parquet" in line]
    fact_scans = 0
    for line in scans:
        detail = text.split(line, 1)[1].split("\n\n", 1)[0]
        if "daily_record.parquet" in detail:
            fact_scans += 1
    assert 1 <= fact_scans <= 2


def test_mean_population_keeps_all_digits(spark):
    from tallyspark.operators.model import merged_measures
    located = spark.createDataFrame(
        [("a", 1, 0), ("a", 1, 0), ("a", 1, 1)], "name string, report_date int, population bigint")
    national = spark.createDataFrame([(1, 0, 0)], "report_date int, deaths bigint, cum_deaths bigint")
    assert merged_measures(located, national, "name").first()["population"] == 1 / 3


def test_names_are_not_sorted_with_the_facts(spark, small_dir, monkeypatch):
    sorted_columns = []
    add_up = model.with_running_sums

    def watched(df, *args, **kwargs):
        sorted_columns.extend(df.columns)
        return add_up(df, *args, **kwargs)

    monkeypatch.setattr(model, "with_running_sums", watched)
    for job in (warehouse.located_running_totals, statistics.scatter_points):
        job(spark, small_dir)
    assert "cases" in sorted_columns and not any("name" in c for c in sorted_columns)


def test_lines_are_sorted_to_number_their_facts(spark, small_dir, monkeypatch):
    sorted_rows = []
    in_buckets = ordered._in_buckets

    def watched(df, *args):
        sorted_rows.append(df.count())
        return in_buckets(df, *args)

    monkeypatch.setattr(ordered, "_in_buckets", watched)
    facts = feeds.combine_feeds(spark, small_dir).count()
    assert sorted_rows and 10 * sum(sorted_rows) < facts


def test_facts_are_not_sorted_by_municipality_to_judge_batches(spark, tmp_path, monkeypatch):
    plans = {}
    frame = type(spark.range(1))
    write = frame.write.fget

    def watched(df):
        plans[tuple(df.columns)] = plan_text(df)
        return write(df)

    # Of these facts, only the one with id 60 names a municipality that does not exist.
    facts = spark.range(1, 121).selectExpr(
        "id", "DATE'2020-05-01' AS report_date", "1L AS cases", "0L AS deaths",
        "if(id = 60, -1, id) AS municipality_id")
    batched = load.assign_batches(facts)
    monkeypatch.setattr(frame, "write", property(watched))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "20k")  # 10,000 municipalities are too many to broadcast
    try:
        status = load.first_pass(batched, spark.range(10_000), f"{tmp_path}/facts", f"{tmp_path}/aside")
        assert sorted(map(tuple, status.collect())) == [
            (1, 50, "loaded"), (2, 50, "failed"), (3, 20, "loaded")]
    finally:
        spark.conf.set(threshold, before)
    judged = plans["batch_id", "rows", "status"]
    assert "BroadcastHashJoin" in judged and "SortMergeJoin" not in judged


def test_small_running_totals_use_buckets(spark):
    from tallyspark.operators.ordered import with_running_sums
    rows = spark.range(1000).repartition(7)
    got = with_running_sums(rows, {"total": "id"}, ["id"], buckets=5).orderBy("id").collect()
    assert [r["total"] for r in got] == [i * (i + 1) // 2 for i in range(1000)]
