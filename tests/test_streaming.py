"""Streaming jobs: arrivals in several files, restarts that neither lose nor
double-count, and late rows that still count."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from oracle import duck_rows, same_rows, spark_rows
from tallyspark.plans.sqltext import LOCATED_CTE
from tallyspark.streaming import jobs


def _split(spark, src_dir, dst, table, key, parts):
    """Write ``table`` as ``parts`` files in ``key`` order, one folder each."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    lows = [None, *bounds]
    highs = [*bounds, None]
    folders = []
    for i, (lo, hi) in enumerate(zip(lows, highs)):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) > lo)
        if hi is not None:
            cond = cond & (F.col(key) <= hi)
        folder = dst / f"part{i}"
        df.where(cond).coalesce(1).write.parquet(str(folder))
        folders.append(folder)
    return folders


def _arrive(folder, inbox, table, n):
    part = next(folder.glob("part-*.parquet"))
    shutil.copy(part, inbox / f"{table}-{n}.parquet")


def _static_tables(small_dir, inbox):
    for name in ("municipality", "department"):
        shutil.copy(f"{small_dir}/{name}.parquet", inbox / f"{name}.parquet")


def test_department_cases_survive_restart(spark, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _static_tables(small_dir, inbox)
    folders = _split(spark, small_dir, tmp_path / "split", "daily_record", "id", 3)
    # Facts arrive in reverse id order, so later batches hold earlier dates. The
    # first ones come as a folder, as Spark writes tables; the others as files.
    shutil.copytree(folders[2], inbox / "daily_record.parquet")
    progress = str(tmp_path / "progress")
    first = jobs.stream_department_daily_cases(spark, str(inbox), progress)
    assert first.count() > 0
    _arrive(folders[1], inbox, "daily_record", 1)
    shutil.copy(next(folders[0].glob("part-*.parquet")), inbox / "daily_record.parquet")
    jobs.stream_department_daily_cases(spark, str(inbox), progress)
    final = jobs.stream_department_daily_cases(spark, str(inbox), progress)  # restart, no news
    want = duck_rows(small_dir, f"""WITH {LOCATED_CTE}
        SELECT department_name, report_date, count(*), CAST(sum(cases) AS BIGINT)
        FROM located GROUP BY ALL""")
    assert same_rows(spark_rows(final), want)


def test_repeated_batch_counts_once(spark, small_dir, tmp_path):
    progress = tmp_path / "progress"
    want = spark_rows(jobs.stream_country_feed_quality(spark, small_dir, str(progress)))
    # As after a crash between writing a micro-batch and noting that it is done.
    for note in (progress / "checkpoint" / "commits").iterdir():
        note.unlink()
    again = jobs.stream_country_feed_quality(spark, small_dir, str(progress))
    assert spark.read.parquet(str(progress / "sums")).select("_attempt").distinct().count() == 2
    assert same_rows(spark_rows(again), want)


def test_a_large_batch_is_not_brought_to_one_task(spark, tmp_path):
    path = str(tmp_path / "sums")
    jobs._append(spark.range(1000).repartition(4), path, 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table above the limit
    try:
        plan = jobs._settled(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_national_running_total_reflects_late_facts(spark, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    folders = _split(spark, small_dir, tmp_path / "split", "daily_record", "id", 2)
    _arrive(folders[1], inbox, "daily_record", 0)
    progress = str(tmp_path / "progress")
    jobs.stream_national_running_total(spark, str(inbox), progress)
    _arrive(folders[0], inbox, "daily_record", 1)
    jobs.stream_national_running_total(spark, str(inbox), progress)
    final = jobs.stream_national_running_total(spark, str(inbox), progress)
    want = duck_rows(small_dir, """SELECT id, report_date, deaths,
        CAST(sum(deaths) OVER (ORDER BY report_date, id) AS BIGINT)
        FROM daily_record WHERE municipality_id IS NULL""")
    assert same_rows(spark_rows(final), want)


def test_country_feed_quality_counts_each_line_once(spark, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    folders = _split(spark, small_dir, tmp_path / "split", "country_feed", "line_no", 2)
    progress = str(tmp_path / "progress")
    _arrive(folders[0], inbox, "country_feed", 0)
    jobs.stream_country_feed_quality(spark, str(inbox), progress)
    _arrive(folders[1], inbox, "country_feed", 1)
    jobs.stream_country_feed_quality(spark, str(inbox), progress)
    final = jobs.stream_country_feed_quality(spark, str(inbox), progress)
    assert same_rows(spark_rows(final),
                     duck_rows(small_dir, jobs.STREAM_COUNTRY_FEED_QUALITY_SQL))


def _arrivals(spark, src_dir, tmp_path, table, key, parts, job):
    """Let a table arrive in parts, the last ids first, one call of ``job`` for each."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _static_tables(src_dir, inbox)
    progress = str(tmp_path / "progress")
    for n, folder in enumerate(reversed(_split(spark, src_dir, tmp_path / "split", table, key, parts))):
        _arrive(folder, inbox, table, n)
        job(spark, str(inbox), progress)
    return job(spark, str(inbox), progress), progress  # restart, no news


def test_feed_lines_are_taken_in_once(spark, odd_dir, tmp_path):
    final, progress = _arrivals(spark, odd_dir, tmp_path, "country_feed", "line_no", 3,
                                jobs.stream_feed_intake)
    want = duck_rows(odd_dir, jobs.STREAM_FEED_INTAKE_SQL)
    assert same_rows(spark_rows(final), want)
    written = spark.read.parquet(f"{progress}/lines").groupBy("accepted").count().collect()
    assert {r["accepted"]: r["count"] for r in written} == {
        str(ok).lower(): sum(r[-1] == ok for r in want) for ok in {r[-1] for r in want}}


def test_outbreak_alerts_do_not_depend_on_arrival(spark, odd_dir, tmp_path):
    final, progress = _arrivals(spark, odd_dir, tmp_path, "daily_record", "id", 3,
                                jobs.stream_outbreak_alerts)
    assert same_rows(spark_rows(final), duck_rows(odd_dir, jobs.STREAM_OUTBREAK_ALERTS_SQL))
    # The last event of each outbreak tells what holds in the end.
    last = spark.read.parquet(f"{progress}/alerts").groupBy("municipality_id", "first_date").agg(
        F.max_by(F.struct("last_date", "cases", "over", "event"), "_batch").alias("l")).select(
        "municipality_id", "first_date", "l.*").where("event <> 'withdrawn'").drop("event")
    assert same_rows(spark_rows(last.join(final, ["municipality_id", "first_date"], "left_semi")),
                     spark_rows(final.drop("municipality_name")))


def test_alerts_are_corrected(spark):
    # Made-up outbreaks: one goes on, one ends, one is gone, one is new, one stays as it was.
    columns = "municipality_id bigint, first_date string, last_date string, cases bigint, over boolean"
    before = [(1, "a", "b", 5, False), (2, "a", "b", 5, False), (3, "a", "b", 5, True), (5, "a", "b", 1, False)]
    after = [(1, "a", "c", 9, False), (2, "a", "b", 5, True), (4, "a", "a", 1, False), (5, "a", "b", 1, False)]
    events = jobs.outbreak_events(spark.createDataFrame(after, columns),
                                  spark.createDataFrame(before, columns)).collect()
    assert {r["municipality_id"]: r["event"] for r in events} == {
        1: "corrected", 2: "over", 3: "withdrawn", 4: "began"}
