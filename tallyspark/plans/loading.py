"""Loading jobs: batched fact loads with retry, resumable loads, dimension
loads and the full refresh from raw feeds to validated tables.

Targets are written under a fresh folder in the shared checkpoint location
(``spark.checkpoint.dir``) unless a target is passed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numbers import fits_int32
from tallyspark.operators import load, model
from tallyspark.operators import feeds as clean
from tallyspark.operators.ordered import with_positions
from tallyspark.plans.feeds import COMBINED_CTE, staged_lines, take_in_files, write_rejects
from tallyspark.session import new_work_dir
from tallyspark.sources import feeds as source
from tallyspark.sources.tables import read_stored_tables, read_table, table_path


def new_run_dir(root: str) -> str:
    """A folder under ``root`` for what one run sets aside, rejects and reports."""
    return f"{root}/run-{uuid.uuid4().hex}"


def _batched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_stored_tables(spark, data_dir)
    return load.assign_batches(t.daily_record.select(*load.FACT_COLUMNS))


def batched_fact_load(spark: SparkSession, data_dir: str, fail: Iterable[int] = (),
                      root: str | None = None) -> DataFrame:
    """Load facts in id order in batches of 50 into a fact table; failing
    batches are set aside whole. Returns ``(batch_id, rows, status)``."""
    t = read_stored_tables(spark, data_dir)
    root = root or new_work_dir(spark, "batched_fact_load")
    load.create_tables(spark, root)
    status = load.first_pass(_batched(spark, data_dir), t.municipality.select("id"),
                             table_path(root, "daily_record"), f"{new_run_dir(root)}/aside", fail)
    return status.select("batch_id", F.col("rows").cast("bigint"), "status")


_BATCHES_SQL = """batched AS (
  SELECT r.*, (row_number() OVER (ORDER BY r.id) - 1) // 50 + 1 AS batch_id,
         (r.municipality_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM municipality m WHERE m.id = r.municipality_id))
         OR r.cases NOT BETWEEN -2147483648 AND 2147483647
         OR r.deaths NOT BETWEEN -2147483648 AND 2147483647 AS bad
  FROM daily_record r),
batches AS (SELECT batch_id, count(*) AS rows, bool_or(bad) AS fails
            FROM batched GROUP BY batch_id)"""

BATCHED_FACT_LOAD_SQL = f"""WITH {_BATCHES_SQL}
SELECT batch_id, rows, CASE WHEN fails THEN 'failed' ELSE 'loaded' END AS status FROM batches"""


def retry_failed_batches(spark: SparkSession, data_dir: str, fail_once: Iterable[int] = (),
                         fail_always: Iterable[int] = (), root: str | None = None) -> DataFrame:
    """Batched load, then one retry of each failed batch; batches failing
    twice go to a rejects table. Returns ``(batch_id, rows, first_status,
    final_status)``."""
    t = read_stored_tables(spark, data_dir)
    root = root or new_work_dir(spark, "retry_failed_batches")
    load.create_tables(spark, root)
    outcome = load.load_with_retry(_batched(spark, data_dir), t.municipality.select("id"),
                                   table_path(root, "daily_record"), new_run_dir(root),
                                   fail_once, fail_always)
    return outcome.select("batch_id", F.col("rows").cast("bigint"), "first_status",
                          "final_status")


RETRY_FAILED_BATCHES_SQL = f"""WITH {_BATCHES_SQL}
SELECT batch_id, rows, CASE WHEN fails THEN 'failed' ELSE 'loaded' END AS first_status,
       CASE WHEN fails THEN 'rejected' ELSE 'loaded' END AS final_status FROM batches"""


def load_report(spark: SparkSession, data_dir: str, fail_once: Iterable[int] = (),
                fail_always: Iterable[int] = ()) -> DataFrame:
    """Batch and row counts of a load with one retry."""
    return load.load_report(retry_failed_batches(spark, data_dir, fail_once, fail_always))


LOAD_REPORT_SQL = f"""WITH {_BATCHES_SQL}
SELECT count(*) AS batches, count(*) FILTER (WHERE NOT fails) AS loaded_first,
       count(*) FILTER (WHERE fails) AS failed_first, CAST(0 AS BIGINT) AS reloaded,
       count(*) FILTER (WHERE fails) AS rejected,
       CAST(coalesce(sum(rows) FILTER (WHERE NOT fails), 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(sum(rows) FILTER (WHERE fails), 0) AS BIGINT) AS rows_rejected
FROM batches"""


def resume_interrupted_load(spark: SparkSession, data_dir: str, committed: Iterable[int] = (),
                            target: str | None = None) -> DataFrame:
    """Finish a batched fact load into ``target``: facts the target already
    holds are skipped, every other one is written once, and one status row
    per batch is recorded. ``committed`` names the batches that the stopped
    run reported as done. Returns the target's rows with their batch ids.

    Without a target a fresh, empty one is used, i.e. a load from scratch.
    """
    root = new_work_dir(spark, "resume_interrupted_load")
    target = target or table_path(root, "daily_record")
    out = load.resume_load(_batched(spark, data_dir), target, f"{target}_status", committed)
    return out.select(*load.FACT_COLUMNS, "batch_id")


RESUME_INTERRUPTED_LOAD_SQL = """
SELECT id, report_date, cases, deaths, municipality_id,
       (row_number() OVER (ORDER BY id) - 1) // 50 + 1 AS batch_id
FROM daily_record"""


def load_dimensions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate and write the department and municipality dimensions, parent
    first, each whole or not at all. Returns ``(table_name, rows, status)``."""
    t = read_stored_tables(spark, data_dir)
    root = root or new_work_dir(spark, "load_dimensions")
    return load.dimension_load(t.department, t.municipality, root)


_ID_OK = "id IS NOT NULL AND id BETWEEN -2147483648 AND 2147483647"
LOAD_DIMENSIONS_SQL = f"""
WITH dept_bad AS (
  SELECT (SELECT count(*) FROM department WHERE NOT ({_ID_OK}) OR name IS NULL
            OR length(name) > 255)
       + (SELECT count(*) FROM (SELECT id FROM department GROUP BY id HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT name FROM department GROUP BY name HAVING count(*) > 1))
       AS n),
muni_bad AS (
  SELECT (SELECT count(*) FROM municipality WHERE NOT ({_ID_OK}) OR name IS NULL
            OR length(name) > 255 OR population IS NULL OR department_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM department d WHERE d.id = municipality.department_id))
       + (SELECT count(*) FROM (SELECT id FROM municipality GROUP BY id HAVING count(*) > 1))
       AS n)
SELECT 'department' AS table_name,
       CASE WHEN dept_bad.n = 0 THEN (SELECT count(*) FROM department) ELSE 0 END AS rows,
       CASE WHEN dept_bad.n = 0 THEN 'written' ELSE 'rejected' END AS status
FROM dept_bad
UNION ALL
SELECT 'municipality',
       CASE WHEN dept_bad.n = 0 AND muni_bad.n = 0 THEN (SELECT count(*) FROM municipality)
            ELSE 0 END,
       CASE WHEN dept_bad.n = 0 AND muni_bad.n = 0 THEN 'written' ELSE 'rejected' END
FROM dept_bad, muni_bad"""


REFRESH_DDL = ("table_name STRING, id BIGINT, name STRING, population BIGINT, "
               "department_id BIGINT, report_date DATE, cases BIGINT, deaths BIGINT, "
               "municipality_id BIGINT")


def split_loadable(facts: DataFrame, municipality_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts that can be stored, and the others: those of an unknown
    municipality or with a count outside signed 32 bits."""
    known = municipality_ids.select(F.col("id").alias("_known_id"))
    fits = (F.col("municipality_id").isNull() | F.col("_known_id").isNotNull()) & F.coalesce(
        fits_int32(F.col("cases")) & fits_int32(F.col("deaths")), F.lit(False))
    marked = facts.join(known, F.col("municipality_id") == F.col("_known_id"), "left")
    return marked.where(fits).select(facts.columns), marked.where(~fits).select(facts.columns)


def etl_full_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                     fail_once: Iterable[int] = (), fail_always: Iterable[int] = (),
                     country: str = clean.TARGET_COUNTRY, year: int = clean.TARGET_YEAR
                     ) -> DataFrame:
    """Raw feeds to validated department, municipality and fact tables, as a
    full refresh.

    Both feeds are cleaned, combined and numbered in load order. Each
    department and municipality takes the values of its first fact that can be
    stored. Facts that break a rule are rejected one by one; the others load in
    batches of 50 load positions, with one retry per failed batch.

    The tables go to a new folder under ``root``, with what was rejected from
    the facts (``rejected``) and from the municipal feed (``feed_rejects``).
    Only when all are complete do they become the current edition
    (``operators.load.current_edition``), so a refresh that fails changes
    nothing. Returns every row of the three tables and every rejected fact.
    """
    root = root or new_work_dir(spark, "etl_full_refresh")
    edition = new_run_dir(root)
    wide = source.read_municipal_feed(spark, data_dir)
    cleaned = staged_lines(spark, wide)
    write_rejects(spark, wide, table_path(edition, "feed_rejects"), cleaned)
    counted = clean.counted_lines(cleaned)
    places = clean.described_places(counted)
    facts = clean.numbered_facts(source.read_country_feed(spark, data_dir), counted, country, year,
                                 "id").select(*load.FACT_COLUMNS)

    model.first_valid_departments(places).write.parquet(table_path(edition, "department"))
    department = spark.read.parquet(table_path(edition, "department"))
    model.first_valid_municipalities(places, department).write.parquet(
        table_path(edition, "municipality"))
    municipality = spark.read.parquet(table_path(edition, "municipality"))

    loadable, rejected = split_loadable(facts, municipality)
    rejected.write.parquet(table_path(edition, "rejected"))
    load.load_with_retry(loadable.withColumn("batch_id", load.batch_of("id")),
                         municipality.select("id"), table_path(edition, "daily_record"),
                         f"{edition}/load", fail_once, fail_always)
    load.add_facts(spark.read.parquet(f"{edition}/load/rejects/rows"),
                   table_path(edition, "rejected"))
    load.publish_edition(spark, root, edition)

    rows = spark.createDataFrame([], REFRESH_DDL)
    for name in ("department", "municipality", "daily_record", "rejected"):
        table = spark.read.parquet(table_path(edition, name))
        rows = rows.unionByName(table.withColumn("table_name", F.lit(name)),
                                allowMissingColumns=True)
    return rows


_REFRESH_CTE = f"""{COMBINED_CTE},
dept AS (
  SELECT department_id AS id, arg_min(department_name, load_pos) AS name FROM combined
  WHERE department_id IS NOT NULL AND department_name <> '0' AND length(department_name) <= 255
  GROUP BY department_id),
muni AS (
  SELECT municipality_id AS id, arg_min(municipality_name, load_pos) AS name,
         arg_min(population, load_pos) AS population,
         arg_min(department_id, load_pos) AS department_id
  FROM combined
  WHERE municipality_id IS NOT NULL AND municipality_name <> '0'
    AND length(municipality_name) <= 255 AND population IS NOT NULL
    AND department_id IN (SELECT id FROM dept)
  GROUP BY municipality_id)"""

ETL_FULL_REFRESH_SQL = f"""WITH {_REFRESH_CTE},
fact AS (
  SELECT *, cases BETWEEN -2147483648 AND 2147483647
        AND deaths BETWEEN -2147483648 AND 2147483647
        AND (municipality_id IS NULL OR municipality_id IN (SELECT id FROM muni)) AS fits
  FROM combined)
SELECT 'department' AS table_name, id, name, NULL AS population, NULL AS department_id,
       NULL AS report_date, NULL AS cases, NULL AS deaths, NULL AS municipality_id FROM dept
UNION ALL
SELECT 'municipality', id, name, population, department_id, NULL, NULL, NULL, NULL FROM muni
UNION ALL
SELECT CASE WHEN fits THEN 'daily_record' ELSE 'rejected' END, load_pos, NULL, NULL, NULL,
       report_date, cases, deaths, municipality_id FROM fact"""


def largest_id(spark: SparkSession, folder: str) -> int:
    """The largest id of the stored facts, or 0 without any."""
    return read_table(spark, folder, "daily_record").agg(F.max("id")).first()[0] or 0


def incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                        stored_dir: str | None = None, last: int | None = None) -> DataFrame:
    """Bring the stored tables up to date with a new edition of the feeds.

    A fact of the feeds replaces every stored fact of its date and municipality
    (or of its date and no municipality); the others stay. Stored departments
    and municipalities stay as they are, and missing ones are added as a full
    refresh would build them.

    Stored tables are those the last refresh into ``root`` left. The first one
    starts from the tables in ``stored_dir``, by default those beside the feeds.
    The updated tables and the ``rejected`` facts go to a new folder under
    ``root``, which becomes the current edition when it is complete. Returns
    the facts afterwards with their ``origin``: ``stored``, or ``feed`` for new
    ones, whose ids follow the largest stored id in load order. A caller that
    knows this id passes it as ``last``, so that it need not be looked up.
    """
    root = root or new_work_dir(spark, "incremental_refresh")
    edition = new_run_dir(root)
    stored_dir = load.current_edition(spark, root) or stored_dir or data_dir
    stored = read_stored_tables(spark, stored_dir)
    wide = source.read_municipal_feed(spark, data_dir)
    counted = clean.counted_lines(staged_lines(spark, wide))
    places = clean.described_places(counted)
    facts = clean.numbered_facts(source.read_country_feed(spark, data_dir), counted,
                                 output="id").select(*load.FACT_COLUMNS)

    department = model.first_valid_departments(places)
    for name, kept, built in (
            ("department", stored.department, department),
            ("municipality", stored.municipality,
             model.first_valid_municipalities(places, department))):
        kept.unionByName(built.join(kept.select("id"), "id", "left_anti")).write.parquet(
            table_path(edition, name))
    municipality = spark.read.parquet(table_path(edition, "municipality"))

    fresh, rejected = split_loadable(facts, municipality)
    rejected.write.parquet(table_path(edition, "rejected"))
    last = largest_id(spark, stored_dir) if last is None else last
    # Load positions have gaps only where facts were rejected.
    if not spark.read.parquet(table_path(edition, "rejected")).isEmpty():
        fresh = with_positions(fresh.withColumnRenamed("id", "_load"), "id", ["_load"]).drop("_load")
    fresh = fresh.withColumn("id", F.col("id") + F.lit(last)).select(*load.FACT_COLUMNS)
    renewed = fresh.select(F.col("report_date").alias("_date"),
                           F.col("municipality_id").alias("_place"))
    kept = stored.daily_record.select(*load.FACT_COLUMNS).join(
        renewed, F.col("report_date").eqNullSafe(F.col("_date"))
        & F.col("municipality_id").eqNullSafe(F.col("_place")), "left_anti")
    kept.unionByName(fresh).write.parquet(table_path(edition, "daily_record"))
    load.publish_edition(spark, root, edition)
    return spark.read.parquet(table_path(edition, "daily_record")).withColumn(
        "origin", F.when(F.col("id") > last, F.lit("feed")).otherwise(F.lit("stored")))


INCREMENTAL_REFRESH_SQL = f"""WITH {_REFRESH_CTE},
fresh AS (
  SELECT (SELECT coalesce(max(id), 0) FROM daily_record)
         + row_number() OVER (ORDER BY load_pos) AS id,
         report_date, cases, deaths, municipality_id
  FROM combined
  WHERE cases BETWEEN -2147483648 AND 2147483647 AND deaths BETWEEN -2147483648 AND 2147483647
    AND (municipality_id IS NULL OR municipality_id IN (SELECT id FROM muni)
         OR municipality_id IN (SELECT id FROM municipality)))
SELECT id, report_date, cases, deaths, municipality_id, 'stored' AS origin FROM daily_record r
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.report_date = r.report_date
                  AND f.municipality_id IS NOT DISTINCT FROM r.municipality_id)
UNION ALL
SELECT id, report_date, cases, deaths, municipality_id, 'feed' FROM fresh"""


def successive_refreshes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the stored tables with the raw CSV files, then with the feed tables.

    Each refresh starts from the tables that the one before it left. Returns the
    facts at the end with the ``edition`` that brought them: 0 for those stored
    from the start, 1 for the files, 2 for the feed tables.
    """
    root = root or new_work_dir(spark, "successive_refreshes")
    files = f"{new_run_dir(root)}/files"
    take_in_files(read_table(spark, data_dir, "feed_file"), files)
    before = [largest_id(spark, load.current_edition(spark, root) or data_dir)]
    incremental_refresh(spark, files, root, stored_dir=data_dir, last=before[0])
    before.append(largest_id(spark, load.current_edition(spark, root)))
    facts = incremental_refresh(spark, data_dir, root, last=before[1]).drop("origin")
    return facts.withColumn("edition", sum(
        (F.col("id") > last).cast("bigint") for last in before))
