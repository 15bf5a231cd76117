"""Loading validated tables: dimensions whole-or-nothing, facts in batches.

Facts are loaded in consecutive batches of ``batch_size`` rows in load
order. A batch is a column value (``batch_id``), never a job or a file of
its own: every attempt is one parallel Spark write of all the batches that
pass. A batch with any bad row (unknown municipality, a count outside signed
32 bits, or an injected failure) is set aside whole and retried once;
batches that fail again go to a rejects table.

The fact table holds the declared columns only. Every write to it leaves out
facts whose id it holds already, so a load that stopped at any point, even
half-way through a batch, can be run again without losing or doubling a fact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyspark.functions.numbers import fits_int32
from tallyspark.operators.constraints import (
    department_violations,
    municipality_violations,
    out_of_int32,
    union_all,
)
from tallyspark.operators.ordered import with_positions
from tallyspark.session import staged
from tallyspark.sources.tables import STORED_DDL, table_path

BATCH_SIZE = 50
FACT_COLUMNS = ["id", "report_date", "cases", "deaths", "municipality_id"]


def assign_batches(facts: DataFrame, batch_size: int = BATCH_SIZE,
                   order_by: Iterable[str] = ("id",), output: str = "batch_id") -> DataFrame:
    """Add ``batch_id = floor(p / batch_size) + 1`` for 0-based position p in order.

    n rows make ``ceil(n / batch_size)`` batches.
    """
    numbered = with_positions(facts, "_pos", list(order_by))
    return numbered.withColumn(output, batch_of("_pos", batch_size)).drop("_pos")


def batch_of(position: str, batch_size: int = BATCH_SIZE) -> Column:
    """The batch of a 1-based position that has no gaps."""
    return F.expr(f"({position} - 1) div {int(batch_size)} + 1")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_facts(facts: DataFrame, target: str) -> None:
    """Append the facts whose id the fact table ``target`` does not hold yet."""
    held = read_if_present(facts.sparkSession, target)
    if held is not None:
        facts = facts.join(held.select("id"), "id", "left_anti")
    facts.select(*FACT_COLUMNS).write.mode("append").parquet(target)


def _try_batches(batched: DataFrame, municipality_ids: DataFrame, failing: Iterable[int],
                 path: str) -> DataFrame:
    """Judge every batch; write and return ``(batch_id, rows, status)``."""
    known = municipality_ids.select(F.col(municipality_ids.columns[0]).alias("municipality_id"))
    # Few municipalities are unknown, if any: small enough to broadcast, however many are known,
    # so that facts are not shuffled and sorted by municipality.
    unknown = staged(batched.select("municipality_id").where("municipality_id IS NOT NULL").distinct()
                     .join(known, "municipality_id", "left_anti"), "unknown_municipalities")
    unknown = unknown.withColumnRenamed("municipality_id", "_unknown_id")
    bad = (F.col("_unknown_id").isNotNull()
           | ~F.coalesce(fits_int32(F.col("cases")), F.lit(True))
           | ~F.coalesce(fits_int32(F.col("deaths")), F.lit(True)))
    ids = sorted({int(b) for b in failing})
    if ids:
        bad = bad | F.col("batch_id").isin(ids)
    (batched.join(unknown, F.col("municipality_id") == F.col("_unknown_id"), "left")
     .groupBy("batch_id")
     .agg(F.count(F.lit(1)).alias("rows"),
          F.when(F.bool_or(bad), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"))
     .write.parquet(path))
    return batched.sparkSession.read.parquet(path)


def _load_attempt(batched: DataFrame, status: DataFrame, target: str, failed_rows: str) -> None:
    """Add the facts of passing batches to ``target``; write those of failed ones apart."""
    failed = status.where("status = 'failed'").select("batch_id")
    if status.isEmpty():  # nothing to load, so the target's facts need not be read
        batched = batched.limit(0)
    elif failed.isEmpty():
        add_facts(batched, target)
        batched = batched.limit(0)
    else:
        add_facts(batched.join(failed, "batch_id", "left_anti"), target)
        batched = batched.join(failed, "batch_id", "left_semi")
    batched.write.parquet(failed_rows)


def first_pass(batched: DataFrame, municipality_ids: DataFrame, target: str, aside: str,
               fail: Iterable[int] = ()) -> DataFrame:
    """Write every passing batch to ``target`` and set failing batches aside.

    ``aside`` is a new folder for the failed ``rows`` and the ``status`` table.
    Returns that table: ``(batch_id, rows, status)``.
    """
    status = _try_batches(batched, municipality_ids, fail, f"{aside}/status")
    _load_attempt(batched, status, target, f"{aside}/rows")
    return status


def retry_pass(spark: SparkSession, municipality_ids: DataFrame, target: str, aside: str,
               rejects: str, fail: Iterable[int] = ()) -> DataFrame:
    """Retry the set-aside batches once: passing ones are added to ``target``,
    the rest go to the new folder ``rejects``. Returns ``(batch_id, rows, status)``."""
    rows = spark.read.parquet(f"{aside}/rows")
    status = _try_batches(rows, municipality_ids, fail, f"{rejects}/status")
    _load_attempt(rows, status, target, f"{rejects}/rows")
    return status


def load_with_retry(batched: DataFrame, municipality_ids: DataFrame, target: str, work: str,
                    fail_once: Iterable[int] = (), fail_always: Iterable[int] = ()) -> DataFrame:
    """Batched load with one retry into the fact table ``target``.

    ``work`` is a new folder for what this run leaves behind: batches set
    ``aside``, ``rejects`` and the ``outcome``. ``fail_once`` batches fail only
    their first attempt and ``fail_always`` batches every attempt (injected
    faults). Returns one row per batch: ``batch_id, rows, first_status,
    final_status`` with final status ``loaded``, ``reloaded`` or ``rejected``.
    """
    spark = batched.sparkSession
    first = first_pass(batched, municipality_ids, target, f"{work}/aside",
                       set(fail_once) | set(fail_always))
    second = retry_pass(spark, municipality_ids, target, f"{work}/aside", f"{work}/rejects",
                        fail_always)
    retried = second.select("batch_id", F.col("status").alias("_second"))
    first.join(retried, "batch_id", "left").select(
        "batch_id", "rows", F.col("status").alias("first_status"),
        F.when(F.col("status") == "loaded", F.lit("loaded"))
        .when(F.col("_second") == "loaded", F.lit("reloaded"))
        .otherwise(F.lit("rejected")).alias("final_status")).write.parquet(f"{work}/outcome")
    return spark.read.parquet(f"{work}/outcome")


def load_report(outcome: DataFrame) -> DataFrame:
    """Counts of a load with retry, from its per-batch outcome.

    Laws: loaded_first + failed_first = batches; reloaded + rejected =
    failed_first; rows_loaded + rows_rejected = fact rows.
    """
    first_ok = F.col("first_status") == "loaded"
    final = F.col("final_status")
    return outcome.agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(first_ok).alias("loaded_first"),
        F.count_if(~first_ok).alias("failed_first"),
        F.count_if(final == "reloaded").alias("reloaded"),
        F.count_if(final == "rejected").alias("rejected"),
        F.coalesce(F.sum(F.when(final != "rejected", F.col("rows"))), F.lit(0)).alias("rows_loaded"),
        F.coalesce(F.sum(F.when(final == "rejected", F.col("rows"))), F.lit(0)).alias("rows_rejected"),
    ).select(*[F.col(c).cast("bigint") for c in
               ("batches", "loaded_first", "failed_first", "reloaded", "rejected",
                "rows_loaded", "rows_rejected")])


def resume_load(batched: DataFrame, target: str, status: str,
                committed: Iterable[int] = ()) -> DataFrame:
    """Write every fact the target does not hold yet, exactly once.

    What is missing is read from the target itself, fact by fact, so batches
    that a stopped run wrote in part are completed. ``committed`` names the
    batches that run reported as done; one that turns out to lack facts is
    completed too. The table ``status`` gets one row per batch, however often
    the load is resumed: ``committed`` (written now), ``skipped`` (complete
    before) or ``repaired`` (reported as done, but incomplete). Returns the
    target afterwards, with the batch of each fact.
    """
    spark = batched.sparkSession
    held = read_if_present(spark, target)
    if held is None:
        marked = batched.withColumn("_missing", F.lit(True))
    else:
        ids = held.select(F.col("id").alias("_held_id")).distinct()
        marked = (batched.join(ids, F.col("id") == F.col("_held_id"), "left")
                  .withColumn("_missing", F.col("_held_id").isNull()))
    marked.where("_missing").select(*FACT_COLUMNS).write.mode("append").parquet(target)

    reported = F.col("batch_id").isin(sorted({int(b) for b in committed}))
    report = marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or("_missing").alias("_missing")).select(
        "batch_id", "rows",
        F.when(~F.col("_missing"), F.lit("skipped")).when(reported, F.lit("repaired"))
        .otherwise(F.lit("committed")).alias("status"))
    known = read_if_present(spark, status)
    if known is not None:
        report = report.join(known.select("batch_id"), "batch_id", "left_anti")
    report.write.mode("append").parquet(status)
    return spark.read.parquet(target).select(*FACT_COLUMNS).join(
        batched.select("id", "batch_id"), "id")


def dimension_load(departments: DataFrame, municipalities: DataFrame, root: str) -> DataFrame:
    """Validate, then write departments before municipalities, each whole or not at all.

    If any department row breaks a rule nothing is written; if only
    municipality rows do, departments are written and municipalities are
    not. Nothing is written before its table has passed every check.
    Returns ``(table_name, rows, status)``.
    """
    spark = departments.sparkSession
    dept_bad = union_all([department_violations(departments),
                          out_of_int32(departments, "department", F.col("id"), ["id"])])
    results = []
    dept_ok = dept_bad.isEmpty()
    if dept_ok:
        departments.write.mode("overwrite").parquet(table_path(root, "department"))
        written = spark.read.parquet(table_path(root, "department")).count()
        results.append(("department", written, "written"))
    else:
        results.append(("department", 0, "rejected"))
    muni_ok = False
    if dept_ok:
        muni_bad = union_all([
            municipality_violations(municipalities, departments.select("id")),
            out_of_int32(municipalities, "municipality", F.col("id"), ["id"])])
        muni_ok = muni_bad.isEmpty()
    if muni_ok:
        municipalities.write.mode("overwrite").parquet(table_path(root, "municipality"))
        written = spark.read.parquet(table_path(root, "municipality")).count()
        results.append(("municipality", written, "written"))
    else:
        results.append(("municipality", 0, "rejected"))
    return spark.createDataFrame(results, "table_name STRING, rows BIGINT, status STRING")


def create_tables(spark: SparkSession, root: str) -> list[str]:
    """Create the three stored tables under ``root`` as empty Parquet datasets
    when absent; existing tables are left untouched. Returns those created."""
    created = []
    for name, ddl in STORED_DDL.items():
        path = table_path(root, name)
        if read_if_present(spark, path) is None:
            spark.createDataFrame([], ddl).write.parquet(path)
            created.append(name)
    return created


def clear_tables(spark: SparkSession, root: str) -> None:
    """Empty facts, then municipalities, then departments, keeping their schemas."""
    for name in ("daily_record", "municipality", "department"):
        spark.createDataFrame([], STORED_DDL[name]).write.mode("overwrite").parquet(
            table_path(root, name))


def publish_edition(spark: SparkSession, root: str, folder: str) -> None:
    """Make the complete tables in ``folder`` the current edition under ``root``.

    One small append is the switch, so readers see the old tables or the new
    ones, never a mixture. Older editions stay where they are.
    """
    known = read_if_present(spark, f"{root}/editions.parquet")
    last = 0 if known is None else known.agg(F.max("edition")).first()[0] or 0
    (spark.createDataFrame([(last + 1, folder)], "edition BIGINT, folder STRING").coalesce(1)
     .write.mode("append").parquet(f"{root}/editions.parquet"))


def current_edition(spark: SparkSession, root: str) -> str | None:
    """The folder of the tables published last under ``root``, if there are any."""
    known = read_if_present(spark, f"{root}/editions.parquet")
    last = None if known is None else known.orderBy(F.desc("edition"), F.desc("folder")).first()
    return last["folder"] if last else None
