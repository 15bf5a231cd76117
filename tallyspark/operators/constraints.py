"""Constraint checks of the stored model, as a table of violations.

Parquet enforces no keys, so loads check first and write only what passes.
Each check returns rows of ``(table_name, rule, key, rows)``: ``key`` is the
offending id, name or load position as text and ``rows`` the rows involved.
Rules: ``duplicate_key``, ``not_null``, ``duplicate_name``, ``too_long``,
``out_of_range``, ``missing_parent``. Lengths count characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import fits_int32

VIOLATION_DDL = "table_name STRING, rule STRING, key STRING, rows BIGINT"
NAME_LIMIT = 255


def _tally(df: DataFrame, table: str, rule: str, key: Column) -> DataFrame:
    return (df.groupBy(key.cast("string").alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key",
                    F.col("rows").cast("bigint")))


def duplicates(df: DataFrame, table: str, column: str, rule: str = "duplicate_key") -> DataFrame:
    """Non-null values of ``column`` held by more than one row."""
    counted = _tally(df.where(F.col(column).isNotNull()), table, rule, F.col(column))
    return counted.where(F.col("rows") > 1)


def nulls(df: DataFrame, table: str, key: Column, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``columns``, grouped by ``key``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return _tally(df.where(cond), table, "not_null", key)


def too_long(df: DataFrame, table: str, key: Column, column: str,
             limit: int = NAME_LIMIT) -> DataFrame:
    """Rows whose text in ``column`` has more than ``limit`` characters."""
    return _tally(df.where(F.char_length(F.col(column)) > limit), table, "too_long", key)


def out_of_int32(df: DataFrame, table: str, key: Column, columns: Sequence[str]) -> DataFrame:
    """Rows with a value outside signed 32 bits in any of ``columns``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.coalesce(fits_int32(F.col(c)), F.lit(True))
    return _tally(df.where(cond), table, "out_of_range", key)


def missing_parents(child: DataFrame, table: str, key: Column, foreign_key: str,
                    parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-null ``foreign_key`` is absent from ``parent_keys``
    (a one-column frame of parent ids). A null reference is valid."""
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_parent")).distinct()
    orphans = child.where(F.col(foreign_key).isNotNull()).join(
        parents, F.col(foreign_key) == F.col("_parent"), "left_anti")
    return _tally(orphans, table, "missing_parent", key)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def department_violations(department: DataFrame, table: str = "department") -> DataFrame:
    """Key, nullability, uniqueness and length rules of department rows."""
    key = F.col("id")
    return union_all([
        duplicates(department, table, "id"),
        nulls(department, table, key, ["id", "name"]),
        duplicates(department, table, "name", "duplicate_name"),
        too_long(department, table, key, "name"),
    ])


def municipality_violations(municipality: DataFrame, department_ids: DataFrame,
                            table: str = "municipality") -> DataFrame:
    """Key, nullability, length and parent rules of municipality rows."""
    key = F.col("id")
    return union_all([
        duplicates(municipality, table, "id"),
        nulls(municipality, table, key, ["id", "name", "population", "department_id"]),
        too_long(municipality, table, key, "name"),
        missing_parents(municipality, table, key, "department_id", department_ids),
    ])


def fact_violations(facts: DataFrame, municipality_ids: DataFrame, key: str,
                    table: str = "daily_record", check_key: bool = False,
                    check_range: bool = True) -> DataFrame:
    """Nullability, range and parent rules of fact rows, keyed by ``key``.

    The row-level rules share one pass over the facts: a left join to the
    distinct parent ids marks orphans, and the same scan evaluates the null
    and range rules, so the facts are read once for all three. A duplicate
    key check (``check_key``) needs its own aggregation over every key.
    """
    k = F.col(key)
    null_columns = [key, "report_date", "cases", "deaths"] if check_key else [
        "report_date", "cases", "deaths"]
    null_cond = F.lit(False)
    for c in null_columns:
        null_cond = null_cond | F.col(c).isNull()
    rules = [(null_cond, "not_null")]
    if check_range:
        range_cond = F.lit(False)
        for c in ("cases", "deaths"):
            range_cond = range_cond | ~F.coalesce(fits_int32(F.col(c)), F.lit(True))
        rules.append((range_cond, "out_of_range"))
    parents = municipality_ids.select(
        F.col(municipality_ids.columns[0]).alias("_parent")).distinct()
    orphan = F.col("municipality_id").isNotNull() & F.col("_parent").isNull()
    rules.append((orphan, "missing_parent"))
    flagged = facts.join(parents, F.col("municipality_id") == F.col("_parent"), "left")
    broken = F.lit(False)
    for cond, _ in rules:
        broken = broken | cond
    hits = flagged.where(broken).select(
        k.cast("string").alias("key"),
        F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(rule))
                                            for cond, rule in rules]))).alias("rule"))
    row_rules = (hits.groupBy("rule", "key").agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(table).alias("table_name"), "rule", "key",
                         F.col("rows").cast("bigint")))
    if not check_key:
        return row_rules
    return union_all([duplicates(facts, table, key), row_rules])
