"""Stored warehouse tables: department, municipality and daily_record.

Tables are Parquet datasets named ``<data_dir>/<name>.parquet``. Reads are
lazy, so the filters and projections of each job reach the Parquet scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the stored model, as Spark DDL.
DEPARTMENT_DDL = "id BIGINT, name STRING"
MUNICIPALITY_DDL = "id BIGINT, name STRING, population BIGINT, department_id BIGINT"
DAILY_RECORD_DDL = (
    "id BIGINT, report_date DATE, cases BIGINT, deaths BIGINT, municipality_id BIGINT"
)
STORED_DDL = {
    "department": DEPARTMENT_DDL,
    "municipality": MUNICIPALITY_DDL,
    "daily_record": DAILY_RECORD_DDL,
}


class StoredTables(NamedTuple):
    department: DataFrame
    municipality: DataFrame
    daily_record: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored_tables(spark: SparkSession, data_dir: str) -> StoredTables:
    """The three stored tables of the case-count model."""
    return StoredTables(
        read_table(spark, data_dir, "department"),
        read_table(spark, data_dir, "municipality"),
        read_table(spark, data_dir, "daily_record"),
    )
