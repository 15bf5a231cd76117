"""Read the stored model, or any query result, from a relational database.

The warehouse can live in a database instead of Parquet. Spark's JDBC source
reads it; on a large table a single JDBC read is one task over one
connection, so table reads split on a numeric key: ``num_partitions``
range queries over ``[lower_bound, upper_bound]``, each run by its own task.
When no bounds are given they are taken from the database with one
``min``/``max`` query (one row comes back to the driver). Filters and column
selections of the calling job are pushed into the generated SQL.

A query read (``read_database_query``) sends the query text as a derived
table; Spark still pushes later filters around it. Such a read is one task,
so it suits small results (lookups, aggregates the database computes);
large tables go through :func:`read_database_table`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.tables import STORED_DDL, StoredTables

# Rows fetched per round trip; JDBC drivers default to very small fetches.
FETCH_SIZE = 10_000
# Split key of each stored table (its surrogate id).
STORED_KEYS = {"department": "id", "municipality": "id", "daily_record": "id"}


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", FETCH_SIZE)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column`` in ``table``, computed by the database."""
    row = (_reader(spark, url, properties)
           .option("query", f"SELECT min({column}) AS lo, max({column}) AS hi FROM {table}")
           .load().first())
    if row is None or row["lo"] is None:
        return None, None
    return int(row["lo"]), int(row["hi"])


def read_database_table(spark: SparkSession, url: str, table: str, *,
                        properties: Mapping[str, str] | None = None,
                        partition_column: str | None = None,
                        lower_bound: int | None = None, upper_bound: int | None = None,
                        num_partitions: int | None = None,
                        schema_ddl: str | None = None) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` when given.

    ``num_partitions`` defaults to the session's default parallelism. Rows
    outside the bounds are still read (the first and last ranges are open),
    so the bounds only shape the split. ``schema_ddl`` fixes the Spark types
    of the listed columns (``customSchema``).
    """
    reader = _reader(spark, url, properties).option("dbtable", table)
    if schema_ddl:
        reader = reader.option("customSchema", schema_ddl)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            lower_bound, upper_bound = key_bounds(spark, url, table, partition_column, properties)
        if lower_bound is not None:
            parts = num_partitions or spark.sparkContext.defaultParallelism
            if upper_bound <= lower_bound:
                parts = 1
                upper_bound = lower_bound + 1
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", lower_bound)
                      .option("upperBound", upper_bound)
                      .option("numPartitions", parts))
    return reader.load()


def read_database_query(spark: SparkSession, url: str, query: str, *,
                        properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of one SQL query run by the database, as a DataFrame."""
    return _reader(spark, url, properties).option("query", query).load()


def read_stored_database(spark: SparkSession, url: str, *,
                         properties: Mapping[str, str] | None = None,
                         num_partitions: int | None = None) -> StoredTables:
    """The three stored tables from a database, each split on its id.

    Columns keep the declared model types, so jobs run unchanged on a
    database-backed or a Parquet-backed warehouse.
    """
    def one(name: str) -> DataFrame:
        return read_database_table(
            spark, url, name, properties=properties, partition_column=STORED_KEYS[name],
            num_partitions=num_partitions, schema_ddl=STORED_DDL[name])

    return StoredTables(one("department"), one("municipality"), one("daily_record"))
