"""Take in the raw CSV files of both feeds, whole files being rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.csvtext import show_quoted, split_cells, split_records
from tallyspark.operators.ordered import with_positions
from tallyspark.sources.feeds import column_name


def file_records(files: DataFrame) -> DataFrame:
    """The records of each file after its header: ``file_id``, ``feed``, ``line_no``,
    ``header``, ``cells`` and, for records with too many cells, ``corrupt_record``.

    ``line_no`` counts the records of a file from 1, the header; empty lines are
    not counted. Cells beyond a record's end are null. A corrupt record has its
    raw text instead of cells.
    """
    records = files.select("file_id", "feed", split_records(F.col("content")).alias("records"))
    lines = records.select("file_id", "feed", split_cells(F.get("records", F.lit(0))).alias("header"),
                           F.posexplode("records").alias("place", "record")).where("place > 0")
    read = lines.withColumn("cells", split_cells(F.col("record")))
    too_long = F.size("cells") > F.size("header")
    return read.select(
        "file_id", "feed", (F.col("place") + 1).cast("bigint").alias("line_no"), "header",
        F.when(~too_long, F.col("cells")).alias("cells"),
        F.when(too_long, show_quoted(F.col("record"))).alias("corrupt_record"))


def record_cells(records: DataFrame) -> DataFrame:
    """One row per record and header cell, and one per corrupt record."""
    named = F.transform("header", lambda name, i: F.struct(
        name.alias("column_name"), F.get("cells", i).alias("cell")))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                               F.lit(None).cast("string").alias("cell")))
    return records.select(
        "file_id", "line_no", "feed", "corrupt_record",
        F.inline(F.when(F.col("corrupt_record").isNull(), named).otherwise(nothing))).select(
        "file_id", "line_no", "column_name", "feed", "cell", "corrupt_record")


def feed_table(records: DataFrame, feed: str) -> DataFrame:
    """The sound records of one feed as a table with a column per header cell.

    ``line_no`` numbers them in order of file and line. Fails if the files of
    the feed have different headers.
    """
    own = records.where((F.col("feed") == feed) & F.col("corrupt_record").isNull())
    headers = own.select("header").distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError(f"the {feed} files have {'no' if not headers else 'different'} headers")
    columns = [F.get("cells", F.lit(i)).alias(column_name(text))
               for i, text in enumerate(headers[0]["header"])]
    placed = own.select("file_id", F.col("line_no").alias("_line"), "cells")
    return with_positions(placed, "line_no", ["file_id", "_line"]).select("line_no", *columns)
