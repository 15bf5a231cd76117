"""The two raw feeds, as the loader receives them.

* The national feed is long: one line per country and day.
* The municipal feed is wide: five identifying columns, then one text column
  per date. A date header such as ``6/1/20`` is stored in a column named
  ``d_6_1_20``.

Every cell is kept as raw text; cleaning happens in the operators, so a bad
cell becomes a null or a reject instead of failing the read. ``line_no``
carries file order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.csvtext import count_quotes, hide_quoted, show_quoted, split_cells
from tallyspark.functions.dates import header_text, repair_date
from tallyspark.sources.tables import table_path

# Columns of the national feed, in published order.
COUNTRY_FEED_COLUMNS = (
    "date_reported",
    "country_code",
    "country",
    "who_region",
    "new_cases",
    "cumulative_cases",
    "new_deaths",
    "cumulative_deaths",
)

# Identifying columns of the wide municipal feed; every other column is a date.
MUNICIPAL_ID_COLUMNS = (
    "departamento",
    "codigo_departamento",
    "municipio",
    "codigo_municipio",
    "poblacion",
)

POSITION_COLUMN = "line_no"


class DateHeader(NamedTuple):
    """One date column of the wide feed."""

    column: str      # column name in the table, e.g. d_6_1_20
    text: str        # header text as published, e.g. 6/1/20
    position: int    # 0-based position among the date columns, in file order
    date: object     # repaired datetime.date, or None when the header is invalid


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail when any expected column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks expected column(s): {', '.join(missing)}")


def read_country_feed(spark: SparkSession, data_dir: str,
                      name: str = "country_feed") -> DataFrame:
    """The national feed with its raw text schema plus ``line_no``.

    Fails when an expected column is missing. ``NA`` is a country code, not a
    missing value, so no text is turned into null here.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, (POSITION_COLUMN, *COUNTRY_FEED_COLUMNS), "country feed")
    return df.select(
        F.col(POSITION_COLUMN).cast("bigint"),
        *[F.col(c).cast("string") for c in COUNTRY_FEED_COLUMNS],
    )


def read_municipal_feed(spark: SparkSession, data_dir: str,
                        name: str = "municipal_feed") -> DataFrame:
    """The wide municipal feed, unchanged; fails when an identifying column is missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, (POSITION_COLUMN, *MUNICIPAL_ID_COLUMNS), "municipal feed")
    return df


def date_columns(df: DataFrame) -> list[str]:
    """Date columns of a wide feed frame, in file order."""
    fixed = {POSITION_COLUMN, *MUNICIPAL_ID_COLUMNS}
    return [c for c in df.columns if c not in fixed]


def date_headers(spark: SparkSession, wide: DataFrame) -> list[DateHeader]:
    """Describe each date column of the wide feed, with its repaired date.

    The header list is schema metadata (a few hundred names), so it is
    repaired with the same Spark expression as data dates and kept on the
    driver; reshaping then uses the dates as literals and never parses a
    header per row.
    """
    columns = date_columns(wide)
    if not columns:
        return []
    meta = spark.createDataFrame(
        [(i, c, header_text(c)) for i, c in enumerate(columns)],
        "position INT, column STRING, text STRING",
    )
    rows = meta.select("position", "column", "text",
                       repair_date(F.col("text")).alias("date")).collect()
    by_position = sorted(rows, key=lambda r: r["position"])
    return [DateHeader(r["column"], r["text"], r["position"], r["date"]) for r in by_position]


def column_name(header: str) -> str:
    """Table column of a header cell: in lower case, a date such as ``6/1/20`` as ``d_6_1_20``."""
    return f"d_{header.replace('/', '_')}" if "/" in header else header.lower()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of CSV files, however large: ``record`` with quoted separators
    hidden, ``line_no`` in file order, and ``is_header``.

    Files are read line by line, in as many splits as Spark likes. A line begins
    a record if the number of quotes before it is even; the lines after it, up to
    the next such one, are joined to it. Each file's first record is its header
    and has no number. Empty lines between records are skipped.
    """
    from tallyspark.operators.ordered import with_running_sums

    place = ["_file", "_block", "_row"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), count_quotes(F.col("value")).alias("_quotes"))
    empty = F.col("value").isin("", "\r")
    first = lines.where(~empty).groupBy("_file").agg(
        F.min(F.struct("_block", "_row")).alias("_first"))
    counted = with_running_sums(lines, {"_before": "_quotes"}, place).join(first, "_file")
    begins = (F.col("_before") - F.col("_quotes")) % 2 == 0
    told = counted.where(~begins | ~empty).withColumns({
        "_begins": begins, "is_header": F.struct("_block", "_row") == F.col("_first")})
    numbered = with_running_sums(told, {
        "_record": F.col("_begins").cast("bigint"),
        "line_no": (F.col("_begins") & ~F.col("is_header")).cast("bigint")}, place)
    parts = F.array_sort(F.collect_list(F.struct("_block", "_row", "value")))
    return numbered.groupBy("_record").agg(
        F.max("line_no").alias("line_no"), F.bool_or("is_header").alias("is_header"),
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("text")).select(
        "line_no", "is_header", hide_quoted(F.regexp_replace("text", "\r$", "")).alias("record"))


def read_csv_feed(spark: SparkSession, path: str, *, null_tokens: Sequence[str] = (),
                  keep_text: Sequence[str] = (), wide_id_columns: Sequence[str] | None = None
                  ) -> DataFrame:
    """Read raw CSV files with one common header, every column as text.

    * Quoted cells may hold commas, quotes and line breaks.
    * Empty fields become null; each of ``null_tokens`` also becomes null
      except in ``keep_text`` columns (``NA`` is a country code).
    * Records with more fields than the header are kept whole in
      ``_corrupt_record``, without cells.
    * ``line_no`` numbers records in file order from 1.
    * For a wide feed, pass ``wide_id_columns``: every other header (a date
      such as ``6/1/20``) is renamed to its column form ``d_6_1_20``.
    """
    records = csv_records(spark, path).withColumn("cells", split_cells(F.col("record")))
    headers = records.where("is_header").select("cells").distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError(f"{'no' if not headers else 'different'} headers in {path}")
    header, tokens = headers[0]["cells"], list(null_tokens)
    sound = F.size("cells") <= len(header)
    columns = []
    for i, name in enumerate(header):
        cell = F.when(sound, F.get("cells", F.lit(i)))
        if tokens and name not in keep_text:
            cell = F.when(~cell.isin(tokens), cell)
        wide = wide_id_columns is not None and name not in wide_id_columns
        columns.append(cell.alias(column_name(name) if wide else name))
    return records.where("not is_header").select(
        POSITION_COLUMN, *columns,
        F.when(~sound, show_quoted(F.col("record"))).alias("_corrupt_record"))
