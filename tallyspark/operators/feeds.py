"""Cleaning of the two raw feeds into fact rows of one shared schema.

National feed: keep the target country, drop repeated (date, cases, deaths)
text triples, repair dates, keep one year, coerce counts.

Municipal feed: drop repeated lines keeping the first, drop the placeholder
municipality code 0, canonicalise department codes to the first code seen
per department name, reshape one row per line and date header, coerce
counts. Lines without a municipality code and cells under an impossible
date header are set aside as rejects instead of loading as bad rows.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import repair_date
from tallyspark.functions.numbers import integer_text
from tallyspark.operators.model import first_places
from tallyspark.operators.ordered import number_elements, tail_rows, with_positions
from tallyspark.operators.reshape import (
    canonicalize_ids,
    conform,
    distinct_first,
    drop_columns,
    drop_nulls,
    filter_equals,
    filter_sentinel,
    filter_year,
    first_value_per_key,
    lookup,
    union_by_name,
)
from tallyspark.session import staged
from tallyspark.sources.feeds import MUNICIPAL_ID_COLUMNS, DateHeader, date_headers

# Shared fact schema of both cleaned feeds.
COMBINED_DDL = (
    "department_name STRING, department_id BIGINT, municipality_name STRING, "
    "municipality_id BIGINT, population BIGINT, report_date DATE, cases BIGINT, deaths BIGINT"
)
COMBINED_COLUMNS = [c.split()[0] for c in COMBINED_DDL.split(", ")]
PLACE_COLUMNS = COMBINED_COLUMNS[:5]

TARGET_COUNTRY = "GT"
TARGET_YEAR = 2020

# Ordering columns carried by cleaned rows until load positions are assigned:
# municipal rows come first, by date-header position then line; national
# rows follow by line.
FEED_RANK, HEADER_POS, LINE_NO = "_feed", "_header_pos", "line_no"
LOAD_ORDER = [FEED_RANK, HEADER_POS, LINE_NO]


def clean_country_feed(feed: DataFrame, country: str = TARGET_COUNTRY,
                       year: int = TARGET_YEAR) -> DataFrame:
    """Dated daily counts of one country for one year: report_date, cases, deaths.

    Repeated lines are dropped by the raw (date, cases, deaths) text triple
    before dates are repaired, so one date written two ways survives twice.
    Lines with a null date or count after coercion fall out; negative counts
    stay. ``line_no`` (first line of each kept triple) is carried for load order.
    """
    own = drop_columns(filter_equals(feed, "country_code", country), "country_code")
    kept = distinct_first(own, ["date_reported", "new_cases", "new_deaths"], "line_no")
    typed = kept.select(
        "line_no",
        repair_date(F.col("date_reported")).alias("report_date"),
        integer_text(F.col("new_cases")).alias("cases"),
        integer_text(F.col("new_deaths")).alias("deaths"),
    )
    return drop_nulls(filter_year(typed, "report_date", year), "cases", "deaths")


class MunicipalLines(NamedTuple):
    """The wide feed after line-level cleaning, with its date headers."""

    lines: DataFrame            # line_no, identifying columns, cells (array, header order)
    headers: list[DateHeader]   # date columns in file order


def pack_cells(wide: DataFrame, headers: list[DateHeader]) -> DataFrame:
    """``line_no``, the identifying columns and one ``cells`` array holding the
    date columns in file order.

    Packing right after the scan keeps every later operator narrow: lines
    are compared on six columns instead of hundreds, and the reshape is a
    ``posexplode`` of one array.
    """
    return wide.select("line_no", *MUNICIPAL_ID_COLUMNS,
                       F.array(*[F.col(f"`{h.column}`") for h in headers]).alias("cells"))


def municipal_lines(spark: SparkSession, wide: DataFrame) -> MunicipalLines:
    """Drop repeated lines (every column but ``line_no``, nulls equal, first
    kept) and lines whose municipality code reads as 0. Lines with no code
    stay, so they still count when department codes are canonicalised."""
    headers = date_headers(spark, wide)
    packed = pack_cells(wide, headers)
    deduped = distinct_first(packed, [*MUNICIPAL_ID_COLUMNS, "cells"], "line_no")
    lines = filter_sentinel(deduped, integer_text(F.col("codigo_municipio")), 0)
    return MunicipalLines(lines, headers)


def first_department_codes(lines: DataFrame) -> DataFrame:
    """Per exact department name: the code of its first line with a code
    (``first_code``) and how many distinct codes it carries (``codes_seen``)."""
    coded = lines.select(
        "line_no", "departamento",
        integer_text(F.col("codigo_departamento")).alias("code"),
    )
    first = first_value_per_key(coded, "departamento", "code", "line_no", "first_code")
    seen = (coded.where(F.col("departamento").isNotNull())
            .groupBy("departamento").agg(F.count_distinct("code").alias("codes_seen")))
    return (first.join(seen, "departamento")
            .select(F.col("departamento").alias("department_name"), "first_code", "codes_seen"))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a municipality code: their place in the combined schema, with the
    canonical department code, and their raw ``cells``.

    Fields of a line are typed here, before the reshape multiplies each line by
    its date columns.
    """
    firsts = first_value_per_key(
        lines.select("line_no", "departamento",
                     integer_text(F.col("codigo_departamento")).alias("code")),
        "departamento", "code", "line_no", "department_id",
    )
    typed = lines.select(
        "line_no", "departamento", "municipio",
        integer_text(F.col("codigo_municipio")).alias("municipality_id"),
        integer_text(F.col("poblacion")).alias("population"), "cells",
    ).where(F.col("municipality_id").isNotNull())
    canon = canonicalize_ids(typed, firsts, "departamento", "department_id", "department_id")
    return canon.select(
        LINE_NO, F.col("departamento").alias("department_name"),
        F.col("department_id").cast("bigint").alias("department_id"),
        F.col("municipio").alias("municipality_name"), "municipality_id", "population", "cells")


class CountedLines(NamedTuple):
    """Municipal lines with their cells read as counts."""

    lines: DataFrame    # line_no, place columns, counts (array, null where a cell is no integer)
    dates: list[date]   # the date of each count, in file order


def counted_lines(cleaned: MunicipalLines) -> CountedLines:
    """Read the cells under possible dates as integers, once per line and before the reshape."""
    dated = [h for h in cleaned.headers if h.date is not None]
    at = F.array(*[F.lit(h.position) for h in dated]).cast("array<int>")
    counts = F.transform(at, lambda i: integer_text(F.get("cells", i)))
    lines = typed_lines(cleaned.lines).select(LINE_NO, *PLACE_COLUMNS, counts.alias("counts"))
    return CountedLines(staged(lines, "counted_lines"), [h.date for h in dated])


def described_places(counted: CountedLines) -> DataFrame:
    """Each distinct description of a place in the loaded facts, with ``first_seen``,
    which grows with the load position of its first fact."""
    # Facts load by date column, then by line (fewer than 2^42).
    column = F.array_position(F.transform("counts", lambda c: c.isNotNull()), True)
    seen = F.shiftleft(column.cast("bigint"), 42) + F.col(LINE_NO)
    return first_places(counted.lines.where(column > 0).withColumn("_seen", seen), "_seen")


def numbered_facts(country_feed: DataFrame, counted: CountedLines, country: str = TARGET_COUNTRY,
                   year: int = TARGET_YEAR, output: str = "load_pos") -> DataFrame:
    """The combined facts of both feeds, numbered from 1 in load order.

    Municipal facts come first, by date column then line. They are numbered
    along their lines, so facts are neither shuffled nor sorted.
    """
    municipal = number_elements(counted.lines, "counts", len(counted.dates), [LINE_NO],
                                HEADER_POS, "cases", output)
    last = counted.lines.agg(F.sum(F.size(F.array_compact("counts")))).first()[0] or 0
    national = with_positions(clean_country_feed(country_feed, country, year), output, [LINE_NO])
    return municipal.select(
        output, *PLACE_COLUMNS, lookup(counted.dates, HEADER_POS).cast("date").alias("report_date"),
        "cases", F.lit(0).cast("bigint").alias("deaths"),
    ).unionByName(conform(national, f"{output} BIGINT, {COMBINED_DDL}", {
        output: F.col(output) + F.lit(last)}))


def clean_municipal_feed(spark: SparkSession, wide: DataFrame,
                         cleaned: MunicipalLines | None = None) -> DataFrame:
    """Long daily municipal case rows in the combined schema, with canonical
    department codes, plus the load-order columns.

    One row per kept line and valid date header whose cell reads as an
    integer; deaths are 0. Headers with an impossible date are skipped here
    and reported by :func:`municipal_rejects`. ``cleaned`` are the feed's lines if
    the caller has them already.
    """
    cleaned = cleaned or municipal_lines(spark, wide)
    long = typed_lines(cleaned.lines).select(
        LINE_NO, *PLACE_COLUMNS, F.posexplode("cells").alias(HEADER_POS, "cell"))
    rows = long.select(
        *PLACE_COLUMNS,
        lookup([h.date for h in cleaned.headers], HEADER_POS).cast("date").alias("report_date"),
        integer_text(F.col("cell")).alias("cases"),
        F.lit(0).cast("bigint").alias("deaths"),
        F.lit(0).alias(FEED_RANK),
        F.col(HEADER_POS).cast("int").alias(HEADER_POS),
        F.col("line_no"),
    )
    return rows.where(F.col("report_date").isNotNull() & F.col("cases").isNotNull())


def line_facts(lines: DataFrame, headers: list[DateHeader]) -> DataFrame:
    """Daily cases of wide lines that have a ``municipality_id``, with their load order."""
    long = lines.select("line_no", "municipality_id", F.posexplode("cells").alias(HEADER_POS, "cell"))
    return long.select(
        "line_no", HEADER_POS, "municipality_id",
        lookup([h.date for h in headers], HEADER_POS).cast("date").alias("report_date"),
        integer_text(F.col("cell")).alias("cases"), F.lit(0).cast("bigint").alias("deaths"),
    ).dropna(subset=["report_date", "cases"])


REJECT_COLUMNS = ["line_no", "date_header", "reason", "departamento", "municipio",
                  "codigo_municipio"]


def municipal_rejects(spark: SparkSession, wide: DataFrame,
                      cleaned: MunicipalLines | None = None) -> DataFrame:
    """Municipal data that cannot load, one row per reject.

    * ``no_municipality_code``: a kept line whose municipality code is not an
      integer (``date_header`` null).
    * ``bad_date``: each remaining line under each header whose date is
      impossible.
    Each row carries the line's raw identifying text.
    """
    cleaned = cleaned or municipal_lines(spark, wide)
    lines = cleaned.lines
    code = integer_text(F.col("codigo_municipio"))
    ident = [F.col("departamento"), F.col("municipio"), F.col("codigo_municipio")]
    no_code = lines.where(code.isNull()).select(
        "line_no", F.lit(None).cast("string").alias("date_header"),
        F.lit("no_municipality_code").alias("reason"), *ident,
    )
    bad = [h for h in cleaned.headers if h.date is None]
    if not bad:
        return no_code
    bad_dates = lines.where(code.isNotNull()).select(
        "line_no",
        F.explode(F.array(*[F.lit(h.text) for h in bad])).alias("date_header"),
        F.lit("bad_date").alias("reason"), *ident,
    )
    return no_code.unionByName(bad_dates)


def combine_feeds(spark: SparkSession, country_feed: DataFrame, wide: DataFrame,
                  country: str = TARGET_COUNTRY, year: int = TARGET_YEAR,
                  cleaned: MunicipalLines | None = None) -> DataFrame:
    """Cleaned municipal rows, then cleaned national rows, in the combined
    schema plus the load-order columns (no positions assigned yet)."""
    municipal = clean_municipal_feed(spark, wide, cleaned)
    national = clean_country_feed(country_feed, country, year)
    national_rows = conform(national, f"{COMBINED_DDL}, {LINE_NO} BIGINT", {}).select(
        "*", F.lit(1).alias(FEED_RANK), F.lit(0).alias(HEADER_POS),
    )
    return union_by_name(municipal, national_rows)


def combined_tail(combined: DataFrame, n: int = 10, output: str = "load_pos") -> DataFrame:
    """The ``n`` last combined rows in load order, with their load position."""
    tail = tail_rows(combined, n, LOAD_ORDER, output)
    return tail.select(output, *COMBINED_COLUMNS)
