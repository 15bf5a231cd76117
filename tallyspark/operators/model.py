"""The case-count model: the frames analysis reads, and the dimensions a load writes.

The stored fact table holds two grains: municipality x day rows (with a
``municipality_id``) and country x day rows (``municipality_id`` null).
Summing the whole table double-counts cases, so every analysis first splits
it into ``located`` (joined to its municipality and department) and
``national`` facts.

``merged`` pairs each located fact with every national fact of the same
date, carrying the national deaths. A department's "deaths" in ``merged``
therefore grow with its number of facts, not with local deaths; the
rankings keep that meaning on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.constraints import NAME_LIMIT
from tallyspark.operators.ordered import with_running_sums
from tallyspark.operators.reshape import select_rename
from tallyspark.session import staged

LOCATED_ORDER = ["report_date", "municipality_id", "id"]
NATIONAL_ORDER = ["report_date", "id"]


def located_records(daily_record: DataFrame, municipality: DataFrame,
                    department: DataFrame) -> DataFrame:
    """Municipality-level facts with municipality name, department name and population.

    Inner joins: facts without a municipality, or whose municipality or
    department is unknown, fall out. The dimensions may grow with the data,
    so the join strategy is left to the planner; adaptive execution
    broadcasts a small side and splits the hot capital key of a shuffle join.
    """
    facts = daily_record.where(F.col("municipality_id").isNotNull()).select(
        "id", "report_date", "cases", "deaths", "municipality_id")
    muni = municipality.select(
        F.col("id").alias("municipality_id"), F.col("name").alias("municipality_name"),
        "population", "department_id")
    dept = department.select(F.col("id").alias("department_id"),
                             F.col("name").alias("department_name"))
    return (facts.join(muni, "municipality_id").join(dept, "department_id")
            .select("id", "report_date", "cases", "deaths", "municipality_id",
                    "municipality_name", "department_name", "population"))


def national_records(daily_record: DataFrame) -> DataFrame:
    """Country-level facts (no municipality): id, report_date, cases, deaths."""
    return (daily_record.where(F.col("municipality_id").isNull())
            .select("id", "report_date", "cases", "deaths"))


def with_national_cum_deaths(national: DataFrame) -> DataFrame:
    """Add ``cum_deaths``: deaths summed over the row and every earlier
    national row by (report_date, id)."""
    out = with_running_sums(national, {"cum_deaths": "deaths"}, NATIONAL_ORDER)
    return out.withColumn("cum_deaths",
                          F.when(F.col("deaths").isNotNull(), F.col("cum_deaths")))


def with_located_cum(located: DataFrame) -> DataFrame:
    """Add ``cum_cases`` and ``cum_deaths`` over all located facts at once by
    (report_date, municipality_id, id): one running total across every
    place, not one per place."""
    out = with_running_sums(located, {"cum_cases": "cases", "cum_deaths": "deaths"},
                            LOCATED_ORDER)
    return (out.withColumn("cum_cases", F.when(F.col("cases").isNotNull(), F.col("cum_cases")))
            .withColumn("cum_deaths", F.when(F.col("deaths").isNotNull(), F.col("cum_deaths"))))


def located_with_cum(daily_record: DataFrame, municipality: DataFrame,
                     department: DataFrame) -> DataFrame:
    """The located facts with their running totals over all places.

    Facts are sorted and added up without names, which are far longer than the
    facts, and get them afterwards. A municipality stored twice has two places,
    told apart by ``_copy``.
    """
    text = ["municipality_name", "department_name", "population"]
    copies = Window.partitionBy("municipality_id").orderBy(*text)
    places = staged(
        municipality.select(F.col("id").alias("municipality_id"),
                            F.col("name").alias("municipality_name"), "population", "department_id")
        .join(department.select(F.col("id").alias("department_id"),
                                F.col("name").alias("department_name")), "department_id")
        .select("municipality_id", *text, F.row_number().over(copies).alias("_copy")), "places")
    facts = daily_record.select("id", "report_date", "cases", "deaths", "municipality_id").join(
        places.select("municipality_id", "_copy"), "municipality_id")
    return with_located_cum(facts).join(places, ["municipality_id", "_copy"]).drop("_copy")


def merged_by_date(located: DataFrame, national_cum: DataFrame) -> DataFrame:
    """Each located fact paired with every national fact of the same date.

    A date with two national rows doubles its located rows; located dates
    without a national row drop out. Deaths and their running total come
    from the national fact.
    """
    nat = select_rename(national_cum, {"id": "national_id", "report_date": "report_date",
                                       "deaths": "deaths", "cum_deaths": "cum_deaths"})
    loc = located.select(F.col("id").alias("located_id"), "report_date", "population",
                         "municipality_name", "department_name")
    return (loc.join(nat, "report_date")
            .select("located_id", "national_id", "report_date", "deaths", "population",
                    "municipality_name", "department_name", "cum_deaths"))


def merged_measures(located: DataFrame, national_cum: DataFrame, key: str) -> DataFrame:
    """Per ``key`` of the merged frame, without building the merged rows.

    A merged row is a (located, national) pair of one date, so each located
    fact stands for as many merged rows as its date has national facts.
    Both sides are reduced to per-date totals first, and the join runs on
    those totals. Output per non-null key with at least one merged row:
    ``merged_rows``, ``deaths`` (sum of paired national deaths),
    ``cum_deaths`` (sum of paired running totals) and ``population`` (mean
    of the located population over the merged rows).
    """
    per_date = national_cum.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n_nat"),
        F.sum("deaths").alias("nat_deaths"),
        F.sum("cum_deaths").alias("nat_cum"),
    )
    loc = (located.where(F.col(key).isNotNull())
           .groupBy(key, "report_date").agg(
               F.count(F.lit(1)).alias("n_loc"),
               F.sum(F.col("population").cast("decimal(38,0)")).alias("pop_sum"),
               F.count("population").alias("pop_n")))
    paired = loc.join(per_date, "report_date")
    return paired.groupBy(key).agg(
        F.sum(F.col("n_loc") * F.col("n_nat")).alias("merged_rows"),
        F.sum(F.col("n_loc") * F.col("nat_deaths")).alias("deaths"),
        F.sum(F.col("n_loc") * F.col("nat_cum")).alias("cum_deaths"),
        (F.sum(F.col("pop_sum") * F.col("n_nat")).cast("double")
         / F.sum(F.col("pop_n") * F.col("n_nat")).cast("double")).alias("population"),
    )


def department_dim(combined: DataFrame) -> DataFrame:
    """Distinct (id, name) department pairs of the combined facts.

    Rows need a department code; a department named ``'0'`` is a placeholder
    and is skipped, while a null name is kept for validation to report.
    """
    return (combined.where(F.col("department_id").isNotNull()
                           & ~F.col("department_name").eqNullSafe(F.lit("0")))
            .select(F.col("department_id").alias("id"), F.col("department_name").alias("name"))
            .distinct())


def municipality_dim(combined: DataFrame) -> DataFrame:
    """Distinct (id, name, department_id, population) tuples of the combined facts.

    Distinct on the whole tuple, so one id with two populations gives two rows
    and validation reports the key conflict.
    """
    return (combined.where(F.col("municipality_id").isNotNull()
                           & ~F.col("municipality_name").eqNullSafe(F.lit("0")))
            .select(F.col("municipality_id").alias("id"),
                    F.col("municipality_name").alias("name"),
                    "department_id", "population")
            .distinct())


PLACE_COLUMNS = ["department_id", "department_name", "municipality_id", "municipality_name",
                 "population"]


def first_places(facts: DataFrame, position: str) -> DataFrame:
    """Each distinct description of a place in the facts, with its first ``position``."""
    return facts.groupBy(*PLACE_COLUMNS).agg(F.min(position).alias("first_seen"))


def _first_per_id(places: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    return (places.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
            .agg(F.min_by(F.struct(*columns), "first_seen").alias("row")).select("id", "row.*"))


def _usable_name(column: str) -> Column:
    return (F.col(column) != "0") & (F.char_length(column) <= NAME_LIMIT)


def first_valid_departments(places: DataFrame) -> DataFrame:
    """One ``(id, name)`` per department code: the first usable name.

    The placeholder ``'0'`` and names too long to store are passed over.
    """
    named = places.where(_usable_name("department_name"))
    return _first_per_id(named, "department_id", ["department_name"]).toDF("id", "name")


def first_valid_municipalities(places: DataFrame, departments: DataFrame) -> DataFrame:
    """One ``(id, name, population, department_id)`` per municipality code, from
    the first description that can be stored: a usable name, a population and a
    department that is in ``departments``."""
    valid = (places.where(_usable_name("municipality_name") & F.col("population").isNotNull())
             .join(departments.select(F.col("id").alias("department_id")), "department_id",
                   "left_semi"))
    return _first_per_id(valid, "municipality_id",
                         ["municipality_name", "population", "department_id"]).toDF(
        "id", "name", "population", "department_id")
