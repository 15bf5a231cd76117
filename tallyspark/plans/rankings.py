"""Ranking jobs: record counts, case weights and the six merged-frame panels.

Department rankings list every department; municipality rankings keep the
top 10 names (a bounded top-k). Names are exact text, so namesake
municipalities merge. Ranks count from 1 by value descending, ties by name
ascending.

Merged-frame rankings never build the merged rows: a located fact stands for
as many merged rows as its date has national facts, so per-date totals of
both sides give the same sums (see ``model.merged_measures``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import model
from tallyspark.operators.constraints import union_all
from tallyspark.operators.ordered import sort_rows
from tallyspark.operators.rankings import rank_by_value, ranked_totals
from tallyspark.plans.sqltext import LOCATED_CTE, MERGED_PRELUDE
from tallyspark.plans.warehouse import _located, _national_cum

TOP_K = 10


def department_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located records and cases per department, ranked and sorted by records."""
    totals = (_located(spark, data_dir).groupBy("department_name")
              .agg(F.count(F.lit(1)).alias("records"), F.sum("cases").alias("cases"))
              .where(F.col("department_name").isNotNull()))
    ranked = rank_by_value(totals, "department_name", "records").select(
        "department_name", F.col("records").cast("bigint"), F.col("cases").cast("bigint"), "rank")
    return sort_rows(ranked, "records", descending=True, tie_breakers=["department_name"])


DEPARTMENT_OVERVIEW_SQL = f"""WITH {LOCATED_CTE}
SELECT department_name, count(*) AS records, CAST(sum(cases) AS BIGINT) AS cases,
       row_number() OVER (ORDER BY count(*) DESC, department_name) AS rank
FROM located GROUP BY department_name"""


def department_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of located facts per department, most frequent first."""
    counts = ranked_totals(_located(spark, data_dir), "department_name",
                           F.count(F.lit(1)), "records")
    return counts.select("department_name", F.col("records").cast("bigint"), "rank")


DEPARTMENT_RECORD_COUNTS_SQL = f"""WITH {LOCATED_CTE}
SELECT department_name, count(*) AS records,
       row_number() OVER (ORDER BY count(*) DESC, department_name) AS rank
FROM located GROUP BY department_name"""


def top_municipalities_by_records(spark: SparkSession, data_dir: str,
                                  k: int = TOP_K) -> DataFrame:
    """The k municipality names with the most located facts."""
    counts = ranked_totals(_located(spark, data_dir), "municipality_name",
                           F.count(F.lit(1)), "records", top=k)
    return counts.select("municipality_name", F.col("records").cast("bigint"), "rank")


TOP_MUNICIPALITIES_BY_RECORDS_SQL = f"""WITH {LOCATED_CTE}
SELECT municipality_name, count(*) AS records,
       row_number() OVER (ORDER BY count(*) DESC, municipality_name) AS rank
FROM located GROUP BY municipality_name
QUALIFY rank <= 10"""


def weighted_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of cases per municipality name and per department name, ranked within each level."""
    located = _located(spark, data_dir)
    parts = []
    for level, key in (("municipality", "municipality_name"), ("department", "department_name")):
        ranked = ranked_totals(located, key, F.sum("cases"), "cases")
        parts.append(ranked.select(F.lit(level).alias("level"), F.col(key).alias("name"),
                                   F.col("cases").cast("bigint"), "rank"))
    return union_all(parts)


WEIGHTED_CASE_COUNTS_SQL = f"""WITH {LOCATED_CTE}
SELECT 'municipality' AS level, municipality_name AS name, CAST(sum(cases) AS BIGINT) AS cases,
       row_number() OVER (ORDER BY sum(cases) DESC, municipality_name) AS rank
FROM located GROUP BY municipality_name
UNION ALL
SELECT 'department', department_name, CAST(sum(cases) AS BIGINT),
       row_number() OVER (ORDER BY sum(cases) DESC, department_name)
FROM located GROUP BY department_name"""


def _merged_panel(spark: SparkSession, data_dir: str, key: str, measure: str,
                  top: int | None) -> DataFrame:
    measures = model.merged_measures(_located(spark, data_dir), _national_cum(spark, data_dir),
                                     key)
    return rank_by_value(measures.select(key, measure), key, measure, top).select(
        key, measure, "rank")


def deaths_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of paired national deaths per department in the merged frame.

    The value grows with a department's number of facts, not with local
    deaths: each located fact carries the country's deaths of its date.
    """
    out = _merged_panel(spark, data_dir, "department_name", "deaths", None)
    return out.select("department_name", F.col("deaths").cast("bigint"), "rank")


DEATHS_BY_DEPARTMENT_SQL = f"""{MERGED_PRELUDE}
SELECT department_name, CAST(sum(deaths) AS BIGINT) AS deaths,
       row_number() OVER (ORDER BY sum(deaths) DESC, department_name) AS rank
FROM merged GROUP BY department_name"""


def population_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean population over each department's merged rows (row-weighted)."""
    out = _merged_panel(spark, data_dir, "department_name", "population", None)
    return out.select("department_name", F.col("population").cast("double"), "rank")


POPULATION_BY_DEPARTMENT_SQL = f"""{MERGED_PRELUDE}
SELECT department_name, avg(population) AS population,
       row_number() OVER (ORDER BY avg(population) DESC, department_name) AS rank
FROM merged GROUP BY department_name"""


def cum_deaths_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the paired national running death total per department."""
    out = _merged_panel(spark, data_dir, "department_name", "cum_deaths", None)
    return out.select("department_name", F.col("cum_deaths").cast("bigint"), "rank")


CUM_DEATHS_BY_DEPARTMENT_SQL = f"""{MERGED_PRELUDE}
SELECT department_name, CAST(sum(cum_deaths) AS BIGINT) AS cum_deaths,
       row_number() OVER (ORDER BY sum(cum_deaths) DESC, department_name) AS rank
FROM merged GROUP BY department_name"""


def top_municipalities_by_deaths(spark: SparkSession, data_dir: str,
                                 k: int = TOP_K) -> DataFrame:
    """The k municipality names with the largest sum of paired national deaths."""
    out = _merged_panel(spark, data_dir, "municipality_name", "deaths", k)
    return out.select("municipality_name", F.col("deaths").cast("bigint"), "rank")


TOP_MUNICIPALITIES_BY_DEATHS_SQL = f"""{MERGED_PRELUDE}
SELECT municipality_name, CAST(sum(deaths) AS BIGINT) AS deaths,
       row_number() OVER (ORDER BY sum(deaths) DESC, municipality_name) AS rank
FROM merged GROUP BY municipality_name QUALIFY rank <= 10"""


def top_municipalities_by_population(spark: SparkSession, data_dir: str,
                                     k: int = TOP_K) -> DataFrame:
    """The k municipality names with the highest mean population over merged rows."""
    out = _merged_panel(spark, data_dir, "municipality_name", "population", k)
    return out.select("municipality_name", F.col("population").cast("double"), "rank")


TOP_MUNICIPALITIES_BY_POPULATION_SQL = f"""{MERGED_PRELUDE}
SELECT municipality_name, avg(population) AS population,
       row_number() OVER (ORDER BY avg(population) DESC, municipality_name) AS rank
FROM merged GROUP BY municipality_name QUALIFY rank <= 10"""


def top_municipalities_by_cum_deaths(spark: SparkSession, data_dir: str,
                                     k: int = TOP_K) -> DataFrame:
    """The k municipality names with the largest sum of the paired running death total."""
    out = _merged_panel(spark, data_dir, "municipality_name", "cum_deaths", k)
    return out.select("municipality_name", F.col("cum_deaths").cast("bigint"), "rank")


TOP_MUNICIPALITIES_BY_CUM_DEATHS_SQL = f"""{MERGED_PRELUDE}
SELECT municipality_name, CAST(sum(cum_deaths) AS BIGINT) AS cum_deaths,
       row_number() OVER (ORDER BY sum(cum_deaths) DESC, municipality_name) AS rank
FROM merged GROUP BY municipality_name QUALIFY rank <= 10"""


PANELS = [
    # (panel, key column, measure, top-k or None for all)
    ("deaths_by_municipality", "municipality_name", "deaths", TOP_K),
    ("population_by_municipality", "municipality_name", "population", TOP_K),
    ("cum_deaths_by_municipality", "municipality_name", "cum_deaths", TOP_K),
    ("deaths_by_department", "department_name", "deaths", None),
    ("population_by_department", "department_name", "population", None),
    ("cum_deaths_by_department", "department_name", "cum_deaths", None),
]


def comparison_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six merged-frame rankings as ``(panel, rank, key, value)`` rows.

    One measures pass per key column feeds its three panels.
    """
    return panels_from(_located(spark, data_dir), _national_cum(spark, data_dir))


def panels_from(located: DataFrame, national: DataFrame) -> DataFrame:
    """The six panels from a located frame and a national frame with ``cum_deaths``.

    The measures of each key column, one row per name, are computed once and
    kept for the three panels that rank them.
    """
    measures = {
        key: model.merged_measures(located, national, key).checkpoint()
        for key in ("municipality_name", "department_name")
    }
    parts = []
    for panel, key, measure, top in PANELS:
        ranked = rank_by_value(measures[key].select(key, measure), key, measure, top)
        parts.append(ranked.select(F.lit(panel).alias("panel"), "rank",
                                   F.col(key).alias("key"),
                                   F.col(measure).cast("double").alias("value")))
    return union_all(parts)


def _panel_sql(panel: str, key: str, agg: str, top: int | None) -> str:
    qualify = f" QUALIFY rank <= {top}" if top else ""
    return (f"SELECT '{panel}' AS panel, row_number() OVER (ORDER BY {agg} DESC, {key}) AS rank, "
            f"{key} AS key, CAST({agg} AS DOUBLE) AS value FROM merged GROUP BY {key}{qualify}")


_PANEL_AGGS = {"deaths": "sum(deaths)", "population": "avg(population)",
               "cum_deaths": "sum(cum_deaths)"}
COMPARISON_PANELS_SQL = MERGED_PRELUDE + "\n" + "\nUNION ALL\n".join(
    f"({_panel_sql(panel, key, _PANEL_AGGS[measure], top)})"
    for panel, key, measure, top in PANELS)
