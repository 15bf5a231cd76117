"""Jobs over case histories: country series, their death lag, and outbreaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import repair_date
from tallyspark.functions.numbers import integer_text
from tallyspark.operators import trends
from tallyspark.operators.outbreaks import (
    OUTBREAK_GAP_DAYS,
    case_days,
    count_overlaps,
    split_outbreaks,
)
from tallyspark.plans.sqltext import sql_date, sql_int
from tallyspark.session import new_work_dir
from tallyspark.sources import feeds as source
from tallyspark.sources.tables import read_stored_tables

MAX_LAG_DAYS = 28


def country_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cases and deaths of every country, with running totals and how far
    the published cumulative counts are from them.

    Lines without a country code, a readable date or readable counts are left
    out. The feed revises a day by a later line, so the last line of a country
    and date counts.
    """
    lines = source.read_country_feed(spark, data_dir).select(
        "line_no", "country_code", repair_date(F.col("date_reported")).alias("report_date"),
        integer_text(F.col("new_cases")).alias("cases"),
        integer_text(F.col("new_deaths")).alias("deaths"),
        integer_text(F.col("cumulative_cases")).alias("published_cases"),
        integer_text(F.col("cumulative_deaths")).alias("published_deaths"),
    ).dropna(subset=["country_code", "report_date", "cases", "deaths"])
    last = lines.groupBy("country_code", "report_date").agg(F.max_by(
        F.struct("cases", "deaths", "published_cases", "published_deaths"), "line_no").alias("l"))
    # One row per date is left, so a country's window holds its days, not its lines.
    so_far = (Window.partitionBy("country_code").orderBy("report_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = last.select("country_code", "report_date", "l.*").withColumns({
        "cum_cases": F.sum("cases").over(so_far), "cum_deaths": F.sum("deaths").over(so_far)})
    return days.select(
        "country_code", "report_date", "cases", "deaths", "cum_cases", "cum_deaths",
        "published_cases", "published_deaths",
        (F.col("published_cases") - F.col("cum_cases")).alias("gap_cases"),
        (F.col("published_deaths") - F.col("cum_deaths")).alias("gap_deaths"))


_SERIES_CTE = f"""read AS (
  SELECT line_no, country_code, {sql_date('date_reported')} AS report_date,
         {sql_int('new_cases')} AS cases, {sql_int('new_deaths')} AS deaths,
         {sql_int('cumulative_cases')} AS published_cases,
         {sql_int('cumulative_deaths')} AS published_deaths FROM country_feed),
series AS (
  SELECT * FROM read
  WHERE country_code IS NOT NULL AND report_date IS NOT NULL AND cases IS NOT NULL
    AND deaths IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_code, report_date ORDER BY line_no DESC) = 1)"""

COUNTRY_DAILY_SERIES_SQL = f"""WITH {_SERIES_CTE},
totals AS (
  SELECT *, CAST(sum(cases) OVER w AS BIGINT) AS cum_cases,
         CAST(sum(deaths) OVER w AS BIGINT) AS cum_deaths
  FROM series WINDOW w AS (PARTITION BY country_code ORDER BY report_date))
SELECT country_code, report_date, cases, deaths, cum_cases, cum_deaths, published_cases,
       published_deaths, published_cases - cum_cases AS gap_cases,
       published_deaths - cum_deaths AS gap_deaths FROM totals"""


def country_case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many days deaths trail cases: per country and lag, the correlation
    of a day's deaths with the cases that many days before.

    ``best`` marks the lag with the highest coefficient, compared at six
    decimals, and the shortest of equal ones.
    """
    series = country_daily_series(spark, data_dir).select(
        "country_code", "report_date", "cases", "deaths")
    lags = F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG_DAYS)))
    earlier = series.select("country_code", "report_date", "cases", lags.alias("lag")).select(
        "country_code", F.date_add("report_date", F.col("lag")).alias("report_date"), "lag",
        "cases")
    deaths = series.select("country_code", "report_date", "deaths")
    # Every country has each lag: unmatched rows keep null deaths and count as no pair.
    paired = earlier.join(deaths, ["country_code", "report_date"], "left").withColumn(
        "cases", F.when(F.col("deaths").isNotNull(), F.col("cases")))
    varied = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    r = paired.groupBy("country_code", F.col("lag").cast("bigint").alias("lag")).agg(
        F.count("deaths").alias("pairs"),
        F.when(varied, F.corr("cases", "deaths")).alias("r"))
    ranked = Window.partitionBy("country_code").orderBy(F.round("r", 6).desc_nulls_last(), "lag")
    return r.withColumn("best", F.col("r").isNotNull() & (F.row_number().over(ranked) == 1))


COUNTRY_CASE_DEATH_LAG_SQL = f"""WITH {_SERIES_CTE},
lags AS (SELECT DISTINCT country_code, lag FROM series, range({MAX_LAG_DAYS + 1}) t(lag)),
found AS (
  SELECT l.country_code, l.lag, count(c.cases) AS pairs,
         CASE WHEN min(c.cases) < max(c.cases)
                   AND min(d.deaths) FILTER (WHERE c.cases IS NOT NULL)
                       < max(d.deaths) FILTER (WHERE c.cases IS NOT NULL)
              THEN corr(c.cases, d.deaths) END AS r
  FROM lags l JOIN series d ON d.country_code = l.country_code
  LEFT JOIN series c ON c.country_code = d.country_code
    AND c.report_date = d.report_date - CAST(l.lag AS INTEGER)
  GROUP BY l.country_code, l.lag)
SELECT country_code, lag, pairs, r,
       r IS NOT NULL AND row_number() OVER (
         PARTITION BY country_code ORDER BY round(r, 6) DESC NULLS LAST, lag) = 1 AS best
FROM found"""


def municipality_outbreaks(spark: SparkSession, data_dir: str,
                           gap_days: int = OUTBREAK_GAP_DAYS) -> DataFrame:
    """Each municipality's separate outbreaks, with their length, size and peak.

    An outbreak is a run of days with cases in which no two neighbours are more
    than ``gap_days`` apart.
    """
    t = read_stored_tables(spark, data_dir)
    outbreaks = split_outbreaks(case_days(t.daily_record), gap_days)
    places = t.municipality.select(
        F.col("id").alias("municipality_id"), F.col("name").alias("municipality_name"),
        "population", "department_id").join(
        t.department.select(F.col("id").alias("department_id"),
                            F.col("name").alias("department_name")), "department_id")
    return outbreaks.join(places, "municipality_id").select(
        "municipality_id", "outbreak", "municipality_name", "department_name", "first_date",
        "last_date", "case_days", "cases",
        F.col("peak.report_date").alias("peak_date"), (-F.col("peak.less")).alias("peak_cases"),
        F.when(F.col("population") != 0, F.col("cases") * 100000.0 / F.col("population"))
        .alias("per_100k"))


MUNICIPALITY_OUTBREAKS_SQL = f"""WITH days AS (
  SELECT municipality_id, report_date, CAST(sum(cases) AS BIGINT) AS cases FROM daily_record
  WHERE municipality_id IS NOT NULL GROUP BY ALL HAVING sum(cases) > 0),
marked AS (
  SELECT *, coalesce(report_date - lag(report_date) OVER w > {OUTBREAK_GAP_DAYS}, true) AS starts
  FROM days WINDOW w AS (PARTITION BY municipality_id ORDER BY report_date)),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (
           PARTITION BY municipality_id ORDER BY report_date) AS BIGINT) AS outbreak FROM marked)
SELECT n.municipality_id, n.outbreak, m.name AS municipality_name, d.name AS department_name,
       min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS case_days,
       CAST(sum(cases) AS BIGINT) AS cases,
       first(report_date ORDER BY cases DESC, report_date) AS peak_date,
       max(cases) AS peak_cases,
       CASE WHEN m.population <> 0 THEN sum(cases) * 100000.0 / m.population END AS per_100k
FROM numbered n JOIN municipality m ON m.id = n.municipality_id
JOIN department d ON d.id = m.department_id
GROUP BY n.municipality_id, n.outbreak, m.name, d.name, m.population"""


def overlapping_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outbreak, how many others ran at the same time in its department.

    An outbreak runs from its first to its last day with cases, the days between
    included. Tells lone outbreaks from shared waves, and which came first.
    """
    t = read_stored_tables(spark, data_dir)
    places = t.municipality.join(
        t.department.select(F.col("id").alias("department_id")), "department_id").select(
        F.col("id").alias("municipality_id"), "department_id")
    outbreaks = split_outbreaks(case_days(t.daily_record)).join(places, "municipality_id").select(
        "municipality_id", "outbreak", "department_id", "first_date", "last_date")
    path = f"{new_work_dir(spark, 'overlapping_outbreaks')}/outbreaks"
    outbreaks.write.parquet(path)
    return count_overlaps(spark.read.parquet(path)).select(
        *outbreaks.columns, "overlaps", "municipalities", "started_before", "started_same_day")


OVERLAPPING_OUTBREAKS_SQL = f"""WITH outbreaks AS ({MUNICIPALITY_OUTBREAKS_SQL}),
placed AS (
  SELECT o.municipality_id, o.outbreak, m.department_id, o.first_date, o.last_date
  FROM outbreaks o JOIN municipality m ON m.id = o.municipality_id)
SELECT a.municipality_id, a.outbreak, a.department_id, a.first_date, a.last_date,
       count(b.outbreak) AS overlaps, count(DISTINCT b.municipality_id) AS municipalities,
       count(*) FILTER (WHERE b.first_date < a.first_date) AS started_before,
       count(*) FILTER (WHERE b.first_date = a.first_date) AS started_same_day
FROM placed a LEFT JOIN placed b ON b.department_id = a.department_id
  AND b.municipality_id <> a.municipality_id
  AND b.first_date <= a.last_date AND b.last_date >= a.first_date
GROUP BY ALL"""


def country_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of steady growth, decline or standstill in each country's daily cases.

    Days with negative cases are left out. See
    :func:`tallyspark.operators.trends.split_phases` for what makes a phase.
    """
    days = country_daily_series(spark, data_dir).where("cases >= 0").select(
        "country_code", "report_date", "cases")
    return trends.split_phases(days)


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast daily cases grew or shrank in each country and month.

    ``growth`` is the daily change of the logarithm of expected cases, with its
    standard error. Negative daily cases count as 0.
    """
    days = country_daily_series(spark, data_dir).select(
        "country_code", F.trunc("report_date", "month").alias("month"),
        F.dayofmonth("report_date").alias("day"), F.greatest("cases", F.lit(0)).alias("cases"))
    return trends.growth_rates(days, ["country_code", "month"])
