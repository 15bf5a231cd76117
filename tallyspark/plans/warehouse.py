"""Jobs over the stored warehouse tables: model frames, running totals,
reconciliation, duplicates, profiles and constraint audits.

Every job takes ``(spark, data_dir)``, reads ``department``,
``municipality`` and ``daily_record`` from the folder and returns a lazy
DataFrame. The constant after each job is DuckDB SQL stating the same
result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import constraints, model
from tallyspark.operators.ordered import with_running_sums
from tallyspark.operators.reshape import spread
from tallyspark.plans.sqltext import LOCATED_CTE, NATIONAL_CUM_CTE
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_stored_tables, read_table


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_stored_tables(spark, data_dir)
    return model.located_records(t.daily_record, t.municipality, t.department)


def _national_cum(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_stored_tables(spark, data_dir)
    return model.with_national_cum_deaths(model.national_records(t.daily_record))


def located_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality-level facts with their municipality and department names and population."""
    return _located(spark, data_dir)


LOCATED_RECORDS_SQL = f"WITH {LOCATED_CTE} SELECT * FROM located"


def national_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, cases and deaths of the country-level facts (no municipality)."""
    t = read_stored_tables(spark, data_dir)
    return model.national_records(t.daily_record)


NATIONAL_RECORDS_SQL = (
    "SELECT id, report_date, cases, deaths FROM daily_record WHERE municipality_id IS NULL")


def located_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of cases and deaths over all located facts by
    (report_date, municipality_id, id), across every place at once."""
    t = read_stored_tables(spark, data_dir)
    cum = model.located_with_cum(t.daily_record, t.municipality, t.department)
    return cum.select("id", "report_date", "municipality_id", "municipality_name",
                      "department_name", "population", "cases", "deaths",
                      "cum_cases", "cum_deaths")


LOCATED_RUNNING_TOTALS_SQL = f"""WITH {LOCATED_CTE}
SELECT id, report_date, municipality_id, municipality_name, department_name, population,
       cases, deaths,
       CAST(sum(cases) OVER w AS BIGINT) AS cum_cases,
       CAST(sum(deaths) OVER w AS BIGINT) AS cum_deaths
FROM located
WINDOW w AS (ORDER BY report_date, municipality_id, id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def national_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of deaths over the country-level facts by (report_date, id)."""
    return _national_cum(spark, data_dir).select("id", "report_date", "cases", "deaths",
                                                 "cum_deaths")


NATIONAL_RUNNING_TOTAL_SQL = f"WITH {NATIONAL_CUM_CTE} SELECT * FROM national"


def merged_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located fact paired with every country-level fact of its date,
    carrying the national deaths and their running total."""
    return model.merged_by_date(_located(spark, data_dir), _national_cum(spark, data_dir))


MERGED_BY_DATE_SQL = f"""WITH {LOCATED_CTE}, {NATIONAL_CUM_CTE}
SELECT l.id AS located_id, n.id AS national_id, l.report_date, n.deaths, l.population,
       l.municipality_name, l.department_name, n.cum_deaths
FROM located l JOIN national n ON l.report_date = n.report_date"""


FRAME_COLUMNS = ["frame", "report_date", "cases", "deaths", "municipality_name",
                 "department_name", "population", "cum_cases", "cum_deaths"]


def analysis_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the located, national and merged frames with their
    running totals; return all their rows, tagged by frame.

    The three frames are written as tables under the shared checkpoint
    folder, so later analyses read them instead of recomputing the global
    running totals.
    """
    root = new_work_dir(spark, "analysis_frames")
    t = read_stored_tables(spark, data_dir)
    located = model.located_with_cum(t.daily_record, t.municipality, t.department)
    national = _national_cum(spark, data_dir)
    located.select("report_date", "cases", "deaths", "municipality_name", "department_name",
                   "population", "cum_cases", "cum_deaths", "id", "municipality_id"
                   ).write.parquet(f"{root}/located")
    national.write.parquet(f"{root}/national")
    loc = spark.read.parquet(f"{root}/located")
    nat = spark.read.parquet(f"{root}/national")
    model.merged_by_date(loc, nat).write.parquet(f"{root}/merged")
    mer = spark.read.parquet(f"{root}/merged")

    def tagged(df: DataFrame, frame: str) -> DataFrame:
        cols = [F.lit(frame).alias("frame")]
        for c, t in (("report_date", "date"), ("cases", "bigint"), ("deaths", "bigint"),
                     ("municipality_name", "string"), ("department_name", "string"),
                     ("population", "bigint"), ("cum_cases", "bigint"), ("cum_deaths", "bigint")):
            cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
        return df.select(*cols)

    return tagged(loc, "located").unionByName(tagged(nat, "national")).unionByName(
        tagged(mer, "merged"))


ANALYSIS_FRAMES_SQL = f"""WITH {LOCATED_CTE}, {NATIONAL_CUM_CTE}
SELECT 'located' AS frame, report_date, cases, deaths, municipality_name, department_name,
       population,
       CAST(sum(cases) OVER w AS BIGINT) AS cum_cases,
       CAST(sum(deaths) OVER w AS BIGINT) AS cum_deaths
FROM located
WINDOW w AS (ORDER BY report_date, municipality_id, id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT 'national', report_date, cases, deaths, NULL, NULL, NULL, NULL, cum_deaths FROM national
UNION ALL
SELECT 'merged', l.report_date, NULL, n.deaths, l.municipality_name, l.department_name,
       l.population, NULL, n.cum_deaths
FROM located l JOIN national n ON l.report_date = n.report_date"""


def department_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department row: its municipality count and their population sum
    from the municipality dimension (zeros when it has none)."""
    t = read_stored_tables(spark, data_dir)
    per_dept = t.municipality.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("municipalities"), F.sum("population").alias("population"))
    dept = t.department.select(F.col("id").alias("department_id"),
                               F.col("name").alias("department_name"))
    return dept.join(per_dept, "department_id", "left").select(
        "department_id", "department_name",
        F.coalesce("municipalities", F.lit(0)).cast("bigint").alias("municipalities"),
        F.coalesce("population", F.lit(0)).cast("bigint").alias("population"))


DEPARTMENT_POPULATION_TOTALS_SQL = """
SELECT d.id AS department_id, d.name AS department_name,
       CAST(coalesce(m.municipalities, 0) AS BIGINT) AS municipalities,
       CAST(coalesce(m.population, 0) AS BIGINT) AS population
FROM department d
LEFT JOIN (SELECT department_id, count(*) AS municipalities, sum(population) AS population
           FROM municipality GROUP BY department_id) m ON m.department_id = d.id"""


def national_local_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date: country-level cases and rows against the sum of
    municipality-level cases and rows, and their gap."""
    t = read_stored_tables(spark, data_dir)
    nat = F.col("municipality_id").isNull()
    per_date = t.daily_record.groupBy("report_date").agg(
        F.sum(F.when(nat, F.col("cases"))).alias("national_cases"),
        F.count_if(nat).alias("national_rows"),
        F.sum(F.when(~nat, F.col("cases"))).alias("local_cases"),
        F.count_if(~nat).alias("local_rows"))
    return per_date.select(
        "report_date", F.col("national_cases").cast("bigint"),
        F.col("national_rows").cast("bigint"), F.col("local_cases").cast("bigint"),
        F.col("local_rows").cast("bigint"),
        (F.col("national_cases") - F.col("local_cases")).cast("bigint").alias("gap"))


NATIONAL_LOCAL_RECONCILIATION_SQL = """
SELECT report_date,
       CAST(sum(cases) FILTER (WHERE municipality_id IS NULL) AS BIGINT) AS national_cases,
       count(*) FILTER (WHERE municipality_id IS NULL) AS national_rows,
       CAST(sum(cases) FILTER (WHERE municipality_id IS NOT NULL) AS BIGINT) AS local_cases,
       count(*) FILTER (WHERE municipality_id IS NOT NULL) AS local_rows,
       CAST(sum(cases) FILTER (WHERE municipality_id IS NULL)
            - sum(cases) FILTER (WHERE municipality_id IS NOT NULL) AS BIGINT) AS gap
FROM daily_record GROUP BY report_date"""


def monthly_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, cases, active municipalities and the largest one-municipality
    daily case sum per department name and calendar month.

    Three aggregation levels (municipality-day, municipality-month,
    department-month). Facts are dealt out by municipality and day, so the hot
    capital municipality never gathers in one task.
    """
    t = read_stored_tables(spark, data_dir)
    facts = t.daily_record.where(F.col("municipality_id").isNotNull()).select(
        "municipality_id", "report_date", "cases")
    daily = spread(facts, "municipality_id", "report_date").groupBy(
        "municipality_id", "report_date").agg(F.count(F.lit(1)).alias("n"), F.sum("cases").alias("c"))
    month = F.trunc("report_date", "month").cast("date")
    per_muni = spread(daily.withColumn("month", month), "municipality_id", "month").groupBy(
        "municipality_id", "month").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"), F.max("c").alias("peak"))
    # A municipality stored twice counts its facts twice, as in the located facts.
    places = t.municipality.select(F.col("id").alias("municipality_id"), "department_id").join(
        t.department.select(F.col("id").alias("department_id"),
                            F.col("name").alias("department_name")), "department_id").groupBy(
        "municipality_id", "department_name").agg(F.count(F.lit(1)).alias("copies"))
    per_muni = per_muni.join(places, "municipality_id").withColumns(
        {c: F.col(c) * F.col("copies") for c in ("n", "c", "peak")})
    return per_muni.groupBy("department_name", "month").agg(
        F.sum("n").cast("bigint").alias("records"), F.sum("c").cast("bigint").alias("cases"),
        F.count(F.lit(1)).cast("bigint").alias("municipalities"),
        F.max("peak").cast("bigint").alias("max_daily_cases"))


MONTHLY_DEPARTMENT_SUMMARY_SQL = f"""WITH {LOCATED_CTE},
daily AS (SELECT department_name, CAST(date_trunc('month', report_date) AS DATE) AS month,
                 municipality_id, report_date, count(*) AS n, sum(cases) AS c
          FROM located GROUP BY ALL)
SELECT department_name, month, CAST(sum(n) AS BIGINT) AS records,
       CAST(sum(c) AS BIGINT) AS cases, count(DISTINCT municipality_id) AS municipalities,
       CAST(max(c) AS BIGINT) AS max_daily_cases
FROM daily GROUP BY department_name, month"""


def municipality_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality and date: facts, case sum and the running case total
    over that municipality's dates.

    Facts are first reduced to one row per municipality and day, so even the
    capital, which books many rows a day, contributes one row per date to
    its window.
    """
    t = read_stored_tables(spark, data_dir)
    daily = (t.daily_record.where(F.col("municipality_id").isNotNull())
             .groupBy("municipality_id", "report_date")
             .agg(F.count(F.lit(1)).alias("records"), F.sum("cases").alias("cases")))
    w = (Window.partitionBy("municipality_id").orderBy("report_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("municipality_id", "report_date",
                        F.col("records").cast("bigint"), F.col("cases").cast("bigint"),
                        F.sum("cases").over(w).cast("bigint").alias("cum_cases"))


MUNICIPALITY_RUNNING_TOTALS_SQL = """
SELECT municipality_id, report_date, count(*) AS records, CAST(sum(cases) AS BIGINT) AS cases,
       CAST(sum(sum(cases)) OVER (PARTITION BY municipality_id ORDER BY report_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_cases
FROM daily_record WHERE municipality_id IS NOT NULL
GROUP BY municipality_id, report_date"""


def duplicate_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grain keys (report_date, municipality_id) held by more than one fact,
    with how many of those facts were loaded after a later-dated fact of the
    same level (municipal or country).

    A fact is late when its id exceeds the smallest id among facts of a later
    date at its level. That smallest id is a suffix minimum over the per-date
    minimum ids, a table of one row per level and date.
    """
    t = read_stored_tables(spark, data_dir)
    facts = t.daily_record.withColumn("_level", F.col("municipality_id").isNull())
    per_date = facts.groupBy("_level", "report_date").agg(F.min("id").alias("_min_id"))
    after = (Window.partitionBy("_level").orderBy("report_date")
             .rowsBetween(1, Window.unboundedFollowing))
    later = per_date.select("_level", "report_date",
                            F.min("_min_id").over(after).alias("_later_min"))
    # One grouping over all facts (a null municipality is one country-level
    # key), then keep the repeated keys.
    flagged = facts.join(later, ["_level", "report_date"], "left")
    per_key = flagged.groupBy("report_date", "municipality_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("facts"),
        F.count_distinct("cases").cast("bigint").alias("distinct_cases"),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.count_if(F.col("id") > F.col("_later_min")).cast("bigint").alias("late"))
    return per_key.where(F.col("facts") > 1)


DUPLICATE_FACT_REPORT_SQL = """
WITH f AS (SELECT *, municipality_id IS NULL AS lvl FROM daily_record),
per_date AS (SELECT lvl, report_date, min(id) AS mid FROM f GROUP BY lvl, report_date),
later AS (SELECT lvl, report_date,
                 min(mid) OVER (PARTITION BY lvl ORDER BY report_date
                                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
          FROM per_date)
SELECT f.report_date, f.municipality_id, count(*) AS facts,
       count(DISTINCT f.cases) AS distinct_cases, min(f.id) AS first_id, max(f.id) AS last_id,
       count(*) FILTER (WHERE f.id > later.later_min) AS late
FROM f JOIN later ON f.lvl = later.lvl AND f.report_date = later.report_date
GROUP BY f.report_date, f.municipality_id
HAVING count(*) > 1"""


def stored_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored table and column: type, row count, non-null and distinct counts."""
    t = read_stored_tables(spark, data_dir)
    frames = []
    for name, df in (("department", t.department), ("municipality", t.municipality),
                     ("daily_record", t.daily_record)):
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count(c).alias(f"_nn{i}"))
            if c != "id":
                aggs.append(F.count_distinct(c).alias(f"_dv{i}"))
        # Nearly every id is different: each task counts its own share of them.
        ids = spread(df.select("id"), "id").agg(
            F.count_distinct("id").alias(f"_dv{df.columns.index('id')}"))
        cells = [F.struct(F.lit(f.name).alias("column_name"),
                          F.lit(f.dataType.simpleString()).alias("data_type"),
                          F.col(f"_nn{i}").alias("non_null"),
                          F.col(f"_dv{i}").alias("distinct_values"))
                 for i, f in enumerate(df.schema.fields)]
        frames.append(df.agg(*aggs).crossJoin(ids).select(
            F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
            F.inline(F.array(*cells))))
    out = constraints.union_all(frames)
    return out.select("table_name", "column_name", "data_type",
                      F.col("rows").cast("bigint"), F.col("non_null").cast("bigint"),
                      F.col("distinct_values").cast("bigint"))


_PROFILED = {
    "department": [("id", "bigint"), ("name", "string")],
    "municipality": [("id", "bigint"), ("name", "string"), ("population", "bigint"),
                     ("department_id", "bigint")],
    "daily_record": [("id", "bigint"), ("report_date", "date"), ("cases", "bigint"),
                     ("deaths", "bigint"), ("municipality_id", "bigint")],
}
STORED_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{dtype}' AS data_type, "
    f"count(*) AS rows, count({col}) AS non_null, count(DISTINCT {col}) AS distinct_values "
    f"FROM {table}"
    for table, cols in _PROFILED.items() for col, dtype in cols)


def stored_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared keys, nullability, name rules and references
    of the stored tables, one row per (table, rule, offending key)."""
    t = read_stored_tables(spark, data_dir)
    return constraints.union_all([
        constraints.department_violations(t.department),
        constraints.municipality_violations(t.municipality, t.department.select("id")),
        constraints.fact_violations(t.daily_record, t.municipality.select("id"), "id",
                                    check_key=True, check_range=False),
    ])


def _audit_sql(table: str, rule: str, key: str, where: str, having: str = "") -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({key} AS VARCHAR) AS key, "
            f"count(*) AS rows FROM {table} WHERE {where} GROUP BY {key}{having}")


STORED_CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join([
    _audit_sql("department", "duplicate_key", "id", "id IS NOT NULL", " HAVING count(*) > 1"),
    _audit_sql("department", "not_null", "id", "id IS NULL OR name IS NULL"),
    _audit_sql("department", "duplicate_name", "name", "name IS NOT NULL", " HAVING count(*) > 1"),
    _audit_sql("department", "too_long", "id", "length(name) > 255"),
    _audit_sql("municipality", "duplicate_key", "id", "id IS NOT NULL", " HAVING count(*) > 1"),
    _audit_sql("municipality", "not_null", "id",
               "id IS NULL OR name IS NULL OR population IS NULL OR department_id IS NULL"),
    _audit_sql("municipality", "too_long", "id", "length(name) > 255"),
    _audit_sql("municipality", "missing_parent", "id",
               "department_id IS NOT NULL AND NOT EXISTS "
               "(SELECT 1 FROM department d WHERE d.id = municipality.department_id)"),
    _audit_sql("daily_record", "duplicate_key", "id", "id IS NOT NULL", " HAVING count(*) > 1"),
    _audit_sql("daily_record", "not_null", "id",
               "id IS NULL OR report_date IS NULL OR cases IS NULL OR deaths IS NULL"),
    _audit_sql("daily_record", "missing_parent", "id",
               "municipality_id IS NOT NULL AND NOT EXISTS "
               "(SELECT 1 FROM municipality m WHERE m.id = daily_record.municipality_id)"),
])


def weekly_department_cases(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per department name and report date: the day's located cases and the
    trailing sum and mean over the ``days`` calendar days ending that date.

    Facts are first reduced to one row per department and date, so each
    department's window holds one row per date however many facts it has.
    Dates without facts add nothing to the sum; the mean divides by ``days``.
    """
    daily = (_located(spark, data_dir).groupBy("department_name", "report_date")
             .agg(F.sum("cases").alias("cases")))
    day_number = F.unix_date(F.col("report_date"))
    trailing = (Window.partitionBy("department_name").orderBy(day_number)
                .rangeBetween(-(days - 1), Window.currentRow))
    total = F.sum("cases").over(trailing)
    return daily.select("department_name", "report_date", F.col("cases").cast("bigint"),
                        total.cast("bigint").alias("cases_7d"),
                        (total / F.lit(float(days))).alias("mean_7d"))


WEEKLY_DEPARTMENT_CASES_SQL = f"""WITH {LOCATED_CTE},
daily AS (SELECT department_name, report_date, sum(cases) AS cases
          FROM located GROUP BY department_name, report_date)
SELECT department_name, report_date, CAST(cases AS BIGINT) AS cases,
       CAST(sum(cases) OVER w AS BIGINT) AS cases_7d, sum(cases) OVER w / 7.0 AS mean_7d
FROM daily
WINDOW w AS (PARTITION BY department_name ORDER BY report_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


# Inhabitants per which incidence rates are stated.
INCIDENCE_PER = 100_000


def monthly_department_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and calendar month: located cases, the department's
    population and cases per 100,000 inhabitants (the incidence rate).

    The population is the sum over every municipality of the department in
    the municipality dimension, whether or not it reported facts that
    month; a department with no known population gets a null rate. Facts
    are summed per municipality and month before the dimension joins, so
    the joins and the final shuffle see municipality-months, not facts, and
    the hot capital is combined map-side.
    """
    t = read_stored_tables(spark, data_dir)
    month = F.trunc("report_date", "month").cast("date").alias("month")
    per_muni = (t.daily_record.where(F.col("municipality_id").isNotNull())
                .groupBy("municipality_id", month).agg(F.sum("cases").alias("cases")))
    muni = t.municipality.select(F.col("id").alias("municipality_id"), "department_id")
    dept = t.department.select(F.col("id").alias("department_id"),
                               F.col("name").alias("department_name"))
    cases = (per_muni.join(muni, "municipality_id").join(dept, "department_id")
             .groupBy("department_id", "department_name", "month")
             .agg(F.sum("cases").alias("cases")))
    population = t.municipality.groupBy("department_id").agg(
        F.sum("population").alias("population"))
    joined = cases.join(population, "department_id", "left")
    rate = F.when(F.col("population") > 0,
                  F.col("cases") * F.lit(float(INCIDENCE_PER)) / F.col("population"))
    return joined.select("department_id", "department_name", "month",
                         F.col("cases").cast("bigint"), F.col("population").cast("bigint"),
                         rate.alias("incidence_per_100k"))


MONTHLY_DEPARTMENT_INCIDENCE_SQL = """
WITH cases AS (
  SELECT d.id AS department_id, d.name AS department_name,
         CAST(date_trunc('month', r.report_date) AS DATE) AS month, sum(r.cases) AS cases
  FROM daily_record r
  JOIN municipality m ON r.municipality_id = m.id
  JOIN department d ON m.department_id = d.id
  GROUP BY ALL),
pop AS (SELECT department_id, sum(population) AS population
        FROM municipality GROUP BY department_id)
SELECT c.department_id, c.department_name, c.month, CAST(c.cases AS BIGINT) AS cases,
       CAST(p.population AS BIGINT) AS population,
       CASE WHEN p.population > 0 THEN c.cases * 100000.0 / p.population END
         AS incidence_per_100k
FROM cases c LEFT JOIN pop p ON p.department_id = c.department_id"""


def national_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-level facts in (report_date, id) order with cases and deaths
    to date and the case fatality ratio (deaths to date over cases to date).

    Totals to date sum the non-null counts of the row and every earlier row
    (0 before the first count), so a row with a missing count still carries
    the totals so far. The ratio is null until some case is counted. Both
    totals come from one bucketed running sum, which never gathers the
    facts in one task.
    """
    facts = read_table(spark, data_dir, "daily_record")
    totals = with_running_sums(model.national_records(facts),
                               {"cases_to_date": "cases", "deaths_to_date": "deaths"},
                               model.NATIONAL_ORDER)
    ratio = F.when(F.col("cases_to_date") > 0,
                   F.col("deaths_to_date").cast("double") / F.col("cases_to_date"))
    return totals.select("id", "report_date", "cases", "deaths",
                         F.col("cases_to_date").cast("bigint"),
                         F.col("deaths_to_date").cast("bigint"),
                         ratio.alias("case_fatality"))


NATIONAL_CASE_FATALITY_SQL = """
WITH n AS (
  SELECT id, report_date, cases, deaths,
         coalesce(sum(cases) OVER w, 0) AS cases_to_date,
         coalesce(sum(deaths) OVER w, 0) AS deaths_to_date
  FROM daily_record WHERE municipality_id IS NULL
  WINDOW w AS (ORDER BY report_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, report_date, cases, deaths, CAST(cases_to_date AS BIGINT) AS cases_to_date,
       CAST(deaths_to_date AS BIGINT) AS deaths_to_date,
       CASE WHEN cases_to_date > 0 THEN CAST(deaths_to_date AS DOUBLE) / cases_to_date END
         AS case_fatality
FROM n"""
