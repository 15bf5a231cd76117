"""Reports over the stored facts: levels and months, rates, date ranges, national context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.model import located_records, national_records
from tallyspark.operators.reshape import spread
from tallyspark.operators.sketches import range_quartiles, summarise_dates
from tallyspark.plans.sqltext import LOCATED_CTE
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_stored_tables, table_path

PER_INHABITANTS = 100_000


def _peak() -> Column:
    """The smallest of these is the earliest date with the highest sum of cases."""
    return F.struct((-F.col("cases")).alias("less"), "report_date")


def case_report_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, cases and deaths by month and in total, for the country, all local
    facts, each department and each municipality.

    Country-level facts are never added to local ones. ``month`` is null on the
    row for all months. ``municipalities`` counts those with a fact, and
    ``peak_date`` is the earliest date with the highest sum of cases.

    The facts are read once. They are summed per municipality and date, then
    per municipality and month, and per date for the levels above, then per
    month and in all. A municipality is counted on its peak date of a month and
    on its first date of all, so its numbers add up like the others.
    """
    t = read_stored_tables(spark, data_dir)
    places = t.municipality.select(F.col("id").alias("municipality_id"), "department_id",
                                   F.col("name").alias("municipality_name")).join(
        t.department.select(F.col("id").alias("department_id"), F.col("name").alias("department_name")),
        "department_id")
    local = F.col("municipality_id").isNotNull()
    facts = t.daily_record.select("municipality_id", "report_date", "cases", "deaths")
    sums = ["records", "cases", "deaths"]
    days = (spread(facts, "municipality_id", "report_date").groupBy("municipality_id", "report_date")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("cases").alias("cases"),
                 F.sum("deaths").alias("deaths")))
    # A municipality that is stored twice has all its facts twice.
    stored = places.groupBy("municipality_id", "department_id").agg(F.count(F.lit(1)).alias("copies"))
    copies = F.coalesce("copies", F.lit(1))
    # Dealt out once for the join and the windows: a municipality has one row per date.
    days = (spread(days, "municipality_id").join(stored, "municipality_id", "left")
            .where(~local | F.col("department_id").isNotNull())
            .select("municipality_id", "department_id", "report_date", copies.alias("copies"),
                    F.trunc("report_date", "month").alias("month"), (~local).alias("national"),
                    *[(F.col(c) * copies).alias(c) for c in sums]))
    in_month = Window.partitionBy("municipality_id", "department_id", "month")
    days = days.withColumn("peak", F.min(_peak()).over(in_month))
    first_of_all = F.min("report_date").over(Window.partitionBy("municipality_id"))
    for name, date in (("new_in_month", F.col("peak.report_date")), ("new_of_all", first_of_all)):
        new = (F.col("report_date") == date).cast("bigint") * F.col("copies")
        days = days.withColumn(name, F.when(local, new).otherwise(0))

    # Municipalities know their peaks and are summed by month at once, which leaves few rows to
    # shuffle. The levels above need the sums of each date to find theirs.
    depth = F.grouping("department_id") + F.grouping("municipality_id")
    dated = days.groupingSets(
        [["national", "month", "report_date"],
         ["national", "month", "report_date", "department_id"],
         ["national", "month", "department_id", "municipality_id"]],
        "national", "month", "report_date", "department_id", "municipality_id").agg(
        depth.alias("depth"), *[F.sum(c).alias(c) for c in (*sums, "new_in_month", "new_of_all")],
        F.max("peak.less").alias("less"), F.max("peak.report_date").alias("peak_date")
    ).where("not national or depth = 2")
    own_peak = F.struct("less", F.col("peak_date").alias("report_date"))
    level = (F.when(F.col("national"), "national").when(F.col("depth") == 2, "local")
             .when(F.col("depth") == 1, "department").otherwise("municipality"))
    levels = spread(dated.select(
        "*", level.alias("level"), F.when(F.col("depth") == 0, own_peak).otherwise(_peak()).alias("peak")),
        "municipality_id", "month")

    # Names are joined to the finished rows, so no fact carries them.
    names = places.groupBy("department_id").agg(F.max("department_name").alias("name")).select(
        F.lit("department").alias("level"), "department_id", F.lit(0).alias("place"), "name").union(
        places.groupBy("department_id", "municipality_id").agg(F.max("municipality_name").alias("name"))
        .select(F.lit("municipality"), "department_id", "municipality_id", "name"))
    key = ["level", "department_id", "municipality_id"]
    return levels.groupingSets([[*key, "month"], key], *key, "month").agg(
        *[F.sum(c).alias(c) for c in ("records", "cases", "deaths")],
        F.when(F.grouping("month") == 0, F.sum("new_in_month")).otherwise(F.sum("new_of_all"))
        .alias("municipalities"),
        F.min("peak").alias("peak")).withColumn(
        "place", F.coalesce("municipality_id", F.lit(0))).join(
        names, ["level", "department_id", "place"], "left").select(
        "level", "department_id", "municipality_id", "month", "name", "records", "cases", "deaths",
        "municipalities", F.col("peak.report_date").alias("peak_date"),
        (-F.col("peak.less")).alias("peak_cases"))


CASE_REPORT_LEVELS_SQL = """
WITH facts AS (
  SELECT 'national' AS level, NULL AS department_id, NULL AS municipality_id, NULL AS name,
         NULL AS place, report_date, cases, deaths FROM daily_record WHERE municipality_id IS NULL
  UNION ALL
  SELECT l.level, CASE WHEN l.level <> 'local' THEN d.id END,
         CASE WHEN l.level = 'municipality' THEN m.id END,
         CASE l.level WHEN 'department' THEN d.name WHEN 'municipality' THEN m.name END,
         m.id, r.report_date, r.cases, r.deaths
  FROM daily_record r JOIN municipality m ON m.id = r.municipality_id
  JOIN department d ON d.id = m.department_id,
  (VALUES ('local'), ('department'), ('municipality')) l(level)),
spans AS (
  SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS month FROM facts
  UNION ALL SELECT *, NULL FROM facts),
dates AS (
  SELECT level, department_id, municipality_id, month, report_date, sum(cases) AS cases
  FROM spans GROUP BY ALL),
peaks AS (
  SELECT level, department_id, municipality_id, month,
         first(report_date ORDER BY cases DESC, report_date) AS peak_date, max(cases) AS peak_cases
  FROM dates GROUP BY ALL)
SELECT s.level, s.department_id, s.municipality_id, s.month, s.name, count(*) AS records,
       CAST(sum(s.cases) AS BIGINT) AS cases, CAST(sum(s.deaths) AS BIGINT) AS deaths,
       count(DISTINCT s.place) AS municipalities, p.peak_date, CAST(p.peak_cases AS BIGINT)
FROM spans s JOIN peaks p ON p.level = s.level AND p.month IS NOT DISTINCT FROM s.month
  AND p.department_id IS NOT DISTINCT FROM s.department_id
  AND p.municipality_id IS NOT DISTINCT FROM s.municipality_id
GROUP BY s.level, s.department_id, s.municipality_id, s.month, s.name, p.peak_date, p.peak_cases"""


def smoothed_municipality_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per 100,000 inhabitants, drawn towards the department's rate where few people live.

    How far depends on how much the rates of a department differ beyond chance
    (an empirical Bayes estimate by moments). Municipalities without inhabitants
    are left out; those without facts have no cases, and a negative sum counts as 0.
    """
    t = read_stored_tables(spark, data_dir)
    cases = (t.daily_record.where(F.col("municipality_id").isNotNull())
             .groupBy(F.col("municipality_id").alias("id")).agg(F.sum("cases").alias("cases")))
    p, m, r = F.col("population"), F.col("m"), F.col("r")
    places = t.municipality.where(p > 0).join(cases, "id", "left").withColumn(
        "cases", F.greatest(F.coalesce("cases", F.lit(0)), F.lit(0))).withColumn(
        "r", F.col("cases") / p)
    means = places.groupBy("department_id").agg(
        (F.sum("cases") / F.sum("population")).alias("m"), F.count(F.lit(1)).alias("k"),
        F.sum("population").alias("people"))
    placed = places.join(means, "department_id")
    spread = placed.groupBy("department_id").agg(F.greatest(
        F.sum(p * (r - m) * (r - m)) / F.max("people") - F.max(m * F.col("k") / F.col("people")),
        F.lit(0.0)).alias("a"))
    a = F.col("a")

    def rate(share: Column) -> Column:
        return share * float(PER_INHABITANTS)

    return placed.join(spread, "department_id").select(
        F.col("id").alias("municipality_id"), "department_id", F.col("name").alias("municipality_name"),
        "population", "cases", rate(r).alias("per_100k"), rate(m).alias("department_per_100k"),
        F.when(m == 0, F.lit(0.0)).otherwise(rate(m + (r - m) * a / F.when(m != 0, a + m / p)))
        .alias("smoothed_per_100k"))


SMOOTHED_MUNICIPALITY_INCIDENCE_SQL = """
WITH places AS (
  SELECT m.id, m.department_id, m.name, m.population AS p,
         greatest(coalesce((SELECT sum(cases) FROM daily_record r WHERE r.municipality_id = m.id), 0),
                  0) AS c
  FROM municipality m WHERE m.population > 0),
rates AS (
  SELECT *, c / p AS r, sum(c) OVER w / sum(p) OVER w AS m, count(*) OVER w AS k, sum(p) OVER w AS people
  FROM places WINDOW w AS (PARTITION BY department_id)),
spread AS (
  SELECT *, greatest(sum(p * (r - m) ** 2) OVER (PARTITION BY department_id) / people
                     - m * k / people, 0) AS a FROM rates)
SELECT id AS municipality_id, department_id, name AS municipality_name, p AS population,
       CAST(c AS BIGINT) AS cases, 100000 * r AS per_100k, 100000 * m AS department_per_100k,
       CASE WHEN m = 0 THEN 0 ELSE 100000 * (m + (r - m) * a / (a + m / p)) END AS smoothed_per_100k
FROM spread"""


def date_range_quartiles(spark: SparkSession, data_dir: str, summaries: str | None = None
                         ) -> DataFrame:
    """Approximate quartiles of daily cases for every range of whole months.

    One summary per date, for local and for country-level facts, is written to
    the new table ``summaries``. All ranges are answered from it, as any other
    one can be later, with ``operators.sketches.range_quartiles``.
    """
    facts = read_stored_tables(spark, data_dir).daily_record
    subject = F.when(F.col("municipality_id").isNull(), "national.cases").otherwise("located.cases")
    path = summaries or table_path(new_work_dir(spark, "date_range_quartiles"), "summaries")
    summarise_dates(facts.select(subject.alias("subject"), "report_date",
                                 F.col("cases").alias("value"))).write.parquet(path)
    stored = spark.read.parquet(path)
    months = stored.select("subject", F.trunc("report_date", "month").alias("month")).distinct()
    ends = months.select("subject", F.col("month").alias("to_month"))
    ranges = months.join(ends, "subject").where("month <= to_month").select(
        "subject", F.col("month").alias("first_date"), F.last_day("to_month").alias("last_date"))
    return range_quartiles(stored, ranges).select(
        "subject", F.col("first_date").alias("from_month"),
        F.trunc("last_date", "month").alias("to_month"), "n", "q25", "q50", "q75")


def local_facts_with_latest_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every municipality-level fact with the latest country-level figures of its time.

    That is the country-level fact of the same date or, failing that, of the
    last date before; of several on one date, the one loaded last. ``days_old``
    tells how old it is. Facts before the first country-level one keep nulls.

    What is known is worked out once per date, so facts only need an equality
    join on their date.
    """
    t = read_stored_tables(spark, data_dir)
    located = located_records(t.daily_record, t.municipality, t.department).select(
        "id", "report_date", "municipality_id", "cases", "population")
    reported = national_records(t.daily_record).groupBy("report_date").agg(F.max(F.struct(
        F.col("id").alias("national_id"), F.col("report_date").alias("national_date"),
        F.col("cases").alias("national_cases"), F.col("deaths").alias("national_deaths"))).alias("known"))
    dates = t.daily_record.select("report_date").distinct()
    # One row per date: the calendar bounds this window.
    known = dates.join(reported, "report_date", "left").select(
        "report_date", F.last("known", ignorenulls=True).over(Window.orderBy("report_date")).alias("known"))
    return located.join(known, "report_date", "left").select(
        "id", "report_date", "municipality_id", "cases", "population", "known.*",
        F.datediff("report_date", "known.national_date").cast("bigint").alias("days_old"))


LOCAL_FACTS_WITH_LATEST_NATIONAL_SQL = f"""WITH {LOCATED_CTE},
national AS (
  SELECT * FROM daily_record WHERE municipality_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY id DESC) = 1)
SELECT l.id, l.report_date, l.municipality_id, l.cases, l.population, n.id AS national_id,
       n.report_date AS national_date, n.cases AS national_cases, n.deaths AS national_deaths,
       l.report_date - n.report_date AS days_old
FROM located l ASOF LEFT JOIN national n ON l.report_date >= n.report_date"""
