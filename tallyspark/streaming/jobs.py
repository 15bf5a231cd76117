"""Structured Streaming jobs over arriving feed lines and stored facts.

Each job reads a table's files as a stream (new files are new arrivals) and
keeps its progress and results in one folder. Called again with that folder,
it goes on where it stopped, and no line is lost or counted twice:

* counts and sums are added up per micro-batch and appended with the number of
  the micro-batch and of the attempt. A micro-batch that a crash made Spark
  repeat has two attempts, and only the last one counts;
* country-level facts go to the file sink, whose commit log admits each
  micro-batch once.

Late rows count like any others.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import repair_date
from tallyspark.functions.numbers import integer_text
from tallyspark.operators import model
from tallyspark.operators.load import read_if_present
from tallyspark.operators.outbreaks import OUTBREAK_GAP_DAYS, case_days, split_outbreaks
from tallyspark.operators.reshape import spread
from tallyspark.plans.series import MUNICIPALITY_OUTBREAKS_SQL
from tallyspark.plans.sqltext import sql_date, sql_int
from tallyspark.session import new_work_dir
from tallyspark.sources.feeds import COUNTRY_FEED_COLUMNS
from tallyspark.sources.tables import read_table


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``data_dir``.

    ``<name>*.parquet`` (``daily_record.parquet``, ``daily_record-7.parquet``,
    ...) are the table's arrivals, each a file or a folder of files; the schema
    is taken from what is present when the stream starts.
    """
    path = f"{data_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(query_writer, progress: str) -> None:
    query = (query_writer.option("checkpointLocation", f"{progress}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _append(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append what a micro-batch gave, marked with its number and this attempt."""
    (rows.select("*", F.lit(batch_id).cast("bigint").alias("_batch"),
                 F.lit(time.time_ns()).alias("_attempt"))
     .write.mode("append").parquet(path))


def _settled(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """What all micro-batches appended, each once, with ``_batch``; those ``below`` a number only.

    None if there is nothing yet.
    """
    rows = read_if_present(spark, path)
    if rows is None:
        return None
    if below is not None:
        rows = rows.where(F.col("_batch") < below)
    # One row per micro-batch. A shuffle by these columns would bring all rows of one together.
    last = F.broadcast(rows.groupBy("_batch").agg(F.max("_attempt").alias("_attempt")))
    return rows.join(last, ["_batch", "_attempt"], "left_semi").drop("_attempt")


def _batch_sums(arrivals: DataFrame, summarise: Callable[[DataFrame], DataFrame],
                progress: str) -> DataFrame:
    """Summarise every micro-batch that has arrived since the last call, and
    return the summaries of all of them, each once."""
    path = f"{progress}/sums"
    _run(arrivals.writeStream.foreachBatch(
        lambda batch, batch_id: _append(summarise(batch), path, batch_id)), progress)
    return _settled(arrivals.sparkSession, path).drop("_batch")


def stream_department_daily_cases(spark: SparkSession, data_dir: str,
                                  progress: str | None = None) -> DataFrame:
    """Records and cases per department name and report date, maintained from
    streamed facts joined to the static dimensions.

    Facts without a municipality are ignored. Late rows count in their own
    date. Each micro-batch is summed per municipality and date before names
    are joined, so a municipality with most of the facts is a few rows there.
    """
    municipality = read_table(spark, data_dir, "municipality").select(
        F.col("id").alias("municipality_id"), "department_id")
    department = read_table(spark, data_dir, "department").select(
        F.col("id").alias("department_id"), F.col("name").alias("department_name"))

    def per_department(facts: DataFrame) -> DataFrame:
        places = (facts.where(F.col("municipality_id").isNotNull())
                  .groupBy("municipality_id", "report_date")
                  .agg(F.count(F.lit(1)).alias("records"), F.sum("cases").alias("cases")))
        return (places.join(municipality, "municipality_id").join(department, "department_id")
                .groupBy("department_name", "report_date")
                .agg(F.sum("records").alias("records"), F.sum("cases").alias("cases")))

    progress = progress or new_work_dir(spark, "stream_department_daily_cases")
    sums = _batch_sums(table_stream(spark, data_dir, "daily_record"), per_department, progress)
    return sums.groupBy("department_name", "report_date").agg(
        F.sum("records").alias("records"), F.sum("cases").alias("cases"))


STREAM_DEPARTMENT_DAILY_CASES_SQL = """
SELECT d.name AS department_name, r.report_date, count(*) AS records,
       CAST(sum(r.cases) AS BIGINT) AS cases
FROM daily_record r JOIN municipality m ON r.municipality_id = m.id
JOIN department d ON m.department_id = d.id
GROUP BY d.name, r.report_date"""


def stream_national_running_total(spark: SparkSession, data_dir: str,
                                  progress: str | None = None) -> DataFrame:
    """National running death total, kept current as country-level facts arrive.

    A late fact (earlier date) changes the total of every later-dated fact,
    so totals are derived from all received facts, ordered by report_date
    then id, rather than emitted once per arrival.
    """
    progress = progress or new_work_dir(spark, "stream_national_running_total")
    national = (table_stream(spark, data_dir, "daily_record")
                .where(F.col("municipality_id").isNull()).select("id", "report_date", "deaths"))
    _run(national.writeStream.format("parquet").option("path", f"{progress}/facts"), progress)
    return model.with_national_cum_deaths(spark.read.parquet(f"{progress}/facts")).select(
        "id", "report_date", "deaths", "cum_deaths")


STREAM_NATIONAL_RUNNING_TOTAL_SQL = """
SELECT id, report_date, deaths,
       CAST(sum(deaths) OVER (ORDER BY report_date, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_deaths
FROM daily_record WHERE municipality_id IS NULL"""


def stream_country_feed_quality(spark: SparkSession, data_dir: str,
                                progress: str | None = None) -> DataFrame:
    """Data-quality counters of the national feed, maintained as lines arrive:
    per country code the line count, unreadable dates, blank or junk counts and
    the last line number."""
    bad_count = (integer_text(F.col("new_cases")).isNull()
                 | integer_text(F.col("new_deaths")).isNull())

    def per_country(lines: DataFrame) -> DataFrame:
        return lines.groupBy("country_code").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(repair_date(F.col("date_reported")).isNull()).alias("bad_dates"),
            F.count_if(bad_count).alias("bad_counts"),
            F.max("line_no").alias("last_line"))

    progress = progress or new_work_dir(spark, "stream_country_feed_quality")
    sums = _batch_sums(table_stream(spark, data_dir, "country_feed"), per_country, progress)
    return sums.groupBy("country_code").agg(
        *[F.sum(c).alias(c) for c in ("lines", "bad_dates", "bad_counts")],
        F.max("last_line").alias("last_line"))


STREAM_COUNTRY_FEED_QUALITY_SQL = f"""
SELECT country_code, count(*) AS lines,
       count(*) FILTER (WHERE {sql_date('date_reported')} IS NULL) AS bad_dates,
       count(*) FILTER (WHERE {sql_int('new_cases')} IS NULL
                          OR {sql_int('new_deaths')} IS NULL) AS bad_counts,
       max(line_no) AS last_line
FROM country_feed GROUP BY country_code"""


def stream_feed_intake(spark: SparkSession, data_dir: str, progress: str | None = None
                       ) -> DataFrame:
    """Take in the national feed as it arrives: every distinct line once.

    Lines that differ in their number only are copies, however far apart. New
    lines go to the table ``progress``/lines in the order of their arrival, parted
    by ``accepted``: true for dated daily counts, ready to load, false for lines
    that can't be read. Spark's state store remembers a digest of each line, so
    none is written twice, also after a restart.

    Returns one row per distinct line with its first and last number and its copies.
    """
    progress = progress or new_work_dir(spark, "stream_feed_intake")
    counted = [integer_text(F.col(c)).alias(n) for c, n in (("new_cases", "cases"), ("new_deaths", "deaths"))]
    # JSON leaves nulls out, so a missing cell differs from an empty one.
    lines = table_stream(spark, data_dir, "country_feed").select(
        "line_no", F.md5(F.to_json(F.struct(*COUNTRY_FEED_COLUMNS)).cast("binary")).alias("digest"),
        "country_code", repair_date(F.col("date_reported")).alias("report_date"), *counted)
    read = ["country_code", "report_date", "cases", "deaths"]
    accepted = reduce(and_, [F.col(c).isNotNull() for c in read])
    distinct = lines.dropDuplicates(["digest"]).select("line_no", *read, accepted.alias("accepted"))
    _run(distinct.writeStream.format("parquet").partitionBy("accepted")
         .option("path", f"{progress}/lines"), f"{progress}/distinct")

    def copies(batch: DataFrame) -> DataFrame:
        return batch.groupBy("digest", *read).agg(
            F.min("line_no").alias("line_no"), F.max("line_no").alias("last_line_no"),
            F.count(F.lit(1)).alias("copies"))

    return _batch_sums(lines, copies, f"{progress}/copies").groupBy("digest", *read).agg(
        F.min("line_no").alias("line_no"), F.max("last_line_no").alias("last_line_no"),
        F.sum("copies").alias("copies")).select(
        "line_no", "last_line_no", "copies", *read, accepted.alias("accepted"))


STREAM_FEED_INTAKE_SQL = f"""
WITH distinct_lines AS (
  SELECT min(line_no) AS line_no, max(line_no) AS last_line_no, count(*) AS copies,
         * EXCLUDE (line_no) FROM country_feed GROUP BY ALL),
typed AS (
  SELECT line_no, last_line_no, copies, country_code, {sql_date('date_reported')} AS report_date,
         {sql_int('new_cases')} AS cases, {sql_int('new_deaths')} AS deaths FROM distinct_lines)
SELECT *, country_code IS NOT NULL AND report_date IS NOT NULL AND cases IS NOT NULL
          AND deaths IS NOT NULL AS accepted FROM typed"""


OUTBREAK_KEY = ["municipality_id", "first_date"]
ALERT_DDL = ("municipality_id bigint, first_date date, last_date date, cases bigint, over boolean, "
             "event string, _batch bigint")


def _outbreaks_so_far(days: DataFrame) -> DataFrame:
    """Outbreaks by daily cases; ``over`` if a fact is dated later than one could go on."""
    # A municipality has few days, so one shuffle by municipality serves every step.
    summed = spread(days, "municipality_id").groupBy("municipality_id", "report_date").agg(
        F.sum("cases").alias("cases"))
    latest = days.groupBy("municipality_id").agg(F.max("report_date").alias("latest"))
    return split_outbreaks(summed).join(latest, "municipality_id").select(
        *OUTBREAK_KEY, "last_date", "cases",
        (F.datediff("latest", "last_date") > OUTBREAK_GAP_DAYS).alias("over"))


def outbreak_events(outbreaks: DataFrame, alerts: DataFrame) -> DataFrame:
    """What to tell about ``outbreaks`` after the ``alerts`` that hold so far.

    ``began`` for a new outbreak, ``over`` for one that has ended since,
    ``corrected`` if late facts changed one otherwise, ``withdrawn`` if none is left.
    """
    told = alerts.select(*OUTBREAK_KEY, F.struct("last_date", "cases", "over").alias("told"))
    now = outbreaks.select(*OUTBREAK_KEY, F.struct("last_date", "cases", "over").alias("now"))
    ended = F.col("now.over") & ~F.col("told.over")
    event = (F.when(F.col("told").isNull(), "began").when(F.col("now").isNull(), "withdrawn")
             .when(ended, "over").when(F.col("now") != F.col("told"), "corrected"))
    return now.join(told, OUTBREAK_KEY, "full").select(
        *OUTBREAK_KEY, F.inline(F.array(F.coalesce("now", "told"))), event.alias("event")).where(
        "event is not null")


def holding_outbreaks(alerts: DataFrame) -> DataFrame:
    """The outbreaks that hold after ``alerts``: the last event of each tells how it stands."""
    last = F.max_by(F.struct("last_date", "cases", "over", "event"), "_batch").alias("last")
    return alerts.groupBy(*OUTBREAK_KEY).agg(last).select(*OUTBREAK_KEY, "last.*").where(
        "event <> 'withdrawn'")


def stream_outbreak_alerts(spark: SparkSession, data_dir: str, progress: str | None = None
                           ) -> DataFrame:
    """Warn when the disease returns to a municipality and tell when an outbreak is over.

    Each micro-batch appends its events to the table ``progress``/alerts, as
    :func:`outbreak_events` describes them. Facts count on their own date, however
    late, so a batch works out anew the outbreaks of the municipalities it has
    facts of, from their daily sums. A new outbreak that is over at once gives
    one event, ``began``, with ``over`` set.

    Returns the outbreaks that hold after everything that has arrived.
    """
    progress = progress or new_work_dir(spark, "stream_outbreak_alerts")
    sums, log = f"{progress}/days", f"{progress}/alerts"

    def alert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _append(case_days(batch), sums, batch_id)
        days = _settled(session, sums, batch_id + 1)
        touched = days.where(F.col("_batch") == batch_id).select("municipality_id").distinct()
        alerts = _settled(session, log, batch_id)
        if alerts is None:
            alerts = session.createDataFrame([], ALERT_DDL)
        holding = holding_outbreaks(alerts.join(touched, "municipality_id", "left_semi"))
        now = _outbreaks_so_far(days.join(touched, "municipality_id", "left_semi"))
        _append(outbreak_events(now, holding), log, batch_id)

    _run(table_stream(spark, data_dir, "daily_record").writeStream.foreachBatch(alert), progress)
    places = read_table(spark, data_dir, "municipality").join(
        read_table(spark, data_dir, "department").select(F.col("id").alias("department_id")),
        "department_id").select(F.col("id").alias("municipality_id"),
                                F.col("name").alias("municipality_name"))
    return holding_outbreaks(_settled(spark, log)).join(places, "municipality_id").select(
        *OUTBREAK_KEY, "last_date", "municipality_name", "cases", "over")


STREAM_OUTBREAK_ALERTS_SQL = f"""WITH outbreaks AS ({MUNICIPALITY_OUTBREAKS_SQL})
SELECT municipality_id, first_date, last_date, municipality_name, cases,
       (SELECT max(report_date) FROM daily_record r WHERE r.municipality_id = o.municipality_id)
         - last_date > {OUTBREAK_GAP_DAYS} AS over
FROM outbreaks o"""
