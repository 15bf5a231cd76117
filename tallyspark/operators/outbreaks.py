"""Separate outbreaks in the case history of each municipality, and how they overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTBREAK_GAP_DAYS = 14


def case_days(facts: DataFrame) -> DataFrame:
    """Cases per municipality and date, from facts that have a municipality."""
    return (facts.where(F.col("municipality_id").isNotNull())
            .groupBy("municipality_id", "report_date").agg(F.sum("cases").alias("cases")))


def split_outbreaks(days: DataFrame, gap_days: int = OUTBREAK_GAP_DAYS) -> DataFrame:
    """Outbreaks of each municipality from its daily cases, numbered in date order.

    An outbreak is a run of days with cases in which no two neighbours are more
    than ``gap_days`` apart. ``peak`` holds its highest daily cases, negated, and
    the earliest date with them.
    """
    # One row per date, so a municipality's window holds days, not facts.
    by_date = Window.partitionBy("municipality_id").orderBy("report_date")
    apart = F.datediff("report_date", F.lag("report_date").over(by_date))
    numbered = (days.where("cases > 0")
                .withColumn("starts", F.coalesce(apart > gap_days, F.lit(True)).cast("bigint"))
                .withColumn("outbreak", F.sum("starts").over(by_date)))
    return numbered.groupBy("municipality_id", "outbreak").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("case_days"), F.sum("cases").alias("cases"),
        F.min(F.struct((-F.col("cases")).alias("less"), "report_date")).alias("peak"))


def count_overlaps(outbreaks: DataFrame) -> DataFrame:
    """How many outbreaks of the same department each outbreak overlaps.

    Adds ``overlaps``, the different ``municipalities`` they belong to, and how
    many ``started_before`` it or on the same day. Outbreaks of one municipality
    never overlap, so each other one counts.

    No pairs are formed. Those that overlap an outbreak have begun by its last
    day and not ended before its first, so running counts of beginnings and
    endings per department and date answer for all outbreaks at once. For the
    municipalities, pauses are counted: a municipality is missing from an
    outbreak exactly if one of its pauses covers the whole of it. Pauses are
    spread over the dates on which outbreaks begin and counted by their end, so
    the work grows with the dates, not with the pairs.
    """
    key = ["department_id"]
    begun = outbreaks.groupBy(*key, F.col("first_date").alias("date")).agg(
        F.count(F.lit(1)).alias("begun"))
    ended = outbreaks.groupBy(*key, F.col("last_date").alias("date")).agg(
        F.count(F.lit(1)).alias("ended"))
    by_date = Window.partitionBy(*key).orderBy("date")
    totals = begun.join(ended, [*key, "date"], "full").fillna(0, ["begun", "ended"]).select(
        *key, "date", "begun", F.sum("begun").over(by_date).alias("begun_by"),
        (F.sum("ended").over(by_date) - F.col("ended")).alias("ended_before"))
    at_start = totals.select(*key, F.col("date").alias("first_date"), "begun",
                             (F.col("begun_by") - F.col("begun")).alias("begun_before"),
                             "ended_before")
    at_end = totals.select(*key, F.col("date").alias("last_date"), "begun_by")

    counted = outbreaks.join(at_start, [*key, "first_date"]).join(at_end, [*key, "last_date"])
    counted = counted.withColumns({
        "overlaps": F.col("begun_by") - F.col("ended_before") - 1,
        "started_before": F.col("begun_before") - F.col("ended_before"),
        "started_same_day": F.col("begun") - 1})
    away = _municipalities_away(outbreaks, key)
    places = outbreaks.groupBy(*key).agg(F.count_distinct("municipality_id").alias("_places"))
    spans = [*key, "first_date", "last_date"]
    return counted.join(away, spans, "left").join(places, key).select(
        *outbreaks.columns, "overlaps",
        (F.col("_places") - 1 - F.coalesce("away", F.lit(0))).alias("municipalities"),
        "started_before", "started_same_day")


def _municipalities_away(outbreaks: DataFrame, key: list[str]) -> DataFrame:
    """Per department and span of an outbreak: municipalities without cases in all of it.

    A municipality pauses before its first outbreak, between two, and after its last.
    """
    long_ago, far_off = (F.lit(d).cast("date") for d in ("0001-01-01", "9999-12-31"))
    own = Window.partitionBy("municipality_id").orderBy("first_date")
    pauses = outbreaks.select(
        *key, F.coalesce(F.lag("last_date").over(own), long_ago).alias("after"),
        F.col("first_date").alias("until")).union(
        outbreaks.groupBy(*key, "municipality_id").agg(F.max("last_date").alias("after"))
        .select(*key, "after", far_off))
    # Number the dates on which outbreaks begin; the calendar bounds this table.
    dates = outbreaks.select(F.inline(F.array(*[
        F.struct(date.alias("date"), F.lit(starts).alias("starts")) for date, starts in (
            (F.col("first_date"), 1), (F.col("last_date"), 0), (long_ago, 0), (far_off, 0))])))
    calendar = dates.groupBy("date").agg(F.max("starts").alias("starts")).select(
        "date", "starts", F.sum("starts").over(Window.orderBy("date")).alias("place"))
    low = calendar.select(F.col("date").alias("after"), (F.col("place") + 1).alias("low"))
    high = calendar.select(F.col("date").alias("until"),
                           (F.col("place") - F.col("starts")).alias("high"))
    covering = (pauses.groupBy(*key, "after", "until").agg(F.count(F.lit(1)).alias("pauses"))
                .join(low, "after").join(high, "until").where("low <= high")
                .select(*key, "until", "pauses", F.explode(F.sequence("low", "high")).alias("place"))
                .groupBy(*key, "place", "until").agg(F.sum("pauses").alias("pauses")))
    asked = outbreaks.select(*key, "first_date", "last_date").distinct().join(
        calendar.select(F.col("date").alias("first_date"), "place"), "first_date")
    # A pause covers a span that begins within it if it also ends after the span.
    lines = covering.select(*key, "place", F.col("until").alias("date"), "pauses",
                            F.lit(None).cast("date").alias("first_date")).union(
        asked.select(*key, "place", "last_date", F.lit(0), "first_date"))
    later = (Window.partitionBy(*key, "place")
             .orderBy(F.desc("date"), F.col("first_date").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return lines.withColumn("away", F.sum("pauses").over(later)).where(
        F.col("first_date").isNotNull()).select(
        *key, "first_date", F.col("date").alias("last_date"), "away")
