"""Quartiles of any date range, from small summaries kept per date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a summary. The rank of a quartile is then off by about 0.2% of the values.
SKETCH_SIZE = 2048
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise_dates(values: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per ``subject`` and ``report_date``: the number of values and a
    quantile sketch of them. ``values`` has a whole ``value`` per row.

    A sketch grows with ``size``, not with the values, and sketches of disjoint
    dates add up, so new dates can be appended to a stored table of summaries.
    """
    return values.groupBy("subject", "report_date").agg(
        F.count("value").alias("n"),
        F.kll_sketch_agg_bigint("value", F.lit(size)).alias("sketch")).where("n > 0")


def range_quartiles(summaries: DataFrame, ranges: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Quartiles of each range of dates, without reading the values again.

    ``ranges`` has ``subject``, ``first_date`` and ``last_date``, both included,
    without repeats. Returned quartiles are values of the range. Ranges without
    values get no row.
    """
    key = ["subject", "first_date", "last_date"]
    within = ranges.select(*key).join(summaries, "subject").where(
        F.col("report_date").between(F.col("first_date"), F.col("last_date")))
    merged = within.groupBy(*key).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", F.lit(size)).alias("sketch"))
    return merged.select(*key, "n", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(name)
        for name, p in QUARTILES.items()])
