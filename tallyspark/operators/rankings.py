"""Grouped rankings: one measure per key, ranked descending with ties by key.

Keys are exact text, so namesakes (two municipalities of one name) merge and
differently-cased names stay apart. Null keys are dropped, as a frequency
table would. ``top`` keeps the first k through a bounded top-k; without it
every key is ranked with the distributed row-numbering of
:mod:`tallyspark.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ordered import rank_rows


def rank_by_value(totals: DataFrame, key: str, value: str, top: int | None = None,
                  output: str = "rank") -> DataFrame:
    """Rank rows of a per-key table by ``value`` descending, ties by key ascending."""
    return rank_rows(totals, [F.col(value).desc_nulls_last(), F.col(key).asc()],
                     output=output, top=top)


def ranked_totals(df: DataFrame, key: str, measure: Column, name: str,
                  top: int | None = None) -> DataFrame:
    """``(key, name, rank)``: one aggregate per non-null key, ranked descending."""
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(measure.alias(name))
    return rank_by_value(totals, key, name, top).select(key, name, "rank")


def value_counts_ranked(df: DataFrame, key: str, name: str = "records",
                        top: int | None = None) -> DataFrame:
    """Rows per key, most frequent first."""
    return ranked_totals(df, key, F.count(F.lit(1)), name, top)
