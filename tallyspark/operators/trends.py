"""Trends in daily counts: phases between turning points, and growth rates."""

from __future__ import annotations

from math import inf, log
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import pandas as pd

SHORTEST_PHASE = 14
PHASE_COST = 3
# Totals closer than this share are ties.
TIE = 1e-9


def best_cuts(values: list[float], shortest: int = SHORTEST_PHASE,
              phase_cost: float = PHASE_COST) -> list[int]:
    """Where to cut a series into straight phases: the index after each phase.

    A phase's error is the sum of squared residuals of its least-squares line.
    The cuts with the smallest total of errors plus ``phase_cost`` times the
    logarithm of the length per phase are found from the end of the series
    backwards. Ties go to fewer phases, then to earlier cuts. Series shorter than
    two phases stay whole.
    """
    import numpy as np

    n = len(values)
    if n < 2 * shortest:
        return [n]
    x = np.arange(n) - (n - 1) / 2
    y = np.asarray(values, float) - np.mean(values)
    sums = np.zeros((5, n + 1))
    sums[:, 1:] = np.cumsum([x, y, x * x, x * y, y * y], axis=1)
    best = [(inf, 0)] * n + [(0.0, 0)]
    following = [n] * n
    penalty = phase_cost * log(n)
    for begin in range(n - shortest, -1, -1):
        ends = np.array([e for e in range(begin + shortest, n + 1) if best[e][0] < inf])
        sx, sy, sxx, sxy, syy = sums[:, ends] - sums[:, [begin]]
        size = ends - begin
        across, along = sxy - sx * sy / size, sxx - sx * sx / size
        errors = np.maximum(syy - sy * sy / size - across ** 2 / along, 0)
        totals = errors + penalty + np.array([best[e][0] for e in ends])
        tied = np.flatnonzero(totals <= totals.min() * (1 + TIE))
        chosen = min(tied, key=lambda i: (best[ends[i]][1], ends[i]))
        best[begin] = (float(totals[chosen]), best[ends[chosen]][1] + 1)
        following[begin] = int(ends[chosen])
    cuts, at = [], 0
    while at < n:
        at = following[at]
        cuts.append(at)
    return cuts


def split_phases(days: DataFrame) -> DataFrame:
    """Phases of each country's cases, from ``country_code``, ``report_date``, ``cases``.

    Lines are fitted to twice the square root of the cases, whose spread doesn't
    depend on their number. The search needs a country's days together; there
    is one row per date.
    """

    def phases(country: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        country = country.sort_values("report_date", ignore_index=True)
        heights = 2 * np.sqrt(country["cases"].to_numpy(float))
        rows, begin = [], 0
        for number, end in enumerate(best_cuts(heights.tolist()), 1):
            own, at = country.iloc[begin:end], np.arange(end - begin) - (end - begin - 1) / 2
            slope = (round(float(at @ heights[begin:end] / (at @ at)), 6) if len(own) > 1 else None)
            rows.append((own["country_code"].iloc[0], number, own["report_date"].iloc[0],
                         own["report_date"].iloc[-1], len(own), int(own["cases"].sum()), slope))
            begin = end
        return pd.DataFrame(rows, columns=[
            "country_code", "phase", "first_date", "last_date", "days", "cases", "slope"])

    return days.groupBy("country_code").applyInPandas(
        phases, "country_code string, phase bigint, first_date date, last_date date, "
                "days bigint, cases bigint, slope double").select(
        "country_code", "phase", "first_date", "last_date", "days", "cases",
        F.when(~F.isnan("slope"), F.col("slope")).alias("slope"))


# Halvings of the interval from -MOST_GROWTH to MOST_GROWTH in search of a rate. Counts of 64 bits
# need no wider one.
HALVINGS = 64
MOST_GROWTH = 64.0


def growth_rates(days: DataFrame, key: list[str]) -> DataFrame:
    """Growth of ``cases`` over ``day`` in each group, by Poisson regression.

    Expected cases are ``exp(a + b * day)``. The likeliest ``b`` makes the mean day
    of the expected cases equal that of the cases, and that mean rises with
    ``b``, so halving an interval finds it. Both results are null where no finite
    ``b`` is best: without cases, or with all of them on the first or last day.
    A group holds one row per day of a month.
    """
    total = F.col("cases")
    groups = days.groupBy(*key).agg(
        F.count(F.lit(1)).alias("days"), F.sum("cases").alias("cases"),
        F.sum(F.col("day") * F.col("cases").cast("decimal(20,0)")).alias("_weighted"),
        F.collect_list("day").alias("_days"),
        F.min(F.when(F.col("cases") > 0, F.col("day"))).alias("_first"),
        F.max(F.when(F.col("cases") > 0, F.col("day"))).alias("_last"))
    least, most = F.array_min("_days"), F.array_max("_days")
    inside = (total > 0) & ~((F.col("_first") == F.col("_last")) & F.col("_first").isin(least, most))

    def top(rate: Column) -> Column:
        """The end with most expected cases. Days are counted from it, so that nothing cancels out."""
        return F.when(rate > 0, most).otherwise(least)

    def mean_day(rate: Column) -> Column:
        """Mean day of the actual cases."""
        return (F.col("_weighted") - top(rate) * total).cast("double") / total

    def expected(rate: Column) -> Column:
        """Mean and variance of the day of the expected cases."""
        start = F.struct(*[F.lit(0.0).alias(c) for c in ("n", "t", "tt")])

        def add(sums: Column, day: Column) -> Column:
            off = (day - top(rate)).cast("double")
            share = F.exp(rate * off)
            return F.struct((sums["n"] + share).alias("n"), (sums["t"] + share * off).alias("t"),
                            (sums["tt"] + share * off * off).alias("tt"))

        return F.aggregate("_days", start, add, lambda sums: F.struct(
            (sums["t"] / sums["n"]).alias("day"),
            (sums["tt"] / sums["n"] - F.pow(sums["t"] / sums["n"], F.lit(2))).alias("spread")))

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        higher = F.struct(middle.alias("low"), bounds["high"].alias("high"))
        lower = F.struct(bounds["low"].alias("low"), middle.alias("high"))
        return F.when(expected(middle)["day"] < mean_day(middle), higher).otherwise(lower)

    start = F.struct(F.lit(-MOST_GROWTH).alias("low"), F.lit(MOST_GROWTH).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda b: b["low"])
    fitted = groups.withColumn("_rate", F.when(inside, found))
    error = 1 / F.sqrt(total * expected(F.col("_rate"))["spread"])
    return fitted.select(*key, "days", "cases", F.round("_rate", 6).alias("growth"),
                         F.when(F.col("_rate").isNotNull(), F.round(error, 6)).alias("std_error"))
