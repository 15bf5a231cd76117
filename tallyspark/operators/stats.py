"""Exact summary statistics, outlier fences, histograms and correlations.

Statistics run on a *long* frame of ``(subject, value)`` rows, so one job
handles several columns of several frames. Most work happens on value counts
(``subject, value, cnt``): a count column has few distinct values, so partial
aggregation shrinks the data before any shuffle.

* Quantiles are exact, interpolated at 0-based position ``(n - 1) * p`` of
  the ascending values (the usual definition, which ``percentile_approx``
  and ``DataFrame.summary`` do not follow). They are read from a running
  count over the value counts, so no task holds a whole column.
* Histogram edges are ``lo + i * ((hi - lo) / B)``; a value's bin is the
  number of inner edges at or below it, with the last bin closed.
* Correlations use pairwise-complete rows and return null, not noise, for a
  constant column or fewer than two rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import nan_to_null
from tallyspark.operators.ordered import with_running_sums
from tallyspark.session import checkpoint_root

QUARTILES = (0.25, 0.5, 0.75)


def _as_double(c: str | Column) -> Column:
    """A numeric column as double, NaN read as missing like null."""
    return nan_to_null((F.col(c) if isinstance(c, str) else c).cast("double"))


def long_values(df: DataFrame, subjects: Mapping[str, str | Column],
                keep: Sequence[str] = ()) -> DataFrame:
    """One ``(subject, value)`` row per input row and subject, value as double.

    ``keep`` carries extra columns (such as a row id) along.
    """
    structs = [
        F.struct(F.lit(name).alias("subject"), _as_double(c).alias("value"))
        for name, c in subjects.items()
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def value_counts(long: DataFrame) -> DataFrame:
    """``(subject, value, cnt)`` over non-null values.

    Quantiles, fences and histograms each read the counts several times, so
    they are checkpointed: the rows themselves are read once.
    """
    checkpoint_root(long.sparkSession)
    return (long.where(F.col("value").isNotNull())
            .groupBy("subject", "value").agg(F.count(F.lit(1)).alias("cnt")).checkpoint())


def exact_quantiles(counts: DataFrame, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Interpolated quantiles ``(subject, p, q)`` from value counts.

    The value at 0-based rank ``r`` is the one whose running count range
    ``[cum - cnt, cum)`` holds ``r``; the quantile interpolates between the
    ranks ``floor((n - 1) p)`` and ``ceil((n - 1) p)``.
    """
    cum = with_running_sums(counts, {"cum": "cnt"}, ["value"], ["subject"])
    n = counts.groupBy("subject").agg(F.sum("cnt").alias("n"))
    targets = (n.select(F.col("subject").alias("t_subject"), "n",
                        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
               .withColumn("pos", (F.col("n") - 1) * F.col("p"))
               .select("t_subject", "p", (F.col("pos") - F.floor("pos")).alias("frac"),
                       F.inline(F.array(
                           F.struct(F.lit("lo").alias("end"), F.floor("pos").alias("r")),
                           F.struct(F.lit("hi").alias("end"), F.ceil("pos").alias("r"))))))
    # subjects x probabilities x 2 rows: its size is set by the parameters
    hits = cum.join(
        F.broadcast(targets),
        (F.col("subject") == F.col("t_subject"))
        & (F.col("cum") - F.col("cnt") <= F.col("r")) & (F.col("r") < F.col("cum")),
    ).select("subject", "p", "frac", "end", "value")
    return hits.groupBy("subject", "p").agg(
        (F.max(F.when(F.col("end") == "lo", F.col("value")))
         + (F.max(F.when(F.col("end") == "hi", F.col("value")))
            - F.max(F.when(F.col("end") == "lo", F.col("value")))) * F.max("frac")).alias("q")
    )


def quantile_columns(quantiles: DataFrame, names: Mapping[float, str]) -> DataFrame:
    """Pivot ``(subject, p, q)`` to one column per probability."""
    return quantiles.groupBy("subject").agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name)
          for p, name in names.items()])


def describe(long: DataFrame) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per subject."""
    moments = (long.where(F.col("value").isNotNull()).groupBy("subject").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max")))
    qs = quantile_columns(exact_quantiles(value_counts(long)),
                          {0.25: "q25", 0.5: "q50", 0.75: "q75"})
    return moments.join(qs, "subject").select(
        "subject", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def iqr_fences(counts: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles, IQR and fences ``q1 - k iqr``, ``q3 + k iqr`` per subject."""
    qs = quantile_columns(exact_quantiles(counts, (0.25, 0.5, 0.75)),
                          {0.25: "q1", 0.5: "median", 0.75: "q3"})
    iqr = F.col("q3") - F.col("q1")
    return qs.select("subject", "q1", "median", "q3", iqr.alias("iqr"),
                     (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                     (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def fence_summary(counts: DataFrame, k: float = 1.5) -> DataFrame:
    """Fences plus box-plot whiskers and the count of values strictly outside.

    The low whisker is the smaller of q1 and the smallest value at or above
    the lower fence; the high whisker is the larger of q3 and the largest
    value at or below the upper fence.
    """
    fences = iqr_fences(counts, k)
    # one row per subject
    joined = counts.join(F.broadcast(fences), "subject")
    v, cnt = F.col("value"), F.col("cnt")
    outside = (v < F.col("lower")) | (v > F.col("upper"))
    stats = joined.groupBy("subject").agg(
        F.min(F.when(v >= F.col("lower"), v)).alias("_lo_in"),
        F.max(F.when(v <= F.col("upper"), v)).alias("_hi_in"),
        F.coalesce(F.sum(F.when(outside, cnt)), F.lit(0)).cast("bigint").alias("outliers"),
    )
    return fences.join(stats, "subject").select(
        "subject", "q1", "median", "q3", "iqr", "lower", "upper",
        F.least(F.col("q1"), F.col("_lo_in")).alias("low_whisker"),
        F.greatest(F.col("q3"), F.col("_hi_in")).alias("high_whisker"),
        "outliers")


def outlier_rows(long: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows of a long frame whose value lies strictly outside its subject's fences."""
    f = F.broadcast(fences.select("subject", "lower", "upper"))  # one row per subject
    return (long.join(f, "subject")
            .where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
            .drop("lower", "upper"))


def histogram(counts: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bin counts ``(subject, bin, lower, upper, count)``, empty bins included.

    Over ``lo = min`` and ``hi = max`` (widened to ``lo - 0.5, hi + 0.5`` when
    equal), edge ``e_i = lo + i * ((hi - lo) / B)`` and ``e_B = hi``; a value
    goes to the number of inner edges ``e_1 .. e_{B-1}`` at or below it. The
    bin is first estimated by division, then corrected by one step against
    the exact edges, so it matches edge counting whatever the rounding.
    """
    span = counts.groupBy("subject").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    span = span.select(
        "subject",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).select("subject", "lo", "hi", ((F.col("hi") - F.col("lo")) / F.lit(bins)).alias("width"))

    def edge(i: Column) -> Column:
        return F.col("lo") + i.cast("double") * F.col("width")

    v = F.col("value")
    guess = F.least(F.greatest(F.floor((v - F.col("lo")) / F.col("width")), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    # one row per subject
    placed = counts.join(F.broadcast(span), "subject").select(
        "subject", "cnt", "lo", "width", v, guess.alias("g"))
    g = F.col("g")
    down = F.when((g >= 1) & (edge(g) > v), 1).otherwise(0)
    up = F.when((g + 1 <= bins - 1) & (edge(g + 1) <= v), 1).otherwise(0)
    filled = (placed.select("subject", "cnt", (g - down + up).alias("bin"))
              .groupBy("subject", "bin").agg(F.sum("cnt").alias("count")))
    grid = span.select("subject", "lo", "hi", "width",
                       F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    b = F.col("bin")
    return (grid.join(filled, ["subject", "bin"], "left")
            .select("subject", b.cast("bigint").alias("bin"),
                    edge(b).alias("lower"),
                    F.when(b == bins - 1, F.col("hi")).otherwise(edge(b + 1)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def _pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return [(x, y) for i, x in enumerate(columns) for y in columns[i:]]


def _mirror(df: DataFrame, value: str) -> DataFrame:
    """Complete an upper-triangle ``(col_x, col_y, value)`` table to all ordered pairs."""
    swapped = df.where(F.col("col_x") != F.col("col_y")).select(
        F.col("col_y").alias("col_x"), F.col("col_x").alias("col_y"), value)
    return df.unionByName(swapped)


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of ``columns`` on pairwise-complete rows.

    One aggregation computes the co-moments of every pair (the ``regr_*``
    aggregates skip rows where either side is null). r is null with fewer
    than two complete rows or when either column is constant over them; an
    unguarded ``corr`` returns rounding noise there.
    """
    aggs, rows = [], []
    for i, (x, y) in enumerate(_pairs(columns)):
        cx, cy = _as_double(x), _as_double(y)
        both = cx.isNotNull() & cy.isNotNull()
        aggs += [
            F.regr_count(cy, cx).alias(f"n{i}"),
            F.regr_sxx(cy, cx).alias(f"sxx{i}"), F.regr_syy(cy, cx).alias(f"syy{i}"),
            F.regr_sxy(cy, cx).alias(f"sxy{i}"),
            F.min(F.when(both, cx)).alias(f"minx{i}"), F.max(F.when(both, cx)).alias(f"maxx{i}"),
            F.min(F.when(both, cy)).alias(f"miny{i}"), F.max(F.when(both, cy)).alias(f"maxy{i}"),
        ]
        ok = ((F.col(f"n{i}") >= 2) & (F.col(f"minx{i}") < F.col(f"maxx{i}"))
              & (F.col(f"miny{i}") < F.col(f"maxy{i}")))
        r = (F.lit(1.0) if x == y else
             F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        rows.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"),
                             F.when(ok, r).alias("r")))
    moments = df.agg(*aggs)
    return _mirror(moments.select(F.inline(F.array(*rows))), "r")


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman rho of every ordered pair: Pearson r of average ranks.

    For each pair, ranks are taken within its pairwise-complete rows, tied
    values sharing the mean of their positions. Rows are first reduced to
    counts of distinct (x, y) pairs, ranks come from running counts over the
    distinct values, and the correlation uses sums centred on the known mean
    rank ``(n + 1) / 2``, which is stable for any n.
    """
    pairs = _pairs(columns)
    tagged = [F.struct(F.lit(f"{x}\u0001{y}").alias("pair"),
                       _as_double(x).alias("x"), _as_double(y).alias("y")) for x, y in pairs]
    long = (df.select(F.inline(F.array(*tagged)))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    xy = long.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("cnt"))

    def ranks(side: str) -> DataFrame:
        vc = xy.groupBy("pair", side).agg(F.sum("cnt").alias("c"))
        cum = with_running_sums(vc, {"cum": "c"}, [side], ["pair"])
        return cum.select("pair", side,
                          (F.col("cum") - (F.col("c") - 1) / 2.0).alias(f"r{side}"))

    n = xy.groupBy("pair").agg(F.sum("cnt").alias("n"))
    ranked = (xy.join(ranks("x"), ["pair", "x"]).join(ranks("y"), ["pair", "y"])
              .join(F.broadcast(n), "pair"))  # one row per column pair
    m = (F.col("n") + 1) / 2.0
    dx, dy, cnt = F.col("rx") - m, F.col("ry") - m, F.col("cnt")
    sums = ranked.groupBy("pair").agg(
        F.max("n").alias("n"), F.sum(cnt * dx * dy).alias("sxy"),
        F.sum(cnt * dx * dx).alias("sxx"), F.sum(cnt * dy * dy).alias("syy"))
    split = F.split(F.col("pair"), "\u0001")
    diag = split[0] == split[1]
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.when(diag, F.lit(1.0))
               .otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    upper = sums.select(split[0].alias("col_x"), split[1].alias("col_y"), r.alias("r"))
    # pairs with no complete row still get a (null) cell
    all_pairs = df.sparkSession.createDataFrame(pairs, "col_x STRING, col_y STRING")
    upper = all_pairs.join(upper, ["col_x", "col_y"], "left")
    return _mirror(upper, "r")


def frame_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type name, non-null count, and the frame's row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_nn{i}").alias("non_null"))
            for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*rows)), F.col("_rows").alias("rows"))


def scatter_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct (x, y) points with the number of rows at each; nulls skipped."""
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
            .agg(F.count(F.lit(1)).alias("points")))

