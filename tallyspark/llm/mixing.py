"""Sample documents so that sources, languages and topics get the shares they should.

The tokens of the corpus are counted in cells, one for each combination of
source, language and topic that occurs. Iterative proportional fitting scales
the cells to the wanted total of each source, then of each language, then of
each topic, and over again until all totals fit. A document is then kept with
the probability that brings its cell to its fitted weight.

Shares are given, or follow the present ones raised to a power: 1 leaves a
dimension as it is, smaller values help what is rare. A cell cannot give more
tokens than it has, which the fitting heeds in each step. Shares that can't all
be met are met as nearly as possible, and the result says how far they are off.

Only the cells, a table of a few rows, take part in the fitting. Nulls in a
dimension form a group of their own. The choice depends on ``doc_id`` alone, so
a repeated run, and a repeated row, gets the same answer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root, new_work_dir
from tallyspark.sources.tables import read_table

# Power of the present shares for each dimension.
POWERS = {"source": 0.7, "lang": 0.8, "topic": 0.9}
# Part of all tokens that the sample should have.
SAMPLE = 0.8
# Relative error up to which a total fits, and rounds without progress after which fitting ends.
TOLERANCE = 0.001
PATIENCE = 5

# Topics and words or marks that tell them, in order of precedence.
TOPIC_CUES = {
    "tables": (" | ",),
    "legal": ("License", "Copyright", "rights reserved", "SPDX"),
    "access": ("password", "token ="),
}
OTHER_TOPIC = "general"

_WORD = r"[^\x20\x09-\x0D]+"


def topic_of(text: Column, cues: Mapping[str, tuple[str, ...]] = TOPIC_CUES) -> Column:
    """The first topic of which a text holds a cue."""
    topic = F.lit(OTHER_TOPIC)
    for name, marks in reversed(list(cues.items())):
        found = F.lit(False)
        for mark in marks:
            found = found | F.contains(text, F.lit(mark))
        topic = F.when(found, F.lit(name)).otherwise(topic)
    return topic


def count_cells(docs: DataFrame, dimensions: Mapping[str, Column], tokens: Column) -> DataFrame:
    """Tokens of each cell, in ``have``."""
    named = [c.cast("string").alias(name) for name, c in dimensions.items()]
    return docs.select(*named, tokens.alias("have")).groupBy(*dimensions).agg(
        F.sum("have").cast("double").alias("have")).where("have > 0")


def wanted_totals(cells: DataFrame, powers: Mapping[str, float],
                  targets: Mapping[str, Mapping[str | None, float]]) -> DataFrame:
    """Cells with the total that each of their groups should have, in ``_to_`` columns."""
    whole = Window.partitionBy(F.lit(0))
    for name in powers:
        if name in targets:
            share = F.lit(0.0)
            for value, wanted in targets[name].items():
                share = F.when(F.col(name).eqNullSafe(F.lit(value)), F.lit(float(wanted))).otherwise(share)
        else:
            present = F.sum("have").over(Window.partitionBy(name))
            cells = cells.withColumn("_power", F.pow(present, F.lit(powers[name] - 1)) * F.col("have"))
            share = F.sum("_power").over(Window.partitionBy(name)) / F.sum("_power").over(whole)
        cells = cells.withColumn(f"_to_{name}", share * F.sum("have").over(whole)).drop("_power")
    return cells


def fit_cells(cells: DataFrame, powers: Mapping[str, float],
              targets: Mapping[str, Mapping[str | None, float]] | None = None,
              most: float = float("inf"), tolerance: float = TOLERANCE) -> DataFrame:
    """Cells with the fitted token weight in ``want``, which keeps the total of all tokens.

    Groups should have the shares in ``targets`` or, in dimensions without any,
    the present shares raised to their power. No cell gets more than ``most``
    times its tokens; the others of its groups make up for it. Rounds go on
    until all totals fit or ``PATIENCE`` rounds bring them no nearer. ``unmet`` is
    the largest relative error left among the totals of a cell's groups.
    """
    checkpoint_root(cells.sparkSession)
    fitted = wanted_totals(cells, powers, targets or {}).withColumn("want", F.col("have")).checkpoint()
    given = F.least(F.col("want"), F.col("have") * F.lit(most))
    nearest, waited = float("inf"), 0
    while waited < PATIENCE and nearest > tolerance:
        unmet = F.lit(0.0)
        for name in powers:
            total = F.sum(given).over(Window.partitionBy(name))
            fitted = fitted.withColumn("_scale", F.when(total > 0, F.col(f"_to_{name}") / total).otherwise(1.0))
            # A weight far above what a cell can give would keep it from ever falling again.
            fitted = fitted.withColumn("want", given * F.col("_scale")).drop("_scale")
        for name in powers:
            total = F.sum(given).over(Window.partitionBy(name))
            unmet = F.greatest(unmet, F.abs(total - F.col(f"_to_{name}")) / F.greatest(
                F.col(f"_to_{name}"), F.lit(1.0)))
        fitted = fitted.withColumn("unmet", unmet).checkpoint()
        error = fitted.agg(F.max("unmet")).first()[0] or 0.0
        waited = 0 if error < 0.99 * nearest else waited + 1
        nearest = min(nearest, error)
    return fitted.select(*powers, "have", given.alias("want"), "unmet")


def mix_documents(docs: DataFrame, dimensions: Mapping[str, Column] | None = None,
                  powers: Mapping[str, float] = POWERS, sample: float = SAMPLE,
                  targets: Mapping[str, Mapping[str | None, float]] | None = None,
                  seed: int = 1) -> DataFrame:
    """Documents with the ``probability`` of their cell and ``kept``, the outcome.

    ``targets`` gives shares of tokens for the groups of some dimensions, such as
    ``{"lang": {"en": 0.6, "de": 0.4}}``; groups not named there get none.
    ``unmet`` tells how far the totals of a document's groups are from their targets.

    Documents without words have probability 0 and are not kept. Columns of
    these names that the documents already have are replaced.
    """
    if dimensions is None:
        dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}
    path = f"{new_work_dir(docs.sparkSession, 'mix')}/cells"
    cells = count_cells(docs, dimensions, F.regexp_count("text", F.lit(_WORD)))
    fitted = fit_cells(cells, {name: powers.get(name, 1.0) for name in dimensions}, targets, 1 / sample)
    fitted.select(*[F.col(name).alias(f"_{name}") for name in dimensions],
                  F.least(F.lit(sample) * F.col("want") / F.col("have"), F.lit(1.0)).alias("_probability"),
                  F.col("unmet").alias("_unmet")).write.parquet(path)
    # Read from a file, the few cells have a known size and Spark can ship them.
    chances = docs.sparkSession.read.parquet(path)
    match = F.lit(True)
    for name, column in dimensions.items():
        match = match & chances[f"_{name}"].eqNullSafe(column.cast("string"))
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(_WORD)
    probability = F.when(has_words, F.coalesce("_probability", F.lit(0.0))).otherwise(0.0)
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) / F.lit(float(2**52))
    mixed = docs.join(chances, match, "left")
    return (mixed.withColumn("probability", probability)
            .withColumn("kept", chance < F.col("probability"))
            .withColumn("unmet", F.col("_unmet")).drop("_probability", "_unmet", *[f"_{name}" for name in dimensions]))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to enter the mix, and whether it does."""
    docs = read_table(spark, data_dir, "documents")
    return mix_documents(docs).select(
        "doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"), "probability", "kept",
        "unmet")
