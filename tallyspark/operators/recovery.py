"""Find the codes of feed lines that name a municipality but lack its code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space of any script at either end of a name.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def same_name(name: Column) -> Column:
    """A form that two names share if they differ only in case and outer white space."""
    return F.lower(F.regexp_replace(name, _OUTER_SPACE, ""))


def claim_codes(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``candidates`` and ``municipality_id`` to lines without a code.

    ``places`` holds the ``id``, ``name`` and ``department`` of the municipalities
    that may be given. All lines that name the same place have the same
    candidates, so both sides are counted per name and no pairs are formed. A
    code is given only if one line and one municipality share the names.
    """
    free = places.groupBy(same_name(F.col("department")).alias("_department"),
                          same_name(F.col("name")).alias("_name")).agg(
        F.count("id").alias("_free"), F.min("id").alias("_id"))
    named = lines.withColumns({"_department": same_name(F.col("departamento")),
                               "_name": same_name(F.col("municipio"))})
    claims = named.groupBy("_department", "_name").agg(F.count(F.lit(1)).alias("_claims"))
    found = free.join(claims, ["_department", "_name"])
    sole = (F.col("_free") == 1) & (F.col("_claims") == 1)
    return named.join(found, ["_department", "_name"], "left").select(
        *lines.columns, F.coalesce("_free", F.lit(0)).alias("candidates"),
        F.when(sole, F.col("_id")).alias("municipality_id"))
