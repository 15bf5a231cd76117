"""Projection, filtering, de-duplication and reshaping of feed frames.

These operators take column names as parameters and know nothing about the
case-count model, so they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.dates import repair_date
from tallyspark.functions.numbers import integer_text


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Spark sizes tasks by compressed bytes, and narrow rows compress well: one
    task may get millions of them, and an aggregation with nearly as many groups
    as rows keeps all in memory. Given their number, tasks are not merged.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys)


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop named columns; unlike ``DataFrame.drop``, a missing name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing column(s): {', '.join(missing)}")
    return df.drop(*columns)


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns of ``mapping`` in its order, renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def conform(df: DataFrame, schema: str, values: Mapping[str, Column]) -> DataFrame:
    """Fit a frame to a shared DDL schema.

    Each target column takes its expression from ``values``, else the
    same-named column of ``df``, else a typed null. Columns come out in
    schema order with schema types.
    """
    cols = []
    for name, dtype in ddl_fields(schema):
        if name in values:
            expr = values[name]
        elif name in df.columns:
            expr = F.col(name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


def ddl_fields(schema: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL schema such as ``"a BIGINT, b STRING"``."""
    pairs = []
    for part in schema.split(","):
        name, dtype = part.strip().split(None, 1)
        pairs.append((name.strip("`"), dtype.strip()))
    return pairs


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals a value exactly (nulls drop out)."""
    return df.where(F.col(column) == F.lit(value))


def filter_sentinel(df: DataFrame, column: str | Column, sentinel) -> DataFrame:
    """Drop rows equal to a placeholder value; missing values are kept.

    A plain ``!=`` would also drop nulls, since ``NULL != x`` is unknown.
    """
    c = F.col(column) if isinstance(column, str) else column
    return df.where(~c.eqNullSafe(F.lit(sentinel)))


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns."""
    return df.dropna(subset=list(columns))


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keep one calendar year of a date column.

    Written as a half-open date range rather than ``year(c) == y`` so the
    predicate is pushed to the scan.
    """
    c = F.col(column)
    return df.where((c >= F.lit(f"{year:04d}-01-01").cast("date"))
                    & (c < F.lit(f"{year + 1:04d}-01-01").cast("date")))


# Converters deciding whether a text cell "is" a declared type. A Spark
# column has one type, so "is an integer" becomes "reads as an integer".
TYPE_READERS: dict[str, Callable[[Column], Column]] = {
    "integer": integer_text,
    "date": repair_date,
}


def filter_by_type(df: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Keep rows whose cells all read as their declared type.

    ``declared`` maps column names to a key of :data:`TYPE_READERS`. Null
    cells fail; columns absent from the frame are not checked.
    """
    checks = [TYPE_READERS[kind](F.col(c)).isNotNull()
              for c, kind in declared.items() if c in df.columns]
    if not checks:
        return df
    cond = checks[0]
    for check in checks[1:]:
        cond = cond & check
    return df.where(cond)


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the numeric columns, of any width."""
    return df.select(*[f.name for f in df.schema.fields
                       if isinstance(f.dataType, T.NumericType)])


def distinct_first(df: DataFrame, columns: Sequence[str], position: str) -> DataFrame:
    """Remove rows repeating ``columns`` (nulls equal), keeping the first by position.

    One aggregation: rows are grouped on the compared columns with partial
    aggregation before the shuffle, and the lowest position survives.
    """
    return (df.groupBy(*[F.col(c) for c in columns])
            .agg(F.min(position).alias(position))
            .select(position, *columns))


def first_value_per_key(df: DataFrame, key: str, value: Column | str, position: str,
                        output: str = "first_value") -> DataFrame:
    """For each non-null key, the value of the lowest position among rows whose
    value is not null (null when every value is null).

    ``min(struct(position, value))`` over non-null values is exact and needs
    no window over the whole group.
    """
    v = F.col(value) if isinstance(value, str) else value
    first = F.min(F.when(v.isNotNull(), F.struct(F.col(position).alias("p"), v.alias("v"))))
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(first["v"].alias(output)))


def canonicalize_ids(df: DataFrame, firsts: DataFrame, key: str, id_column: str,
                     first_column: str = "first_value") -> DataFrame:
    """Replace ``id_column`` by the first id recorded for the row's ``key``.

    A null key gives a null id. ``firsts`` has one row per key.
    """
    lookup = firsts.select(F.col(key).alias("_k"), F.col(first_column).alias("_first"))
    joined = df.join(lookup, df[key] == lookup["_k"], "left")
    return joined.withColumn(id_column, F.col("_first")).drop("_k", "_first")


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    labels: Sequence, name: str, value: str,
                    extra: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Wide to long: one row per input row and value column, nulls kept.

    ``labels[i]`` becomes the ``name`` of ``columns[i]``; ``extra`` adds more
    per-column literals (e.g. a parsed date). The value columns are packed
    into one array and exploded with their position, and the per-column
    literals are looked up by that position, so rows are never parsed per
    cell and the generated code stays small however wide the input is.
    """
    cells = F.array(*[F.col(f"`{c}`").cast("string") for c in columns])
    exploded = df.select(*ids, F.posexplode(cells).alias("_pos", value))
    return exploded.select(
        *ids, lookup(labels, "_pos").alias(name),
        *[lookup(vals, "_pos").alias(k) for k, vals in (extra or {}).items()],
        value)


def lookup(values: Sequence, position: str) -> Column:
    """The literal at a 0-based position column, from a list fixed at plan time."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col(position) + 1)


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL matched by column name, missing columns filled with nulls."""
    return first.unionByName(second, allowMissingColumns=True)
