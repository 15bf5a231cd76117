"""Order-dependent operators: running sums, positions, ranks, tails.

A running total over a whole table is the textbook way to put every row in
one task: ``sum(x).over(Window.orderBy(...))`` has no partition key, so
Spark moves the whole input to a single partition. The operators here use a
two-level prefix sum instead:

1. Range-partition the rows on the full ordering key into ``B`` buckets
   (Spark samples the key to choose the bounds, so even one hot key with
   many ids is split across buckets), sort each bucket and add up along it.
   The rows are written with these sums to the shared work folder, so every
   later branch of the plan sees the same buckets and reads only the columns
   it needs.
2. Total each bucket (``B`` rows), take an exclusive running sum of those
   totals, and broadcast that table; its size is ``B`` by construction.
3. Add each bucket's offset to its rows. The rows are shuffled once.

``B`` grows with the number of rows, so a task never sorts more than about
``ROWS_PER_BUCKET`` of them, however large the input is.

The caller must give a total order (end the key with a unique column);
otherwise rows tied on the whole key are summed in an arbitrary order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.session import checkpoint_root, new_work_dir

# Rows that one task sorts; their number is what bounds its memory.
ROWS_PER_BUCKET = 1_000_000

_BUCKET = "_bucket"
# monotonically_increasing_id() holds the partition above these bits, the row's place below.
_ROW_BITS = 33


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sort_keys(order_by: Sequence[str | Column]) -> list[Column]:
    return [_as_col(c) for c in order_by]


def _in_buckets(df: DataFrame, order_by: Sequence[str | Column], buckets: int | None) -> DataFrame:
    """Rows in ranges of ``order_by``, each one sorted, of ``ROWS_PER_BUCKET`` rows at most."""
    keys = _sort_keys(order_by)
    buckets = buckets or _bucket_count(df, df.count())
    return df.repartitionByRange(buckets, *keys).sortWithinPartitions(*keys)


def _bucket_count(df: DataFrame, rows: int) -> int:
    """Buckets for so many rows: enough to keep them small, and one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_BUCKET))


def _with_bucket_sums(rows: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
    """Write ``rows`` and read them again, with the ``sums`` over all earlier buckets."""
    path = f"{new_work_dir(rows.sparkSession, 'in_order')}/rows"
    rows.write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy(_BUCKET).agg(*[v.alias(n) for n, v in sums.items()]).select(
        _BUCKET, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in sums])
    return written.join(F.broadcast(offsets), _BUCKET)


def with_running_sums(df: DataFrame, sums: Mapping[str, str | Column],
                      order_by: Sequence[str | Column],
                      partition_by: Sequence[str] = (), *,
                      buckets: int | None = None) -> DataFrame:
    """Add inclusive running sums, one output column per entry of ``sums``.

    Each output on a row is the sum of its value expression over that row
    and every row before it in ``order_by`` order (within ``partition_by``
    groups when given). Nulls are skipped, and a prefix with no non-null
    value sums to 0. Order keys must be plain column names or ascending /
    descending sort expressions of columns. ``buckets`` sets their number
    instead of deriving it from the number of rows.
    """
    values = {f"_v{i}": _as_col(v) for i, v in enumerate(sums.values())}
    # Sums have the type that Spark gives them, such as bigint for int.
    types = [f.dataType for f in df.agg(*[F.sum(v) for v in values.values()]).schema]
    if partition_by or not all(isinstance(t, (T.LongType, T.DoubleType)) for t in types):
        return _running_sums_per_group(df, sums, order_by, partition_by, buckets)
    ranged = _in_buckets(df, order_by, buckets).select(
        "*", F.spark_partition_id().alias(_BUCKET),
        *[_running_sum(F.coalesce(v.cast(t), F.lit(0).cast(t)), t).alias(n)
          for (n, v), t in zip(values.items(), types)])
    summed = _with_bucket_sums(ranged, {f"{n}_off": F.sum(v) for n, v in values.items()})
    return summed.select(*[F.col(f"`{c}`") for c in df.columns], *[
        (F.col(n) + F.col(f"{n}_off")).alias(name) for name, n in zip(sums, values)])


def _running_sum(value: Column, data_type: T.DataType) -> Column:
    """Running sum along the rows of a task, in the order they come in."""
    def add_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        so_far = None
        for batch in batches:
            total = pc.cumulative_sum_checked(batch, start=so_far)
            so_far = total[-1] if len(total) else so_far
            yield total

    return F.arrow_udf(add_up, data_type).asNondeterministic()(value)


def _running_sums_per_group(df: DataFrame, sums: Mapping[str, str | Column],
                            order_by: Sequence[str | Column], partition_by: Sequence[str],
                            buckets: int | None) -> DataFrame:
    """Running sums that start anew in each group; a group may span many buckets."""
    values = {name: _as_col(expr) for name, expr in sums.items()}
    keys = _sort_keys(order_by)
    parts = list(partition_by)
    checkpoint_root(df.sparkSession)
    staged = [f"_v{i}" for i in range(len(values))]
    by = [F.col(p) for p in parts] + keys
    valued = df.select("*", *[v.alias(s) for v, s in zip(values.values(), staged)])
    ranged = (valued.repartitionByRange(buckets, *by) if buckets
              else valued.repartitionByRange(*by))
    ranged = ranged.withColumn(_BUCKET, F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy(_BUCKET, *parts).agg(
        *[F.sum(s).alias(s) for s in staged]
    )
    before = (Window.partitionBy(*parts).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        _BUCKET, *parts,
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_off") for s in staged],
    )
    within = (Window.partitionBy(_BUCKET, *parts).orderBy(*keys)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.join(offsets, [_BUCKET, *parts], "left")
    return out.select(
        *[F.col(c) for c in df.columns],
        *[
            (F.coalesce(F.col(f"{s}_off"), F.lit(0))
             + F.coalesce(F.sum(s).over(within), F.lit(0))).alias(n)
            for n, s in zip(values.keys(), staged)
        ],
    )


def running_total(df: DataFrame, value: str, output: str,
                  order_by: Sequence[str | Column],
                  partition_by: Sequence[str] = (), **kwargs) -> DataFrame:
    """Running sum of one column in ``order_by`` order.

    A null value gives a null total on its own row only; later rows still
    carry the sum of the non-null values before them.
    """
    out = with_running_sums(df, {output: value}, order_by, partition_by, **kwargs)
    return out.withColumn(output, F.when(F.col(value).isNotNull(), F.col(output)))


def with_positions(df: DataFrame, output: str, order_by: Sequence[str | Column],
                   *, buckets: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order without gaps (a row number)."""
    place = F.monotonically_increasing_id()
    numbered = _in_buckets(df, order_by, buckets).select("*", place.alias("_place")).select(
        "*", F.shiftright("_place", _ROW_BITS).alias(_BUCKET))
    out = _with_bucket_sums(numbered, {"_before": F.count(F.lit(1))})
    row = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return out.select(*[F.col(f"`{c}`") for c in df.columns],
                      (row + F.col("_before") + 1).alias(output))


def number_elements(df: DataFrame, array: str, width: int, order_by: Sequence[str | Column],
                    place: str, value: str, output: str) -> DataFrame:
    """Number the elements of an array column from 1, one array place after the other.

    All first elements come first, in ``order_by`` order of their rows, then all second ones,
    and so on; null elements are left out. Every array has ``width`` elements. Returns one row
    per element instead of the array: its 0-based ``place``, its ``value`` and its number.

    Only rows are shuffled and sorted, never the elements: each row is written with the
    number of elements at each place up to it in its bucket, and a table of one row per
    bucket has those of all earlier buckets and places.
    """
    spark = df.sparkSession
    buckets = _bucket_count(df, df.count() * width)
    path = f"{new_work_dir(spark, 'elements')}/rows"
    counted = _in_buckets(df, order_by, buckets).select(
        "*", F.spark_partition_id().alias(_BUCKET), _running_counts(F.col(array), width).alias("_upto"))
    counted.write.parquet(path)
    written = spark.read.schema(counted.schema).parquet(path)
    totals = written.select(_BUCKET, F.posexplode("_upto").alias("_at", "_n")).groupBy(
        "_at", _BUCKET).agg(F.max("_n").alias("_n"))
    before = Window.orderBy("_at", _BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_at", _BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"))
    offsets = offsets.groupBy(_BUCKET).agg(
        F.array_sort(F.collect_list(F.struct("_at", "_n")))["_n"].alias("_before"))
    kept = [F.col(f"`{c}`") for c in df.columns if c != array]
    elements = written.join(F.broadcast(offsets), _BUCKET).select(
        *kept, "_upto", "_before", F.posexplode(array).alias(place, value))
    return elements.where(F.col(value).isNotNull()).select(
        *kept, place, value, (F.get("_upto", F.col(place)) + F.get("_before", F.col(place))).alias(output))


def _running_counts(array: Column, width: int) -> Column:
    """Non-null elements at each array place, in a task's rows up to this one."""
    def count_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        so_far = np.zeros(width, np.int64)
        for batch in batches:
            present = np.asarray(batch.flatten().is_valid()).reshape(len(batch), width)
            counts = present.cumsum(axis=0, dtype=np.int64) + so_far
            so_far = counts[-1] if len(counts) else so_far
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * np.int32(width), counts.ravel())

    return F.arrow_udf(count_up, T.ArrayType(T.LongType())).asNondeterministic()(array)


def rank_rows(df: DataFrame, order_by: Sequence[str | Column], output: str = "rank",
              top: int | None = None, **kwargs) -> DataFrame:
    """Rank rows 1, 2, ... by a total order; keep only the first ``top`` when given.

    With ``top`` the plan is a bounded top-k (``TakeOrderedAndProject``), and
    numbering the at most ``top`` survivors runs in one small task.
    """
    keys = _sort_keys(order_by)
    if top is not None:
        head = df.orderBy(*keys).limit(top)
        w = Window.orderBy(*keys)
        return head.withColumn(output, F.row_number().over(w).cast("bigint"))
    # What is ranked are mostly totals: few rows, but dear to count.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_positions(df, output, keys, **{"buckets": tasks, **kwargs})


def tail_rows(df: DataFrame, n: int, order_by: Sequence[str], position: str) -> DataFrame:
    """The ``n`` last rows in ``order_by`` order, with their 1-based position.

    Only the total count and a bounded top-``n`` in reverse order are
    computed, so no row is numbered beyond the tail; the input is evaluated
    once for both.
    """
    cached = df.persist()
    try:
        total = cached.count()
        reverse = [F.col(c).desc() for c in order_by]
        last = cached.orderBy(*reverse).limit(n)
        w = Window.orderBy(*reverse)
        return last.select(
            (F.lit(total) - F.row_number().over(w) + 1).cast("bigint").alias(position), "*"
        ).checkpoint(eager=True)
    finally:
        cached.unpersist()


def sort_rows(df: DataFrame, column: str, descending: bool = False,
              tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Sort by one column, missing values last, then by the tie breakers."""
    key = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    return df.orderBy(key, *[F.col(c).asc_nulls_last() for c in tie_breakers])
