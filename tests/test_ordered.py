"""Running sums, positions, ranks and tails agree with a sequential reading
at any bucket count, and never need one task for the whole input."""

from __future__ import annotations

import itertools

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.operators import ordered
from tallyspark.operators.ordered import (
    number_elements,
    rank_rows,
    running_total,
    tail_rows,
    with_positions,
    with_running_sums,
)


def test_running_total_skips_nulls_on_their_own_row(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 2)], "k int, v bigint")
    out = running_total(df, "v", "cum", ["k"]).orderBy("k").collect()
    assert [r["cum"] for r in out] == [1, None, 3]


def test_bucketed_path_matches_single_task(spark):
    rows = [(d, m, i, (i * 7) % 11 - 3) for i, (d, m) in
            enumerate(itertools.product(range(20), range(15)))]
    df = spark.createDataFrame(rows, "d int, m int, id int, v bigint")
    expected = pd.DataFrame(rows, columns=["d", "m", "id", "v"]).sort_values(["d", "m", "id"])
    expected["cum"] = expected["v"].cumsum()
    for kwargs in ({}, {"buckets": 1}, {"buckets": 7}, {"buckets": 64}):
        out = with_running_sums(df, {"cum": "v"}, ["d", "m", "id"], **kwargs).toPandas()
        got = out.sort_values(["d", "m", "id"])["cum"].tolist()
        assert got == expected["cum"].tolist(), kwargs


def test_partitioned_running_sums_restart_per_group(spark):
    rows = [(g, i, i) for g in ("a", "b", "c") for i in range(30)]
    df = spark.createDataFrame(rows, "g string, i int, v bigint")
    for kwargs in ({}, {"buckets": 5}):
        out = with_running_sums(df, {"cum": "v"}, ["i"], ["g"], **kwargs)
        got = {(r["g"], r["i"]): r["cum"] for r in out.collect()}
        assert got[("a", 29)] == sum(range(30))
        assert got[("b", 0)] == 0
        assert got[("c", 3)] == 6


def test_buckets_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 10)
    rows = spark.range(200)
    assert ordered._in_buckets(rows, ["id"], None).rdd.getNumPartitions() == 20
    got = with_positions(rows, "pos", ["id"]).collect()
    assert all(r["pos"] == r["id"] + 1 for r in got) and len(got) == 200


def test_elements_are_numbered_place_by_place(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 10)
    rows = [(i, f"r{i}", [None if (i * j + j) % 3 == 0 else 10 * i + j for j in range(4)])
            for i in range(30)]
    df = spark.createDataFrame(rows, "k int, name string, cells array<bigint>").repartition(5)
    out = number_elements(df, "cells", 4, ["k"], "place", "cell", "pos")
    expected = [(j, k, name, cells[j]) for j in range(4) for k, name, cells in rows
                if cells[j] is not None]
    got = out.orderBy("pos").select("pos", "place", "k", "name", "cell").collect()
    assert [tuple(r) for r in got] == [(i, *e) for i, e in enumerate(expected, 1)]


def test_arrays_without_elements_have_no_numbers(spark):
    df = spark.createDataFrame([(1, []), (2, [])], "k int, cells array<bigint>")
    assert number_elements(df, "cells", 0, ["k"], "place", "cell", "pos").count() == 0


def test_descending_order_keys(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int")
    for kwargs in ({}, {"buckets": 3}):
        out = with_positions(df, "pos", [F.col("v").desc()], **kwargs)
        assert {r["v"]: r["pos"] for r in out.collect()} == {v: 10 - v for v in range(10)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=60),
       buckets=st.sampled_from([None, 1, 2, 5, 13]))
def test_running_total_property(spark, values, buckets):
    df = spark.createDataFrame(list(enumerate(values)), "k int, v bigint")
    kwargs = {} if buckets is None else {"buckets": buckets}
    got = [r["cum"] for r in running_total(df, "v", "cum", ["k"], **kwargs).orderBy("k").collect()]
    total, expected = 0, []
    for v in values:
        if v is None:
            expected.append(None)
        else:
            total += v
            expected.append(total)
    assert got == expected


def test_rank_rows_top_k_and_full(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, v int")
    order = [F.col("v").desc(), F.col("k")]
    full = {r["k"]: r["rank"] for r in rank_rows(df, order).collect()}
    assert full == {"c": 1, "a": 2, "b": 3, "d": 4}
    top = {r["k"]: r["rank"] for r in rank_rows(df, order, top=2).collect()}
    assert top == {"c": 1, "a": 2}


def test_tail_rows_numbers_only_the_tail(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(1, 26)], "k int, s string")
    tail = tail_rows(df, 10, ["k"], "pos").orderBy("pos").collect()
    assert [r["pos"] for r in tail] == list(range(16, 26))
    assert [r["k"] for r in tail] == list(range(16, 26))
    short = tail_rows(df.limit(3), 10, ["k"], "pos").collect()
    assert sorted(r["pos"] for r in short) == [1, 2, 3]
