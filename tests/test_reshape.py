"""Projection, filtering, de-duplication and reshaping operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import reshape
from tallyspark.operators.ordered import sort_rows
from tallyspark.operators.reshape import select_rename
from tallyspark.sources.feeds import read_country_feed, read_csv_feed, require_columns


def test_drop_columns_rejects_missing_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert reshape.drop_columns(df, "a").columns == ["b"]
    with pytest.raises(ValueError):
        reshape.drop_columns(df, "zzz")


def test_filter_sentinel_keeps_missing_values(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "c bigint")
    assert sorted(r[0] is None for r in reshape.filter_sentinel(df, "c", 0).collect()) == [False, True]


def test_filter_year_is_half_open(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2019, 12, 31),), (dt.date(2020, 1, 1),),
                                (dt.date(2020, 12, 31),), (dt.date(2021, 1, 1),)], "d date")
    assert reshape.filter_year(df, "d", 2020).count() == 2


def test_first_value_skips_missing_codes(spark):
    df = spark.createDataFrame([(1, "N", None), (2, "N", 5), (3, "N", 3), (4, None, 9)],
                               "pos int, name string, code bigint")
    out = {r["name"]: r["first_value"]
           for r in reshape.first_value_per_key(df, "name", "code", "pos").collect()}
    assert out == {"N": 5}


def test_canonicalize_ids(spark):
    df = spark.createDataFrame([("N", 1), ("N", 5), (None, 7)], "name string, code bigint")
    firsts = spark.createDataFrame([("N", 5)], "name string, first_value bigint")
    out = sorted(((r["name"], r["code"]) for r in
                  reshape.canonicalize_ids(df, firsts, "name", "code").collect()), key=str)
    assert out == sorted([("N", 5), ("N", 5), (None, None)], key=str)


def test_distinct_first_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(3, None, "x"), (1, None, "x"), (2, "a", "x")],
                               "pos int, a string, b string")
    out = sorted(tuple(r) for r in reshape.distinct_first(df, ["a", "b"], "pos").collect())
    assert out == [(1, None, "x"), (2, "a", "x")]


def test_unpivot_keeps_missing_cells(spark):
    df = spark.createDataFrame([(1, "5", None)], "id int, d_1 string, d_2 string")
    out = reshape.unpivot_columns(df, ["id"], ["d_1", "d_2"], ["1", "2"], "h", "cell").collect()
    assert sorted((r["h"], r["cell"]) for r in out) == [("1", "5"), ("2", None)]


def test_filter_by_type_skips_absent_columns(spark):
    df = spark.createDataFrame([("3.0", "1/5/20"), ("3.5", "1/5/20"), ("4", "2/30/2020")],
                               "n string, d string")
    out = reshape.filter_by_type(df, {"n": "integer", "d": "date", "missing": "integer"})
    assert [r["n"] for r in out.collect()] == ["3.0"]


def test_select_numeric(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "a int, b double, c string")
    assert reshape.select_numeric(df).columns == ["a", "b"]


def test_conform_fills_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "cases bigint")
    out = reshape.conform(df, "name STRING, cases BIGINT, deaths BIGINT",
                          {"deaths": F.lit(0)})
    assert out.columns == ["name", "cases", "deaths"]
    assert tuple(out.first()) == (None, 1, 0)


def test_read_country_feed_requires_every_column(spark, tmp_path):
    # A made-up feed missing its cumulative_deaths column.
    spark.createDataFrame([(1, "1/5/20", "GT", "G", "R", "1", "1", "0")],
                          "line_no bigint, date_reported string, country_code string, "
                          "country string, who_region string, new_cases string, "
                          "cumulative_cases string, new_deaths string"
                          ).write.parquet(str(tmp_path / "country_feed.parquet"))
    with pytest.raises(ValueError, match="cumulative_deaths"):
        read_country_feed(spark, str(tmp_path))


def test_require_columns(spark):
    df = spark.createDataFrame([(1,)], "a int")
    require_columns(df, ["a"], "frame")
    with pytest.raises(ValueError):
        require_columns(df, ["a", "b"], "frame")


def test_csv_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    # A made-up feed long enough to be read in many small splits.
    lines = ["date_reported,country_code,new_cases"]
    lines += [f"1/{(i % 28) + 1}/2020,{'NA' if i % 3 else 'GT'},{i}" for i in range(3000)]
    path = tmp_path / "feed.csv"
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_csv_feed(spark, str(path), null_tokens=["NA"], keep_text=["country_code"])
        rows = df.orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line_no"] for r in rows] == list(range(1, 3001))
    assert [int(r["new_cases"]) for r in rows] == list(range(3000))
    assert rows[1]["country_code"] == "NA"


def test_select_rename_keeps_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_rename(df, {"c": "x", "a": "c"}).first().asDict() == {"x": 3, "c": 1}


def test_sort_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, "b"), (None, "a"), (3, "d"), (1, "a")], "n int, k string")
    down = sort_rows(df, "n", descending=True, tie_breakers=["k"]).collect()
    assert [tuple(r) for r in down] == [(3, "d"), (1, "a"), (1, "b"), (None, "a")]
    assert [r["n"] for r in sort_rows(df, "n").collect()] == [1, 1, 3, None]
