"""Run a job and its reference SQL on the same tables and compare the rows."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

TABLES = ("country_feed", "municipal_feed", "feed_file", "department", "municipality",
          "daily_record")


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    return value


def duck_rows(data_dir: str, sql: str, other: dict[str, str] | None = None) -> list[tuple]:
    """Rows of a query over the tables of a folder; ``other`` gives paths to use instead."""
    con = duckdb.connect()
    for name in TABLES:
        path = (other or {}).get(name, f"{data_dir}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    """Equal as multisets: order does not matter, repeats do."""
    return Counter(got) == Counter(want)


def assert_same(df, data_dir: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not same_rows(got, want):
        got_count, want_count = Counter(got), Counter(want)
        extra = list((got_count - want_count).elements())[:3]
        missing = list((want_count - got_count).elements())[:3]
        raise AssertionError(f"unexpected rows {extra}; missing rows {missing}")
