"""Database reads: the JDBC options each reader hands to Spark.

No database runs in the test environment, so a stand-in for ``spark.read``
records the options and returns canned frames instead of connecting.
"""

from __future__ import annotations

from types import SimpleNamespace

from tallyspark.sources import database


class _Row(dict):
    pass


class _Loaded:
    def __init__(self, options, first_row):
        self.options = options
        self._first = first_row

    def first(self):
        return self._first


class _Reader:
    def __init__(self, log, bounds_row):
        self.opts = {}
        self.log = log
        self.bounds_row = bounds_row

    def format(self, name):
        self.opts["format"] = name
        return self

    def option(self, key, value):
        self.opts[key] = value
        return self

    def load(self):
        self.log.append(dict(self.opts))
        return _Loaded(dict(self.opts), self.bounds_row)


class _Session:
    def __init__(self, bounds_row=None, parallelism=8):
        self.log = []
        self.bounds_row = bounds_row
        self.sparkContext = SimpleNamespace(defaultParallelism=parallelism)

    @property
    def read(self):
        return _Reader(self.log, self.bounds_row)


URL = "jdbc:postgresql://db.example/cases"  # made-up address for the test


def test_table_read_with_given_bounds_splits_on_the_key():
    spark = _Session()
    out = database.read_database_table(spark, URL, "daily_record", partition_column="id",
                                       lower_bound=1, upper_bound=1000, num_partitions=16,
                                       properties={"user": "reader"})
    assert len(spark.log) == 1
    opts = out.options
    assert opts["format"] == "jdbc" and opts["url"] == URL and opts["dbtable"] == "daily_record"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"],
            opts["numPartitions"]) == ("id", 1, 1000, 16)
    assert opts["user"] == "reader" and opts["fetchsize"] == database.FETCH_SIZE


def test_missing_bounds_come_from_one_min_max_query():
    spark = _Session(bounds_row=_Row(lo=5, hi=90))
    out = database.read_database_table(spark, URL, "municipality", partition_column="id")
    bounds_query, table_read = spark.log
    assert "min(id)" in bounds_query["query"] and "FROM municipality" in bounds_query["query"]
    assert (out.options["lowerBound"], out.options["upperBound"]) == (5, 90)
    assert out.options["numPartitions"] == 8
    assert table_read["dbtable"] == "municipality"


def test_empty_table_reads_without_a_split():
    spark = _Session(bounds_row=_Row(lo=None, hi=None))
    out = database.read_database_table(spark, URL, "department", partition_column="id")
    assert "partitionColumn" not in out.options


def test_single_key_value_reads_in_one_partition():
    spark = _Session(bounds_row=_Row(lo=7, hi=7))
    out = database.read_database_table(spark, URL, "department", partition_column="id")
    assert out.options["numPartitions"] == 1
    assert out.options["upperBound"] > out.options["lowerBound"]


def test_query_read_sends_the_query_text():
    spark = _Session()
    out = database.read_database_query(spark, URL, "SELECT id, name FROM department")
    assert out.options["query"] == "SELECT id, name FROM department"
    assert "dbtable" not in out.options


def test_stored_tables_keep_the_model_types():
    spark = _Session(bounds_row=_Row(lo=1, hi=10))
    tables = database.read_stored_database(spark, URL, num_partitions=4)
    reads = [t.options for t in tables]
    assert [r["dbtable"] for r in reads] == ["department", "municipality", "daily_record"]
    assert all(r["numPartitions"] == 4 for r in reads)
    assert reads[2]["customSchema"].startswith("id BIGINT, report_date DATE")
