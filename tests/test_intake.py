"""Raw CSV files: quoted cells, line numbers, corrupt records, and what is built on them."""

from __future__ import annotations

import csv
import datetime
import io

import pytest
from pyspark.sql import functions as F

from oracle import duck_rows, same_rows, spark_rows
from tallyspark.operators import feeds as clean
from tallyspark.operators import intake
from tallyspark.operators.load import current_edition
from tallyspark.plans import feeds, loading
from tallyspark.sources.feeds import read_csv_feed

# Made-up files with quoted separators, an empty line, short and over-long records.
NATIONAL = ('Day,Place,"New, all"\n1/1/20,"GT, ""north""",5\n\n1/2/20,"two\nlines\n\nhere",\n'
            '1/3/20\n1/4/20,a,b,"c\nd"\n"", NA ,""\n')
MUNICIPAL = "municipio,3/13/20\nALFA,1"
PLACE_DDL = ("department_name string, department_id bigint, municipality_name string, "
             "municipality_id bigint, population bigint")


@pytest.fixture(scope="module")
def files(spark):
    rows = [(7, "national", NATIONAL), (9, "municipal", MUNICIPAL), (8, "national", NATIONAL.split("\n\n")[0])]
    return spark.createDataFrame(rows, "file_id bigint, feed string, content string")


def test_cells_equal_a_csv_reader(files):
    got = {(r["file_id"], r["line_no"], r["column_name"]): (r["cell"], r["corrupt_record"])
           for r in intake.record_cells(intake.file_records(files)).collect()}
    want = {}
    for file_id, _, content in [tuple(r) for r in files.collect()]:
        header, *records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        for number, record in enumerate(records, 2):
            if len(record) > len(header):
                want[file_id, number, None] = (None, '1/4/20,a,b,"c\nd"')
                continue
            record += [""] * (len(header) - len(record))
            want |= {(file_id, number, name): (cell or None, None)
                     for name, cell in zip(header, record)}
    assert got == want
    assert got[7, 3, "Place"] == ("two\nlines\n\nhere", None)


def test_feed_tables_number_all_files(files):
    table = intake.feed_table(intake.file_records(files), "national").orderBy("line_no")
    assert table.columns == ["line_no", "day", "place", "new, all"]
    rows = table.collect()
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0]["place"] == 'GT, "north"'
    assert intake.feed_table(intake.file_records(files), "municipal").columns == [
        "line_no", "municipio", "d_3_13_20"]
    with pytest.raises(ValueError):
        intake.feed_table(intake.file_records(files), "other")


def test_large_files_are_split_between_records(spark, tmp_path):
    # Made-up cells that break lines, in a file read in many small splits.
    records = [[str(i), f"line\n\n{i}, \"x\"" if i % 3 else "plain", ""] for i in range(1500)]
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator="\n").writerows([["a", "b", "c"], *records, [1, 2, 3, 4]])
    (tmp_path / "feed.csv").write_text("\n" + out.getvalue())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = read_csv_feed(spark, str(tmp_path / "feed.csv")).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [[r["a"], r["b"], r["c"] or ""] for r in rows[:-1]] == records
    assert [r["line_no"] for r in rows] == list(range(1, 1502))
    assert rows[-1]["_corrupt_record"] == "1,2,3,4" and rows[-1]["a"] is None


def test_refreshes_build_on_each_other(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    searched, largest_id = [], loading.largest_id
    monkeypatch.setattr(loading, "largest_id", lambda spark, folder: (
        searched.append(folder) or largest_id(spark, folder)))
    final = spark_rows(loading.successive_refreshes(spark, small_dir, root))
    assert len(searched) == len(set(searched)) == 2  # stored facts are searched once per refresh
    editions = spark.read.parquet(f"{root}/editions.parquet").orderBy("edition").collect()
    assert len(editions) == 2 and current_edition(spark, root) == editions[1]["folder"]
    # Edition 2 by SQL, over the tables that edition 1 left and the feed tables.
    left = {name: f"{editions[0]['folder']}/{name}.parquet/*.parquet"
            for name in ("department", "municipality", "daily_record")}
    want = duck_rows(small_dir, loading.INCREMENTAL_REFRESH_SQL, left)
    assert same_rows([r[:5] for r in final], [r[:5] for r in want])
    assert {r[-1] for r in final} <= {0, 1, 2} and {r[-1] for r in final} >= {1, 2}
    # Edition 1 by SQL, over the stored tables and the tables of the files.
    files = next((tmp_path / "warehouse").glob("run-*/files"))
    first = duck_rows(small_dir, loading.INCREMENTAL_REFRESH_SQL, {
        name: f"{files}/{name}.parquet/*.parquet" for name in ("country_feed", "municipal_feed")})
    kept = spark_rows(spark.read.parquet(f"{editions[0]['folder']}/daily_record.parquet").select(
        "id", "report_date", "cases", "deaths", "municipality_id"))
    assert same_rows(kept, [r[:5] for r in first])


def test_national_facts_are_numbered_after_the_municipal_ones(spark):
    # Made-up lines: one has no count at all, one comes twice.
    place = ("NORTE", 1, "ALFA", 10, 5)
    lines = [(1, *place, [4, None]), (2, *place, [None, None]), (3, *place, [0, 7]), (3, *place, [0, 7])]
    feed = spark.createDataFrame(
        [(1, "1/5/2020", "GT", "3", "0"), (2, "1/6/2020", "GT", "2", "1"), (3, None, "GT", "2", None)],
        "line_no bigint, date_reported string, country_code string, new_cases string, new_deaths string")
    for kept, municipal in ((lines, 5), ([], 0)):
        counted = clean.CountedLines(
            spark.createDataFrame(kept, f"line_no bigint, {PLACE_DDL}, counts array<bigint>"),
            [datetime.date(2020, 3, 13), datetime.date(2020, 3, 14)])
        rows = clean.numbered_facts(feed, counted).orderBy("load_pos").collect()
        assert [r["load_pos"] for r in rows] == list(range(1, municipal + 3))
        assert [r["municipality_id"] for r in rows] == [10] * municipal + [None] * 2


def test_codes_are_given_once(spark, tmp_path):
    # Made-up places: BETA is claimed by two lines, GAMA exists twice, DELTA's code is in use.
    lines = [(1, " Norte", "Álfa ", None, "3"), (2, "NORTE", "BETA", "x", "1"),
             (3, "norte", "beta", None, "1"), (4, "SUR", "GAMA", None, "1"),
             (5, "SUR", "DELTA", None, "1"), (6, "SUR", "OTRO", "14", "1"), (7, None, "ALFA", None, "1"),
             (8, "NORTE", "ALFA", None, "1")]
    (spark.createDataFrame(lines, "line_no bigint, departamento string, municipio string, "
                                  "codigo_municipio string, d_3_13_20 string")
     .selectExpr("*", "'1' AS codigo_departamento", "'9' AS poblacion")
     .write.parquet(str(tmp_path / "municipal_feed.parquet")))
    spark.createDataFrame([(1, "NORTE"), (2, "SUR")], "id bigint, name string").write.parquet(
        str(tmp_path / "department.parquet"))
    spark.createDataFrame(
        [(10, "ÁLFA", 1, 1), (11, "BETA", 1, 1), (12, "GAMA", 1, 2), (13, "gama", 1, 2),
         (14, "DELTA", 1, 2)], "id bigint, name string, population bigint, department_id bigint"
    ).write.parquet(str(tmp_path / "municipality.parquet"))
    spark.createDataFrame([(70,)], "id bigint").write.parquet(str(tmp_path / "daily_record.parquet"))
    path = str(tmp_path / "recovered")
    got = feeds.recover_municipality_codes(spark, str(tmp_path), path).collect()
    assert {r["line_no"]: (r["candidates"], r["municipality_id"]) for r in got} == {
        1: (1, 10), 2: (1, None), 3: (1, None), 4: (2, None), 5: (0, None), 7: (0, None), 8: (0, None)}
    facts = spark.read.parquet(path).collect()
    assert [(r["id"], str(r["report_date"]), r["cases"], r["municipality_id"]) for r in facts] == [
        (71, "2020-03-13", 3, 10)]


def test_whole_files_are_dealt_out_before_they_are_split(spark, files, tmp_path):
    # A thousand files of the table may lie in one small part, which one task would read.
    together = files.coalesce(1)
    records = feeds.take_in_files(together, str(tmp_path))
    assert records.select(F.input_file_name()).distinct().count() > 1
