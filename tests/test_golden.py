"""A small dirty case run end to end: CSV feeds -> cleaning -> full refresh
-> analysis. Expected values were worked out by hand from the cleaning rules.

The feed lines below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import stats
from tallyspark.operators.load import current_edition
from tallyspark.plans import feeds, loading, rankings, statistics, warehouse
from tallyspark.sources.feeds import MUNICIPAL_ID_COLUMNS, read_csv_feed

NATIONAL_CSV = """Date_reported,Country_code,Country,WHO_region,New_cases,Cumulative_cases,New_deaths,Cumulative_deaths
12/27/2020,GT,Guatemala,AMRO,10,10,0,0
12/28/20,GT,Guatemala,AMRO,20,30,1,1
12/29/2020,GT,Guatemala,AMRO,20,50,3,4
12/30/2020,GT,Guatemala,AMRO,30,80,2,6
12/30/2020,GT,Guatemala,AMRO,30,999,2,999
12/31/2020,GT,Guatemala,AMRO,200,280,5,11
1/1/2021,GT,Guatemala,AMRO,7,287,1,12
2/30/2020,GT,Guatemala,AMRO,1,1,0,0
12/26/2020,GT,Guatemala,AMRO,,0,0,0
12/31/2020,MX,Mexico,AMRO,500,500,50,50
"""

MUNICIPAL_CSV = """departamento,codigo_departamento,municipio,codigo_municipio,poblacion,12/30/20,12/31/2020,1/1/21
NORTE,5,ALFA,101,1000,1,2,3
NORTE,5,ALFA,101,1000,1,2,3
NORTE,1,BETA,102,3000,0,6,x
SUR,2,ALFA,201,8000,4,,40
SUR,2,SIN DATO,0,0,7,7,7
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    (base / "national.csv").write_text(NATIONAL_CSV)
    (base / "municipal.csv").write_text(MUNICIPAL_CSV)
    feeds_dir = base / "feeds"
    national = read_csv_feed(spark, str(base / "national.csv"), keep_text=["Country_code"])
    national.select("line_no", *[F.col(c).alias(c.lower()) for c in national.columns[1:-1]]) \
        .write.parquet(str(feeds_dir / "country_feed.parquet"))
    municipal = read_csv_feed(spark, str(base / "municipal.csv"),
                              wide_id_columns=MUNICIPAL_ID_COLUMNS)
    municipal.drop("_corrupt_record").write.parquet(str(feeds_dir / "municipal_feed.parquet"))
    out = base / "warehouse"
    rows = loading.etl_full_refresh(spark, str(feeds_dir), root=str(out))
    counts = {r["table_name"]: r["count"] for r in rows.groupBy("table_name").count().collect()}
    return str(feeds_dir), current_edition(spark, str(out)), counts


def test_csv_feed_keeps_file_order_and_text(spark, golden):
    feeds_dir, _, _ = golden
    rows = feeds.read_country_feed(spark, feeds_dir).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 11))
    assert rows[1]["date_reported"] == "12/28/20"
    assert rows[8]["new_cases"] is None
    wide = spark.read.parquet(f"{feeds_dir}/municipal_feed.parquet")
    assert wide.columns[-3:] == ["d_12_30_20", "d_12_31_2020", "d_1_1_21"]


def test_refresh_writes_validated_tables(golden):
    _, _, counts = golden
    assert counts == {"department": 2, "municipality": 3, "daily_record": 12}


def test_dimensions_first_code_wins(spark, golden):
    _, out, _ = golden
    dept = {(r["id"], r["name"]) for r in spark.read.parquet(f"{out}/department.parquet").collect()}
    assert dept == {(5, "NORTE"), (2, "SUR")}
    muni = {tuple(r) for r in spark.read.parquet(f"{out}/municipality.parquet")
            .select("id", "name", "population", "department_id").collect()}
    assert muni == {(101, "ALFA", 1000, 5), (102, "BETA", 3000, 5), (201, "ALFA", 8000, 2)}


def test_frames(spark, golden):
    _, out, _ = golden
    located = warehouse.located_running_totals(spark, out).orderBy(
        "report_date", "municipality_id", "id").collect()
    assert [r["cases"] for r in located] == [1, 0, 4, 2, 6, 3, 40]
    assert [r["cum_cases"] for r in located] == [1, 1, 5, 7, 13, 16, 56]
    national = warehouse.national_running_total(spark, out).orderBy("report_date", "id").collect()
    assert [r["cases"] for r in national] == [10, 20, 20, 30, 200]
    assert [r["deaths"] for r in national] == [0, 1, 3, 2, 5]
    assert [r["cum_deaths"] for r in national] == [0, 1, 4, 6, 11]
    assert warehouse.merged_by_date(spark, out).count() == 5


def test_describe(spark, golden):
    _, out, _ = golden
    d = {r["column_name"]: r for r in statistics.describe_located(spark, out).collect()}
    cases, pop = d["cases"], d["population"]
    assert (cases["count"], cases["mean"], cases["min"], cases["max"]) == (7, 8.0, 0.0, 40.0)
    assert cases["std"] == pytest.approx(14.247807, abs=1e-6)
    assert (cases["q25"], cases["q50"], cases["q75"]) == (1.5, 3.0, 5.0)
    assert pop["mean"] == pytest.approx(3571.428571, abs=1e-6)
    assert pop["std"] == pytest.approx(3154.739443, abs=1e-6)
    assert (pop["q25"], pop["q50"], pop["q75"]) == (1000.0, 3000.0, 5500.0)


def test_fences_and_box(spark, golden):
    _, out, _ = golden
    box = {r["subject"]: r for r in statistics.boxplot_stats(spark, out).collect()}
    c = box["national.cases"]
    assert (c["q1"], c["median"], c["q3"]) == (20.0, 20.0, 30.0)
    assert (c["low_whisker"], c["high_whisker"], c["outliers"]) == (10.0, 30.0, 1)
    fences = {r["subject"]: r for r in statistics.iqr_fences(spark, out).collect()}
    assert (fences["national.cases"]["lower"], fences["national.cases"]["upper"]) == (5.0, 45.0)
    outliers = statistics.iqr_outliers(spark, out).where("subject = 'national.cases'").collect()
    assert [r["value"] for r in outliers] == [200]


def test_histograms(spark, golden):
    _, out, _ = golden
    hist = statistics.histograms(spark, out).where("subject = 'located.cases'").orderBy("bin")
    rows = hist.collect()
    assert [r["count"] for r in rows] == [4, 2, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [r["lower"] for r in rows] == [float(4 * i) for i in range(10)]
    located = warehouse.located_records(spark, out)
    deaths = stats.histogram(stats.value_counts(stats.long_values(located, {"d": "deaths"})), 10)
    d_rows = deaths.orderBy("bin").collect()
    assert d_rows[0]["lower"] == -0.5 and d_rows[-1]["upper"] == 0.5
    assert [r["count"] for r in d_rows] == [0, 0, 0, 0, 0, 7, 0, 0, 0, 0]


def test_frequency_and_weights(spark, golden):
    _, out, _ = golden
    dept = {r["department_name"]: r["records"]
            for r in rankings.department_record_counts(spark, out).collect()}
    assert dept == {"NORTE": 5, "SUR": 2}
    muni = {r["municipality_name"]: r["records"]
            for r in rankings.top_municipalities_by_records(spark, out).collect()}
    assert muni == {"ALFA": 5, "BETA": 2}
    weights = {(r["level"], r["name"]): r["cases"]
               for r in rankings.weighted_case_counts(spark, out).collect()}
    assert weights == {("department", "SUR"): 44, ("department", "NORTE"): 12,
                       ("municipality", "ALFA"): 50, ("municipality", "BETA"): 6}


def test_merged_panels(spark, golden):
    _, out, _ = golden
    panels = {(r["panel"], r["key"]): (r["rank"], r["value"])
              for r in rankings.comparison_panels(spark, out).collect()}
    assert panels[("deaths_by_department", "NORTE")] == (1, 14.0)
    assert panels[("deaths_by_department", "SUR")] == (2, 2.0)
    assert panels[("deaths_by_municipality", "ALFA")] == (1, 9.0)
    assert panels[("deaths_by_municipality", "BETA")] == (2, 7.0)
    assert panels[("population_by_department", "SUR")] == (1, 8000.0)
    assert panels[("population_by_department", "NORTE")] == (2, 2000.0)
    assert panels[("population_by_municipality", "ALFA")][1] == pytest.approx(3333.333333)
    assert panels[("cum_deaths_by_department", "NORTE")] == (1, 34.0)
    assert panels[("cum_deaths_by_department", "SUR")] == (2, 6.0)
    assert panels[("cum_deaths_by_municipality", "ALFA")] == (1, 23.0)
    assert panels[("cum_deaths_by_municipality", "BETA")] == (2, 17.0)


def test_correlations(spark, golden):
    _, out, _ = golden
    p = {(r["col_x"], r["col_y"]): r["r"] for r in statistics.pearson_matrix(spark, out).collect()}
    assert p[("cases", "deaths")] == pytest.approx(0.842779, abs=1e-6)
    assert p[("cases", "cum_deaths")] == pytest.approx(0.878859, abs=1e-6)
    assert p[("cum_deaths", "deaths")] == pytest.approx(0.934862, abs=1e-6)
    assert p[("deaths", "deaths")] == 1.0
    s = {(r["col_x"], r["col_y"]): r["r"] for r in statistics.spearman_matrix(spark, out).collect()}
    assert s[("cases", "deaths")] == pytest.approx(0.820783, abs=1e-6)
    assert s[("cases", "cum_deaths")] == pytest.approx(0.974679, abs=1e-6)
    assert s[("deaths", "cum_deaths")] == pytest.approx(0.9, abs=1e-9)


def test_rejects_and_tail(spark, golden):
    feeds_dir, _, _ = golden
    tail = feeds.combined_tail(spark, feeds_dir).orderBy("load_pos").collect()
    assert [r["load_pos"] for r in tail] == list(range(3, 13))
    assert tail[-1]["cases"] == 200 and tail[-1]["municipality_id"] is None
    profile = {r["column_name"]: (r["non_null"], r["rows"])
               for r in feeds.combined_profile(spark, feeds_dir).collect()}
    assert profile["municipality_id"] == (7, 12)
    assert profile["cases"] == (12, 12)


def test_reports(spark, golden):
    _, out, _ = golden
    one = {(r["section"], r["subject"], r["item"], r["metric"]): r["value"]
           for r in statistics.univariate_report(spark, out).collect()}
    assert one[("describe", "located.cases", None, "mean")] == 8.0
    assert one[("iqr", "national.cases", None, "upper")] == 45.0
    assert one[("histogram", "located.cases", "0", "count")] == 4
    assert one[("frequency", "located.department_name", "NORTE", "records")] == 5
    many = {(r["section"], r["subject"], r["item"], r["metric"]): r["value"]
            for r in statistics.multivariate_report(spark, out).collect()}
    assert many[("panel", "population_by_municipality", "ALFA", "value")] == pytest.approx(
        10000 / 3, abs=1e-9)
    assert many[("panel", "cum_deaths_by_department", "NORTE", "value")] == 34
    assert many[("correlation", "spearman", "deaths~cum_deaths", "r")] == pytest.approx(0.9)
