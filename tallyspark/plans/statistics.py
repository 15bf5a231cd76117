"""Statistics jobs over the located and national frames.

Subjects are named ``frame.column``: ``located.cases``,
``located.population`` (population per fact row, so a municipality weighs
by its number of facts), ``national.cases``, ``national.deaths`` and
``national.cum_deaths`` (running sum of deaths by report_date then id).

The reports at the end gather the univariate and multivariate analyses into
one long ``(section, subject, item, metric, value)`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import model, stats
from tallyspark.operators.constraints import union_all
from tallyspark.operators.rankings import value_counts_ranked
from tallyspark.plans.rankings import TOP_K, panels_from
from tallyspark.operators.reshape import drop_columns, select_numeric
from tallyspark.plans.sqltext import LOCATED_CTE, MERGED_PRELUDE, NATIONAL_CUM_CTE
from tallyspark.plans.warehouse import _located, _national_cum

NATIONAL_COLUMNS = ["cases", "deaths", "cum_deaths"]
IQR_SUBJECTS = ["national.cases", "national.deaths", "national.cum_deaths",
                "located.population"]


def _subjects(spark: SparkSession, data_dir: str, names: list[str],
              keep_id: bool = False) -> DataFrame:
    """Long ``(subject, value[, id])`` rows for ``frame.column`` subject names."""
    frames = {}
    if any(n.startswith("located.") for n in names):
        frames["located"] = _located(spark, data_dir)
    if any(n.startswith("national.") for n in names):
        frames["national"] = _national_cum(spark, data_dir)
    return _subjects_of(frames, names, keep_id)


def _subjects_of(frames: dict[str, DataFrame], names: list[str],
                 keep_id: bool = False) -> DataFrame:
    """Long rows for ``frame.column`` subjects, from frames built by the caller."""
    parts = []
    for frame, df in frames.items():
        cols = {n: n.split(".", 1)[1] for n in names if n.startswith(frame + ".")}
        if cols:
            parts.append(stats.long_values(df, cols, keep=["id"] if keep_id else []))
    return union_all(parts)


def describe_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of located cases, deaths and population."""
    long = stats.long_values(_located(spark, data_dir),
                             {c: c for c in ("cases", "deaths", "population")})
    return stats.describe(long).select(
        F.col("subject").alias("column_name"), F.col("count").cast("bigint"), "mean", "std",
        "min", "q25", "q50", "q75", "max")


def _unpivot_sql(frame: str, columns: list[str], label: str = "subject",
                 prefix: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{prefix}{c}' AS {label}, CAST({c} AS DOUBLE) AS value FROM {frame}"
        for c in columns)


DESCRIBE_LOCATED_SQL = f"""WITH {LOCATED_CTE},
v AS ({_unpivot_sql('located', ['cases', 'deaths', 'population'], 'column_name')})
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v WHERE value IS NOT NULL GROUP BY column_name"""

_SUBJECTS_SQL = f"""WITH {LOCATED_CTE}, {NATIONAL_CUM_CTE},
v AS ({_unpivot_sql('national', NATIONAL_COLUMNS, prefix='national.')}
      UNION ALL
      SELECT 'located.population', CAST(population AS DOUBLE) FROM located),
f AS (SELECT subject, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM v WHERE value IS NOT NULL GROUP BY subject),
fences AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
                  q3 + 1.5 * (q3 - q1) AS upper FROM f)"""


def iqr_fences(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Quartiles, IQR, fences and the count of values strictly outside them."""
    counts = stats.value_counts(_subjects(spark, data_dir, IQR_SUBJECTS))
    out = stats.fence_summary(counts, k)
    return out.select("subject", "q1", "q3", "iqr", "lower", "upper", "outliers")


IQR_FENCES_SQL = f"""{_SUBJECTS_SQL}
SELECT fences.subject, q1, q3, iqr, lower, upper,
       count(*) FILTER (WHERE v.value < lower OR v.value > upper) AS outliers
FROM fences JOIN v ON v.subject = fences.subject
GROUP BY fences.subject, q1, q3, iqr, lower, upper"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the four IQR subjects: quartiles, whiskers, outliers."""
    counts = stats.value_counts(_subjects(spark, data_dir, IQR_SUBJECTS))
    return stats.fence_summary(counts).select(
        "subject", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


BOXPLOT_STATS_SQL = f"""{_SUBJECTS_SQL}
SELECT fences.subject, q1, median, q3,
       least(q1, min(v.value) FILTER (WHERE v.value >= lower)) AS low_whisker,
       greatest(q3, max(v.value) FILTER (WHERE v.value <= upper)) AS high_whisker,
       count(*) FILTER (WHERE v.value < lower OR v.value > upper) AS outliers
FROM fences JOIN v ON v.subject = fences.subject
GROUP BY fences.subject, q1, median, q3"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose value lies strictly outside the 1.5 IQR fences of their subject."""
    long = _subjects(spark, data_dir, IQR_SUBJECTS, keep_id=True)
    fences = stats.iqr_fences(stats.value_counts(long))
    return stats.outlier_rows(long, fences).select(
        "subject", "id", F.col("value").cast("bigint").alias("value"))


IQR_OUTLIERS_SQL = f"""WITH {LOCATED_CTE}, {NATIONAL_CUM_CTE},
v AS (SELECT 'national.cases' AS subject, id, cases AS value FROM national
      UNION ALL SELECT 'national.deaths', id, deaths FROM national
      UNION ALL SELECT 'national.cum_deaths', id, cum_deaths FROM national
      UNION ALL SELECT 'located.population', id, population FROM located),
f AS (SELECT subject, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v WHERE value IS NOT NULL GROUP BY subject)
SELECT v.subject, v.id, v.value
FROM v JOIN f ON v.subject = f.subject
WHERE v.value < q1 - 1.5 * (q3 - q1) OR v.value > q3 + 1.5 * (q3 - q1)"""

HISTOGRAM_SUBJECTS = ["located.cases", "located.population", "national.deaths",
                      "national.cum_deaths"]
FINE_HISTOGRAM_SUBJECTS = ["located.cases", "located.population"]


def histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of located cases and population and national
    deaths and cumulative deaths, empty bins included."""
    counts = stats.value_counts(_subjects(spark, data_dir, HISTOGRAM_SUBJECTS))
    return stats.histogram(counts, bins)


def fine_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty-bin histograms of located cases and population."""
    counts = stats.value_counts(_subjects(spark, data_dir, FINE_HISTOGRAM_SUBJECTS))
    return stats.histogram(counts, bins)


def _histogram_sql(values_cte: str, bins: int) -> str:
    return f"""{values_cte},
span0 AS (SELECT subject, min(value) AS lo, max(value) AS hi FROM v
          WHERE value IS NOT NULL GROUP BY subject),
span AS (SELECT subject,
                CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
                CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM span0),
edges AS (SELECT subject, lo, hi, i, lo + i * ((hi - lo) / {bins}) AS e
          FROM span, range(1, {bins}) t(i)),
binned AS (SELECT v.subject, v.value,
                  (SELECT count(*) FROM edges WHERE edges.subject = v.subject
                   AND edges.e <= v.value) AS bin
           FROM v WHERE v.value IS NOT NULL),
counts AS (SELECT subject, bin, count(*) AS n FROM binned GROUP BY subject, bin),
grid AS (SELECT subject, lo, hi, b AS bin FROM span, range(0, {bins}) t(b))
SELECT grid.subject, CAST(grid.bin AS BIGINT) AS bin,
       lo + grid.bin * ((hi - lo) / {bins}) AS lower,
       CASE WHEN grid.bin = {bins - 1} THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / {bins}) END
         AS upper,
       coalesce(counts.n, 0) AS count
FROM grid LEFT JOIN counts ON grid.subject = counts.subject AND grid.bin = counts.bin"""


HISTOGRAMS_SQL = _histogram_sql(f"""WITH {LOCATED_CTE}, {NATIONAL_CUM_CTE},
v AS (SELECT 'located.cases' AS subject, CAST(cases AS DOUBLE) AS value FROM located
      UNION ALL SELECT 'located.population', population FROM located
      UNION ALL SELECT 'national.deaths', deaths FROM national
      UNION ALL SELECT 'national.cum_deaths', cum_deaths FROM national)""", 10)

FINE_HISTOGRAMS_SQL = _histogram_sql(f"""WITH {LOCATED_CTE},
v AS (SELECT 'located.cases' AS subject, CAST(cases AS DOUBLE) AS value FROM located
      UNION ALL SELECT 'located.population', population FROM located)""", 30)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the three scatters: national deaths against cumulative
    deaths, located cases and cumulative cases against population."""
    return _scatter_points_of(_national_cum(spark, data_dir),
                              _located_cum_measures(_located(spark, data_dir)))


def _located_cum_measures(located: DataFrame) -> DataFrame:
    """Running totals of the located facts, which are sorted without their long names."""
    return model.with_located_cum(located.drop("municipality_name", "department_name"))


def _scatter_points_of(national: DataFrame, located: DataFrame) -> DataFrame:
    parts = []
    for plot, df, x, y in (("deaths_vs_cum_deaths", national, "deaths", "cum_deaths"),
                           ("cases_vs_population", located, "cases", "population"),
                           ("cum_cases_vs_population", located, "cum_cases", "population")):
        pts = stats.scatter_counts(df, x, y)
        parts.append(pts.select(F.lit(plot).alias("plot"), F.col("x").cast("bigint"),
                                F.col("y").cast("bigint"), F.col("points").cast("bigint")))
    return union_all(parts)


SCATTER_POINTS_SQL = f"""WITH {LOCATED_CTE}, {NATIONAL_CUM_CTE},
lc AS (SELECT *, CAST(sum(cases) OVER (ORDER BY report_date, municipality_id, id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_cases
       FROM located)
SELECT 'deaths_vs_cum_deaths' AS plot, deaths AS x, cum_deaths AS y, count(*) AS points
FROM national WHERE deaths IS NOT NULL AND cum_deaths IS NOT NULL GROUP BY deaths, cum_deaths
UNION ALL
SELECT 'cases_vs_population', cases, population, count(*) FROM located
WHERE cases IS NOT NULL AND population IS NOT NULL GROUP BY cases, population
UNION ALL
SELECT 'cum_cases_vs_population', cum_cases, population, count(*) FROM lc
WHERE cum_cases IS NOT NULL AND population IS NOT NULL GROUP BY cum_cases, population"""


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged-frame scatter points of deaths, cumulative deaths and population.

    Points are counted without building the merged rows: a national fact
    pairs with every located fact of its date, so per-date counts of each
    side are multiplied.
    """
    national = _national_cum(spark, data_dir)
    located = _located(spark, data_dir)
    # The facts are read once; every pair starts from these counts.
    counts = located.groupBy("report_date", "population").agg(
        F.count(F.lit(1)).alias("n_loc")).checkpoint()
    loc_per_date = counts.groupBy("report_date").agg(F.sum("n_loc").alias("n_loc"))
    loc_pop = counts.where(F.col("population").isNotNull())
    nat = national.where(F.col("deaths").isNotNull()).select("report_date", "deaths", "cum_deaths")
    parts = []
    dc = (nat.join(loc_per_date, "report_date")
          .groupBy(F.col("deaths").alias("x"), F.col("cum_deaths").alias("y"))
          .agg(F.sum("n_loc").alias("points")))
    parts.append(dc.select(F.lit("deaths~cum_deaths").alias("pair"), "x", "y", "points"))
    for name, xcol in (("deaths~population", "deaths"), ("cum_deaths~population", "cum_deaths")):
        per = (nat.where(F.col(xcol).isNotNull()).groupBy("report_date", xcol)
               .agg(F.count(F.lit(1)).alias("n_nat")))
        joined = loc_pop.join(per, "report_date")
        pts = (joined.groupBy(F.col(xcol).alias("x"), F.col("population").alias("y"))
               .agg(F.sum(F.col("n_nat") * F.col("n_loc")).alias("points")))
        parts.append(pts.select(F.lit(name).alias("pair"), "x", "y", "points"))
    return union_all(parts).select("pair", F.col("x").cast("bigint"), F.col("y").cast("bigint"),
                                   F.col("points").cast("bigint"))


SCATTER_PAIRS_SQL = f"""{MERGED_PRELUDE}
SELECT 'deaths~cum_deaths' AS pair, deaths AS x, cum_deaths AS y, count(*) AS points
FROM merged WHERE deaths IS NOT NULL AND cum_deaths IS NOT NULL GROUP BY deaths, cum_deaths
UNION ALL
SELECT 'deaths~population', deaths, population, count(*) FROM merged
WHERE deaths IS NOT NULL AND population IS NOT NULL GROUP BY deaths, population
UNION ALL
SELECT 'cum_deaths~population', cum_deaths, population, count(*) FROM merged
WHERE cum_deaths IS NOT NULL AND population IS NOT NULL GROUP BY cum_deaths, population"""


def _measures(national: DataFrame) -> DataFrame:
    """The numeric columns of the national frame, its id left out."""
    return select_numeric(drop_columns(national, "id"))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of the national frame's numeric columns."""
    measures = _measures(_national_cum(spark, data_dir))
    return stats.pearson_matrix(measures, measures.columns)


def _pairs_sql(columns: list[str], body) -> str:
    return "\nUNION ALL\n".join(body(x, y) for x in columns for y in columns)


def _pearson_cell(x: str, y: str) -> str:
    r = "1.0" if x == y else f"corr({y}, {x})"
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"SELECT '{x}' AS col_x, '{y}' AS col_y, CASE WHEN count(*) >= 2 "
            f"AND min({x}) < max({x}) AND min({y}) < max({y}) THEN {r} END AS r "
            f"FROM national WHERE {both}")


PEARSON_MATRIX_SQL = f"WITH {NATIONAL_CUM_CTE}\n" + _pairs_sql(NATIONAL_COLUMNS, _pearson_cell)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rho of every pair of the national frame's numeric columns."""
    measures = _measures(_national_cum(spark, data_dir))
    return stats.spearman_matrix(measures, measures.columns)


def _spearman_cell(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    rx = f"rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2.0"
    ry = f"rank() OVER (ORDER BY {y}) + (count(*) OVER (PARTITION BY {y}) - 1) / 2.0"
    r = "1.0" if x == y else "corr(ry, rx)"
    return (f"SELECT '{x}' AS col_x, '{y}' AS col_y, CASE WHEN count(*) >= 2 "
            f"AND min(rx) < max(rx) AND min(ry) < max(ry) THEN {r} END AS r "
            f"FROM (SELECT {rx} AS rx, {ry} AS ry FROM national WHERE {both})")


SPEARMAN_MATRIX_SQL = f"WITH {NATIONAL_CUM_CTE}\n" + _pairs_sql(NATIONAL_COLUMNS, _spearman_cell)


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman cells of the national frame, rounded to two decimals."""
    measures = _measures(_national_cum(spark, data_dir))
    parts = [m.select(F.lit(method).alias("method"), "col_x", "col_y",
                      F.round("r", 2).alias("value"))
             for method, m in (("pearson", stats.pearson_matrix(measures, measures.columns)),
                               ("spearman", stats.spearman_matrix(measures, measures.columns)))]
    return union_all(parts)


HEATMAP_CELLS_SQL = f"""WITH {NATIONAL_CUM_CTE},
p AS ({_pairs_sql(NATIONAL_COLUMNS, _pearson_cell)}),
s AS ({_pairs_sql(NATIONAL_COLUMNS, _spearman_cell)})
SELECT 'pearson' AS method, col_x, col_y, round(r, 2) AS value FROM p
UNION ALL
SELECT 'spearman', col_x, col_y, round(r, 2) FROM s"""


APPROX_SUBJECTS = ["located.cases", "located.population", "national.cases"]


def approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles for tables too large for exact quantiles.

    ``percentile_approx`` keeps a bounded sketch per task and merges them;
    its rank error is at most ``n / accuracy``. Each returned quartile is a
    value present in the data; ``n`` is exact.
    """
    long = _subjects(spark, data_dir, APPROX_SUBJECTS).where(F.col("value").isNotNull())
    qs = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("subject").agg(F.count(F.lit(1)).alias("n"), qs.alias("q")).select(
        "subject", F.col("n").cast("bigint"), F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


REPORT_COLUMNS = ["section", "subject", "item", "metric", "value"]


def _metrics(df: DataFrame, section: str, subject, item, metrics: list[str]) -> DataFrame:
    """Unpivot metric columns of a frame into report rows."""
    cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
             for m in metrics]
    subj = F.lit(subject) if isinstance(subject, str) else subject
    it = F.lit(item) if isinstance(item, str) or item is None else item
    return df.select(F.lit(section).alias("section"), subj.cast("string").alias("subject"),
                     it.cast("string").alias("item"), F.inline(F.array(*cells)))


def univariate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One describe, four histograms, four IQR analyses and two frequency
    tables as one long metrics table ``(section, subject, item, metric, value)``.

    The located and national frames are built once and shared by every
    section; one set of value counts feeds the histograms and the fences.
    """
    located = _located(spark, data_dir)
    frames = {"located": located, "national": _national_cum(spark, data_dir)}
    described = stats.describe(stats.long_values(
        located, {f"located.{c}": c for c in ("cases", "deaths", "population")}))
    counts = stats.value_counts(_subjects_of(
        frames, sorted(set(HISTOGRAM_SUBJECTS) | set(IQR_SUBJECTS))))
    hist = stats.histogram(counts.where(F.col("subject").isin(HISTOGRAM_SUBJECTS)), 10)
    fences = stats.fence_summary(counts.where(F.col("subject").isin(IQR_SUBJECTS)))
    depts = value_counts_ranked(located, "department_name")
    munis = value_counts_ranked(located, "municipality_name", top=TOP_K)
    return union_all([
        _metrics(described, "describe", F.col("subject"), None,
                 ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _metrics(hist, "histogram", F.col("subject"), F.col("bin"), ["lower", "upper", "count"]),
        _metrics(fences, "iqr", F.col("subject"), None,
                 ["q1", "median", "q3", "iqr", "lower", "upper", "low_whisker", "high_whisker",
                  "outliers"]),
        _metrics(depts, "frequency", "located.department_name", F.col("department_name"),
                 ["records", "rank"]),
        _metrics(munis, "frequency", "located.municipality_name", F.col("municipality_name"),
                 ["records", "rank"]),
    ])


def multivariate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three scatters, the six comparison panels and the Pearson and Spearman
    matrices of the national frame, as one long report table.

    The located and national frames are built once for all sections.
    """
    located = _located(spark, data_dir)
    national = _national_cum(spark, data_dir)
    scatters = _scatter_points_of(national, _located_cum_measures(located))
    panels = panels_from(located, national)
    corr = union_all([
        stats.pearson_matrix(national, NATIONAL_COLUMNS).select(F.lit("pearson").alias("m"), "*"),
        stats.spearman_matrix(national, NATIONAL_COLUMNS).select(F.lit("spearman").alias("m"), "*"),
    ])
    return union_all([
        _metrics(scatters, "scatter", F.col("plot"),
                 F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string")),
                 ["points"]),
        _metrics(panels, "panel", F.col("panel"), F.col("key"), ["value", "rank"]),
        _metrics(corr, "correlation", F.col("m"),
                 F.concat_ws("~", F.col("col_x"), F.col("col_y")), ["r"]),
    ])


__all__ = [
    "approx_quartiles", "boxplot_stats", "describe_located", "fine_histograms", "heatmap_cells",
    "histograms", "iqr_fences", "iqr_outliers", "multivariate_report", "pearson_matrix",
    "scatter_pairs", "scatter_points", "spearman_matrix", "univariate_report",
]
