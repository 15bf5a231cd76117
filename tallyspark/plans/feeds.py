"""Jobs over the raw feeds: reading, reshaping, cleaning and combining.

Each job takes ``(spark, data_dir)`` and reads ``country_feed`` and/or
``municipal_feed`` from the folder. Cleaning rules live in
:mod:`tallyspark.operators.feeds`; the DuckDB SQL after each job states the
same result for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import repair_date
from tallyspark.functions.numbers import integer_text
from tallyspark.operators import constraints, intake, model, recovery
from tallyspark.operators import feeds as clean
from tallyspark.operators.ordered import with_positions
from tallyspark.operators.reshape import filter_by_type, spread, unpivot_columns
from tallyspark.operators.stats import frame_profile
from tallyspark.plans.sqltext import sql_date, sql_header, sql_int
from tallyspark.session import new_work_dir, staged
from tallyspark.sources import feeds as source
from tallyspark.sources.tables import read_stored_tables, read_table, table_path

_IDS = "line_no, departamento, codigo_departamento, municipio, codigo_municipio, poblacion"
_DATE_COLUMNS = f"COLUMNS(* EXCLUDE ({_IDS}))"
# Date columns of the wide feed with their position in the file.
_HEADERS_SQL = (
    "SELECT column_name AS col, ordinal_position AS pos FROM information_schema.columns "
    "WHERE table_name = 'municipal_feed' AND column_name NOT IN ("
    + ", ".join(f"'{c.strip()}'" for c in _IDS.split(",")) + ")")


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return source.read_country_feed(spark, data_dir), source.read_municipal_feed(spark, data_dir)


def read_country_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national feed with its raw text schema; fails if a column is missing."""
    return source.read_country_feed(spark, data_dir)


READ_COUNTRY_FEED_SQL = """
SELECT line_no, date_reported, country_code, country, who_region, new_cases, cumulative_cases,
       new_deaths, cumulative_deaths FROM country_feed"""


def read_municipal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide municipal feed in long form: one row per line and date
    header with the header text and the raw cell; fails if an identifying
    column is missing."""
    wide = source.read_municipal_feed(spark, data_dir)
    headers = source.date_headers(spark, wide)
    return unpivot_columns(wide, ["line_no"], [h.column for h in headers],
                           [h.text for h in headers], "date_header", "cell")


READ_MUNICIPAL_FEED_SQL = f"""
SELECT line_no, {sql_header('col')} AS date_header, cell
FROM (FROM municipal_feed UNPIVOT INCLUDE NULLS (cell FOR col IN ({_DATE_COLUMNS})))"""


def unpivot_municipal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide to long: the five identifying columns, the header text and its
    cell, all unchanged; null and blank cells kept."""
    wide = source.read_municipal_feed(spark, data_dir)
    headers = source.date_headers(spark, wide)
    return unpivot_columns(wide, ["line_no", *source.MUNICIPAL_ID_COLUMNS],
                           [h.column for h in headers], [h.text for h in headers],
                           "date_header", "cell")


UNPIVOT_MUNICIPAL_FEED_SQL = f"""
SELECT {_IDS}, {sql_header('col')} AS date_header, cell
FROM (FROM municipal_feed UNPIVOT INCLUDE NULLS (cell FOR col IN ({_DATE_COLUMNS})))"""


def write_rejects(spark: SparkSession, wide: DataFrame, path: str,
                  cleaned: clean.MunicipalLines | None = None) -> None:
    """Write the municipal data that cannot load, with reasons, to a new table."""
    clean.municipal_rejects(spark, wide, cleaned).select(*clean.REJECT_COLUMNS).write.parquet(path)


def staged_lines(spark: SparkSession, wide: DataFrame) -> clean.MunicipalLines:
    """The municipal feed's distinct lines, written once for what loads and what doesn't."""
    cleaned = clean.municipal_lines(spark, wide)
    return cleaned._replace(lines=staged(cleaned.lines, "municipal_lines"))


def clean_country_feed(spark: SparkSession, data_dir: str, country: str = clean.TARGET_COUNTRY,
                       year: int = clean.TARGET_YEAR) -> DataFrame:
    """Dated daily counts of the target country for one year."""
    feed = source.read_country_feed(spark, data_dir)
    return clean.clean_country_feed(feed, country, year).select("report_date", "cases", "deaths")


_COUNTRY_CLEAN_CTE = f"""kept AS (
  SELECT date_reported, new_cases, new_deaths, min(line_no) AS line_no
  FROM country_feed WHERE country_code = 'GT'
  GROUP BY date_reported, new_cases, new_deaths),
national_clean AS (
  SELECT line_no, report_date, cases, deaths FROM (
    SELECT line_no, {sql_date('date_reported')} AS report_date,
           {sql_int('new_cases')} AS cases, {sql_int('new_deaths')} AS deaths FROM kept)
  WHERE report_date >= DATE '2020-01-01' AND report_date < DATE '2021-01-01'
    AND cases IS NOT NULL AND deaths IS NOT NULL)"""

CLEAN_COUNTRY_FEED_SQL = f"WITH {_COUNTRY_CLEAN_CTE} SELECT report_date, cases, deaths FROM national_clean"


def clean_municipal_feed(spark: SparkSession, data_dir: str,
                         rejects: str | None = None) -> DataFrame:
    """Long daily municipal case rows with canonical department codes.

    Lines without a municipality code and cells under an impossible date are
    written to the new table ``rejects``, by default in the shared work folder.
    """
    wide = source.read_municipal_feed(spark, data_dir)
    cleaned = staged_lines(spark, wide)
    write_rejects(spark, wide, rejects or f"{new_work_dir(spark, 'municipal_feed')}/rejects", cleaned)
    return clean.clean_municipal_feed(spark, wide, cleaned).select(*clean.COMBINED_COLUMNS)


_MUNICIPAL_LINES_CTE = f"""dedup AS (
  SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM municipal_feed GROUP BY ALL),
lines AS (SELECT * FROM dedup WHERE {sql_int('codigo_municipio')} IS DISTINCT FROM 0)"""

_MUNICIPAL_CLEAN_CTE = f"""{_MUNICIPAL_LINES_CTE},
firsts AS (
  SELECT departamento,
         arg_min({sql_int('codigo_departamento')}, line_no)
           FILTER (WHERE {sql_int('codigo_departamento')} IS NOT NULL) AS department_id
  FROM lines WHERE departamento IS NOT NULL GROUP BY departamento),
coded AS (
  SELECT l.*, f.department_id FROM lines l LEFT JOIN firsts f ON l.departamento = f.departamento
  WHERE {sql_int('l.codigo_municipio')} IS NOT NULL),
long AS (
  UNPIVOT coded ON COLUMNS(* EXCLUDE ({_IDS}, department_id)) INTO NAME col VALUE cell),
headers AS ({_HEADERS_SQL}),
municipal_clean AS (
  SELECT departamento AS department_name, CAST(department_id AS BIGINT) AS department_id,
         municipio AS municipality_name, {sql_int('codigo_municipio')} AS municipality_id,
         {sql_int('poblacion')} AS population, {sql_date(sql_header('long.col'))} AS report_date,
         {sql_int('cell')} AS cases, CAST(0 AS BIGINT) AS deaths, headers.pos, long.line_no
  FROM long JOIN headers ON long.col = headers.col
  WHERE {sql_date(sql_header('long.col'))} IS NOT NULL AND {sql_int('cell')} IS NOT NULL)"""

CLEAN_MUNICIPAL_FEED_SQL = f"""WITH {_MUNICIPAL_CLEAN_CTE}
SELECT department_name, department_id, municipality_name, municipality_id, population,
       report_date, cases, deaths FROM municipal_clean"""


def first_department_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department name: the first non-missing department code in file order."""
    wide = source.read_municipal_feed(spark, data_dir)
    lines = clean.municipal_lines(spark, wide).lines
    return clean.first_department_codes(lines).select(
        "department_name", F.col("first_code").cast("bigint"),
        F.col("codes_seen").cast("bigint"))


FIRST_DEPARTMENT_CODES_SQL = f"""WITH {_MUNICIPAL_LINES_CTE}
SELECT departamento AS department_name,
       arg_min({sql_int('codigo_departamento')}, line_no)
         FILTER (WHERE {sql_int('codigo_departamento')} IS NOT NULL) AS first_code,
       count(DISTINCT {sql_int('codigo_departamento')}) AS codes_seen
FROM lines WHERE departamento IS NOT NULL GROUP BY departamento"""


def department_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names carrying more than one code, with each code's line
    count and first line, over all lines of the municipal feed."""
    wide = source.read_municipal_feed(spark, data_dir)
    coded = wide.select("line_no", F.col("departamento").alias("department_name"),
                        integer_text(F.col("codigo_departamento")).alias("code"))
    per_code = (coded.where(F.col("department_name").isNotNull() & F.col("code").isNotNull())
                .groupBy("department_name", "code")
                .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line")))
    # After the aggregation a name has one row per code, so this window is small.
    codes = F.count(F.lit(1)).over(Window.partitionBy("department_name"))
    return (per_code.withColumn("_codes", codes).where(F.col("_codes") >= 2)
            .select("department_name", "code", F.col("lines").cast("bigint"), "first_line"))


DEPARTMENT_CODE_CONFLICTS_SQL = f"""
WITH c AS (SELECT line_no, departamento AS department_name,
                  {sql_int('codigo_departamento')} AS code FROM municipal_feed),
p AS (SELECT department_name, code, count(*) AS lines, min(line_no) AS first_line
      FROM c WHERE department_name IS NOT NULL AND code IS NOT NULL
      GROUP BY department_name, code)
SELECT * FROM p WHERE department_name IN
  (SELECT department_name FROM p GROUP BY department_name HAVING count(*) >= 2)"""


def _combined(spark: SparkSession, data_dir: str, country: str = clean.TARGET_COUNTRY,
              year: int = clean.TARGET_YEAR) -> DataFrame:
    feed, wide = _feeds(spark, data_dir)
    return clean.combine_feeds(spark, feed, wide, country, year)


def _numbered(spark: SparkSession, data_dir: str, country: str = clean.TARGET_COUNTRY,
              year: int = clean.TARGET_YEAR, output: str = "load_pos") -> DataFrame:
    feed, wide = _feeds(spark, data_dir)
    counted = clean.counted_lines(staged_lines(spark, wide))
    return clean.numbered_facts(feed, counted, country, year, output)


def combine_feeds(spark: SparkSession, data_dir: str, country: str = clean.TARGET_COUNTRY,
                  year: int = clean.TARGET_YEAR) -> DataFrame:
    """Cleaned municipal rows, then the country's rows of the year, numbered in load order."""
    return _numbered(spark, data_dir, country, year)


COMBINED_CTE = f"""{_COUNTRY_CLEAN_CTE},
{_MUNICIPAL_CLEAN_CTE},
unioned AS (
  SELECT 0 AS feed, pos, line_no, department_name, department_id, municipality_name,
         municipality_id, population, report_date, cases, deaths FROM municipal_clean
  UNION ALL
  SELECT 1, 0, line_no, NULL, NULL, NULL, NULL, NULL, report_date, cases, deaths
  FROM national_clean),
combined AS (
  SELECT row_number() OVER (ORDER BY feed, pos, line_no) AS load_pos,
         CAST(department_name AS VARCHAR) AS department_name,
         CAST(department_id AS BIGINT) AS department_id,
         CAST(municipality_name AS VARCHAR) AS municipality_name,
         CAST(municipality_id AS BIGINT) AS municipality_id,
         CAST(population AS BIGINT) AS population, report_date, cases, deaths
  FROM unioned)"""

COMBINE_FEEDS_SQL = f"WITH {COMBINED_CTE} SELECT * FROM combined"


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text of both feeds with its repaired date or null."""
    country, wide = _feeds(spark, data_dir)
    headers = [h.text for h in source.date_headers(spark, wide)]
    header_texts = spark.createDataFrame([(t,) for t in headers], "raw STRING")
    texts = (country.select(F.col("date_reported").alias("raw"))
             .unionByName(header_texts).where(F.col("raw").isNotNull()).distinct())
    return texts.select("raw", repair_date(F.col("raw")).alias("repaired"))


REPAIR_DATES_SQL = f"""
WITH t AS (SELECT date_reported AS raw FROM country_feed WHERE date_reported IS NOT NULL
           UNION SELECT {sql_header('col')} FROM ({_HEADERS_SQL}))
SELECT raw, {sql_date('raw')} AS repaired FROM t"""


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw count text of both feeds with its integer value or null.

    The distinct texts are found with partial aggregation per column before
    the shuffle, so the wide feed's many cells reduce to few rows early.
    """
    country, wide = _feeds(spark, data_dir)
    headers = source.date_headers(spark, wide)
    cells = unpivot_columns(wide, [], [h.column for h in headers],
                            [h.text for h in headers], "date_header", "raw").select("raw")
    texts = (country.select(F.col("new_cases").alias("raw"))
             .unionByName(country.select(F.col("new_deaths").alias("raw")))
             .unionByName(cells).where(F.col("raw").isNotNull()).distinct())
    return texts.select("raw", integer_text(F.col("raw")).alias("value"))


COERCE_COUNTS_SQL = f"""
WITH t AS (SELECT new_cases AS raw FROM country_feed
           UNION SELECT new_deaths FROM country_feed
           UNION SELECT cell FROM (UNPIVOT municipal_feed ON {_DATE_COLUMNS}
                                   INTO NAME col VALUE cell))
SELECT raw, {sql_int('raw')} AS value FROM t WHERE raw IS NOT NULL"""

DECLARED_TYPES = {
    "new_cases": "integer",
    "cumulative_cases": "integer",
    "new_deaths": "integer",
    "cumulative_deaths": "integer",
    "date_reported": "date",
}


def filter_valid_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """National feed lines whose count cells read as integers and whose date
    reads as a date, unchanged. Declared columns that the feed lacks are not checked."""
    return filter_by_type(read_table(spark, data_dir, "country_feed"), DECLARED_TYPES)


FILTER_VALID_TYPES_SQL = f"""
SELECT * FROM country_feed
WHERE {sql_int('new_cases')} IS NOT NULL AND {sql_int('cumulative_cases')} IS NOT NULL
  AND {sql_int('new_deaths')} IS NOT NULL AND {sql_int('cumulative_deaths')} IS NOT NULL
  AND {sql_date('date_reported')} IS NOT NULL"""


def combined_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of each combined column, with the row count.

    Profiling needs no load positions, so none are assigned.
    """
    combined = _combined(spark, data_dir).select(*clean.COMBINED_COLUMNS)
    return frame_profile(combined).select("column_name", "data_type",
                                          F.col("non_null").cast("bigint"),
                                          F.col("rows").cast("bigint"))


COMBINED_PROFILE_SQL = f"WITH {COMBINED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS rows FROM combined"
    for c, t in (("department_name", "string"), ("department_id", "bigint"),
                 ("municipality_name", "string"), ("municipality_id", "bigint"),
                 ("population", "bigint"), ("report_date", "date"), ("cases", "bigint"),
                 ("deaths", "bigint")))


def combined_tail(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` combined rows in load order with their load positions.

    Only a row count and a bounded reverse top-n run; the other rows are
    never numbered.
    """
    return clean.combined_tail(_combined(spark, data_dir), n)


COMBINED_TAIL_SQL = f"""WITH {COMBINED_CTE}
SELECT * FROM combined ORDER BY load_pos DESC LIMIT 10"""


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the municipal rejects: lines without a municipality
    code and cells under an impossible date header."""
    wide = source.read_municipal_feed(spark, data_dir)
    path = f"{new_work_dir(spark, 'quarantine_rejects')}/rejects"
    write_rejects(spark, wide, path)
    return spark.read.parquet(path)


QUARANTINE_REJECTS_SQL = f"""WITH {_MUNICIPAL_LINES_CTE},
headers AS ({_HEADERS_SQL})
SELECT line_no, CAST(NULL AS VARCHAR) AS date_header, 'no_municipality_code' AS reason,
       departamento, municipio, codigo_municipio
FROM lines WHERE {sql_int('codigo_municipio')} IS NULL
UNION ALL
SELECT line_no, {sql_header('headers.col')}, 'bad_date', departamento, municipio,
       codigo_municipio
FROM lines, headers
WHERE {sql_int('codigo_municipio')} IS NOT NULL
  AND {sql_date(sql_header('headers.col'))} IS NULL"""


def build_department_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department dimension rows derived from the combined facts."""
    return model.department_dim(_combined(spark, data_dir))


BUILD_DEPARTMENT_DIM_SQL = f"""WITH {COMBINED_CTE}
SELECT DISTINCT department_id AS id, department_name AS name FROM combined
WHERE department_id IS NOT NULL AND department_name IS DISTINCT FROM '0'"""


def build_municipality_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality dimension rows derived from the combined facts, distinct on the tuple."""
    return model.municipality_dim(_combined(spark, data_dir))


BUILD_MUNICIPALITY_DIM_SQL = f"""WITH {COMBINED_CTE}
SELECT DISTINCT municipality_id AS id, municipality_name AS name, department_id, population
FROM combined
WHERE municipality_id IS NOT NULL AND municipality_name IS DISTINCT FROM '0'"""


def check_load_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every constraint violation of the built dimensions and the facts,
    before any target is written. Facts are keyed by load position."""
    # Numbered facts are materialised once. Each dimension is derived from
    # them once and checkpointed, so its four rules read the small
    # dimension instead of re-deriving it from every fact.
    facts = _numbered(spark, data_dir)
    departments = model.department_dim(facts).checkpoint(eager=True)
    municipalities = model.municipality_dim(facts).checkpoint(eager=True)
    return constraints.union_all([
        constraints.department_violations(departments),
        constraints.municipality_violations(municipalities, departments.select("id")),
        constraints.fact_violations(facts, municipalities.select("id"), "load_pos"),
    ])


CHECK_LOAD_CONSTRAINTS_SQL = f"""WITH {COMBINED_CTE},
dept AS (SELECT DISTINCT department_id AS id, department_name AS name FROM combined
         WHERE department_id IS NOT NULL AND department_name IS DISTINCT FROM '0'),
muni AS (SELECT DISTINCT municipality_id AS id, municipality_name AS name, department_id,
                population FROM combined
         WHERE municipality_id IS NOT NULL AND municipality_name IS DISTINCT FROM '0')
SELECT 'department' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS key,
       count(*) AS rows FROM dept WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'department', 'not_null', CAST(id AS VARCHAR), count(*) FROM dept
  WHERE id IS NULL OR name IS NULL GROUP BY id
UNION ALL SELECT 'department', 'duplicate_name', name, count(*) FROM dept
  WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'department', 'too_long', CAST(id AS VARCHAR), count(*) FROM dept
  WHERE length(name) > 255 GROUP BY id
UNION ALL SELECT 'municipality', 'duplicate_key', CAST(id AS VARCHAR), count(*) FROM muni
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'municipality', 'not_null', CAST(id AS VARCHAR), count(*) FROM muni
  WHERE id IS NULL OR name IS NULL OR population IS NULL OR department_id IS NULL GROUP BY id
UNION ALL SELECT 'municipality', 'too_long', CAST(id AS VARCHAR), count(*) FROM muni
  WHERE length(name) > 255 GROUP BY id
UNION ALL SELECT 'municipality', 'missing_parent', CAST(id AS VARCHAR), count(*) FROM muni
  WHERE department_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dept WHERE dept.id = muni.department_id) GROUP BY id
UNION ALL SELECT 'daily_record', 'not_null', CAST(load_pos AS VARCHAR), count(*) FROM combined
  WHERE report_date IS NULL OR cases IS NULL OR deaths IS NULL GROUP BY load_pos
UNION ALL SELECT 'daily_record', 'out_of_range', CAST(load_pos AS VARCHAR), count(*)
  FROM combined
  WHERE cases NOT BETWEEN -2147483648 AND 2147483647
     OR deaths NOT BETWEEN -2147483648 AND 2147483647 GROUP BY load_pos
UNION ALL SELECT 'daily_record', 'missing_parent', CAST(load_pos AS VARCHAR), count(*)
  FROM combined
  WHERE municipality_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM muni WHERE muni.id = combined.municipality_id)
  GROUP BY load_pos"""


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the combined frame with ids 1, 2, ... in load order."""
    numbered = _numbered(spark, data_dir, output="id")
    return numbered.select("id", "report_date", "cases", "deaths", "municipality_id")


ASSIGN_RECORD_IDS_SQL = f"""WITH {COMBINED_CTE}
SELECT load_pos AS id, report_date, cases, deaths, municipality_id FROM combined"""


def municipality_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored municipalities whose population differs from a population the
    municipal feed reports for the same code (a census revision or a
    feed error), one row per municipality and differing feed population.

    Feed lines are taken after the line-level cleaning (repeated lines and
    placeholder code 0 dropped); a blank or junk feed population is skipped.
    """
    wide = source.read_municipal_feed(spark, data_dir)
    lines = clean.municipal_lines(spark, wide).lines
    feed = (lines.select(integer_text(F.col("codigo_municipio")).alias("id"),
                         integer_text(F.col("poblacion")).alias("feed_population"), "line_no")
            .where(F.col("id").isNotNull() & F.col("feed_population").isNotNull())
            .groupBy("id", "feed_population")
            .agg(F.count(F.lit(1)).alias("feed_lines"), F.min("line_no").alias("first_line")))
    stored = read_table(spark, data_dir, "municipality").select(
        "id", "name", F.col("population").alias("stored_population"))
    return (stored.join(feed, "id")
            .where(F.col("stored_population") != F.col("feed_population"))
            .select(F.col("id").alias("municipality_id"), "name", "stored_population",
                    "feed_population", F.col("feed_lines").cast("bigint"), "first_line"))


MUNICIPALITY_POPULATION_DRIFT_SQL = f"""WITH {_MUNICIPAL_LINES_CTE},
feed AS (SELECT {sql_int('codigo_municipio')} AS id, {sql_int('poblacion')} AS feed_population,
                count(*) AS feed_lines, min(line_no) AS first_line
         FROM lines
         WHERE {sql_int('codigo_municipio')} IS NOT NULL AND {sql_int('poblacion')} IS NOT NULL
         GROUP BY 1, 2)
SELECT m.id AS municipality_id, m.name, m.population AS stored_population, feed.feed_population,
       feed.feed_lines, feed.first_line
FROM municipality m JOIN feed ON m.id = feed.id
WHERE m.population <> feed.feed_population"""


def take_in_files(files: DataFrame, root: str) -> DataFrame:
    """Write the feed tables of raw CSV files to ``root``, and return the files' records.

    ``root`` gets ``country_feed`` and ``municipal_feed``, which every feed job
    reads, ``corrupt_records`` with the raw text of records that have too many
    cells, and ``records``, the staged input of all three.
    """
    path = table_path(root, "records")
    # Whole files compress well, so one read task may get thousands of them.
    intake.file_records(spread(files, "file_id")).write.parquet(path)
    records = files.sparkSession.read.parquet(path)
    for feed, table in (("national", "country_feed"), ("municipal", "municipal_feed")):
        intake.feed_table(records, feed).write.parquet(table_path(root, table))
    (records.where(F.col("corrupt_record").isNotNull())
     .select("file_id", "line_no", "feed", "corrupt_record")
     .write.parquet(table_path(root, "corrupt_records")))
    return records


def csv_feed_intake(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the raw CSV files of both feeds into the feed tables.

    Quoted cells may hold commas, quotes and line breaks. The tables go to the
    new folder ``root``, by default in the shared work folder. Returns every cell
    with its file, line and header, and every record with too many cells as
    ``corrupt_record``.
    """
    root = root or new_work_dir(spark, "csv_feed_intake")
    return intake.record_cells(take_in_files(read_table(spark, data_dir, "feed_file"), root))


# Text between quotes, every second part, loses its separators until cells are found.
CSV_FEED_INTAKE_SQL = """
WITH parts AS (SELECT file_id, feed, string_split(content, '"') AS parts FROM feed_file),
hidden AS (
  SELECT file_id, feed, array_to_string(list_transform(parts, lambda p, i:
           CASE WHEN i % 2 = 0 THEN translate(p, chr(10) || ',', chr(1) || chr(2)) ELSE p END),
         '"') AS content FROM parts),
records AS (
  SELECT file_id, feed, list_filter(string_split(content, chr(10)), lambda r: r <> '') AS records
  FROM hidden),
lines AS (
  SELECT file_id, feed, string_split(records[1], ',') AS header,
         unnest(records) AS record, generate_subscripts(records, 1) AS line_no FROM records),
cells AS (SELECT *, string_split(record, ',') AS cells FROM lines WHERE line_no > 1),
long AS (
  SELECT file_id, line_no, feed, unnest(header) AS h, generate_subscripts(header, 1) AS place, cells
  FROM cells WHERE len(cells) <= len(header)),
shown AS (
  SELECT file_id, line_no, feed, translate(h, chr(1) || chr(2), chr(10) || ',') AS h,
         translate(cells[place], chr(1) || chr(2), chr(10) || ',') AS cell FROM long)
SELECT file_id, line_no,
       CASE WHEN h LIKE '"%' THEN replace(h[2:-2], '""', '"') ELSE h END AS column_name, feed,
       nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
         AS cell, CAST(NULL AS VARCHAR) AS corrupt_record FROM shown
UNION ALL
SELECT file_id, line_no, NULL, feed, NULL, translate(record, chr(1) || chr(2), chr(10) || ',')
FROM cells WHERE len(cells) > len(header)"""


def recover_municipality_codes(spark: SparkSession, data_dir: str,
                               recovered: str | None = None) -> DataFrame:
    """Codes for municipal feed lines that were rejected for want of one.

    A line gets the code of the stored municipality whose name and department
    it carries, if there is just one, no line of the feed has that code and no
    other line could claim it. The daily cases of these lines are written to
    the new table ``recovered``, ready to load: their ids follow the stored ones.

    Returns every rejected line with its number of candidates and its code.
    """
    wide, stored = source.read_municipal_feed(spark, data_dir), read_stored_tables(spark, data_dir)
    cleaned = clean.municipal_lines(spark, wide)
    code = integer_text(F.col("codigo_municipio"))
    places = stored.municipality.join(
        stored.department.select(F.col("id").alias("department_id"),
                                 F.col("name").alias("department")),
        "department_id").select("id", "name", "department")
    claimed = recovery.claim_codes(
        cleaned.lines.where(code.isNull()),
        places.join(wide.select(code.alias("id")).distinct(), "id", "left_anti"))
    root = new_work_dir(spark, "recover_municipality_codes")
    claimed.write.parquet(table_path(root, "claimed"))
    claimed = spark.read.parquet(table_path(root, "claimed"))

    last = stored.daily_record.agg(F.max("id")).first()[0] or 0
    facts = clean.line_facts(claimed.where(F.col("municipality_id").isNotNull()), cleaned.headers)
    (with_positions(facts, "_pos", [clean.HEADER_POS, "line_no"])
     .select((F.col("_pos") + last).alias("id"), "report_date", "cases", "deaths",
             "municipality_id")
     .write.parquet(recovered or table_path(root, "recovered")))
    return claimed.select("line_no", "departamento", "municipio", "candidates", "municipality_id")


def _sql_name(name: str) -> str:
    return f"lower(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'))"


RECOVER_MUNICIPALITY_CODES_SQL = f"""WITH {_MUNICIPAL_LINES_CTE},
free AS (
  SELECT m.id, {_sql_name('m.name')} AS name, {_sql_name('d.name')} AS department
  FROM municipality m JOIN department d ON d.id = m.department_id
  WHERE m.id NOT IN (SELECT {sql_int('codigo_municipio')} FROM municipal_feed
                     WHERE {sql_int('codigo_municipio')} IS NOT NULL)),
pairs AS (
  SELECT l.line_no, l.departamento, l.municipio, f.id,
         count(*) OVER (PARTITION BY f.id) AS claims
  FROM lines l LEFT JOIN free f ON f.name = {_sql_name('l.municipio')}
                               AND f.department = {_sql_name('l.departamento')}
  WHERE {sql_int('codigo_municipio')} IS NULL)
SELECT line_no, departamento, municipio, count(id) AS candidates,
       CASE WHEN count(id) = 1 AND max(claims) = 1 THEN max(id) END AS municipality_id
FROM pairs GROUP BY line_no, departamento, municipio"""
