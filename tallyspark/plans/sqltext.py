"""Building blocks of the reference SQL kept beside each job.

Each job module states what its result should be as a DuckDB query over the
same tables (registered as views under their table names); the test suite
runs both and compares. These fragments repeat the cleaning rules in SQL.
"""

from __future__ import annotations


def sql_date(text: str) -> str:
    """DuckDB: month/day/year text to a date with the two-digit-year rule, or NULL."""
    expanded = (f"(CASE WHEN length(string_split({text}, '/')[-1]) = 4 THEN {text} "
                f"ELSE left({text}, length({text}) - 2) || '20' || right({text}, 2) END)")
    return (f"(CASE WHEN regexp_full_match({expanded}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({expanded}, '%m/%d/%Y')::DATE END)")


def sql_int(text: str) -> str:
    """DuckDB: count text to a whole BIGINT, or NULL."""
    dec = f"try_cast(trim({text}) AS DECIMAL(38,18))"
    return (f"(CASE WHEN {dec} = floor({dec}) "
            f"AND {dec} BETWEEN -9223372036854775808 AND 9223372036854775807 "
            f"AND try_cast(trim({text}) AS DOUBLE) = {dec}::DOUBLE "
            f"THEN {dec}::BIGINT END)")


def sql_header(name: str) -> str:
    """DuckDB: header text of a wide-feed date column name (d_6_1_20 -> 6/1/20)."""
    return f"replace(substr({name}, 3), '_', '/')"


# Located facts joined to their municipality and department.
LOCATED_CTE = """located AS (
  SELECT r.id, r.report_date, r.cases, r.deaths, r.municipality_id,
         m.name AS municipality_name, d.name AS department_name, m.population
  FROM daily_record r
  JOIN municipality m ON r.municipality_id = m.id
  JOIN department d ON m.department_id = d.id
)"""

# Country-level facts with the running death total by (report_date, id).
NATIONAL_CUM_CTE = """national AS (
  SELECT id, report_date, cases, deaths,
         CAST(sum(deaths) OVER (ORDER BY report_date, id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_deaths
  FROM daily_record WHERE municipality_id IS NULL
)"""

# Each located fact paired with every national fact of its date.
MERGED_CTE = """merged AS (
  SELECT l.id AS located_id, n.id AS national_id, l.report_date, n.deaths, l.population,
         l.municipality_name, l.department_name, n.cum_deaths
  FROM located l JOIN national n ON l.report_date = n.report_date
)"""

MERGED_PRELUDE = f"WITH {LOCATED_CTE},\n{NATIONAL_CUM_CTE},\n{MERGED_CTE}"
