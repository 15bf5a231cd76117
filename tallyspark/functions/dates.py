"""Date repair for feed text written as month/day/year.

Feeds write dates as ``M/d/yyyy`` or ``M/d/yy``. A two-digit year means
20yy. Everything else (ISO text, impossible dates, junk, blanks) becomes
null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape once the year is expanded: 1-2 digit month,
# 1-2 digit day, 4 digit year.
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def expand_two_digit_year(text: Column) -> Column:
    """Insert ``20`` before the last two characters unless the text after the
    last ``/`` already has four characters (``1/5/20`` -> ``1/5/2020``).

    Null stays null. Text without a ``/`` is treated as one part, so ISO text
    is mangled here and rejected by :func:`repair_date`.
    """
    last_part = F.substring_index(text, "/", -1)
    n = F.length(text)
    expanded = F.concat(F.left(text, n - 2), F.lit("20"), F.right(text, F.lit(2)))
    return F.when(F.length(last_part) == 4, text).otherwise(expanded)


def repair_date(text: Column) -> Column:
    """Repaired calendar date of month/day/year text, or null.

    Applies :func:`expand_two_digit_year`, then accepts only
    ``M/d/yyyy`` with a real calendar date. Text is not trimmed.
    """
    expanded = expand_two_digit_year(text)
    return F.when(
        expanded.rlike(MONTH_DAY_YEAR), F.try_to_date(expanded, "M/d/yyyy")
    )


def header_text(column_name: str) -> str:
    """Raw date header text spelled by a wide-feed column name.

    Column names cannot hold ``/``, so the wide feed stores the header
    ``6/1/20`` as ``d_6_1_20``.
    """
    name = column_name[2:] if column_name.startswith("d_") else column_name
    return name.replace("_", "/")
