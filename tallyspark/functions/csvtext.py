"""Split CSV text whose quoted cells may hold commas, quotes and line breaks.

Separators inside quotes are first replaced by two noncharacters, which no text
may hold. After that, plain splits find records and cells. Quotes must be
balanced and enclose whole cells; a doubled quote inside them stands for one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = "\n,"
_HIDDEN = chr(0xFDD0) + chr(0xFDD1)


def hide_quoted(text: Column) -> Column:
    """The text with commas and line breaks inside quotes hidden."""
    parts = F.transform(F.split(text, '"'), lambda part, i: F.when(
        i % 2 == 1, F.translate(part, _SEPARATORS, _HIDDEN)).otherwise(part))
    return F.when(F.contains(text, F.lit('"')), F.array_join(parts, '"')).otherwise(text)


def show_quoted(text: Column) -> Column:
    """Undo :func:`hide_quoted`."""
    return F.translate(text, _HIDDEN, _SEPARATORS)


def split_records(text: Column) -> Column:
    """The records of a CSV text without its empty lines, separators in quotes hidden."""
    return F.filter(F.split(hide_quoted(text), "\n"), lambda line: line != "")


def split_cells(record: Column) -> Column:
    """The cells of a record whose quoted separators are hidden; empty ones are null.

    White space stays as it is, and no word stands for a missing value.
    """
    def read(cell: Column) -> Column:
        inside = F.substring(cell, F.lit(2), F.length(cell) - 2)
        plain = F.when(F.startswith(cell, F.lit('"')),
                       F.replace(show_quoted(inside), F.lit('""'), F.lit('"'))).otherwise(cell)
        return F.nullif(plain, F.lit(""))

    return F.transform(F.split(record, ","), read)


def count_quotes(text: Column) -> Column:
    """Number of quotes in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
