"""Column expressions used to clean raw feed text."""

from tallyspark.functions.dates import expand_two_digit_year, repair_date
from tallyspark.functions.numbers import fits_int32, integer_text, nan_to_null

__all__ = [
    "expand_two_digit_year",
    "repair_date",
    "integer_text",
    "nan_to_null",
    "fits_int32",
]
