"""Strict string parsing. Invalid input becomes null and never fails a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    split,
    transform,
    when,
)

# Spark's built-in cast is too permissive: it also parses "1d", "0x1p3" and "Infinity" as doubles.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

_WHITESPACE = " \t\n\r\f\v"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(_WHITESPACE))


def parse_list(text: Column | str) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty items."""
    items = transform(split(text, ","), strip)
    return array_distinct(array_remove(items, ""))


def is_digits(text: Column) -> Column:
    """Check that the text is one or more digits, ignoring surrounding whitespace."""
    return coalesce(text.rlike(r"^\s*+\d++\s*+\z"), lit(False))


def parse_year(text: Column) -> Column:
    """Parse a string of digits as an integer."""
    return when(is_digits(text), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string, with optional sign and exponent, as a finite double."""
    number = text.try_cast("double")
    return when(
        text.rlike(rf"^\s*+{DECIMAL_PATTERN}\s*+\z") & (F.abs(number) < math.inf),
        number,
    )
