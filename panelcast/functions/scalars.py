"""Scalar column expressions. Undefined results are null, with or without ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    expm1,
    expr,
    isnull,
    least,
    lit,
    log1p,
    signum,
    size,
    when,
)

# Largest integer exponent for which exp() is still a finite double.
_MAX_EXPONENT = 709.0


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(*columns: str) -> Column:
    """Check that all columns are finite. NaN fails because Spark orders it above infinity."""
    return expr(
        " AND ".join(
            f"abs({quote_identifier(name)}) < double('inf')" for name in columns
        )
    )


def finite(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return expr(
        f"if(abs({quote_identifier(name)}) < double('inf'), {quote_identifier(name)}, NULL)"
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all the given columns are non-null.

    Prefer this to ``dropna`` on many derived columns. Spark cannot split the single predicate that
    ``dropna`` generates, and its planning time doubles with every column.
    """
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def count_null_columns(columns: Sequence[str]) -> Column:
    """Count how many of the given columns are null in each row."""
    return size(array_remove(array(*map(isnull, columns)), False))


def signed_log(x: Column | str) -> Column:
    """Compute sign(x) * ln(1 + |x|), a log transform that supports zero and negative values."""
    return signum(x) * log1p(F.abs(x))


def signed_exp(x: Column | str) -> Column:
    """Invert ``signed_log``, saturating instead of overflowing to infinity."""
    return signum(x) * expm1(least(F.abs(x), lit(_MAX_EXPONENT)))


def clamp(x: Column, low: float, high: float) -> Column:
    """Clamp ``x`` to ``[low, high]``, preserving nulls."""
    return when(x < low, low).when(x > high, high).otherwise(x)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def right_closed_bin(x: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index of ``x``. A value on an edge falls in the lower bin."""
    return sum((x > edge).cast("int") for edge in edges)
