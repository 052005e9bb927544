"""Imputation of missing time series values from neighbouring non-null values."""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from panelcast.functions.scalars import quote_identifier
from panelcast.functions.series import BY_COUNTRY, SeriesSpec, previous_non_null
from panelcast.operators.quantiles import exact_quantiles
from panelcast.session import checkpoint

# Interpolates at the current row's position between value a at position s and b at position u.
_LINEAR_INTERPOLATION_SQL = "{a} + ({b} - {a}) * (_place - {s}) / ({u} - {s})"


class ImputationStrategy(Enum):
    """SQL templates that impute a value from the previous (a) and next (b) non-null values."""

    FORWARD = "{a}"
    BACKWARD = "{b}"
    FORWARD_THEN_BACKWARD = "coalesce({a}, {b})"
    LINE = _LINEAR_INTERPOLATION_SQL
    LINE_THEN_FORWARD = f"coalesce({_LINEAR_INTERPOLATION_SQL}, {{a}})"
    LINE_THEN_NEAREST = f"coalesce({_LINEAR_INTERPOLATION_SQL}, {{a}}, {{b}})"

    def estimate(self, column: str) -> Column:
        """Build the imputation expression for ``column``. Requires ``with_neighbours`` output."""
        identifiers = {
            suffix: quote_identifier(_neighbour_column_name(column, suffix))
            for suffix in "absu"
        }
        return expr(self.value.format(**identifiers))


def _neighbour_column_name(column: str, suffix: str) -> str:
    return f"_{column}_{suffix}"


def with_neighbours(
    df: DataFrame,
    columns: Sequence[str],
    series_spec: SeriesSpec = BY_COUNTRY,
    by_time: bool = False,
) -> DataFrame:
    """Add the previous and next non-null values of each column, along with their positions.

    Positions are row numbers, or periods if ``by_time``. The rows are shuffled and sorted once.
    ``lead`` looks ahead in a single pass, whereas a frame of all following rows would be quadratic.
    """
    window = series_spec.oldest_first()
    position = col(series_spec.period) if by_time else row_number().over(window)

    neighbours = {}
    for column in columns:
        value_sql = quote_identifier(column)
        position_sql = f"if({value_sql} IS NULL, NULL, _place)"
        for sql, prev_suffix, next_suffix in (
            (value_sql, "a", "b"),
            (position_sql, "s", "u"),
        ):
            neighbours[_neighbour_column_name(column, prev_suffix)] = previous_non_null(
                expr(sql), window
            )
            neighbours[_neighbour_column_name(column, next_suffix)] = expr(
                f"lead({sql}) IGNORE NULLS"
            ).over(window)
    return df.withColumn("_place", position.cast("double")).withColumns(neighbours)


def impute_nulls(
    df: DataFrame,
    strategies: Mapping[str, ImputationStrategy],
    series_spec: SeriesSpec = BY_COUNTRY,
    by_time: bool = False,
) -> DataFrame:
    """Fill the nulls of each column using its strategy. Non-null values are unchanged.

    Linear interpolation treats rows as evenly spaced, or uses elapsed periods if ``by_time``.
    """
    imputed = {
        column: coalesce(column, strategy.estimate(column))
        for column, strategy in strategies.items()
    }
    return (
        with_neighbours(df, list(strategies), series_spec, by_time)
        .withColumns(imputed)
        .select(*df.columns)
    )


def impute_with_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill the nulls of each column with the exact median of the whole column."""
    checkpointed_df = checkpoint(df)
    medians = exact_quantiles(checkpointed_df, columns, [0.5])
    return checkpointed_df.withColumns(
        {column: coalesce(column, lit(median)) for column, (median,) in medians.items()}
    )


def insert_missing_years(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Insert a row of nulls, flagged ``added``, for each year missing within a country's series."""
    year = col("year")
    gap_end = coalesce(lead(year).over(BY_COUNTRY.oldest_first()) - 1, year)
    exploded_df = panel.withColumn("_gap_end", gap_end).withColumn(
        "_year", explode(sequence(year, "_gap_end"))
    )
    is_original = col("_year") == year
    return exploded_df.select(
        "country",
        col("_year").alias("year"),
        (~is_original).alias("added"),
        *[when(is_original, col(column)).alias(column) for column in columns],
    )
