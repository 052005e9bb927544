"""A trailing-window Hampel filter that flags values far from the rolling median as outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array

from panelcast.functions.scalars import quote_identifier
from panelcast.functions.series import BY_COUNTRY, SeriesSpec

# Converts the median absolute deviation (MAD) to a standard deviation, assuming normal data.
_MAD_TO_SIGMA = 1.4826

# SQL templates for a column x and its sorted window ``values``, applied as successive projections.
# ``lower`` and ``upper`` are the middle indices, which are equal for an odd count.
_HAMPEL_SQL_STEPS = (
    {
        "lower": "shiftright(size({values}) - 1, 1)",
        "upper": "shiftright(size({values}), 1)",
    },
    {"median": "(get({values}, {lower}) + get({values}, {upper})) * 0.5D"},
    {"distances": "sort_array(transform({values}, v -> abs(v - {median})))"},
    {"mad": "(get({distances}, {lower}) + get({distances}, {upper})) * 0.5D"},
    {"is_outlier": "abs({x} - {median}) > {threshold}D * {mad}"},
    {"cleaned": "if({is_outlier}, {median}, {x})"},
)
_OUTPUT_SUFFIXES = ("median", "mad", "is_outlier", "cleaned")
_ALL_SUFFIXES = ("values", "lower", "upper", "distances", *_OUTPUT_SUFFIXES)


def with_hampel_filter(
    df: DataFrame,
    columns: Sequence[str],
    series_spec: SeriesSpec = BY_COUNTRY,
    window_size: int = 5,
    num_sigmas: float = 3.0,
) -> DataFrame:
    """Add ``<column>_median``, ``_mad``, ``_is_outlier`` and ``_cleaned`` for each column.

    The window covers the current row and up to ``window_size - 1`` preceding rows, always with
    their original values, so later years never affect earlier ones.
    """

    def build_expr(template: str, column: str) -> Column:
        identifiers = {
            suffix: quote_identifier(f"{column}_{suffix}") for suffix in _ALL_SUFFIXES
        }
        return expr(
            template.format(
                x=quote_identifier(column),
                threshold=num_sigmas * _MAD_TO_SIGMA,
                **identifiers,
            )
        )

    window = series_spec.oldest_first().rowsBetween(1 - window_size, 0)
    result_df = df.withColumns(
        {f"{c}_values": sort_array(collect_list(c).over(window)) for c in columns}
    )
    for step in _HAMPEL_SQL_STEPS:
        result_df = result_df.withColumns(
            {
                f"{c}_{suffix}": build_expr(template, c)
                for c in columns
                for suffix, template in step.items()
            }
        )
    return result_df.select(
        *df.columns, *[f"{c}_{suffix}" for c in columns for suffix in _OUTPUT_SUFFIXES]
    )


def replace_outliers(
    df: DataFrame, columns: Sequence[str], series_spec: SeriesSpec = BY_COUNTRY
) -> DataFrame:
    """Replace the outliers detected by ``with_hampel_filter`` with the rolling median."""
    cleaned = {column: col(f"{column}_cleaned") for column in columns}
    return (
        with_hampel_filter(df, columns, series_spec)
        .withColumns(cleaned)
        .select(*df.columns)
    )
