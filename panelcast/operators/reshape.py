"""Converts between long format (one value per row) and wide format (one column per metric)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, get, posexplode_outer, when
from pyspark.sql.types import NumericType

from panelcast.columns import KEYS
from panelcast.functions.literals import constant


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def map_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[str], Column]
) -> DataFrame:
    """Replace each of the given columns with ``func(column)`` in a single projection."""
    return df.withColumns({column: func(column) for column in columns})


def melt(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot the metric columns into rows of ``ids``, ``metric`` and ``value``, keeping nulls.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so rows can be shuffled beforehand
    in wide format.
    """
    exploded = posexplode_outer(array(*metrics).cast("array<double>")).alias(
        "_place", "value"
    )
    metric = get(constant(list(metrics), "array<string>"), "_place")
    return df.select(*ids, exploded).select(*ids, metric.alias("metric"), "value")


def pivot_mean(
    long_df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = KEYS
) -> DataFrame:
    """Pivot to one row per key, with a column for each metric's mean ``value``.

    Conditional aggregation needs one shuffle, whereas ``DataFrame.pivot`` needs two.
    """
    metric_col = col("metric")
    value_col = col("value")
    return long_df.groupBy(*keys).agg(
        *[
            avg(when(metric_col == metric, value_col)).alias(metric)
            for metric in metrics
        ]
    )
