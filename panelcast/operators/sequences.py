"""Builds fixed-length sliding windows over time series as input for forecasting models.

Each window is stored in a ``features`` column: one array of values per time step, oldest first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lead,
    lit,
    row_number,
    when,
    xxhash64,
)

from panelcast.columns import KEYS
from panelcast.functions.series import BY_COUNTRY, SeriesSpec
from panelcast.operators.ordering import with_row_index

WINDOW_LENGTH = 5
BATCH_SIZE = 32


def with_history_window(
    df: DataFrame,
    columns: Sequence[str],
    by: SeriesSpec = BY_COUNTRY,
    *,
    horizon: int = 1,
    length: int = WINDOW_LENGTH,
    value_type: str = "float",
) -> DataFrame:
    """Add the window that ends ``horizon`` rows before each row, and that window's ``first_year``.

    Both are null for rows with insufficient history. ``row_no`` is the 1-based row number within
    the series.
    """
    window_spec = by.oldest_first()
    lags = range(horizon + length - 1, horizon - 1, -1)
    steps_df = df.withColumn("_step", array(*columns).cast(f"array<{value_type}>"))
    windowed_df = steps_df.withColumns(
        {
            "row_no": row_number().over(window_spec),
            "first_year": F.lag(by.period, lags[0]).over(window_spec),
            "features": array(*[F.lag("_step", lag).over(window_spec) for lag in lags]),
        }
    )
    complete_window = when(col("first_year").isNotNull(), col("features"))
    return windowed_df.withColumn("features", complete_window).drop("_step")


def build_sliding_windows(
    df: DataFrame, columns: Sequence[str], by: SeriesSpec = BY_COUNTRY, **options
) -> DataFrame:
    """Apply ``with_history_window`` and keep only the rows with a complete window."""
    return with_history_window(df, columns, by, **options).filter(
        col("first_year").isNotNull()
    )


def with_forecast_window(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    by: SeriesSpec = BY_COUNTRY,
    **options,
) -> DataFrame:
    """Add the window that ends at each row, with the next row's ``target`` and ``target_year``.

    A single pass produces both the training examples and the inference input. The latter is the
    last row of each series, where ``target_year`` is null.
    """
    window_spec = by.oldest_first()
    return with_history_window(df, columns, by, horizon=0, **options).withColumns(
        {
            "target": lead(target).over(window_spec),
            "target_year": lead(by.period).over(window_spec),
        }
    )


def assign_batches(
    df: DataFrame, size: int = BATCH_SIZE, shuffle_seed: int | None = None
) -> DataFrame:
    """Assign panel rows to consecutive batches of ``size`` rows, adding ``batch_id`` and ``slot``.

    Rows are ordered by key or, given a seed, by a hash of their keys. The shuffled order is
    deterministic across runs, regardless of partitioning or task retries.
    """
    hash_keys = [] if shuffle_seed is None else [xxhash64(lit(shuffle_seed), *KEYS)]
    indexed_df = with_row_index(df, [*hash_keys, *KEYS], "_place")
    return indexed_df.withColumns(
        {
            "batch_id": expr(f"_place div {size}"),
            "slot": (col("_place") % size).cast("int"),
        }
    ).drop("_place")
