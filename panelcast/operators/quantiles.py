"""Exact quantiles of columns of any size.

Spark's ``percentile`` gathers all distinct values of a column in one task. Here each pass only
counts values in ordered buckets. The counts identify the bucket containing a target rank, and the
next pass splits only that bucket. A million values take two passes, and a trillion take four.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    floor,
    get,
    inline,
    log2,
    posexplode,
    signum,
    when,
)

from panelcast.functions.literals import constant

QUARTILES = (0.25, 0.5, 0.75)

# Buckets with at most this many values are split by distinct value, and larger ones into
# equal-width sub-buckets. Together these two constants bound how much one task has to sort.
MAX_SORTED_VALUES = 65_536
_SUB_BUCKETS = 4_096

# The initial buckets subdivide each power of two, so the range of a double bounds their number.
_BUCKETS_PER_DOUBLING = 16
_MIN_EXPONENT = -1075


class _Bucket(NamedTuple):
    """A bucket of ``size`` values in ``[low, high]``; ``below`` counts the smaller values."""

    column: int
    below: int
    size: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.size


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> dict[str, list[float]]:
    """Compute the quantiles of each column, interpolated linearly at position p * (n - 1).

    Values must be finite or null. Nulls are ignored, and all-null columns are omitted.
    ``df`` is read once per pass, so checkpoint it first if it is expensive to compute.
    """
    value_array = array(*columns).cast("array<double>")
    values_df = df.select(posexplode(value_array).alias("column", "value")).filter(
        "value IS NOT NULL"
    )

    buckets = _build_log_buckets(values_df)
    counts = {bucket.column: bucket.below + bucket.size for bucket in buckets}
    positions = {
        column: [p * (n - 1) for p in probabilities] for column, n in counts.items()
    }
    target_ranks = [
        sorted(
            {
                round_func(pos)
                for pos in positions.get(column, ())
                for round_func in (math.floor, math.ceil)
            }
        )
        for column in range(len(columns))
    ]

    buckets = [
        bucket
        for bucket in buckets
        if any(map(bucket.holds, target_ranks[bucket.column]))
    ]
    while unresolved := [bucket for bucket in buckets if bucket.low < bucket.high]:
        resolved = [bucket for bucket in buckets if bucket.low == bucket.high]
        buckets = resolved + _split_buckets(
            values_df, unresolved, target_ranks, max_sorted_values
        )

    values_by_rank = {
        (bucket.column, rank): bucket.low
        for bucket in buckets
        for rank in target_ranks[bucket.column]
        if bucket.holds(rank)
    }

    def interpolate_quantile(column: int, pos: float) -> float:
        low = values_by_rank[column, math.floor(pos)]
        high = values_by_rank[column, math.ceil(pos)]
        return low + (high - low) * (pos % 1)

    return {
        columns[column]: [interpolate_quantile(column, pos) for pos in column_positions]
        for column, column_positions in positions.items()
    }


def _bucket_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _build_log_buckets(values_df: DataFrame) -> list[_Bucket]:
    """Build the sorted initial buckets on a log scale, so the value range need not be known."""
    magnitude = floor((log2(F.abs("value")) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING)
    stats_df = values_df.groupBy("column", signum("value") * magnitude).agg(
        *_bucket_aggregates()
    )
    sorted_rows = sorted(stats_df.select("column", "low", "high", "size").collect())

    buckets, cumulative_counts = [], {}
    for column, low, high, size in sorted_rows:
        below = cumulative_counts.get(column, 0)
        buckets.append(_Bucket(column, below, size, low, high))
        cumulative_counts[column] = below + size
    return buckets


def _split_buckets(
    values_df: DataFrame,
    buckets: list[_Bucket],
    target_ranks: list[list[int]],
    max_sorted_values: int,
) -> list[_Bucket]:
    """Split the buckets and return the sub-buckets that contain a target rank for their column."""
    buckets_by_column = constant(
        [
            [bucket._asdict() for bucket in buckets if bucket.column == index]
            for index in range(len(target_ranks))
        ],
        "array<array<struct<below: bigint, size: bigint, low: double, high: double>>>",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    bucketed_df = values_df.select(
        "*", inline(get(buckets_by_column, "column"))
    ).filter(value.between(low, high))

    equal_width_bin = floor((value - low) / (high - low) * _SUB_BUCKETS)
    sub_bucket = when(col("size") <= max_sorted_values, value).otherwise(
        equal_width_bin
    )
    sub_buckets_df = bucketed_df.groupBy("column", "below", sub_bucket).agg(
        *_bucket_aggregates()
    )

    cumulative_count = F.sum("size").over(
        Window.partitionBy("column", "below").orderBy("low")
    )
    below, size = col("below"), col("size")
    has_target_rank = exists(
        get(constant(target_ranks, "array<array<bigint>>"), "column"),
        lambda rank: (below <= rank) & (rank < below + size),
    )
    matched_df = sub_buckets_df.withColumn(
        "below", below + cumulative_count - size
    ).filter(has_target_rank)
    return [_Bucket(*row) for row in matched_df.select(*_Bucket._fields).collect()]
