"""Row indices and ranks, computed without sorting a whole table or year in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from panelcast.functions.literals import constant
from panelcast.operators.joins import lookup_join
from panelcast.session import checkpoint, get_shuffle_partitions

# The approximate percentile error is at most half a step of 1/128 plus the sketch's 1/1000.
_PERCENTILE_STEPS = 128
_SKETCH_ACCURACY = 1_000


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add a zero-based row index in global sort order. Output partitions follow the same order.

    Range partitions are sorted and indexed in parallel, then offset by the row counts of earlier
    partitions. The checkpoint fixes the sampled range bounds, so the counts stay valid on re-reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {
                "_range": spark_partition_id(),
                index_column: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min(index_column), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = rows_before - first_id
        rows_before += row_count
    offset = get(constant(offsets, "array<bigint>"), "_range")
    return indexed_df.withColumn(index_column, col(index_column) + offset).drop(
        "_range"
    )


def with_ranks(
    df: DataFrame, columns: Sequence[str], group_by: str = "year"
) -> DataFrame:
    """Add ``<column>_rank`` and ``<column>_rank_desc`` per group; ties get their average rank.

    Values are split into quantile buckets, which are ranked independently and offset by the row
    counts of lower buckets. Each boundary value gets its own bucket. A very frequent value is
    always a boundary, and since its rows all tie, they need no sorting and stay distributed.
    """
    num_buckets = 2 * get_shuffle_partitions(df.sparkSession)
    probabilities = [step / num_buckets for step in range(1, num_buckets)]
    quantiles = df.approxQuantile(list(columns), probabilities, 0.25 / num_buckets)

    ranked_df = df
    for column, boundaries in zip(columns, quantiles):
        extents_df = _bucket_extents(
            _with_bucket(df.dropna(subset=column), column, boundaries), group_by
        )
        ranked_df = _rank_in_buckets(
            _with_bucket(ranked_df, column, boundaries), extents_df, column, group_by
        )
    return ranked_df


def _with_bucket(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add ``_bucket``, which is odd for values equal to a boundary and even otherwise."""
    boundary_array = constant(sorted(set(boundaries)), "array<double>")
    insertion_index = col("_passed")
    is_boundary = (
        get(boundary_array, insertion_index - 1).eqNullSafe(col(column)).cast("int")
    )
    indexed_df = df.withColumn(
        "_passed", count_at_most(boundary_array, col(column), len(boundaries))
    )
    return indexed_df.withColumn("_bucket", 2 * insertion_index - is_boundary).drop(
        "_passed"
    )


def _bucket_extents(bucketed_df: DataFrame, group_by: str) -> DataFrame:
    sizes_df = bucketed_df.groupBy(group_by, "_bucket").agg(F.count("*").alias("_size"))
    group_window = Window.partitionBy(group_by)
    return sizes_df.withColumns(
        {
            "_below": F.sum("_size").over(group_window.orderBy("_bucket"))
            - col("_size"),
            "_total": F.sum("_size").over(group_window),
        }
    )


def _rank_in_buckets(
    df: DataFrame, extents_df: DataFrame, column: str, group_by: str
) -> DataFrame:
    needs_sorting = col("_bucket") % 2 == 0
    salted_df = df.withColumn(
        "_spread", when(needs_sorting, 0).otherwise(spark_partition_id())
    )
    window = Window.partitionBy(group_by, "_bucket", "_spread").orderBy(column)
    local_ranks_df = salted_df.withColumn(
        "_local", (F.rank().over(window) + F.count("*").over(window)) / 2
    )

    tied_rank = (col("_size") + 1) / 2
    rank = col("_below") + when(needs_sorting, col("_local")).otherwise(tied_rank)
    return (
        lookup_join(local_ranks_df, extents_df, [group_by, "_bucket"])
        .withColumns(
            {f"{column}_rank": rank, f"{column}_rank_desc": col("_total") + 1 - rank}
        )
        .drop("_bucket", "_spread", "_local", "_size", "_below", "_total")
    )


def with_approx_percentiles(
    df: DataFrame, columns: Sequence[str], group_by: str = "year"
) -> DataFrame:
    """Add ``<column>_percentile``: the fraction of the group below the value, to within 0.005.

    Only quantile sketches are shuffled. Each value is then looked up in its group's quantiles.
    """
    probabilities = constant(
        [step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS)],
        "array<double>",
    )
    quantiles = [
        percentile_approx(column, probabilities, _SKETCH_ACCURACY) for column in columns
    ]
    joined_df = lookup_join(
        df, df.groupBy(group_by).agg(array(*quantiles).alias("_grids")), [group_by]
    )

    percentiles = {}
    for index, column in enumerate(columns):
        bucket = count_at_most(get("_grids", index), col(column), _PERCENTILE_STEPS - 1)
        percentiles[f"{column}_percentile"] = (bucket + 0.5) / _PERCENTILE_STEPS
    return joined_df.withColumns(percentiles).select(*df.columns, *percentiles)


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements of ``sorted_array`` that are at most ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = [2**power for power in reversed(range(max_size.bit_length()))]
    return when(
        value.isNotNull(), aggregate(constant(steps, "array<int>"), lit(0), advance)
    )
