"""Workarounds for two inefficiencies in Spark's query plans. Neither affects results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, without re-evaluating them in later filters.

    Predicate pushdown inlines a column's expression into every filter that references it. Spark
    cannot do this through a generator, so the columns are wrapped in one that yields a single row.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline_outer(array(struct_col)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use before expensive per-row work.

    A scan that already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism // 2
        else df
    )
