"""Connected components via distributed union-find, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from panelcast.llm.staging import ScratchDirectory


def find_roots(pairs_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs_df`` is an edge list with columns ``one`` and ``other``. In each iteration, a node takes
    its smallest neighbour as its parent. Its edge to the parent is redirected to the grandparent
    (path halving), and its other edges are redirected to the parents of both endpoints (union). The
    edge count never grows, and components converge to star graphs in roughly O(log n) iterations.

    Parents are computed with partial aggregation and materialized before the join, so adaptive
    query execution can split the skewed partition of a very large star across many tasks.
    """
    edges_df = scratch.stage(
        _canonicalize_edges(pairs_df, col("one"), col("other"), lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = scratch.stage(
            edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "low_parent"), "low", "left"
        )

        is_parent_edge = col("low") == col("parent")
        src = when(is_parent_edge, col("high")).otherwise(col("parent"))
        moved = ~is_parent_edge | col("low_parent").isNotNull()
        edges_df = scratch.stage(
            _canonicalize_edges(joined_df, src, coalesce("low_parent", "low"), moved)
        )
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _canonicalize_edges(
    edges_df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return (
        edges_df.filter(src != dst)
        .groupBy(*endpoints)
        .agg(bool_or(moved).alias("moved"))
    )


def with_root(df: DataFrame, roots_df: DataFrame, node_col: str) -> DataFrame:
    """Add the ``root`` of each row's node. A node missing from ``roots_df`` is its own root."""
    joined_df = df.join(roots_df.withColumnRenamed("node", node_col), node_col, "left")
    return joined_df.withColumn("root", coalesce("root", node_col))
