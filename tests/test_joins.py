"""Tests that skew-aware joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from panelcast.functions.literals import create_local_df
from panelcast.operators.joins import blocked_cross_join, key_presence, lookup_join
from tests.support import rows_of


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which half the rows are duplicates with key 0 and some keys are null."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 50 != 1, col("id") % 40)
    return spark.range(4_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return create_local_df(
        spark, [(0, "a"), (0, "b"), (3, "c"), (99, "d")], "key bigint, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, no_broadcast, how):
    salted = lookup_join(skewed, names, ["key"], how, rows_per_task=150)
    assert rows_of(salted) == rows_of(skewed.join(names, "key", how))


def test_hot_key_with_duplicate_rows_is_spread_across_partitions(
    skewed, names, no_broadcast
):
    joined = lookup_join(skewed, names, ["key"], "left_semi", rows_per_task=150)
    partitioned = joined.withColumn("task", spark_partition_id())
    partition_sizes = [
        count for (count,) in rows_of(partitioned.groupBy("task").count(), "count")
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_hot_key_in_single_input_partition_is_redistributed(spark, names, no_broadcast):
    df = spark.range(2_000, numPartitions=1).withColumn("key", col("id") % 1)
    joined = lookup_join(df, names, ["key"], "left_semi", rows_per_task=150)
    assert joined.select(spark_partition_id()).distinct().count() > 3


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    large_df = spark.range(10_000).withColumnRenamed("id", "key")
    small_df = large_df.select((col("key") % 3).alias("key")).distinct()

    def is_salted(table):
        return (
            "_salt"
            in lookup_join(skewed, table, ["key"])._jdf.queryExecution().toString()
        )

    assert is_salted(large_df)
    assert not is_salted(small_df)


def test_blocked_cross_join_returns_cartesian_product(spark, no_broadcast):
    left_df = spark.range(30).toDF("member")
    right_df = spark.range(3).toDF("demand")
    assert rows_of(blocked_cross_join(left_df, right_df)) == [
        (i, j) for i in range(30) for j in range(3)
    ]


def test_key_presence_is_an_outer_join_of_key_sets(spark):
    sides = {"a": spark.range(2), "b": spark.range(1, 3).union(spark.range(1, 2))}
    assert rows_of(key_presence(["id"], **sides, c=spark.range(0))) == [
        (0, True, False, False),
        (1, True, True, False),
        (2, False, True, False),
    ]
