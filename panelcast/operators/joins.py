"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import IntegralType

from panelcast.session import checkpoint, get_shuffle_partitions

# A key with more rows than this is salted across several tasks.
ROWS_PER_TASK = 1_000_000

# Caps the broadcast list of hot keys. Less frequent keys are joined unsalted, in one task each.
_MAX_HOT_KEYS = 100_000

# Lower bound on row size, so the row count alone can rule out broadcasting a large table.
_MIN_ROW_BYTES = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    measure: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    The lookup table is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``;
    otherwise the hot keys of ``df`` are salted. ``how`` is inner, left, left_semi or left_anti.

    Spark estimates an aggregate to be about as large as its input, so a table whose estimate
    exceeds the threshold is materialised and measured first. Disable ``measure`` for a stored
    table, whose size is known.
    """
    lookup_df, can_broadcast = _check_broadcastable(lookup_df, measure)
    if can_broadcast:
        return df.join(broadcast(lookup_df), list(on), how)
    return _salted_join(df, lookup_df, list(on), how, rows_per_task)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys``. Assumes ``df`` has few rows per key.

    If the distinct keys are small enough to broadcast, the semi join does not shuffle ``df``.
    """
    distinct_keys, can_broadcast = _check_broadcastable(keys.distinct(), measure=True)
    return df.join(
        broadcast(distinct_keys) if can_broadcast else distinct_keys,
        keys.columns,
        "left_semi",
    )


def _check_broadcastable(df: DataFrame, measure: bool) -> tuple[DataFrame, bool]:
    """Return ``df``, checkpointed if it had to be measured, and whether it can be broadcast."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if size_bytes > threshold and measure:
        df = checkpoint(df)
        size_bytes = df.count() * _MIN_ROW_BYTES
        if 0 < size_bytes <= threshold:
            size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return df, size_bytes <= threshold


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str, rows_per_task: int
) -> DataFrame:
    """Join by salting hot keys in proportion to their size and replicating their lookup rows."""
    tasks_per_key = df.groupBy(*on).agg(
        ceil(count("*") / rows_per_task).alias("_tasks")
    )
    top_keys = (
        tasks_per_key.filter("_tasks > 1").orderBy(desc("_tasks")).limit(_MAX_HOT_KEYS)
    )
    hot_keys = broadcast(checkpoint(top_keys))
    num_salts = coalesce("_tasks", lit(1))

    # Hashing ids and years varies the salt within a partition, and the partition id separates
    # identical rows from different partitions. Both are deterministic across task retries.
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    salt = pmod(
        spark_partition_id() + F.hash(lit(0), *integer_columns).cast("bigint"),
        num_salts,
    )
    salted_df = df.join(hot_keys, on, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_tasks")
        .join(replicated_df.drop("_tasks"), [*on, "_salt"], how)
        .drop("_salt")
    )


def blocked_cross_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Cross join two DataFrames, for example to expand an indicator to all countries.

    ``left_df`` is hashed into blocks and ``right_df`` is replicated to every block, so this runs
    as a shuffle join in which neither side has to fit on one machine.
    """
    num_blocks = get_shuffle_partitions(left_df.sparkSession)
    blocked_df = left_df.withColumn(
        "_block", pmod(F.hash(*left_df.columns), lit(num_blocks))
    )
    replicated_df = right_df.withColumn(
        "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return blocked_df.join(replicated_df, "_block").drop("_block")


def key_presence(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Return one row per distinct key, with a boolean presence flag for each source.

    This is equivalent to a full outer join of any number of tables in one shuffle. Duplicate keys
    are combined before the shuffle by partial aggregation.
    """
    tagged_dfs = [
        df.select(*keys, lit(name).alias("_side")) for name, df in sources.items()
    ]
    union_df = tagged_dfs[0]
    for df in tagged_dfs[1:]:
        union_df = union_df.unionByName(df)
    return union_df.groupBy(*keys).agg(
        *[bool_or(col("_side") == name).alias(name) for name in sources]
    )
