"""Shared helpers for document text, identity keys and skew-safe row operations."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from panelcast.session import checkpoint
from panelcast.tasks import apply_batch_udf

# A hot key covers at least 1 / _MAX_FREQUENT_KEYS of all rows, which caps the number of hot keys.
_MAX_FREQUENT_KEYS = 100_000


def text_of(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def identity() -> Column:
    """Build an (id, text hash) key that distinguishes documents with null or duplicate ids."""
    # Match the type the key has once stored. A cast at join time would cause an extra shuffle.
    composite_key = struct("doc_id", xxhash64(text_of()))
    return composite_key.cast("struct<doc_id: bigint, text_hash: bigint>")


def map_text(
    func: Callable[[str], Any], data_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to each value of a text column. Nulls are passed as empty strings."""

    def map_batch(texts: pa.Array) -> list:
        return [func(text.as_py()) for text in texts]

    return apply_batch_udf(map_batch, data_type, text_of(column))


def deduplicate_by_identity(docs: DataFrame) -> DataFrame:
    """Return each distinct ``identity`` with its full ``row`` struct, partitioned by identity.

    Duplicates are pruned before the shuffle, so they cannot skew a task. If they differ in other
    columns, the row whose JSON representation sorts first is kept.
    """
    metadata = struct("*").dropFields("text")
    keyed_df = docs.select(
        identity().alias("identity"),
        struct("*").alias("row"),
        to_json(metadata).alias("others"),
    )
    row_num = row_number().over(Window.partitionBy("identity").orderBy("others"))
    return (
        keyed_df.withColumn("place", row_num)
        .filter("place = 1")
        .select("identity", "row")
    )


def filter_by_identity(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``identity`` in ``keys_df``, shuffling the rows once."""
    matched_df = deduplicate_by_identity(docs).join(
        keys_df.select("identity"), "identity", "left_semi"
    )
    return matched_df.select("row.*")


def find_hot_keys(keys_df: DataFrame, num_rows: int, min_count: int = 2) -> DataFrame:
    """Return the keys common enough to cause skew, flagged as ``frequent``.

    ``num_rows`` is the row count of ``keys_df``. The result never exceeds 100,000 keys, so it has a
    broadcast hint. It is checkpointed because a join would otherwise push a null check down to
    ``keys_df`` and compute the keys twice.
    """
    is_frequent = count("*") >= max(min_count, num_rows / _MAX_FREQUENT_KEYS)
    flagged_df = keys_df.groupBy(*keys_df.columns).agg(is_frequent.alias("frequent"))
    return broadcast(checkpoint(flagged_df.filter("frequent")))
