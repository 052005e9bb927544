"""Exact deduplication, using three-stage aggregation so large duplicate groups do not cause skew.

Digests are only used for partitioning. Each stage compares the full text, so hash collisions never
merge different texts.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    desc,
    first,
    posexplode,
    row_number,
    size,
    spark_partition_id,
    when,
)

from panelcast.llm.documents import (
    find_hot_keys,
    identity,
    filter_by_identity,
    map_text,
    text_of,
)
from panelcast.llm.staging import stage
from panelcast.tasks import Batches, map_batches

Digest = Callable[[bytes], str]

_LOCAL_GROUPS_SCHEMA = "digest string, content binary, members array<struct<doc_id: bigint, text_hash: bigint>>"


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _normalise(text: str) -> bytes:
    return text.encode().lower()


def exact_duplicate_groups(
    docs: DataFrame, num_salts: int = 256, digest: Digest = _sha256
) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns ``doc_id``, ``identity``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.
    Texts are compared after ASCII lowercasing, with null treated as empty. Exactly one row per
    group is kept, even among identical rows: one with the largest id, with nulls ordered lowest.

    1. Combine duplicates map-side within each batch of a partition.
    2. Merge these groups by digest and salt. Hot digests are spread over ``num_salts`` buckets.
       The rest need no salting and are fully resolved here, so their text is shuffled only once.
    3. Merge the representatives of the salt buckets, at most ``num_salts`` per text.
    """
    digests_df = docs.select(
        map_text(lambda text: digest(_normalise(text)), "string", "text")
    )
    hot_keys_df = find_hot_keys(digests_df.toDF("digest"), docs.count())

    keyed_df = docs.select(identity().alias("identity"), text_of().alias("text"))
    local_groups_df = map_batches(
        keyed_df, partial(_combine_locally, digest=digest), _LOCAL_GROUPS_SCHEMA
    )
    # Salt by partition id: unlike a batch, a partition has the same rows when its task is retried.
    salted_df = local_groups_df.join(hot_keys_df, "digest", "left").withColumns(
        {
            "salt": when(col("frequent"), spark_partition_id() % num_salts),
            "winner": array_max("members"),
            "group_size": size("members"),
        }
    )
    retained_content = when(col("frequent") & col("leads"), col("content"))
    merged_df = stage(
        _merge_groups(salted_df, "digest", "salt").withColumn(
            "content", retained_content
        )
    )

    join_keys = ["digest", "salt", "salt_winner"]
    hot_groups_df = merged_df.filter("frequent").withColumn(
        "salt_winner", col("winner")
    )
    global_groups_df = _merge_groups(hot_groups_df.filter("leads"), "digest").select(
        *join_keys, "winner", "group_size", col("leads").alias("salt_leads")
    )
    resolved_df = hot_groups_df.drop("winner", "group_size").join(
        global_groups_df, join_keys
    )
    resolved_df = resolved_df.withColumn("leads", col("leads") & col("salt_leads"))
    return _explode_members(merged_df.filter("frequent is null")).unionByName(
        _explode_members(resolved_df)
    )


def drop_exact_duplicates(docs: DataFrame, num_salts: int = 256) -> DataFrame:
    """Return the full rows that ``exact_duplicate_groups`` marks as ``kept``."""
    return filter_by_identity(
        docs, exact_duplicate_groups(docs, num_salts).filter("kept")
    )


def _combine_locally(batches: Batches, digest: Digest) -> Batches:
    """Reduce each batch to one row per distinct text, with the identities of all matching rows."""
    for batch in batches:
        indices_by_text = defaultdict(list)
        for i, text in enumerate(batch["text"]):
            indices_by_text[_normalise(text.as_py())].append(i)
        indices = pa.array(indices_by_text.values(), pa.list_(pa.int32()))
        members = pa.ListArray.from_arrays(
            indices.offsets, batch["identity"].take(indices.values)
        )
        digests = pa.array(map(digest, indices_by_text), pa.string())
        contents = pa.array(list(indices_by_text), pa.binary())
        yield pa.record_batch(
            {"digest": digests, "content": contents, "members": members}
        )


def _merge_groups(groups_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute ``winner`` and ``group_size`` across groups with the same partition key and content.

    ``leads`` is true for the single group that supplies the ``winner``.
    """
    rank_window = Window.partitionBy(*partition_cols, "content").orderBy(desc("winner"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups_df.repartition(*partition_cols).withColumns(
        {
            "leads": row_number().over(rank_window) == 1,
            "group_size": F.sum("group_size").over(full_window),
            "winner": first("winner").over(full_window),
        }
    )


def _explode_members(groups_df: DataFrame) -> DataFrame:
    kept_index = when(col("leads"), array_position("members", col("winner")) - 1)
    members_df = groups_df.withColumn("kept_place", kept_index).select(
        "*", posexplode("members").alias("place", "identity")
    )
    return members_df.select(
        "identity.doc_id",
        "identity",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        col("place").eqNullSafe(col("kept_place")).alias("kept"),
        "digest",
    )
