"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from panelcast.llm.components import find_roots, with_root
from panelcast.llm.documents import identity, filter_by_identity, map_text
from panelcast.llm.hamming import BITS, find_hamming_edges
from panelcast.llm.staging import ScratchDirectory, stage
from panelcast.operators.joins import lookup_join

_HASH_SEED = 42

# Count bits in batches of this many shingles so that each count fits in a uint16.
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words hashes to zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64, count
    )

    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, count, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > count).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity``, ``fingerprint``, ``component_id`` and ``root``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, including
    texts with no words. ``component_id`` is the smallest id in the connected component, and is null
    only if all of its ids are null. ``root`` is its smallest fingerprint and is never null.

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """
    simhash = map_text(
        partial(fingerprint, shingle_words=shingle_words), "bigint", "text"
    )
    df = stage(
        docs.select(
            "doc_id", identity().alias("identity"), simhash.alias("fingerprint")
        )
    )

    with ScratchDirectory(docs.sparkSession) as scratch:
        nodes = scratch.stage(
            df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = find_hamming_edges(nodes.select("fingerprint"), max_distance, scratch)
        node_roots = scratch.stage(
            with_root(nodes, find_roots(edges, scratch), "fingerprint")
        )
        ids = scratch.stage(
            node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        components = stage(
            lookup_join(node_roots.drop("first_id"), ids, ["root"], measure=False)
        )

    groups = lookup_join(df, components, ["fingerprint"], measure=False)
    return groups.select("doc_id", "identity", "fingerprint", "component_id", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    return filter_by_identity(
        docs, canonical.groupBy("root").agg(F.min("identity").alias("identity"))
    )
