"""Similarity digests that store a text's least probable byte windows in a chain of Bloom filters.

See Roussev, "Data Fingerprinting with Similarity Digests", 2010. Windows are shorter than in the
paper because documents are much smaller than disk images.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from panelcast.llm.documents import text_of
from panelcast.tasks import apply_batch_udf, sum_over_batches

WINDOW_BYTES = 32
ENTROPY_CLASSES = 1_001

# A window is a feature if it is the rarest in at least _MIN_POPULARITY runs of consecutive windows.
_RUN_WINDOWS = 32
_MIN_POPULARITY = 8

_FILTER_BITS = 2_048
_FEATURES_PER_FILTER = 160
# Each feature sets five filter bits, whose indices are read from its hash at these bit offsets.
_BIT_OFFSETS = np.arange(0, 55, 11, dtype=np.uint64)

_BYTES_PER_CHUNK = 16_384

# Lookup table of c * log2(c) for each byte count c, in fixed point so rolling sums are exact.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_REDUNDANCY = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 4_096).astype(
    np.int32
)
_REDUNDANCY_DELTAS = np.diff(_REDUNDANCY)


def entropy_classes(data: bytes) -> np.ndarray:
    """Compute the entropy of each sliding window of ``data``, in thousandths of the maximum."""
    offsets = range(0, len(data) - WINDOW_BYTES + 1, _BYTES_PER_CHUNK)
    chunks = [
        _rolling_entropy(data[i : i + _BYTES_PER_CHUNK + WINDOW_BYTES - 1])
        for i in offsets
    ]
    return np.concatenate(chunks) if chunks else np.zeros(0, np.int32)


def _rolling_entropy(data: bytes) -> np.ndarray:
    """Compute entropy incrementally from the counts of bytes entering and leaving the window."""
    byte_values = np.frombuffer(data, np.uint8)
    num_steps = len(byte_values) - WINDOW_BYTES
    shared_bytes = sliding_window_view(byte_values[1:-1], num_steps)
    incoming_counts, outgoing_counts = (
        (shared_bytes == edge_bytes).view(np.uint8).sum(axis=0, dtype=np.uint8)
        for edge_bytes in (byte_values[WINDOW_BYTES:], byte_values[:num_steps])
    )
    deltas = np.empty(num_steps + 1, np.int32)
    deltas[0] = _REDUNDANCY[np.bincount(byte_values[:WINDOW_BYTES])].sum()
    deltas[1:] = _REDUNDANCY_DELTAS.take(incoming_counts) - _REDUNDANCY_DELTAS.take(
        outgoing_counts
    )
    entropy = _REDUNDANCY[-1] - deltas.cumsum(dtype=np.int32)
    return entropy * (ENTROPY_CLASSES - 1) // _REDUNDANCY[-1]


def select_popular_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the offsets of windows that have the minimum rank in enough runs (leftmost on ties).

    The most popular window is always selected, since a short text may have too few runs.
    """
    minima = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
    width = 1
    while step := min(width, _RUN_WINDOWS - width, len(minima) - 1):
        minima = np.minimum(minima[step:], minima[:-step])
        width = width + step
    end_indices = np.append(np.flatnonzero(minima[1:] != minima[:-1]), len(minima) - 1)
    popularity = np.diff(end_indices, prepend=-1)
    return (
        minima[end_indices[popularity >= min(_MIN_POPULARITY, popularity.max())]]
        & 0xFFFFFFFF
    )


@dataclass(frozen=True)
class Digester:
    """Computes similarity digests. ``ranks`` ranks the entropy classes from rarest to most common.

    Digests are only comparable if they were computed with the same ranks.
    """

    ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Rank the entropy classes by frequency across all windows of the ``text`` column."""

        def count_classes(batch: pa.RecordBatch) -> np.ndarray:
            doc_classes = (
                entropy_classes(text.as_buffer().to_pybytes()) for text in batch[0]
            )
            return sum(
                np.bincount(classes, minlength=ENTROPY_CLASSES)
                for classes in doc_classes
            )

        counts = sum_over_batches(
            docs.select(text_of()), count_classes, (ENTROPY_CLASSES,)
        )
        return cls(counts.argsort(kind="stable").argsort())

    def digest(self, text: str) -> str:
        """Return the Base64-encoded Bloom filter chain, or an empty string for empty text.

        Distinct features fill the filters sequentially, in order of appearance. A text shorter
        than one window is treated as a single feature.
        """
        data = text.encode()
        if not data:
            return ""
        ranks = self.ranks.take(entropy_classes(data))
        offsets = select_popular_windows(ranks).tolist() if len(ranks) else [0]
        features = dict.fromkeys(
            [data[offset : offset + WINDOW_BYTES] for offset in offsets]
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, features), np.uint64, len(features))

        filter_indices = np.arange(len(hashes))[:, None] // _FEATURES_PER_FILTER
        filters = np.zeros((filter_indices.max() + 1, _FILTER_BITS), bool)
        filters[
            filter_indices, hashes[:, None] >> _BIT_OFFSETS & (_FILTER_BITS - 1)
        ] = True
        return b64encode(np.packbits(filters)).decode()

    def digests(self, *columns: Column | str) -> Column:
        """Return an array with one digest per text column, treating null as empty.

        A small LRU cache avoids recomputing digests for texts repeated in nearby rows.
        """

        def digest_batch(*text_arrays: pa.Array) -> list[list[str]]:
            cached_digest = lru_cache(4 * len(text_arrays))(self.digest)
            return [
                [cached_digest(text.as_py()) for text in row]
                for row in zip(*text_arrays)
            ]

        return apply_batch_udf(digest_batch, "array<string>", *map(text_of, columns))


def compare(one: str, other: str) -> float:
    """Score the containment of the smaller digest in the larger, from 0 to 1.

    Each filter is scored against its best match, from 0 (overlap expected by chance) to 1 (maximum
    possible overlap). Argument order does not matter. An empty digest scores 1 against another
    empty digest and 0 against anything else.
    """
    if one == other or not one or not other:
        return float(one == other)
    chains = [_decode_bloom_filters(digest) for digest in sorted((one, other))]
    smaller, larger = sorted(chains, key=lambda chain: _popcount(chain).sum())
    return float(
        np.average(
            list(_max_overlap_scores(smaller, larger)), weights=_popcount(smaller)
        )
    )


def _decode_bloom_filters(digest: str) -> np.ndarray:
    return np.frombuffer(b64decode(digest), np.uint64).reshape(-1, _FILTER_BITS // 64)


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.int64)


def _max_overlap_scores(
    query_filters: np.ndarray, target_filters: np.ndarray
) -> Iterator[float]:
    fill_ratios = _popcount(target_filters) / _FILTER_BITS
    for query_filter, num_set_bits in zip(query_filters, _popcount(query_filters)):
        overlap_ratios = _popcount(target_filters & query_filter) / num_set_bits
        yield ((overlap_ratios - fill_ratios) / (1 - fill_ratios)).max(initial=0)


def digest_similarity(one: Column | str, other: Column | str) -> Column:
    """Apply ``compare`` to two digest columns, treating null as empty."""

    def compare_batch(left: pa.Array, right: pa.Array) -> list[float]:
        return list(map(compare, left.to_pylist(), right.to_pylist()))

    return apply_batch_udf(compare_batch, "double", text_of(one), text_of(other))
