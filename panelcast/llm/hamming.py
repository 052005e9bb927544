"""Hamming-distance similarity join on 64-bit fingerprints, by the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds, each at least -1, that sum to d - m + 1.
Two fingerprints within distance d then differ by no more than the threshold in some partition.
Any such allocation finds every match, so each fingerprint uses its own lowest-cost allocation:
it skips partitions where its bit pattern is frequent and uses a larger radius where it is rare.

See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, posexplode, when

from panelcast.functions.literals import constant
from panelcast.llm.staging import ScratchDirectory
from panelcast.tasks import Batches, map_batches, sum_over_batches

BITS = 64

# Maximum width of the bit slices whose exact histograms are used to estimate candidate counts.
_SLICE_BITS = 11
_PROBES_PER_BATCH = 500_000
_BUCKET_KEYS = ["part", "key"]


def flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` of ``bits`` set, as signed 64-bit integers."""
    subsets = (
        subset for size in range(max_flips + 1) for subset in combinations(bits, size)
    )
    return np.array([_build_bitmask(subset) for subset in subsets], np.int64)


def _build_bitmask(bits: Sequence[int]) -> int:
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _split_bits(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the bit partition count that minimises index rows, probes and random collisions.

    A large corpus gets fewer, wider partitions, which need more probes but keep buckets small.
    """

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        allocations = np.array_split(range(max_distance + 1), parts)
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1) for units in allocations
        )
        return parts + num_probes * (1 + num_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_rows: int, parts: int
) -> list[list[int]]:
    """Greedily fill each partition with the bits most correlated with those already in it.

    ``cooccurrence[i, j]`` is the number of rows with both bits i and j set. Concentrating the skew
    in a few partitions keeps the others selective and lets the threshold allocation avoid it.
    """
    joint_probs = cooccurrence / max(num_rows, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    abs_corr = np.divide(
        np.abs(covariance), scale, out=np.ones_like(scale), where=scale > 0
    )

    unassigned, partitions = list(range(BITS)), []
    for size in map(len, np.array_split(range(BITS), parts)):
        selected = []
        while len(selected) < size:
            scores = abs_corr[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(int(scores.argmax())))
        partitions.append(selected)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost thresholds that guarantee full recall, per partition and fingerprint.

    ``costs[part, t + 1, row]`` is the cost of threshold t, from -1 to the maximum distance d.
    Dynamic programming allocates d + 1 units across the partitions; threshold t takes t + 1 units.
    """
    parts, num_thresholds, num_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(num_thresholds)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    units = np.zeros((parts, num_rows), int)
    units[0] = num_thresholds - 1
    for part in range(parts - 1, 0, -1):
        units[part] = backpointers[part - 1][units[0], np.arange(num_rows)]
        units[0] -= units[part]
    return units - 1


@dataclass(frozen=True)
class _BitPartition:
    """A subset of bits. ``nearby[s][d, v]`` is the fraction of rows with slice s d bits from v."""

    bits: list[int]
    nearby: list[np.ndarray]

    def costs(self, fingerprints: np.ndarray, num_rows: int) -> np.ndarray:
        """Estimate probes plus candidates at each threshold, assuming independent slices."""
        distances = range(len(self.nearby[0]))
        probs = np.zeros((len(distances), len(fingerprints)))
        probs[0] = 1
        for bits, histograms in zip(_split_bits(self.bits), self.nearby):
            slice_probs = histograms[:, _extract_bits(fingerprints, bits)]
            probs = np.array(
                [(probs[: d + 1] * slice_probs[d::-1]).sum(axis=0) for d in distances]
            )
        probes = np.array(
            [[float(_hamming_ball_size(len(self.bits), d))] for d in distances]
        )
        return np.vstack(
            [np.zeros(len(fingerprints)), probes + num_rows * probs.cumsum(axis=0)]
        )


def _fit_partitions(
    fingerprints: DataFrame, num_rows: int, max_distance: int
) -> list[_BitPartition]:
    """Fit the bit partitions in two full scans: one for correlations, one for histograms."""

    def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
        bits = (batch[0].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(float)
        return bits.T @ bits

    cooccurrence = sum_over_batches(fingerprints, count_bit_pairs, (BITS, BITS))
    groups = group_correlated_bits(
        cooccurrence, num_rows, choose_partition_count(num_rows, max_distance)
    )
    slices = [bits for group in groups for bits in _split_bits(group)]

    def count_slice_values(batch: pa.RecordBatch) -> np.ndarray:
        values = [_extract_bits(batch[0].to_numpy(), bits) for bits in slices]
        return np.array(
            [np.bincount(value, minlength=2**_SLICE_BITS) for value in values]
        )

    counts = sum_over_batches(
        fingerprints, count_slice_values, (len(slices), 2**_SLICE_BITS)
    )
    frequencies = iter(counts / max(num_rows, 1))
    return [
        _BitPartition(
            group,
            [
                _distance_histograms(next(frequencies), len(s), max_distance)
                for s in _split_bits(group)
            ],
        )
        for group in groups
    ]


def _distance_histograms(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(2**width, dtype=np.uint16)
    distances = np.bitwise_count(values[:, None] ^ values)
    return np.array(
        [(distances == d) @ frequencies[values] for d in range(max_distance + 1)]
    )


def _build_index(fingerprints: DataFrame, partitions: list[_BitPartition]) -> DataFrame:
    keys = [
        col("fingerprint").bitwiseAND(_build_bitmask(partition.bits))
        for partition in partitions
    ]
    return fingerprints.select(
        posexplode(array(*keys)).alias(*_BUCKET_KEYS), "fingerprint"
    )


def _generate_probes(
    fingerprints: DataFrame, partitions: list[_BitPartition], num_rows: int
) -> DataFrame:
    """Generate the bucket keys to probe for each fingerprint, using its lowest-cost thresholds."""

    def enumerate_keys(part: int, threshold: int, queries: np.ndarray) -> Batches:
        bits = partitions[part].bits
        masks = flip_masks(bits, threshold)
        num_batches = math.ceil(len(queries) * len(masks) / _PROBES_PER_BATCH)
        for chunk in np.array_split(queries, num_batches):
            keys = ((chunk[:, None] ^ masks) & _build_bitmask(bits)).ravel()
            columns = [
                np.full(len(keys), part, np.int32),
                keys,
                chunk.repeat(len(masks)),
            ]
            yield pa.record_batch(columns, [*_BUCKET_KEYS, "fingerprint"])

    def generate_probe_batches(batches: Batches) -> Batches:
        for batch in batches:
            queries = batch[0].to_numpy()
            costs = np.array(
                [partition.costs(queries, num_rows) for partition in partitions]
            )
            for part, thresholds in enumerate(allocate_thresholds(costs)):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield from enumerate_keys(
                        part, threshold, queries[thresholds == threshold]
                    )

    return map_batches(
        fingerprints, generate_probe_batches, "part int, key bigint, fingerprint bigint"
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchDirectory,
    skew_threshold: int = 128,
) -> DataFrame:
    """Return edges (``one``, ``other``) within ``max_distance`` that connect all matching pairs.

    ``fingerprints`` must be a materialised table with one column of distinct values,
    ``fingerprint``. Candidates in a bucket are verified pairwise. Buckets with more than
    ``skew_threshold`` fingerprints are also resolved exactly, but without a pairwise join.
    """
    num_rows = fingerprints.count()
    partitions = _fit_partitions(fingerprints, num_rows, max_distance)
    index = _build_index(fingerprints, partitions)
    probes = _generate_probes(fingerprints, partitions, num_rows)
    hot_keys = scratch.stage(
        index.groupBy(*_BUCKET_KEYS).count().filter(col("count") > skew_threshold)
    )

    probe_side = probes.join(hot_keys, _BUCKET_KEYS, "left_anti").withColumnRenamed(
        "fingerprint", "one"
    )
    index_side = index.join(hot_keys, _BUCKET_KEYS, "left_anti").withColumnRenamed(
        "fingerprint", "other"
    )
    left, right = col("one"), col("other")
    is_match = (left > right) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
    verified_edges = (
        probe_side.join(index_side, _BUCKET_KEYS).filter(is_match).select(left, right)
    )

    skewed_rows = (
        index.unionByName(probes)
        .join(hot_keys, _BUCKET_KEYS, "left_semi")
        .select("fingerprint")
    )
    return verified_edges.unionByName(
        _meet_in_the_middle(skewed_rows.distinct(), max_distance)
    )


def _meet_in_the_middle(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within ``max_distance`` through shared midpoints, at linear cost.

    Every fingerprint that generates a midpoint matches any fingerprint within
    ``max_distance // 2`` of it, so one edge to such an anchor suffices. At distance 2, at most
    65 fingerprints share a midpoint.
    """
    masks = flip_masks(range(BITS), math.ceil(max_distance / 2)).tolist()
    exploded = fingerprints.withColumn(
        "flip", explode(constant(masks, "array<bigint>"))
    )
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    anchor = F.min(when(bit_count("flip") <= max_distance // 2, col("fingerprint")))
    return exploded.select(
        col("fingerprint").alias("one"), anchor.over(midpoint_window).alias("other")
    )
