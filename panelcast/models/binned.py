"""Binned training data, cached as columnar blocks with one byte per feature value."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, monotonically_increasing_id

from panelcast.models.training import ML_COLUMNS
from panelcast.tasks import Batches, map_batches

# Sample size for computing bin edges. As in Spark ML, the bin count squared is used if larger.
_ROWS_FOR_EDGES = 10_000

_ROWS_PER_BLOCK = 2**18

# A bin index is an eighth the size of a double, so a task can hold eight input partitions.
_MAX_PARTITIONS_PER_TASK = 8


class Block(NamedTuple):
    """A block of rows: a unique ``number``, ``bins`` of shape (features, rows), and labels."""

    number: int
    bins: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class BinnedRows:
    """A binned dataset: its ``blocks`` and the upper bin ``edges``, of shape (features, bins)."""

    blocks: RDD
    edges: np.ndarray


@contextmanager
def binned(
    examples: DataFrame, count: int, bins: int, seed: int
) -> Iterator[BinnedRows]:
    """Bin all ``count`` pre-partitioned labelled examples, cached until the context exits."""
    df = to_array_examples(examples)
    fraction = min(1.0, max(bins**2, _ROWS_FOR_EDGES) / count)
    sampled = input_matrix(
        df.sample(fraction, seed).toArrow()["inputs"].combine_chunks()
    )
    edges = np.array([_compute_bin_edges(values, bins) for values in sampled.T])

    packed_df = map_batches(
        df, partial(_pack_blocks, edges), "bins binary, labels binary"
    )
    numbered_df = packed_df.withColumn("number", monotonically_increasing_id())
    blocks = numbered_df.coalesce(_tasks(examples)).rdd.map(
        partial(_unpack_block, edges)
    )
    try:
        yield BinnedRows(blocks.persist(StorageLevel.MEMORY_AND_DISK), edges)
    finally:
        blocks.unpersist()


def to_array_examples(examples: DataFrame) -> DataFrame:
    """Convert the output of ``to_labelled_examples`` to an ``inputs`` array and a ``label``."""
    inputs = vector_to_array(col(ML_COLUMNS["featuresCol"]))
    return examples.select(
        inputs.alias("inputs"), col(ML_COLUMNS["labelCol"]).alias("label")
    )


def input_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert one or more equal-length arrays to a matrix of shape (rows, features)."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _tasks(df: DataFrame) -> int:
    """Return the task count for one balanced wave, memory permitting. Blocks are unaffected."""
    num_partitions = df.rdd.getNumPartitions()
    per_core = math.ceil(
        num_partitions / df.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(num_partitions / min(per_core, _MAX_PARTITIONS_PER_TASK))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return equal-frequency bin edges midway between adjacent values, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > bins:
        bin_ids = np.arange(1, bins)
        midranks = (counts.cumsum() - counts / 2)[1:]
        nearest = np.searchsorted(midranks, bin_ids * len(values) / bins, "right")
        unique_indices = np.maximum.accumulate(nearest - bin_ids) + bin_ids
        edges = edges[unique_indices[unique_indices < len(edges)]]
    return np.pad(edges, (0, bins - len(edges)), constant_values=np.inf)


def _bin_dtype(edges: np.ndarray) -> np.dtype:
    return np.min_scalar_type(edges.shape[1] - 1)


def _pack_blocks(edges: np.ndarray, batches: Batches) -> Batches:
    """Bin a partition and split it into evenly sized blocks, regardless of input batch size."""
    parts = []
    for batch in filter(len, batches):
        inputs = input_matrix(batch["inputs"])
        labels = np.asarray(batch["label"])
        if not (np.isfinite(inputs).all() and np.isfinite(labels).all()):
            raise ValueError("The inputs and labels of trees must be finite.")
        bins = np.array(list(map(np.searchsorted, edges, inputs.T)), _bin_dtype(edges))
        parts.append((bins, labels.copy()))
    if not parts:
        return

    bins, labels = map(np.hstack, zip(*parts))
    num_blocks = math.ceil(len(labels) / _ROWS_PER_BLOCK)
    for block in zip(
        np.array_split(bins, num_blocks, axis=1), np.array_split(labels, num_blocks)
    ):
        yield pa.record_batch([[part.tobytes()] for part in block], ["bins", "labels"])


def _unpack_block(edges: np.ndarray, packed: Row) -> Block:
    bins = np.frombuffer(packed.bins, _bin_dtype(edges)).reshape(len(edges), -1)
    return Block(packed.number, bins, np.frombuffer(packed.labels))
