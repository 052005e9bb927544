"""Distributed histogram-based random forests and gradient-boosted trees for large tables.

The algorithm follows Spark ML: one job per tree level aggregates rows by node, feature and bin,
and each node takes the split that most reduces the squared error. Here tasks run vectorized over
byte columns instead of row by row, using far less time and memory. Histograms are built only for
the smaller child of each node; its sibling's are derived by subtraction from the parent's.

Totals are stored as complex numbers, so that one addition updates both the row count (the real
part) and the label sum (the imaginary part).
"""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, takewhile
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.sql import DataFrame

from panelcast.models.binned import BinnedRows, Block, to_array_examples, input_matrix
from panelcast.models.training import INPUT_ARRAY, ML_COLUMNS
from panelcast.tasks import expect_short_tasks, apply_batch_udf, sum_over_batches

# Number of forest trees trained per job, which bounds each task's histogram memory.
_TREES_PER_BATCH = 50

# Residuals are updated incrementally, but recomputed after this many trees to keep lineage short.
_MAX_LINEAGE_LENGTH = 25

# Maximum number of task histograms merged by a single reducer.
_FAN_IN = 32

# Two features share a joint histogram if it has at most this many cells, which fit in CPU cache.
_MAX_PAIRED_CELLS = 2**14

# Rows aggregated per chunk, also sized to fit in CPU cache.
_ROWS_AT_ONCE = 2**15

# During prediction, this many top levels have few enough nodes for each to test a whole column.
_LEVELS_BY_COLUMN = 4

# Relative tolerance for tied gains. The first split wins a tie, regardless of rounding error.
_TIE_TOLERANCE = 1e-9

# Differences in means within this tolerance, relative to the mean label, count as rounding error.
_ROUNDING_TOLERANCE = 1e-10

# Lookup table from 16 random bits to a row's bootstrap count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_IN_BAG_THRESHOLD = int(np.searchsorted(_BOOTSTRAP_COUNTS, 1))

# Candidate split features for each node.
Candidates = dict[int, Sequence[int]]

# Totals for each node, of shape (features, bins).
Histograms = dict[int, np.ndarray]


class Split(NamedTuple):
    """Sends rows right if feature ``input`` is above ``bin``, reducing the error by ``gain``."""

    input: int
    bin: int
    gain: float


@dataclass(frozen=True)
class Tree:
    """A regression tree in which node 1 is the root and node n has children 2n and 2n + 1.

    ``offset`` is the mean that earlier trees have subtracted from the labels.
    """

    weight: float
    offset: float = 0.0
    splits: dict[int, Split] = field(default_factory=dict)
    totals: dict[int, complex] = field(default_factory=dict)

    def level(self, depth: int) -> list[int]:
        """Return the nodes at the given depth."""
        return [node for node in self.totals if node >> depth == 1] if depth else [1]

    def inputs(self) -> set[int]:
        """Return the indices of the features that the tree splits on."""
        return {split.input for split in self.splits.values()}

    def leaves(self) -> dict[int, float]:
        """Return each leaf's weighted contribution to the prediction."""
        leaf_totals = {
            node: total
            for node, total in self.totals.items()
            if node not in self.splits
        }
        return {
            node: self.weight * total.imag / total.real
            for node, total in leaf_totals.items()
        }

    def measured(self, depth: int) -> list[int]:
        """Return the nodes to aggregate at ``depth``: the root, or each pair's smaller sibling."""
        siblings = batched(self.level(depth), 2)
        return (
            [min(pair, key=lambda n: self.totals[n].real) for pair in siblings]
            if depth
            else [1]
        )

    def completed(
        self, depth: int, aggregated: np.ndarray, parents: Histograms
    ) -> Histograms:
        """Return all histograms of a level, deriving the missing siblings by subtraction."""
        by_node = dict(zip(self.measured(depth), aggregated))
        return by_node | {
            node ^ 1: parents[node // 2] - by_node[node] for node in by_node if depth
        }

    def places(self, bins: np.ndarray, nodes: Collection[int]) -> np.ndarray:
        """Return the 1-based position in ``nodes`` of the node each row reaches, or 0 for none.

        No node may descend from another. Each node's rows, and each bit of the result, are bitmaps.
        """
        position_by_node = {
            node: position for position, node in enumerate(nodes, start=1)
        }
        path_nodes = {
            node >> shift for node in nodes for shift in range(node.bit_length())
        }
        positions = np.zeros(bins.shape[1], np.min_scalar_type(len(nodes)))
        bitmaps = list(
            np.zeros((len(nodes).bit_length(), math.ceil(len(positions) / 8)), np.uint8)
        )
        stack = [(1, ~bitmaps[0])]
        while stack:
            node, mask = stack.pop()
            if node in position_by_node:
                for bit, bitmap in enumerate(bitmaps):
                    if position_by_node[node] >> bit & 1:
                        bitmap |= mask
            elif node in path_nodes:
                right = (
                    np.packbits(bins[self.splits[node].input] > self.splits[node].bin)
                    & mask
                )
                stack += [(2 * node, mask ^ right), (2 * node + 1, right)]
        for bitmap in reversed(bitmaps):
            positions += positions + np.unpackbits(bitmap, count=len(positions))
        return positions

    def grown(
        self, candidates: Candidates, histograms: Histograms, min_leaf: int
    ) -> "Tree":
        """Return a copy of the tree with each candidate node's best split applied, if any."""
        splits = dict(self.splits)
        totals = dict(self.totals)
        for node, inputs in candidates.items():
            left = histograms[node][inputs].cumsum(axis=1)
            right = left[:, -1:] - left
            total = totals.setdefault(node, complex(left[0, -1]))
            diff = left.imag / left.real.clip(1) - right.imag / right.real.clip(1)
            diff[
                abs(diff)
                <= _ROUNDING_TOLERANCE * abs(self.offset + total.imag / total.real)
            ] = 0
            gains = diff**2 * left.real * right.real / total.real
            gains[np.minimum(left.real, right.real) < min_leaf] = 0
            if (gain := float(gains.max())) > 0:
                best = np.unravel_index(
                    np.argmax(gains >= gain * (1 - _TIE_TOLERANCE)), gains.shape
                )
                splits[node] = Split(int(inputs[best[0]]), int(best[1]), gain)
                totals[2 * node], totals[2 * node + 1] = complex(left[best]), complex(
                    right[best]
                )
        return replace(self, splits=splits, totals=totals)


class TreeEnsembleModel(Model):
    """Predicts the weighted sum of ``trees`` trained on features binned by ``edges``."""

    def __init__(self, trees: Sequence[Tree], edges: np.ndarray):
        super().__init__()
        self.trees, self.edges = trees, edges

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named to match Spark ML's ensemble API."""
        return len(self.trees)

    def gains(self) -> np.ndarray:
        """Return each feature's total reduction in training error, for boosted trees."""
        feature_gains = np.zeros(len(self.edges))
        for tree in self.trees:
            for split in tree.splits.values():
                feature_gains[split.input] += (
                    max(tree.weight * (2 - tree.weight), 0) * split.gain
                )
        return feature_gains

    def errors(self, examples: DataFrame) -> list[float]:
        """Return the mean squared error on labelled ``examples`` after each tree."""
        tables = self._tables()

        def sum_squared_errors(batch: pa.RecordBatch) -> np.ndarray:
            residuals = np.array(batch["label"])
            sums = [len(batch)]
            for contribution in _iter_tree_contributions(tables, batch["inputs"]):
                residuals -= contribution
                sums.append(np.square(residuals).sum())
            return np.array(sums)

        sums = sum_over_batches(
            to_array_examples(examples), sum_squared_errors, (len(tables) + 1,)
        )
        return (sums[1:] / sums[0]).tolist()

    def _transform(self, rows: DataFrame) -> DataFrame:
        tables = self._tables()
        predicted = apply_batch_udf(
            lambda batch: sum(_iter_tree_contributions(tables, batch)),
            "double",
            INPUT_ARRAY,
        )
        return rows.withColumn(ML_COLUMNS["predictionCol"], predicted)

    def _tables(self) -> list[tuple[np.ndarray, ...]]:
        """Flatten each tree into arrays of split features, thresholds and leaf values.

        Rows that reach a leaf above the last level continue down its leftmost path.
        """
        tables = []
        for tree in self.trees:
            num_levels = max(tree.totals).bit_length()
            width = 2 ** (num_levels - 1)
            inputs = np.zeros(width, np.intp)
            edges = np.full(width, np.inf)
            for node, split in tree.splits.items():
                inputs[node], edges[node] = (
                    split.input,
                    self.edges[split.input, split.bin],
                )
            values = np.zeros(width)
            for node, value in tree.leaves().items():
                values[(node << num_levels - node.bit_length()) - width] = value
            tables.append((inputs, edges, values))
        return tables


def _iter_tree_contributions(
    tables: Sequence[tuple[np.ndarray, ...]], arrays: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the predictions for a batch of feature arrays.

    In the top levels each node tests a whole column. Deeper, each row looks up its node's split.
    """
    columns = np.ascontiguousarray(input_matrix(arrays).T)
    flattened = columns.ravel()
    rows = np.arange(len(arrays))
    for inputs, edges, values in tables:
        depth = len(values).bit_length() - 1
        nodes = np.ones(len(rows), np.uint8)
        for level in range(min(depth, _LEVELS_BY_COLUMN)):
            right = np.zeros(len(rows), bool)
            for node in range(1 << level, 2 << level):
                right |= (nodes == node) & (columns[inputs[node]] > edges[node])
            nodes += nodes + right

        nodes = nodes.astype(np.intp)
        offsets = inputs * len(rows)
        for _ in range(_LEVELS_BY_COLUMN, depth):
            right = _take(flattened, rows + _take(offsets, nodes)) > _take(edges, nodes)
            nodes += nodes
            nodes += right
        yield _take(values, nodes - len(values))


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at in-range ``indices``. Wrap mode only serves to skip the bounds check."""
    return values.take(indices, mode="wrap")


def grow_forest(
    rows: BinnedRows, trees: int, depth: int, min_leaf: int, seed: int
) -> TreeEnsembleModel:
    """Fit a random forest with a bootstrap sample per tree and a third of the features per node."""
    forest: list[Tree] = []
    for tree_ids in batched(range(trees), _TREES_PER_BATCH):
        empty_trees = dict.fromkeys(tree_ids, Tree(1 / trees))
        forest += _grow_tree_batch(rows, empty_trees, depth, min_leaf, seed % 2**64)
    return TreeEnsembleModel(forest, rows.edges)


def _grow_tree_batch(
    rows: BinnedRows, forest: dict[int, Tree], depth: int, min_leaf: int, seed: int
) -> list[Tree]:
    """Grow a batch of trees level by level.

    Histograms are shuffled by tree id and stay on the executors; only trees are collected.
    """
    num_partitions = min(len(forest), rows.blocks.getNumPartitions())
    cached: list[RDD] = []
    try:
        for level in range(depth):
            active = {
                tree_id: tree for tree_id, tree in forest.items() if tree.level(level)
            }
            if not active:
                break
            aggregate = partial(
                _compute_forest_histograms, active, level, rows.edges.shape, seed
            )
            summed = rows.blocks.mapPartitions(aggregate).reduceByKey(
                add, num_partitions
            )
            if cached:
                joined = summed.join(cached[-1], num_partitions)
            else:
                joined = summed.map(
                    partial(_init_root_state, active), preservesPartitioning=True
                )
            state = joined.map(
                partial(_split_level, level, min_leaf, seed), preservesPartitioning=True
            )
            cached.append(state.persist(StorageLevel.MEMORY_AND_DISK))
            forest = forest | state.mapValues(itemgetter(0)).collectAsMap()
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for state in cached:
            state.unpersist()
    return list(forest.values())


def _compute_forest_histograms(
    forest: dict[int, Tree],
    level: int,
    shape: tuple[int, int],
    seed: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    nodes = {tree_id: tree.measured(level) for tree_id, tree in forest.items()}
    builder = _HistogramBuilder(blocks, shape, max(map(len, nodes.values())))
    for tree_id, tree in forest.items():
        yield tree_id, builder.histograms(tree, nodes[tree_id], [seed, tree_id, 1])


def _init_root_state(forest: dict[int, Tree], summed: tuple[int, np.ndarray]) -> tuple:
    tree_id, aggregated = summed
    return tree_id, (aggregated, (forest[tree_id], {}))


def _split_level(level: int, min_leaf: int, seed: int, joined: tuple) -> tuple:
    """Grow a tree by one level. Return it, keyed by id, with the next level's parent histograms."""
    tree_id, (aggregated, (tree, parents)) = joined
    nodes = tree.level(level)
    num_features = aggregated.shape[1]
    sort_keys = np.random.default_rng([seed, tree_id, 0, level]).random(
        (len(nodes), num_features)
    )
    candidates = dict(zip(nodes, sort_keys.argsort()[:, : math.ceil(num_features / 3)]))
    histograms = tree.completed(level, aggregated, parents)
    return tree_id, (tree.grown(candidates, histograms, min_leaf), histograms)


def boost(
    rows: BinnedRows,
    trees: int,
    depth: int,
    min_leaf: int,
    rate: float,
    without: Collection[int] = (),
    earlier: Sequence[Tree] = (),
) -> TreeEnsembleModel:
    """Fit gradient-boosted trees, excluding the features in ``without``.

    As in Spark ML, the first tree has full weight and the others fit twice the residual.

    ``earlier`` provides a warm start from a fit that differed only in excluding fewer features.
    Its trees are reused until one splits on an excluded feature, as refitting would reproduce them.
    """
    inputs = [index for index in range(len(rows.edges)) if index not in without]
    fitted = list(takewhile(lambda tree: tree.inputs().isdisjoint(without), earlier))
    fitted = fitted or [_grow_alone(rows, Tree(1.0), inputs, depth, min_leaf)]
    empty_tree = Tree(
        2 * rate, offset=fitted[0].totals[1].imag / fitted[0].totals[1].real
    )
    cached: list[RDD] = []
    try:
        while len(fitted) < trees:
            recompute = not cached or len(fitted) % _MAX_LINEAGE_LENGTH == 0
            source, unapplied = (
                (rows.blocks, fitted[:]) if recompute else (cached[-1], fitted[-1:])
            )
            residuals = source.map(partial(_compute_residuals, unapplied))
            cached.append(residuals.persist(StorageLevel.MEMORY_AND_DISK))
            residual_rows = replace(rows, blocks=residuals)
            fitted.append(
                _grow_alone(residual_rows, empty_tree, inputs, depth, min_leaf)
            )
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for residuals in cached:
            residuals.unpersist()
    return TreeEnsembleModel(fitted, rows.edges)


def _grow_alone(
    rows: BinnedRows, tree: Tree, inputs: list[int], depth: int, min_leaf: int
) -> Tree:
    reduce_depth = max(1, math.ceil(math.log(rows.blocks.getNumPartitions(), _FAN_IN)))
    histograms: Histograms = {}
    for level in range(depth):
        if not (nodes := tree.level(level)):
            break
        partials = rows.blocks.mapPartitions(
            partial(_compute_tree_histograms, tree, level, rows.edges.shape)
        )
        histograms = tree.completed(
            level, partials.treeReduce(add, reduce_depth), histograms
        )
        tree = tree.grown(dict.fromkeys(nodes, inputs), histograms, min_leaf)
    return tree


def _compute_tree_histograms(
    tree: Tree, level: int, shape: tuple[int, int], blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    expect_short_tasks()
    nodes = tree.measured(level)
    yield _HistogramBuilder(blocks, shape, len(nodes)).histograms(tree, nodes)


class _HistogramBuilder:
    """Builds histograms from a task's blocks for up to ``max_nodes`` nodes at a time.

    With few nodes, features are paired so that each row needs one update to a joint 2D histogram.
    The two per-feature histograms are then its marginal sums.
    """

    def __init__(self, blocks: Iterable[Block], shape: tuple[int, int], max_nodes: int):
        self.inputs, self.bins = shape
        self.paired = max_nodes * self.bins**2 <= _MAX_PAIRED_CELLS
        self.blocks = [(block, self._columns(block.bins)) for block in blocks]

    def _columns(self, bins: np.ndarray) -> np.ndarray:
        if not self.paired:
            return bins
        pairs = np.multiply(bins[::2], self.bins, dtype=np.uint16)
        pairs[: self.inputs // 2] += bins[1::2]
        return pairs

    def histograms(
        self, tree: Tree, nodes: Sequence[int], seed: Sequence[int] = ()
    ) -> np.ndarray:
        """Return totals by node, feature and bin, bootstrap-weighted if a ``seed`` is given."""
        group_size = 2 if self.paired else 1
        cells = self.bins**group_size
        sums = np.zeros(
            (math.ceil(self.inputs / group_size), len(nodes) * cells), complex
        )
        for block, columns in self.blocks:
            positions = tree.places(block.bins, nodes)
            for rows, totals in _iter_sampled_rows(block, positions > 0, seed):
                offsets = (_take_rows(positions, rows) - 1).astype(
                    np.min_scalar_type(sums.shape[1])
                ) * cells
                for hist, column in zip(sums, columns):
                    np.add.at(
                        hist,
                        (offsets + _take_rows(column, rows)).astype(np.intp),
                        totals,
                    )

        sums = sums.reshape(len(sums), len(nodes), *[self.bins] * group_size)
        if self.paired:
            sums = np.stack([sums.sum(axis=3), sums.sum(axis=2)], axis=1)
        return (
            sums.reshape(-1, len(nodes), self.bins)[: self.inputs].swapaxes(0, 1).copy()
        )


def _iter_sampled_rows(
    block: Block, mask: np.ndarray, seed: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of the in-bag row indices selected by ``mask``, with their weighted totals."""
    if seed:
        bits = np.random.PCG64([*seed, block.number]).random_raw(
            math.ceil(len(mask) / 4)
        )
        draws = bits.view(np.uint16)[: len(mask)]
        mask = mask & (draws >= _IN_BAG_THRESHOLD)
    selected = np.flatnonzero(mask)
    for start in range(0, len(selected), _ROWS_AT_ONCE):
        rows = selected[start : start + _ROWS_AT_ONCE]
        weights = _BOOTSTRAP_COUNTS.take(_take_rows(draws, rows)) if seed else 1
        totals = np.empty(len(rows), complex)
        totals.real, totals.imag = weights, weights * _take_rows(block.labels, rows)
        yield rows, totals


def _take_rows(column: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the values at ascending row indices, as a zero-copy view if they are contiguous."""
    if rows[-1] - rows[0] < len(rows):
        return column[rows[0] : rows[-1] + 1]
    return _take(column, rows)


def _compute_residuals(trees: Sequence[Tree], block: Block) -> Block:
    """Return the block with the trees' predictions subtracted from its labels."""
    labels = block.labels
    for tree in trees:
        leaves = tree.leaves()
        labels = labels - np.take(
            [0.0, *leaves.values()], tree.places(block.bins, leaves)
        )
    return block._replace(labels=labels)
