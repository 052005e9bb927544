"""Tree ensemble configuration, gain-based feature importance and early stopping."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from random import Random

import numpy as np
from pyspark.ml import Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, var_pop

from panelcast.models.binned import binned
from panelcast.models.binned_trees import TreeEnsembleModel, boost, grow_forest
from panelcast.models.training import (
    ML_COLUMNS,
    find_best_iteration,
    fits_at_once,
    is_large,
    to_labelled_examples,
)
from panelcast.session import run_concurrently

# Early stopping tries these fractions of the trees in turn, costing at most 44% over one full fit.
_BUDGET_FRACTIONS = (1 / 9, 1 / 3, 1)

# Trees per sub-forest and histogram memory (MB) per pass when fitting a forest on large inputs.
_TREES_PER_PART = 25
_HISTOGRAM_MB = 8

# Minimum row count for training on binned columns. Smaller inputs use Spark ML.
_BINNED_FROM_ROWS = 300_000


class CompositeForestModel(Model):
    """Averages all trees across sub-forests (``parts``) that were fitted on the same data."""

    def __init__(self, parts: Sequence[RandomForestRegressionModel]):
        super().__init__()
        self.parts = parts

    def _transform(self, df: DataFrame) -> DataFrame:
        prediction_col = ML_COLUMNS["predictionCol"]
        tree_counts = {
            f"_part{i}": part.getNumTrees for i, part in enumerate(self.parts)
        }
        for name, part in zip(tree_counts, self.parts):
            df = part.transform(df).withColumnRenamed(prediction_col, name)
        total = sum(col(name) * num_trees for name, num_trees in tree_counts.items())
        return df.withColumn(prediction_col, total / sum(tree_counts.values())).drop(
            *tree_counts
        )


@dataclass(frozen=True)
class Forest:
    """A random forest. The default bin count is enough to separate every year in a panel."""

    trees: int = 150
    depth: int = 8
    bins: int = 64
    min_leaf: int = 1
    seed: int = 42

    def fit(
        self, examples: DataFrame
    ) -> RandomForestRegressionModel | CompositeForestModel | TreeEnsembleModel:
        """Fit on ``to_labelled_examples`` output that has been repartitioned for training.

        Spark stores a count per row and tree, and passes each row through all trees before the
        next, which exhausts first the CPU cache and then executor memory. Large inputs are
        therefore fitted as small sub-forests, and the largest on binned columns. Every tree
        samples from all rows.
        """
        if self.depth and (num_rows := _count_rows_for_binning(examples)):
            with binned(examples, num_rows, self.bins, self.seed) as dataset:
                return grow_forest(
                    dataset, self.trees, self.depth, self.min_leaf, self.seed
                )
        if self.trees <= _TREES_PER_PART or not is_large(examples):
            return self._fit(examples)
        jobs = [
            partial(part._fit, examples, maxMemoryInMB=_HISTOGRAM_MB)
            for part in self._parts()
        ]
        return CompositeForestModel(
            run_concurrently(examples.sparkSession, jobs, fits_at_once(examples))
        )

    def _parts(self) -> list["Forest"]:
        """Split the trees into sub-forests, each with its own seed derived from this forest's."""
        num_parts = math.ceil(self.trees / _TREES_PER_PART)
        rng = Random(self.seed)
        sizes = [len(range(start, self.trees, num_parts)) for start in range(num_parts)]
        return [replace(self, trees=size, seed=rng.getrandbits(31)) for size in sizes]

    def _fit(self, examples: DataFrame, **params: int) -> RandomForestRegressionModel:
        forest = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            **ML_COLUMNS,
            **params,
        )
        return (
            forest.setMinInstancesPerNode(self.min_leaf)
            .setSeed(self.seed)
            .fit(examples)
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss.

    Monetary values are so skewed that, with too few bins, the top bin holds most of the variance.
    """

    trees: int = 200
    depth: int = 5
    rate: float = 0.05
    bins: int = 128
    min_leaf: int = 1
    seed: int = 42

    def fit(self, examples: DataFrame) -> GBTRegressionModel | TreeEnsembleModel:
        """Fit on ``to_labelled_examples`` output that has been repartitioned for training."""
        if self.depth and (num_rows := _count_rows_for_binning(examples)):
            with binned(examples, num_rows, self.bins, self.seed) as dataset:
                return boost(dataset, self.trees, self.depth, self.min_leaf, self.rate)
        booster = GBTRegressor(
            maxIter=self.trees, maxDepth=self.depth, maxBins=self.bins, **ML_COLUMNS
        )
        booster.setMinInstancesPerNode(self.min_leaf)
        return booster.setStepSize(self.rate).setSeed(self.seed).fit(examples)

    def shares(
        self, df: DataFrame, features: Sequence[str], target: str
    ) -> dict[str, float]:
        """Fit on data repartitioned for training and return normalised gain importances."""
        examples = to_labelled_examples(df, array(*features), col(target))
        return dict(zip(features, gain_importances(self.fit(examples), examples)))

    @contextmanager
    def refitting(
        self, df: DataFrame, features: Sequence[str], target: str
    ) -> Iterator[Callable[[Collection[str]], dict[str, float]]]:
        """Yield a function that recomputes ``shares`` with the given features excluded.

        Each call must also exclude the features excluded by the previous call. Large inputs are
        binned once for all fits, and trees that would not change are reused.
        """
        if not (self.depth and (num_rows := _count_rows_for_binning(df))):
            yield lambda dropped: self.shares(
                df, [n for n in features if n not in dropped], target
            )
            return

        examples = to_labelled_examples(df, array(*features), col(target))
        with binned(examples, num_rows, self.bins, self.seed) as dataset:
            refit = partial(
                boost, dataset, self.trees, self.depth, self.min_leaf, self.rate
            )
            model = TreeEnsembleModel([], dataset.edges)

            def importances_without(dropped: Collection[str]) -> dict[str, float]:
                nonlocal model
                model = refit(
                    [i for i, name in enumerate(features) if name in dropped],
                    model.trees,
                )
                scores = zip(features, gain_importances(model, examples))
                return {name: score for name, score in scores if name not in dropped}

            yield importances_without

    def fit_until_stale(
        self, examples: DataFrame, validation: DataFrame, patience: int = 5
    ) -> tuple[GBTRegressionModel | TreeEnsembleModel, list[float]]:
        """Add trees until ``patience`` consecutive trees fail to reduce the validation error.

        Returns the best model and the validation MSE after each iteration. Spark's built-in early
        stopping has no patience setting, and a fit cannot be resumed. However, a longer fit starts
        with the same trees as a shorter one, so the tree budget is increased until early stopping
        triggers. If the error is still strictly decreasing, the next fit uses the full budget.
        """
        errors: list[float] = []
        for budget in sorted(
            {math.ceil(self.trees * fraction) for fraction in _BUDGET_FRACTIONS}
        ):
            if (
                budget < self.trees
                and len(errors) > patience
                and (np.diff(errors) < 0).all()
            ):
                continue
            model = replace(self, trees=budget).fit(examples)
            errors = _staged_mse(model, validation)
            best = find_best_iteration(errors, patience)
            if best + patience <= budget:
                break
        return (
            _first_trees(model, best, examples.sparkSession),
            errors[: best + patience],
        )


def gain_importances(
    model: GBTRegressionModel | TreeEnsembleModel, examples: DataFrame
) -> list[float]:
    """Return each feature's normalised split gain on the training set, or all zeros if no splits.

    Each tree is weighted by how much it reduces the error. Spark's ``featureImportances`` ignores
    the shrinkage applied to every tree after the first, so it overweights the noise fitted by
    later trees by a factor of 20.
    """
    if isinstance(model, TreeEnsembleModel):
        scores = model.gains()
    else:
        (variance,) = examples.agg(var_pop(ML_COLUMNS["labelCol"])).first()
        gains = -np.diff([variance, *_staged_mse(model, examples)])
        scores = gains.clip(min=0) @ [
            tree.featureImportances.toArray() for tree in model.trees
        ]
    return (scores / (scores.sum() or 1.0)).tolist()


def _count_rows_for_binning(examples: DataFrame) -> int:
    """Return the row count of repartitioned data if it is large enough to bin, otherwise 0."""
    num_rows = examples.count() if is_large(examples) else 0
    return num_rows if num_rows >= _BINNED_FROM_ROWS else 0


def _staged_mse(
    model: GBTRegressionModel | TreeEnsembleModel, examples: DataFrame
) -> list[float]:
    """Return the mean squared error after each boosting iteration."""
    if isinstance(model, TreeEnsembleModel):
        return model.errors(examples)
    return list(model.evaluateEachIteration(examples, "squared"))


def _first_trees(
    model: GBTRegressionModel | TreeEnsembleModel, num_trees: int, spark: SparkSession
) -> GBTRegressionModel | TreeEnsembleModel:
    """Truncate the model to ``num_trees`` trees. Spark ML has this constructor only on the JVM."""
    if isinstance(model, TreeEnsembleModel):
        return TreeEnsembleModel(model.trees[:num_trees], model.edges)
    java_model = model._java_obj
    java_truncated = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        model.uid, java_model.trees()[:num_trees], java_model.treeWeights()[:num_trees]
    )
    truncated = GBTRegressionModel(java_truncated).setFeaturesCol(
        model.getFeaturesCol()
    )
    return truncated.setPredictionCol(model.getPredictionCol())
