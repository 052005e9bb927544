"""Regression models trained on windows.

Each estimator takes a DataFrame with ``country``, ``year``, ``features`` (a window) and ``target``
columns, and returns a model whose ``predict`` method adds a ``predicted`` column.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Model
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    element_at,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from panelcast.columns import KEYS
from panelcast.errors import NoDataError
from panelcast.models.training import (
    ML_COLUMNS,
    count_examples,
    to_labelled_examples,
    repartition_for_training,
    predict,
)
from panelcast.models.trees import Boosting, Forest
from panelcast.session import checkpoint

# Shrink each country's offset as if it had this many additional windows with zero residual.
_OFFSET_PRIOR_WINDOWS = 5

# Small L2 penalty that keeps the pooled fit stable when there are few windows.
_POOLED_RIDGE = 1e-4

# Lower bound on absolute residuals in median regression, which keeps the weights finite.
_SMALL_ERROR = 1e-2

# A log-scaled value further than this from the median of the last three is an isolated spike.
_SPIKE_THRESHOLD = 0.5


class WindowModel(Protocol):
    """Interface of the fitted model returned by every estimator."""

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to the windows."""


class NullModel:
    """Placeholder model used when there is no training data and no forecast is required."""

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add a null ``predicted`` column."""
        return windows.withColumn("predicted", lit(None).cast("double"))


@dataclass(frozen=True)
class FlatModel:
    """A Spark ML regressor that takes each window as a flattened feature vector."""

    model: Model

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to the windows."""
        return predict(self.model, windows, flatten("features"))


def fit_linear(train: DataFrame, ridge: float = 0.0) -> FlatModel:
    """Fit least squares with an intercept, building the normal equations in a single pass.

    The iteration settings matter only for collinear inputs, which Spark solves iteratively.
    """
    if train.isEmpty():
        raise NoDataError("There are no training windows to fit a model on.")
    regression = LinearRegression(
        solver="normal", regParam=ridge, maxIter=10_000, tol=1e-14, **ML_COLUMNS
    )
    return FlatModel(regression.fit(_flatten_examples(train)))


def fit_median_regression(train: DataFrame, num_iterations: int = 5) -> FlatModel:
    """Minimise absolute error using iteratively reweighted least squares (IRLS).

    This is robust to outliers such as data entry errors. The first iteration starts from a
    prediction of zero, which suits differenced targets.
    """
    count_examples(train, "windows")
    regression = LinearRegression(
        solver="normal", regParam=_POOLED_RIDGE, weightCol="_weight", **ML_COLUMNS
    )
    examples = _flatten_examples(train)
    abs_error = F.abs(col(ML_COLUMNS["labelCol"]) - col("predicted"))
    scored = examples.withColumn("predicted", lit(0.0))
    for _ in range(num_iterations):
        weighted = scored.withColumn(
            "_weight", 1 / greatest(abs_error, lit(_SMALL_ERROR))
        )
        model = regression.fit(weighted.drop("predicted"))
        scored = model.transform(examples)
    return FlatModel(model)


def fit_trees(train: DataFrame, ensemble: Forest | Boosting) -> FlatModel:
    """Fit a random forest or gradient-boosted trees."""
    return FlatModel(ensemble.fit(_prepare_tree_examples(train)))


def fit_trees_with_early_stopping(
    train: DataFrame, validation: DataFrame, boosting: Boosting
) -> tuple[FlatModel, list[float]]:
    """Fit boosted trees with early stopping; return the model and per-iteration validation errors.

    If there are no validation windows, early stopping is skipped and all trees are fitted.
    """
    if validation.isEmpty():
        return fit_trees(train, boosting), []
    model, errors = boosting.fit_until_stale(
        _prepare_tree_examples(train), _flatten_examples(validation)
    )
    return FlatModel(model), errors


def _flatten_examples(windows: DataFrame) -> DataFrame:
    return to_labelled_examples(windows, flatten("features"), col("target"))


def _prepare_tree_examples(train: DataFrame) -> DataFrame:
    windows = train.select(*KEYS, "features", "target")
    return _flatten_examples(
        repartition_for_training(windows, count_examples(windows, "windows"))
    )


@dataclass(frozen=True)
class CountryRegression:
    """A pooled linear model with a per-country offset.

    The offsets replace one-hot encoding. They are stored in a DataFrame keyed by ``country_id``,
    so the model sent to each task does not grow with the number of countries.
    """

    pooled: FlatModel
    offsets: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> "CountryRegression":
        """Fit the pooled model, then use each country's shrunken mean residual as its offset."""
        pooled = fit_linear(train, _POOLED_RIDGE)
        residual = col("target") - col("predicted")
        offset = F.sum(residual) / (count("*") + _OFFSET_PRIOR_WINDOWS)
        offsets = (
            pooled.predict(train).groupBy("country_id").agg(offset.alias("_offset"))
        )
        return cls(pooled, checkpoint(offsets))

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Countries with no training windows get a zero offset."""
        joined = self.pooled.predict(windows).join(self.offsets, "country_id", "left")
        adjusted = col("predicted") + coalesce("_offset", lit(0.0))
        return joined.withColumn("predicted", adjusted).drop("_offset")


def difference_windows(windows: DataFrame, target_index: int) -> DataFrame:
    """Difference the windows so that models learn changes, as trees cannot extrapolate levels.

    ``anchor`` is the latest value at ``target_index``, or the median of the last three if the
    latest is an isolated spike, and is subtracted from ``target``. The latest row of ``features``
    keeps its levels and is subtracted from the earlier rows.
    """
    latest_row = element_at("features", -1)
    recent = transform(F.slice("features", -3, 3), lambda row: row[target_index])
    differences = transform(
        F.slice("features", 1, size("features") - 1),
        lambda row: zip_with(row, latest_row, lambda value, latest: value - latest),
    )
    last = latest_row[target_index]
    median = sort_array(recent)[1]
    anchor = when(F.abs(last - median) > _SPIKE_THRESHOLD, median).otherwise(last)
    return windows.withColumn("anchor", anchor).withColumns(
        {
            "features": array_append(differences, latest_row),
            "target": col("target") - col("anchor"),
        }
    )
