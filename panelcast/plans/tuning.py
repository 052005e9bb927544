"""Grid search over forecast hyperparameters in two passes over the panel.

Every linear model in the grid uses a subset of the same lagged metrics. Spark computes their Gram
matrices once; each model's coefficients and errors are then derived from small submatrices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    row_number,
)

from panelcast.columns import FORECAST_TARGETS, METRICS, get_predictors
from panelcast.functions.literals import create_local_df
from panelcast.functions.series import BY_COUNTRY
from panelcast.hints import ensure_min_parallelism
from panelcast.models.selection import Thresholds, screen_features
from panelcast.operators.moments import Covariation
from panelcast.operators.splits import THREE_WAY_SPLIT
from panelcast.sources.panel import read_signed_log_rows
from panelcast.tasks import sum_over_batches

_HYPERPARAMETERS = ("window_size", "variance_threshold", "correlation_threshold")
_TRIALS_SCHEMA = (
    "target string, window_size int, variance_threshold double, correlation_threshold double, "
    "features array<string>, train_count bigint, val_rmse double, test_rmse double"
)


def tune_forecast_settings(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = FORECAST_TARGETS,
    window_sizes: Sequence[int] = (3, 5, 7),
    min_variances: Sequence[float] = (0.01, 0.1),
    max_correlations: Sequence[float] = (0.9, 0.95),
) -> DataFrame:
    """Grid-search linear forecasts and flag the best trial per target by validation RMSE.

    Each model uses lags of the target and of the features that pass both thresholds, all
    signed-log transformed. All trials are evaluated on the same rows: those with enough history
    for the largest window. Ties go to the smaller hyperparameter values.
    """
    panel_df = read_signed_log_rows(spark, data_dir)
    moments = Covariation.fit(
        ensure_min_parallelism(THREE_WAY_SPLIT.train(panel_df)), METRICS
    )
    gram_matrices = _ProductSums.measure(
        THREE_WAY_SPLIT.label(panel_df), window_sizes, moments
    )

    trials, result_cache = [], {}
    for target, window_size, *thresholds in product(
        targets, window_sizes, min_variances, max_correlations
    ):
        features = screen_features(
            moments, get_predictors(target), Thresholds(*thresholds)
        ).selected
        if (model_key := (target, window_size, *features)) not in result_cache:
            result_cache[model_key] = gram_matrices.try_model(
                target, window_size, features
            )
        trials.append(
            (
                target,
                window_size,
                *map(float, thresholds),
                features,
                *result_cache[model_key],
            )
        )

    rank_window = Window.partitionBy("target").orderBy(
        asc_nulls_last("val_rmse"), *_HYPERPARAMETERS
    )
    is_best = (row_number().over(rank_window) == 1) & isnotnull("val_rmse")
    return create_local_df(spark, trials, _TRIALS_SCHEMA).withColumn("best", is_best)


@dataclass(frozen=True)
class _ProductSums:
    """Gram matrices of the intercept, current metrics and lagged metrics, in ascending lag order."""

    train: dict[int, np.ndarray]
    validation: np.ndarray
    test: np.ndarray

    @classmethod
    def measure(
        cls, df: DataFrame, window_sizes: Sequence[int], moments: Covariation
    ) -> "_ProductSums":
        """Compute the Gram matrices in one pass, centring the metrics for numerical stability."""
        max_lag = max(window_sizes)
        window_spec = BY_COUNTRY.oldest_first()
        centred = [col(name) - mean for name, mean in moments.means.fillna(0).items()]
        zero_padding = array_repeat(lit(0.0), len(METRICS))
        timesteps = [
            coalesce(F.lag("step", n).over(window_spec), zero_padding)
            for n in range(max_lag + 1)
        ]
        examples_df = df.withColumn("step", array(*centred)).select(
            concat(array(lit(1.0)), *timesteps).alias("values"),
            "split",
            (row_number().over(window_spec) - 1).alias("before"),
        )
        subsets = [
            *product(["train"], window_sizes),
            ("val", max_lag),
            ("test", max_lag),
        ]
        width = 1 + len(timesteps) * len(METRICS)

        def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
            values = batch["values"].flatten().to_numpy().reshape(-1, width)
            split = np.asarray(batch["split"])
            prior_rows = np.asarray(batch["before"])
            matrices = (
                values[(split == name) & (prior_rows >= min_rows)]
                for name, min_rows in subsets
            )
            return np.array([matrix.T @ matrix for matrix in matrices])

        *train, validation, test = sum_over_batches(
            examples_df, compute_gram_matrices, (len(subsets), width, width)
        )
        return cls(dict(zip(window_sizes, train)), validation, test)

    def try_model(
        self, target: str, window_size: int, features: Sequence[str]
    ) -> tuple[int, float | None, float | None]:
        """Fit by least squares and return the training row count, validation RMSE and test RMSE."""

        def get_column_index(metric: str, lag: int) -> int:
            return 1 + lag * len(METRICS) + METRICS.index(metric)

        metric_lags = product([*features, target], range(1, window_size + 1))
        x_idx = [0, *(get_column_index(*pair) for pair in metric_lags)]
        y_idx = get_column_index(target, 0)
        train_gram = self.train[window_size]
        residual_coefs = np.zeros(len(train_gram))
        residual_coefs[y_idx] = -1
        residual_coefs[x_idx] = np.linalg.lstsq(
            train_gram[np.ix_(x_idx, x_idx)], train_gram[x_idx, y_idx]
        )[0]

        def compute_rmse(gram: np.ndarray) -> float | None:
            if not train_gram[0, 0] or not gram[0, 0]:
                return None
            return float(
                np.sqrt(max(residual_coefs @ gram @ residual_coefs, 0) / gram[0, 0])
            )

        return (
            round(train_gram[0, 0]),
            compute_rmse(self.validation),
            compute_rmse(self.test),
        )
