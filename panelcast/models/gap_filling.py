"""Impute a column's missing values with a random forest trained on the other columns."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from panelcast.functions.scalars import all_not_null, clamp, signed_exp, signed_log
from panelcast.models.training import (
    to_labelled_examples,
    split_and_repartition,
    predict,
)
from panelcast.models.trees import Forest
from panelcast.operators.moments import collect_moments
from panelcast.operators.reshape import numeric_columns
from panelcast.reporting import report
from panelcast.session import checkpoint

# Replaces null features. It is below every real value, so a tree can split off missing values.
_MISSING_SENTINEL = -1e300


@dataclass(frozen=True)
class ForestEstimator:
    """Predicts one column from ``inputs``, clamped to the range of its observed values."""

    model: Model
    inputs: Sequence[str]
    known_range: tuple[float, float]
    logarithmic: bool

    @classmethod
    def fit(
        cls,
        panel: DataFrame,
        target: str,
        known_range: tuple[float, float],
        forest: Forest = Forest(),
        logarithmic: bool = False,
    ) -> "ForestEstimator":
        """Fit on pre-partitioned rows with a non-null ``target``, using all other numeric columns.

        Set ``logarithmic`` for monetary targets, or the largest economies dominate every split.
        """
        inputs = numeric_columns(panel, exclude=[target])
        label = signed_log(target) if logarithmic else col(target)
        examples = to_labelled_examples(
            panel.dropna(subset=target), _input_array(inputs), label
        )
        return cls(forest.fit(examples), inputs, known_range, logarithmic)

    def estimate(self, panel: DataFrame) -> DataFrame:
        """Add an ``estimate`` column with the prediction on the target's original scale."""
        prediction = signed_exp("predicted") if self.logarithmic else col("predicted")
        df = predict(self.model, panel, _input_array(self.inputs))
        return df.withColumn("estimate", clamp(prediction, *self.known_range)).drop(
            "predicted"
        )


def _input_array(columns: Sequence[str]) -> Column:
    sentinel = lit(_MISSING_SENTINEL)
    return array(*[coalesce(column, sentinel) for column in columns])


def impute_with_forests(
    panel: DataFrame,
    targets: Sequence[str],
    forest: Forest = Forest(),
    logarithmic: Collection[str] = (),
) -> DataFrame:
    """Impute the targets sequentially, so each forest uses the values imputed before it.

    Targets with no nulls, or only nulls, are skipped. The data is repartitioned once for all
    targets, and only incomplete rows are predicted and rewritten for each one.
    """
    panel = checkpoint(panel)
    complete_df, incomplete_df = split_and_repartition(panel, all_not_null(targets))

    imputed_counts = {}
    for target, stats in collect_moments(panel, targets).items():
        if stats.value_count == stats.row_count:
            continue
        estimator = ForestEstimator.fit(
            complete_df.unionByName(incomplete_df),
            target,
            (stats.min_value, stats.max_value),
            forest,
            target in logarithmic,
        )
        imputed_df = estimator.estimate(incomplete_df).withColumn(
            target, coalesce(target, "estimate")
        )
        incomplete_df = checkpoint(imputed_df.drop("estimate"))
        imputed_counts[target] = stats.row_count - stats.value_count

    report("forest_fills", cells=imputed_counts)
    return complete_df.unionByName(incomplete_df)
