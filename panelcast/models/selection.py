"""Feature selection by variance, correlation and gradient-boosted tree importance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.columns import KEYS
from panelcast.errors import NoDataError
from panelcast.models.training import count_examples, repartition_for_training
from panelcast.models.trees import Boosting
from panelcast.operators.moments import Covariation
from panelcast.operators.redundancy import (
    MAX_CORRELATION,
    MIN_VARIANCE,
    find_redundant_features,
)

MIN_IMPORTANCE = 0.001
MIN_IMPORTANCE_STRICT = 0.01

IMPORTANCE_TREES = Boosting(trees=200)
ELIMINATION_TREES = Boosting(trees=100)


@dataclass(frozen=True)
class Thresholds:
    """Feature selection thresholds. The minimums are exclusive and the maximum is inclusive."""

    min_variance: float = MIN_VARIANCE
    max_correlation: float = MAX_CORRELATION
    min_importance: float = MIN_IMPORTANCE


def importances(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    boosting: Boosting = IMPORTANCE_TREES,
) -> dict[str, float]:
    """Return normalised gain importances in descending order, breaking ties by feature name."""
    df = _prepare_training_columns(train, [*features, target], count_examples(train))
    return _sort_by_importance(boosting.shares(df, features, target))


def _prepare_training_columns(
    train: DataFrame, columns: Sequence[str], num_rows: int
) -> DataFrame:
    return repartition_for_training(
        train.select(*dict.fromkeys([*KEYS, *columns])), num_rows
    )


def _sort_by_importance(scores: dict[str, float]) -> dict[str, float]:
    return dict(sorted(scores.items(), key=lambda item: (-item[1], item[0])))


@dataclass(frozen=True)
class SelectionResult:
    """The selected features and the features dropped by each filter."""

    selected: list[str]
    low_variance: list[str]
    correlated: dict[str, str]
    unimportant: list[str]


def screen_features(
    moments: Covariation, candidates: Sequence[str], thresholds: Thresholds
) -> SelectionResult:
    """Filter by variance, then by correlation with earlier candidates, without scanning data."""
    low_var = [
        name
        for name in candidates
        if moments.variances[name] <= thresholds.min_variance
    ]
    varying = [name for name in candidates if name not in low_var]
    corr_matrix = moments.correlation.loc[varying, varying]
    correlated = (
        find_redundant_features(corr_matrix, thresholds.max_correlation)
        if varying
        else {}
    )
    return SelectionResult(
        [name for name in varying if name not in correlated], low_var, correlated, []
    )


def select_features(
    train: DataFrame,
    candidates: Sequence[str],
    target: str,
    boosting: Boosting = IMPORTANCE_TREES,
    thresholds: Thresholds = Thresholds(),
) -> tuple[SelectionResult, Covariation]:
    """Screen the candidates, filter them by importance, and return the result and the moments.

    ``train`` is scanned twice: once to compute the moments and once to repartition it for tree
    training. If the trees find no splits, the importance filter drops nothing.
    """
    moments = Covariation.fit_dense(train, [*candidates, target])
    screened = screen_features(moments, candidates, thresholds)
    if not (features := screened.selected):
        raise NoDataError("No candidate feature varies in the training rows.")

    df = _prepare_training_columns(train, [*features, target], moments.counts[target])
    scores = boosting.shares(df, features, target)
    selected = [
        name for name in features if scores[name] > thresholds.min_importance
    ] or features
    unimportant = [name for name in features if name not in selected]
    return (
        SelectionResult(
            selected, screened.low_variance, screened.correlated, unimportant
        ),
        moments,
    )


@dataclass(frozen=True)
class EliminationResult:
    """The removed features in elimination order, and the importances of the remaining ones."""

    removed: list[str]
    importances: dict[str, float]


def eliminate_features(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    boosting: Boosting = ELIMINATION_TREES,
    keep: int = 10,
) -> EliminationResult:
    """Run recursive feature elimination, one feature per refit, until at most ``keep`` remain."""
    df = _prepare_training_columns(train, [*features, target], count_examples(train))
    removed: list[str] = []
    with boosting.refitting(df, features, target) as importances_without:
        while len(scores := _sort_by_importance(importances_without(removed))) > keep:
            removed.append(list(scores)[-1])
    return EliminationResult(removed, scores)
