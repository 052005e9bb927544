"""Detects low-variance and highly correlated features, and reduces correlated ones with PCA.

Spark aggregates the rows into moments. The remaining work scales only with the number of columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.scalars import quote_identifier
from panelcast.operators.moments import Covariation, collect_moments

MIN_VARIANCE = 0.01
MIN_VARIANCE_STRICT = 0.1
MAX_CORRELATION = 0.9


def find_low_variance_features(
    train_df: DataFrame, features: Sequence[str], threshold: float = MIN_VARIANCE
) -> list[str]:
    """Return the features whose population variance does not exceed the threshold."""
    moments = collect_moments(train_df, features)
    return [
        name
        for name in features
        if name not in moments or moments[name].variance <= threshold
    ]


def mask_to_earlier_features(correlation: pd.DataFrame) -> pd.DataFrame:
    """Return the absolute correlations in the strict lower triangle, with NaN elsewhere."""
    return correlation.abs().where(np.tri(len(correlation), k=-1, dtype=bool))


def find_redundant_features(
    correlation: pd.DataFrame, threshold: float = MAX_CORRELATION
) -> dict[str, str]:
    """Map each redundant feature to the first earlier feature it is highly correlated with.

    The earlier feature may itself be redundant.
    """
    is_correlated = mask_to_earlier_features(correlation).gt(threshold)
    return is_correlated[is_correlated.any(axis=1)].idxmax(axis=1).to_dict()


def build_correlation_graph(
    correlation: pd.DataFrame, threshold: float = MAX_CORRELATION
) -> dict[str, set[str]]:
    """Build an adjacency map of features whose absolute correlation exceeds the threshold."""
    adjacency = correlation.abs().gt(threshold)
    return {name: set(adjacency.index[adjacency[name]]) - {name} for name in adjacency}


def find_connected_components(graph: Mapping[str, set[str]]) -> list[list[str]]:
    """Return the graph's sorted connected components, including isolated features."""
    components: list[set[str]] = []
    for node, neighbours in graph.items():
        merged = {node}.union(*[group for group in components if group & neighbours])
        components = [group for group in components if not group & merged] + [merged]
    return sorted(sorted(group) for group in components)


@dataclass(frozen=True)
class PrincipalComponent:
    """A principal component: a unit vector of ``loadings`` and the ``means`` used for centring."""

    means: Mapping[str, float]
    loadings: Mapping[str, float]

    def projection(self) -> Column:
        """Return an expression that projects each row onto this component."""
        terms = [
            f"({quote_identifier(name)} - double('{self.means[name]}')) * double('{loading}')"
            for name, loading in self.loadings.items()
        ]
        return expr(" + ".join(terms))


def fit_principal_components(
    moments: Covariation, columns: Sequence[str], n_components: int
) -> list[PrincipalComponent]:
    """Return the top ``n_components`` by variance, each signed so its largest loading is positive."""
    names = list(columns)
    means = moments.means[names].fillna(0).to_dict()
    _, eigenvectors = np.linalg.eigh(moments.covariance.loc[names, names].fillna(0))
    return [
        PrincipalComponent(
            means, dict(zip(names, vector * np.sign(max(vector, key=abs))))
        )
        for vector in eigenvectors.T[::-1][:n_components]
    ]


@dataclass(frozen=True)
class ClusterCompressor:
    """Replaces each cluster of correlated features with its first principal component."""

    untouched: tuple[str, ...]
    axes: Mapping[str, PrincipalComponent]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        threshold: float = MAX_CORRELATION,
    ) -> "ClusterCompressor":
        """Find the clusters and fit their principal components in one pass over ``train_df``."""
        moments = Covariation.fit_dense(train_df, features)
        graph = build_correlation_graph(moments.correlation, threshold)
        clusters = [
            group for group in find_connected_components(graph) if len(group) > 1
        ]
        axes = {
            f"pca_cluster_{cluster_id}": fit_principal_components(moments, members, 1)[
                0
            ]
            for cluster_id, members in enumerate(clusters)
        }
        return cls(tuple(name for name in features if not graph[name]), axes)

    @property
    def members(self) -> dict[str, list[str]]:
        """The features that each component replaces."""
        return {name: list(axis.loadings) for name, axis in self.axes.items()}

    @property
    def features(self) -> list[str]:
        """The output feature names of ``compress``."""
        return [*self.untouched, *self.axes]

    def compress(self, df: DataFrame) -> DataFrame:
        """Add the principal component columns and drop the features they replace."""
        replaced = [member for members in self.members.values() for member in members]
        components = {name: axis.projection() for name, axis in self.axes.items()}
        return df.withColumns(components).drop(*replaced)
