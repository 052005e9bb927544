"""Counts, means, variances and correlations of many columns, each in a single pass.

Values are aggregated in long format. This keeps the plan small and within codegen limits for any
number of columns, and each task outputs only one row per column or column pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    covar_pop,
    explode,
    get,
    signum,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from panelcast.functions.literals import constant
from panelcast.operators.reshape import melt
from panelcast.tasks import sum_over_batches

# Values are centred on the median of this many rows before their products are summed.
# The choice of origin only affects rounding error.
_ORIGIN_SAMPLE_ROWS = 1_001


def moment_aggregates(column: str) -> list[Column]:
    """Build aggregates of the non-null values. Constants get an exact mean and zero variance."""
    varies = F.min(column) < F.max(column)
    zero_if_constant = varies.cast("double")
    return [
        F.count("*").alias("row_count"),
        F.count(column).alias("value_count"),
        when(varies, avg(column)).otherwise(F.min(column)).alias("mean_value"),
        (var_pop(column) * zero_if_constant).alias("variance"),
        (stddev_samp(column) * zero_if_constant).alias("std_value"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    ]


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``moment_aggregates`` per column, keyed by ``metric``; no rows if ``df`` is empty."""
    return melt(df, [], columns).groupBy("metric").agg(*moment_aggregates("value"))


def collect_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect ``column_moments`` in the given column order, omitting all-null columns."""
    moments = {
        row.metric: row
        for row in column_moments(df, columns).collect()
        if row.value_count
    }
    return {column: moments[column] for column in columns if column in moments}


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise statistics for column indices ``a <= b`` over rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """
    vectors_df = df.select(array(*columns).cast("array<double>").alias("cells"))
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    a, b = (
        get(constant(indices, "array<int>"), "pair") for indices in zip(*index_pairs)
    )
    pairs_df = (
        vectors_df.withColumn(
            "pair", explode(constant(list(range(len(index_pairs))), "array<int>"))
        )
        .select("pair", get("cells", a).alias("x"), get("cells", b).alias("y"))
        .where("x IS NOT NULL AND y IS NOT NULL")
    )
    x_varies = F.min("x") < F.max("x")
    both_vary = x_varies & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = when((a == b) | (F.abs(pearson) > 1), signum(pearson))
    stats_df = pairs_df.groupBy("pair").agg(
        a.alias("a"),
        b.alias("b"),
        F.count("*").alias("pair_count"),
        when(x_varies, avg("x")).otherwise(F.min("x")).alias("mean_a"),
        covar_pop("x", "y").alias("covariance"),
        when(both_vary, clamped.otherwise(pearson)).alias("correlation"),
    )
    return stats_df.drop("pair")


@dataclass(frozen=True)
class Covariation:
    """Counts, means, covariances and correlations, indexed by column name. NaN means undefined."""

    counts: pd.Series
    means: pd.Series
    covariance: pd.DataFrame
    correlation: pd.DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Covariation":
        """Collect the ``pair_moments`` of the columns."""
        names = list(columns)
        counts = pd.Series(0, index=names)
        means = pd.Series(index=names, dtype=float)
        covariance = pd.DataFrame(index=names, columns=names, dtype=float)
        correlation = covariance.copy()
        for pair in pair_moments(df, names).collect() if names else []:
            a, b = pair.a, pair.b
            covariance.iat[a, b] = covariance.iat[b, a] = pair.covariance
            correlation.iat[a, b] = correlation.iat[b, a] = pair.correlation
            if a == b:
                counts.iat[a], means.iat[a] = pair.pair_count, pair.mean_a
        return cls(counts, means, covariance, correlation)

    @classmethod
    def fit_dense(cls, df: DataFrame, columns: Sequence[str]) -> "Covariation":
        """Fit with one matrix product per batch; much faster than ``fit`` on large, dense data.

        Falls back to ``fit`` if the input is small or contains null or non-finite values.
        """
        names = list(columns)
        vectors_df = df.select(array(*names).cast("array<double>").alias("cells"))

        def to_matrix(rows: pa.Array) -> np.ndarray:
            return (
                rows.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(rows), len(names))
            )

        sample = np.array(
            [row.cells for row in vectors_df.take(_ORIGIN_SAMPLE_ROWS)], float
        )
        if (
            not names
            or len(sample) < _ORIGIN_SAMPLE_ROWS
            or not np.isfinite(sample).all()
        ):
            return cls.fit(df, names)
        origin = np.median(sample, axis=0)

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            shifted = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch["cells"]) - origin]
            )
            return shifted.T @ shifted

        gram = sum_over_batches(vectors_df, compute_gram_matrix, (len(names) + 1,) * 2)
        if not np.isfinite(gram).all():
            return cls.fit(df, names)
        count = int(gram[0, 0])
        mean_offsets = gram[0, 1:] / gram[0, 0]
        covariance = gram[1:, 1:] / count - np.outer(mean_offsets, mean_offsets)
        stddevs = np.sqrt(
            np.where(np.diag(covariance) > 0, np.diag(covariance), np.nan)
        )
        correlation = (covariance / np.outer(stddevs, stddevs)).clip(-1, 1)
        np.fill_diagonal(correlation, np.sign(stddevs))
        return cls(
            pd.Series(count, index=names),
            pd.Series(origin + mean_offsets, index=names),
            pd.DataFrame(covariance, index=names, columns=names),
            pd.DataFrame(correlation, index=names, columns=names),
        )

    @property
    def variances(self) -> pd.Series:
        """The population variances; exactly 0 for constant or all-null columns."""
        varies = ~np.isnan(np.diag(self.correlation))
        return pd.Series(
            np.where(varies, np.diag(self.covariance), 0.0), self.means.index
        )
