"""Feature scalers that can be fitted on training data, applied, persisted and inverted."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expm1, ln, log1p

from panelcast.functions.literals import lookup_number, create_local_df
from panelcast.functions.scalars import signed_exp, signed_log
from panelcast.operators.moments import Covariation, collect_moments
from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.reshape import map_columns

SCALER_COLUMNS = {
    "place": "int",
    "metric": "string",
    "compression": "string",
    "centre": "double",
    "spread": "double",
}

# Transforms that can be applied before scaling, as (forward, inverse) pairs.
_COMPRESSIONS = {
    "none": (lambda x: x, lambda x: x),
    "log": (ln, exp),
    "log1p": (log1p, expm1),
    "signed_log": (signed_log, signed_exp),
}


@dataclass(frozen=True)
class Scaler:
    """Scales x to (transform(x) - centre) / spread, where ``compression`` selects the transform.

    Columns with no values in the training data scale to null.
    """

    columns: tuple[str, ...]
    centres: Mapping[str, float]
    spreads: Mapping[str, float]
    compression: str = "none"

    @classmethod
    def standard(
        cls, train_df: DataFrame, columns: Sequence[str], compression: str = "none"
    ) -> "Scaler":
        """Fit a scaler using the mean and population standard deviation (1 if it is zero)."""
        moments = collect_moments(_compress(train_df, columns, compression), columns)
        centres = {column: row.mean_value for column, row in moments.items()}
        spreads = {
            column: math.sqrt(row.variance) or 1.0 for column, row in moments.items()
        }
        return cls(tuple(columns), centres, spreads, compression)

    @classmethod
    def from_moments(cls, moments: Covariation, columns: Sequence[str]) -> "Scaler":
        """Build a ``standard`` scaler from precomputed moments."""
        spreads = (moments.variances[list(columns)] ** 0.5).replace(0.0, 1.0)
        centres = moments.means[list(columns)].dropna()
        return cls(tuple(columns), centres.to_dict(), spreads.to_dict())

    @classmethod
    def robust(
        cls, train_df: DataFrame, columns: Sequence[str], compression: str = "none"
    ) -> "Scaler":
        """Fit a scaler using the exact median and interquartile range (1 if it is zero)."""
        quartiles = exact_quantiles(_compress(train_df, columns, compression), columns)
        centres = {column: q2 for column, (_, q2, _) in quartiles.items()}
        spreads = {
            column: (q3 - q1) or 1.0 for column, (q1, _, q3) in quartiles.items()
        }
        return cls(tuple(columns), centres, spreads, compression)

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns of a wide DataFrame with their scaled values."""
        return map_columns(
            df, self.columns, lambda c: self._scaled(col(c), *self._fitted(c))
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Inverse-transform the scaled columns of a wide DataFrame to their original units."""
        return map_columns(
            df, self.columns, lambda c: self._restored(col(c), *self._fitted(c))
        )

    def scale_figure(self, metric: Column, value: Column) -> Column:
        """Scale a long-format value using the fitted statistics of its metric."""
        return self._scaled(value, *self._fitted_by_row(metric))

    def restore_figure(self, metric: Column, scaled: Column) -> Column:
        """Inverse-transform a scaled long-format value to its metric's original units."""
        return self._restored(scaled, *self._fitted_by_row(metric))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler to a ``SCALER_COLUMNS`` DataFrame with one row per column."""
        rows = [
            (
                index,
                column,
                self.compression,
                self.centres.get(column),
                self.spreads.get(column),
            )
            for index, column in enumerate(self.columns)
        ]
        return create_local_df(
            spark, rows, ", ".join(map(" ".join, SCALER_COLUMNS.items()))
        )

    @classmethod
    def from_frame(cls, scaler_df: DataFrame) -> "Scaler":
        """Load a scaler from a DataFrame produced by ``to_frame``."""
        rows = sorted(scaler_df.collect(), key=lambda row: row.place)
        centres = {row.metric: row.centre for row in rows if row.centre is not None}
        spreads = {row.metric: row.spread for row in rows if row.spread is not None}
        return cls(
            tuple(row.metric for row in rows), centres, spreads, rows[0].compression
        )

    def _fitted(self, column: str) -> tuple[float | None, float | None]:
        return self.centres.get(column), self.spreads.get(column)

    def _fitted_by_row(self, metric: Column) -> tuple[Column, Column]:
        return lookup_number(metric, self.centres), lookup_number(metric, self.spreads)

    def _scaled(self, x: Column, centre, spread) -> Column:
        transform, _ = _COMPRESSIONS[self.compression]
        return (transform(x) - centre) / spread

    def _restored(self, x: Column, centre, spread) -> Column:
        _, inverse_transform = _COMPRESSIONS[self.compression]
        return inverse_transform(x * spread + centre)


def _compress(df: DataFrame, columns: Sequence[str], compression: str) -> DataFrame:
    if compression == "none":
        return df
    transform, _ = _COMPRESSIONS[compression]
    return map_columns(df, columns, transform)
