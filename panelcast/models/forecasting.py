"""Fit a model on a panel's train split, predict its test split and forecast one year ahead."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, row_number, when

from panelcast.columns import KEYS
from panelcast.functions.series import BY_COUNTRY, BY_COUNTRY_AND_SPLIT
from panelcast.models.regressors import CountryRegression, NullModel, WindowModel
from panelcast.operators.encoding import LabelEncoder
from panelcast.operators.sequences import WINDOW_LENGTH, with_forecast_window
from panelcast.session import checkpoint

Learner = Callable[[DataFrame], WindowModel]


@dataclass(frozen=True)
class PanelForecast:
    """A one-year-ahead model and the sliding windows used for training and prediction."""

    model: WindowModel
    outlook: DataFrame
    window: int

    @classmethod
    def fit(
        cls,
        panel: DataFrame,
        features: Sequence[str],
        target: str,
        learner: Learner = CountryRegression.fit,
        window: int = WINDOW_LENGTH,
    ) -> "PanelForecast":
        """Fit the country encoder and model on train rows only. No window crosses a ``split``.

        Training windows are required unless no country is eligible for a forecast.
        """
        encoded = LabelEncoder.fit(panel.filter("split = 'train'")).encode(panel)
        windows = with_forecast_window(
            encoded, features, target, BY_COUNTRY_AND_SPLIT, length=window
        )
        dataset = checkpoint(
            windows.filter("first_year IS NOT NULL OR target_year IS NULL").select(
                *KEYS,
                "split",
                "country_id",
                "row_no",
                "features",
                "target",
                "target_year"
            )
        )
        train_df = _examples(dataset, "train")
        skip_training = (
            train_df.isEmpty() and dataset.filter(_forecast_status() == "ok").isEmpty()
        )
        return cls(NullModel() if skip_training else learner(train_df), dataset, window)

    def test_cases(self) -> DataFrame:
        """Return ``actual`` and ``predicted`` for known countries' test windows, by target year."""
        return self.model.predict(_examples(self.outlook, "test")).select(
            "country",
            col("target_year").alias("year"),
            col("target").alias("actual"),
            "predicted",
        )

    def series(self) -> DataFrame:
        """Return row and window counts by country and split, flagging unseen countries."""
        return self._last_rows().select(
            "country",
            "split",
            col("row_no").alias("row_count"),
            greatest(col("row_no") - self.window, lit(0)).alias("window_count"),
            col("country_id").isNull().alias("unseen"),
        )

    def next_year(self) -> DataFrame:
        """Return each country's ``status``, ``last_year`` and ``predicted`` value for the next.

        The prediction is null if the status is 'unknown' (no train rows) or 'too_short' (too few
        test rows to fill a window).
        """
        last_rows = self._last_rows().withColumn("status", _forecast_status())
        forecast = self.model.predict(last_rows.filter("status = 'ok'")).select(
            "country", "predicted"
        )
        recency_rank = row_number().over(BY_COUNTRY.newest_first())
        latest = last_rows.withColumn("_age", recency_rank).filter("_age = 1")
        return latest.select("country", "status", col("year").alias("last_year")).join(
            forecast, "country", "left"
        )

    def _last_rows(self) -> DataFrame:
        return self.outlook.filter("target_year IS NULL")


def _forecast_status() -> Column:
    return (
        when(col("country_id").isNull(), "unknown")
        .when((col("split") != "test") | col("features").isNull(), "too_short")
        .otherwise("ok")
    )


def _examples(dataset: DataFrame, split: str) -> DataFrame:
    valid_df = dataset.dropna(subset=["country_id", "features", "target_year"])
    return valid_df.filter(col("split") == split)
