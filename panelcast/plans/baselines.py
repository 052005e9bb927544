"""Jobs that evaluate the naive last-value forecast, the baseline a model must outperform."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import FORECAST_TARGETS
from panelcast.operators.scoring import last_value_cases, score
from panelcast.operators.sequences import assign_batches
from panelcast.operators.splits import DAILY_SPLIT, THREE_WAY_SPLIT
from panelcast.sources.panel import read_panel


def baseline_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last-value forecast of GDP, inflation and unemployment in each split."""
    forecasts_df = last_value_cases(read_panel(spark, data_dir), FORECAST_TARGETS)
    return score(THREE_WAY_SPLIT.label(forecasts_df), ["target", "split"])


def country_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last-value GDP forecast per country in the test years."""
    forecasts_df = last_value_cases(read_panel(spark, data_dir), ["gdp"])
    return score(DAILY_SPLIT.held_out(forecasts_df), ["country"], flat_is_null=True)


def batch_r2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2 for each batch of 32 GDP forecasts.

    The overall R2 is included because it generally differs from the mean of the batch scores.
    """
    forecasts_df = assign_batches(
        last_value_cases(read_panel(spark, data_dir), ["gdp"]).drop("target")
    )
    overall_r2 = score(forecasts_df).select("r2").scalar()
    return score(forecasts_df, ["batch_id"]).select(
        "batch_id", "case_count", "r2", overall_r2.alias("overall_r2")
    )
