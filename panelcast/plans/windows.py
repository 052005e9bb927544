"""Jobs that build five-year sliding windows from the panel for training sequence models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from panelcast.columns import GDP_PREDICTORS, KEYS, METRICS
from panelcast.functions.scalars import is_finite
from panelcast.functions.series import BY_COUNTRY_AND_SPLIT
from panelcast.operators.encoding import LabelEncoder
from panelcast.operators.sequences import (
    WINDOW_LENGTH,
    assign_batches,
    build_sliding_windows,
    with_forecast_window,
)
from panelcast.operators.splits import DAILY_SPLIT, THREE_WAY_SPLIT
from panelcast.sources.panel import read_complete_rows
from panelcast.sources.tables import COUNTRY_PANEL


def next_year_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows per country and split, labelled with the next row's GDP."""
    panel_df = DAILY_SPLIT.label(read_complete_rows(spark, data_dir))
    encoded_df = LabelEncoder.fit(DAILY_SPLIT.train(panel_df)).encode(panel_df)
    windows_df = build_sliding_windows(encoded_df, GDP_PREDICTORS, BY_COUNTRY_AND_SPLIT)
    return windows_df.select(
        *KEYS, "split", "country_id", "first_year", "features", _target_column()
    )


def same_year_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows for nowcasting, each labelled with the GDP of its last row."""
    panel_df = THREE_WAY_SPLIT.label(read_complete_rows(spark, data_dir))
    windows_df = build_sliding_windows(
        panel_df, GDP_PREDICTORS, BY_COUNTRY_AND_SPLIT, horizon=0
    )
    return windows_df.select(*KEYS, "split", "first_year", "features", _target_column())


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest test window, flagging countries with too few test rows."""
    test_df = DAILY_SPLIT.held_out(read_complete_rows(spark, data_dir))
    latest_df = with_forecast_window(test_df, GDP_PREDICTORS, "gdp").filter(
        "target_year IS NULL"
    )
    countries_df = COUNTRY_PANEL.read(spark, data_dir).select("country").distinct()
    return countries_df.join(latest_df, "country", "left").select(
        "country",
        when(col("features").isNull(), "too_short").otherwise("ok").alias("status"),
        coalesce("row_no", lit(0)).cast("bigint").alias("usable_rows"),
        col("year").alias("last_year"),
        "features",
    )


def short_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows per country and split, with a status that explains zero counts."""
    complete_count = count_if(is_finite(*METRICS))
    status = (
        when(complete_count < WINDOW_LENGTH, "skipped")
        .when(complete_count == WINDOW_LENGTH, "no_label")
        .otherwise("ok")
    )
    return (
        DAILY_SPLIT.label(COUNTRY_PANEL.read(spark, data_dir))
        .groupBy("country", "split")
        .agg(
            count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            complete_count.alias("complete_rows"),
            greatest(complete_count - WINDOW_LENGTH, lit(0)).alias("window_count"),
            status.alias("status"),
        )
    )


def shuffled_training_batches(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Shuffle the training windows deterministically and assign them to batches of 32."""
    train_df = DAILY_SPLIT.train(read_complete_rows(spark, data_dir))
    windows_df = build_sliding_windows(train_df, GDP_PREDICTORS).select(
        *KEYS, "features", _target_column()
    )
    batched_df = assign_batches(windows_df, shuffle_seed=seed)
    return batched_df.select(*KEYS, "batch_id", "slot", "features", "target")


def _target_column() -> Column:
    return col("gdp").cast("float").alias("target")
