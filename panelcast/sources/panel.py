"""Views of the stored panel that most jobs use as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from panelcast.columns import KEYS, METRICS
from panelcast.functions.scalars import finite, is_finite, signed_log
from panelcast.sources.tables import COUNTRY_PANEL, EXCHANGE_RATES

MERGED_METRICS = (*METRICS, "exchange_rate")


def sanitise(df: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Replace NaN and infinities with null, the only missing value that the operators handle."""
    return df.withColumns({column: finite(column) for column in columns})


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel, replacing non-finite metric values with null."""
    return sanitise(COUNTRY_PANEL.read(spark, data_dir))


def read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel rows in which every metric is non-null and finite."""
    return COUNTRY_PANEL.read(spark, data_dir).filter(is_finite(*METRICS))


def read_signed_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete rows and apply a signed-log transform to every metric."""
    log_metrics = {metric: signed_log(metric) for metric in METRICS}
    return read_complete_rows(spark, data_dir).withColumns(log_metrics)


def compute_mean_rates(rates_df: DataFrame) -> DataFrame:
    """Compute the mean ``exchange_rate`` per country and year.

    Aggregating to one row per join key prevents duplicate rates from causing fan-out or skew.
    """
    return rates_df.groupBy(*KEYS).agg(
        avg(finite("exchange_rate")).alias("exchange_rate")
    )


def with_mean_rate(panel_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Inner join the panel to the mean exchange rates on country and year."""
    return panel_df.join(compute_mean_rates(rates_df), list(KEYS))


def read_merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel and inner join it to the mean exchange rates."""
    return with_mean_rate(
        read_panel(spark, data_dir), EXCHANGE_RATES.read(spark, data_dir)
    )
