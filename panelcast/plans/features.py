"""Feature engineering jobs. The features are defined in ``panelcast.operators.features``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline_outer,
    isnull,
    lit,
    ln,
    log1p,
    struct,
)

from panelcast.columns import KEYS, METRICS
from panelcast.functions import series
from panelcast.functions.scalars import all_not_null, signed_log
from panelcast.functions.series import BY_COUNTRY
from panelcast.operators.features import (
    ALL_FEATURES,
    resolve_dependencies,
    with_features,
)
from panelcast.operators.ordering import with_approx_percentiles
from panelcast.operators.reshape import melt
from panelcast.operators.revisions import build_latest_panel
from panelcast.operators.splits import DAILY_SPLIT, THREE_WAY_SPLIT
from panelcast.reporting import Tally, report
from panelcast.session import checkpoint, default_setting
from panelcast.sources.panel import (
    compute_mean_rates,
    read_merged_panel,
    read_panel,
    sanitise,
)
from panelcast.sources.tables import EXCHANGE_RATES, KEY_COLUMNS, OBSERVATIONS, Table
from panelcast.sources.warehouse import Warehouse

_GROWTH_AND_RATIOS = (
    "trade_balance",
    "inflation_diff",
    "unemployment_diff",
    "gdp_growth_calc",
    "population_growth",
    "investment_growth",
    "investment_to_gdp",
    "trade_to_gdp",
)
DAILY_FEATURES = (*_GROWTH_AND_RATIOS, "inflation_volatility", "inflation_shock")
CRISIS_FEATURES = (
    "total_crisis",
    *_GROWTH_AND_RATIOS,
    "inflation_ma3",
    "inflation_volatility",
    "exchange_volatility",
    "inflation_shock",
)


def feature_table(metrics: Sequence[str] = METRICS) -> Table:
    """Return the feature stage's output table definition for the given metrics."""
    numeric_cols = dict.fromkeys([*metrics, *DAILY_FEATURES], "double") | {
        "inflation_shock": "int"
    }
    columns = KEY_COLUMNS | {"split": "string"} | numeric_cols
    return Table("features", columns, made_by="extract_features_and_split")


def extract_features_and_split(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive the ten daily features, drop incomplete rows, and write the train and test sets."""
    return store_features(
        read_panel(spark, data_dir), METRICS, Warehouse(spark, warehouse_dir)
    )


def store_features(
    panel: DataFrame, metrics: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    """Build the daily features from any clean panel and write them to the warehouse.

    The table is partitioned by split, so the ``split=train`` and ``split=test`` partitions can be
    read as separate datasets without duplicating the data.
    """
    features_df = build_daily_features(panel, metrics)
    return warehouse.overwrite(
        feature_table(metrics), features_df, partition_by=["split"]
    )


def build_daily_features(panel: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add the ten daily features and ``split``, dropping rows with a null metric or feature."""
    complete = with_features(panel, DAILY_FEATURES).filter(
        all_not_null([*metrics, *DAILY_FEATURES])
    )
    return DAILY_SPLIT.label(complete)


def crisis_features_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive crisis, growth and volatility features, and split the complete rows three ways."""
    features_df = with_features(read_merged_panel(spark, data_dir), CRISIS_FEATURES)
    is_complete = all_not_null(features_df.columns)

    row_tally = Tally({"rows_before": lit(True), "rows_after": is_complete})
    null_tally = Tally({column: isnull(column) for column in features_df.columns})
    complete = checkpoint(
        row_tally.watch(null_tally.watch(features_df)).filter(is_complete)
    )
    report("incomplete_rows", **row_tally.counts(), nulls=null_tally.counts())
    return THREE_WAY_SPLIT.label(complete)


def full_feature_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    features: Sequence[str] = ALL_FEATURES,
) -> DataFrame:
    """Write the full feature catalogue, or the given features and their dependencies.

    All panel rows are kept. Other sources are read only if a feature requires them.
    """
    required_cols = resolve_dependencies(features)
    panel = read_panel(spark, data_dir)
    if "exchange_rate" in required_cols:
        panel = panel.join(
            compute_mean_rates(EXCHANGE_RATES.read(spark, data_dir)), list(KEYS), "left"
        )
    if "current_account" in required_cols:
        panel = _with_current_account(panel, data_dir)

    input_cols = [
        name for name in panel.columns if name in KEYS or name in required_cols
    ]
    features_df = with_features(
        panel.select(*input_cols), [n for n in required_cols if n not in input_cols]
    )
    table = Table(
        "feature_catalogue", dict(features_df.dtypes), made_by="full_feature_table"
    )

    # With this many columns, whole-stage codegen emits a method too large to JIT-compile by default.
    with default_setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000"):
        return Warehouse(spark, warehouse_dir).overwrite(table, features_df)


def lag_and_difference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag and first difference of GDP, inflation and unemployment."""
    lag_cols = ["gdp_lag1", "inflation_lag1", "unemployment_lag1"]
    diff_cols = ["gdp_change", "inflation_change", "unemployment_change"]
    return _derive_features(
        read_panel(spark, data_dir), "previous_year", *lag_cols, *diff_cols
    )


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's growth rate, with and without forward-filling nulls."""
    window = BY_COUNTRY.oldest_first()
    rate_structs = [
        struct(
            lit(metric).alias("metric"),
            series.pct_change(col(metric), window).alias("growth_strict"),
            series.padded_growth(col(metric), window).alias("growth_padded"),
        )
        for metric in METRICS
    ]
    wide_df = read_panel(spark, data_dir).select(
        *KEYS, array(*rate_structs).alias("rates")
    )
    return sanitise(
        wide_df.select(*KEYS, inline_outer("rates")), ["growth_strict", "growth_padded"]
    )


def rolling_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and rolling standard deviations, including the current row."""
    trend_cols = [
        "gdp_ma3",
        "inflation_trend3",
        "gdp_std3",
        "inflation_std5",
        "exchange_std5",
    ]
    features_df = _derive_features(read_merged_panel(spark, data_dir), *trend_cols)
    return features_df.withColumnRenamed("inflation_trend3", "inflation_ma3")


def lagged_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend and volatility over prior years only, to avoid leakage from the current row."""
    strict_cols = ["inflation_ma3", "inflation_volatility"]
    loose_cols = ["inflation_volatility_loose", "gdp_volatility_loose"]
    return _derive_features(read_panel(spark, data_dir), *strict_cols, *loose_cols)


def inflation_shock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag years in which inflation exceeds a threshold based on the previous five years."""
    columns = ["inflation", "prior_limit", "inclusive_limit", "inflation_shock"]
    features_df = _derive_features(read_panel(spark, data_dir), *columns)
    return features_df.withColumnRenamed("inflation_shock", "shock")


def yearly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by GDP and by inflation within each year."""
    return _derive_features(
        read_panel(spark, data_dir), "gdp_rank", "gdp_rank_desc", "inflation_rank"
    )


def approx_yearly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each country's yearly GDP and inflation percentiles without sorting the rows."""
    panel = read_panel(spark, data_dir).select(*KEYS, "gdp", "inflation")
    return with_approx_percentiles(panel, ["gdp", "inflation"])


def global_year_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the yearly global averages of GDP growth and inflation to each row."""
    avg_cols = ["global_avg_gdp_growth", "global_avg_inflation"]
    return _derive_features(
        read_panel(spark, data_dir), "gdp_growth", "inflation", *avg_cols
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP and per-capita ratios for trade, debt, investment, spending and current account."""
    return _derive_features(
        _with_current_account(read_panel(spark, data_dir), data_dir),
        "trade_balance",
        "debt_to_gdp",
        "debt_to_gdp_growth",
        "fdi_to_gdp",
        "spending_to_gdp",
        "investment_to_gdp",
        "trade_openness",
        "current_account_to_gdp",
        "exports_per_capita",
        "imports_per_capita",
        "debt_per_capita",
        "spending_per_capita",
    )


def interaction_and_power_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction, power and time-trend terms for models that need non-linear inputs."""
    return _derive_features(
        read_panel(spark, data_dir),
        "inflation_unemployment",
        "gdp_investment",
        "interest_inflation",
        "debt_interest",
        "gdp_per_capita_squared",
        "inflation_sqrt",
        "year_squared",
        "years_since_2000",
    )


def crisis_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crisis years under two definitions, and multiply GDP growth by ``total_crisis``."""
    crisis_cols = ["financial_crisis", "covid_crisis", "energy_crisis", "total_crisis"]
    return _derive_features(
        read_panel(spark, data_dir), *crisis_cols, "crisis_impact", "is_crisis_year"
    )


def inflation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket inflation into Low, Normal, High or Extreme."""
    return _derive_features(
        read_panel(spark, data_dir), "inflation", "inflation_level", "level_order"
    )


def log_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log, log1p and signed log of each metric value; null where undefined."""
    return melt(read_panel(spark, data_dir), KEYS, METRICS).select(
        *KEYS,
        "metric",
        ln("value").alias("log_value"),
        log1p("value").alias("log1p_value"),
        signed_log("value").alias("signed_log"),
    )


def _derive_features(panel: DataFrame, *columns: str) -> DataFrame:
    """Select the keys and the given columns, deriving any that are not already in the panel."""
    features = [name for name in columns if name not in panel.columns]
    return with_features(panel, features).select(*KEYS, *columns)


def _with_current_account(panel: DataFrame, data_dir: str) -> DataFrame:
    observations = OBSERVATIONS.read(panel.sparkSession, data_dir)
    return panel.join(
        build_latest_panel(observations, ["current_account"]), list(KEYS), "left"
    )
