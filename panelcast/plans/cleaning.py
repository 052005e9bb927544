"""Jobs that impute missing values, replace outliers, and measure data loss caused by nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    isnull,
    lit,
    sqrt,
    struct,
)

from panelcast.columns import KEYS, METRICS
from panelcast.functions.scalars import count_null_columns
from panelcast.functions.series import BY_COUNTRY_AND_METRIC, BY_COUNTRY_AND_SPLIT
from panelcast.models.gap_filling import ForestEstimator, impute_with_forests
from panelcast.models.training import repartition_for_training
from panelcast.models.trees import Forest
from panelcast.operators.imputation import (
    ImputationStrategy,
    impute_nulls,
    impute_with_median,
    insert_missing_years,
    with_neighbours,
)
from panelcast.operators.outliers import with_hampel_filter
from panelcast.operators.profiling import add_missing_metrics
from panelcast.operators.reshape import melt
from panelcast.operators.splits import STUDY_SPLIT
from panelcast.plans.ingest import PANEL_YEARS
from panelcast.sources.panel import read_merged_panel, read_panel
from panelcast.sources.tables import PANEL_COLUMNS, Table
from panelcast.sources.warehouse import Warehouse

# Levels change smoothly, so they are interpolated. Rates can jump, so they are forward/back-filled.
LEVEL_METRICS = (
    "exports",
    "fdi",
    "gdp",
    "gdp_per_capita",
    "gov_spending",
    "imports",
    "investment",
    "life_expectancy",
)
RATE_METRICS = ("inflation", "interest_rate", "unemployment")
FILL_RULES = {
    **dict.fromkeys(LEVEL_METRICS, ImputationStrategy.LINE_THEN_NEAREST),
    **dict.fromkeys(RATE_METRICS, ImputationStrategy.FORWARD_THEN_BACKWARD),
}

# Metrics imputed with random forests, in this order, after rule-based imputation.
FOREST_AMOUNTS = ("exports", "imports", "gov_spending", "investment")
FOREST_TARGETS = (*FOREST_AMOUNTS, "gdp_growth")

_EVALUATED_FILL_RULES = {
    "forward": ImputationStrategy.FORWARD,
    "backward": ImputationStrategy.BACKWARD,
    "interpolate": ImputationStrategy.LINE,
}

CLEAN_PANEL = Table(
    "clean_panel",
    PANEL_COLUMNS | {"exchange_rate": "double"},
    made_by="clean_merged_panel",
)


def clean_merged_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    forest: Forest = Forest(),
) -> DataFrame:
    """Merge the panel with exchange rates, impute by rules then forests, and write the result."""
    merged_df = read_merged_panel(spark, data_dir)
    return store_clean_panel(merged_df, Warehouse(spark, warehouse_dir), forest)


def store_clean_panel(
    merged_df: DataFrame, warehouse: Warehouse, forest: Forest
) -> DataFrame:
    """Clean a merged panel and overwrite the ``CLEAN_PANEL`` table with the result."""
    return warehouse.overwrite(CLEAN_PANEL, clean(merged_df, forest))


def clean(merged_df: DataFrame, forest: Forest) -> DataFrame:
    """Apply rule-based imputation, then impute remaining ``FOREST_TARGETS`` nulls with forests."""
    return impute_with_forests(
        impute_by_rules(merged_df), FOREST_TARGETS, forest, FOREST_AMOUNTS
    )


def impute_by_rules(panel: DataFrame) -> DataFrame:
    """Apply ``FILL_RULES``, using the other countries' median for rates a country never reports."""
    return impute_with_median(impute_nulls(panel, FILL_RULES), RATE_METRICS)


def rule_impute_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the panel with per-metric rules and count the imputed values in each row."""
    null_count = count_null_columns(METRICS)
    imputed_df = impute_by_rules(
        read_panel(spark, data_dir).withColumn("gaps_before", null_count)
    )
    return imputed_df.select(
        *KEYS, *METRICS, (col("gaps_before") - null_count).alias("filled_cells")
    )


def interpolate_forward_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the train and test splits separately, leaving leading nulls in each unfilled."""
    panel = STUDY_SPLIT.label(read_panel(spark, data_dir))
    rules = dict.fromkeys(METRICS, ImputationStrategy.LINE_THEN_FORWARD)
    return impute_nulls(panel, rules, BY_COUNTRY_AND_SPLIT)


def interpolate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each country's missing years and interpolate by elapsed time, not row position."""
    panel = read_panel(spark, data_dir).filter(col("year").between(*PANEL_YEARS))
    rules = dict.fromkeys(METRICS, ImputationStrategy.LINE_THEN_NEAREST)
    return impute_nulls(insert_missing_years(panel, METRICS), rules, by_time=True)


def forest_impute_growth(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Predict each row's GDP growth from its year and other metrics, and use it to impute nulls."""
    panel = read_panel(spark, data_dir)
    low, high, row_count = panel.agg(
        F.min("gdp_growth"), F.max("gdp_growth"), count("*")
    ).first()
    if low is None:
        estimates_df = panel.withColumn("estimate", lit(None).cast("double"))
    else:
        panel = repartition_for_training(panel, row_count)
        estimates_df = ForestEstimator.fit(
            panel, "gdp_growth", (low, high), forest
        ).estimate(panel)

    observed = col("gdp_growth")
    return estimates_df.select(
        *KEYS,
        observed.alias("observed"),
        observed.isNull().alias("was_missing"),
        "estimate",
        coalesce(observed, "estimate").alias("filled"),
    )


def fill_rule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fill rule's MAE and RMSE per metric against the observed values."""

    def build_residuals(metric: str) -> Column:
        value = col(metric)
        residuals = [
            (value - rule.estimate(metric)).alias(n)
            for n, rule in _EVALUATED_FILL_RULES.items()
        ]
        return struct(lit(metric).alias("metric"), *residuals)

    # Sort in wide format; sorting in long format would use many times more memory.
    panel = with_neighbours(read_panel(spark, data_dir), METRICS)
    residuals_df = panel.select(
        inline_outer(array(*map(build_residuals, METRICS)))
    ).dropna()
    scores_df = residuals_df.groupBy("metric").agg(
        count("*").alias("case_count"),
        *[avg(F.abs(name)).alias(f"{name}_mae") for name in _EVALUATED_FILL_RULES],
        *[sqrt(avg(col(n) * col(n))).alias(f"{n}_rmse") for n in _EVALUATED_FILL_RULES],
    )
    method_scores = [
        struct(
            lit(name).alias("method"),
            "case_count",
            col(f"{name}_mae").alias("mae"),
            col(f"{name}_rmse").alias("rmse"),
        )
        for name in _EVALUATED_FILL_RULES
    ]
    return add_missing_metrics(scores_df, METRICS).select(
        "metric", inline(array(*method_scores))
    )


def hampel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag local outliers among each series' non-null values and compute their replacements."""
    non_null_df = _read_long_panel(spark, data_dir).dropna(subset="value")
    return with_hampel_filter(
        non_null_df, ["value"], BY_COUNTRY_AND_METRIC
    ).withColumnsRenamed(
        {
            "value_median": "window_median",
            "value_mad": "window_mad",
            "value_is_outlier": "is_outlier",
            "value_cleaned": "cleaned",
        }
    )


def incomplete_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and countries lost to each metric's nulls when incomplete rows are dropped."""
    panel = read_panel(spark, data_dir).withColumn("gaps", count_null_columns(METRICS))
    series_counts_df = (
        melt(panel, ["country", "gaps"], METRICS)
        .groupBy("country", "metric")
        .agg(
            count("*").alias("rows"),
            count_if(col("gaps") == 0).alias("complete"),
            count_if(isnull("value")).alias("missing"),
            count_if(isnull("value") & (col("gaps") == 1)).alias("alone"),
        )
    )
    metric_counts_df = series_counts_df.groupBy("metric").agg(
        F.sum("missing").alias("rows_missing"),
        F.sum("alone").alias("rows_lost_alone"),
        count_if(col("missing") == col("rows")).alias("countries_without"),
        F.sum("rows").alias("rows_before"),
        F.sum("complete").alias("rows_after"),
    )
    return add_missing_metrics(metric_counts_df, METRICS)


def _read_long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel in long format, repartitioning by country first to shuffle fewer rows.

    Spark would size the partitions for the smaller wide-format row count. With one partition per
    metric and input split, each task sorts about as many rows as one split holds, at any scale.
    """
    panel = read_panel(spark, data_dir)
    num_partitions = max(panel.rdd.getNumPartitions(), 1) * len(METRICS)
    return melt(panel.repartition(num_partitions, "country"), KEYS, METRICS)
