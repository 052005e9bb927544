"""Data profiling jobs: missing values, distributions and correlations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    ln,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from panelcast.columns import METRICS
from panelcast.functions.literals import create_local_df
from panelcast.hints import ensure_min_parallelism
from panelcast.operators import profiling
from panelcast.operators.moments import pair_moments
from panelcast.operators.quantiles import QUARTILES
from panelcast.operators.revisions import filter_valid_observations
from panelcast.operators.splits import STUDY_SPLIT
from panelcast.session import checkpoint
from panelcast.sources.panel import MERGED_METRICS, read_merged_panel, read_panel
from panelcast.sources.tables import OBSERVATIONS

# Sketch sizes for a 0.8% standard error on distinct counts and a 0.2% rank error on quantiles.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 500

_BOX_PLOT_COLUMNS = (
    "min_value",
    "whisker_low",
    "q1",
    "q2",
    "q3",
    "whisker_high",
    "max_value",
)


def explore_merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, null fraction and summary statistics for each numeric merged panel column."""
    columns = ["year", *MERGED_METRICS]
    merged = checkpoint(read_merged_panel(spark, data_dir).select(*columns))
    return profiling.describe(merged, columns).select(
        col("metric").alias("column_name"),
        "row_count",
        col("value_count").alias("non_null"),
        (1 - try_divide("value_count", "row_count")).alias("null_fraction"),
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every panel column, ranked by descending null count."""
    null_count = col("row_count") - col("value_count")

    # The profile has only one row per column, so an unpartitioned window is cheap.
    by_null_count_desc = Window.orderBy(null_count.desc(), "metric")
    return profiling.profile_columns(read_panel(spark, data_dir)).select(
        col("metric").alias("column_name"),
        row_number().over(by_null_count_desc).alias("place"),
        "data_type",
        null_count.alias("missing"),
        try_divide(100 * null_count, "row_count").alias("missing_pct"),
        "n_unique",
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
    )


def missing_values_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per year and metric, and the countries with no row for that year."""
    panel = read_panel(spark, data_dir)
    nulls_by_year = profiling.null_counts(panel, by=["year"])
    country_count = panel.agg(count_distinct("country")).scalar()
    return nulls_by_year.unpivot(
        ["year", "rows"], list(METRICS), "metric", "missing"
    ).select(
        "year",
        "metric",
        col("rows").alias("row_count"),
        "missing",
        (col("missing") / col("rows")).alias("missing_fraction"),
        (country_count - col("rows")).alias("absent_countries"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise-complete correlation of every pair of numeric panel columns."""
    columns = ["year", *METRICS]
    indexed_columns = list(enumerate(columns))
    column_pairs = create_local_df(
        spark,
        [
            (col_a, col_b, min(a, b), max(a, b))
            for a, col_a in indexed_columns
            for b, col_b in indexed_columns
        ],
        "column_a string, column_b string, a int, b int",
    )
    moments = pair_moments(ensure_min_parallelism(read_panel(spark, data_dir)), columns)
    return (
        column_pairs.join(moments, ["a", "b"], "left")
        .select("column_a", "column_b", "pair_count", "correlation")
        .fillna({"pair_count": 0})
    )


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each metric: raw, standardised, robust-scaled and log-scaled.

    Standard and robust scaling are affine transforms, so their statistics are derived from the
    raw ones without another pass over the data.
    """
    log_columns = {f"{metric}:log": ln(metric) for metric in METRICS}
    stats = profiling.compute_box_plot_stats(
        read_panel(spark, data_dir).withColumns(log_columns), [*METRICS, *log_columns]
    )

    identity_params = lit(0.0), lit(1.0)
    log_scalings = array(_scaling_params("log", *identity_params))
    raw_scalings = array(
        _scaling_params("raw", *identity_params),
        _scaling_params("standard", col("mean_value"), sqrt("variance")),
        _scaling_params("robust", col("q2"), col("q3") - col("q1")),
    )
    scalings = when(col("metric").isin(*log_columns), log_scalings).otherwise(
        raw_scalings
    )
    return stats.select("*", inline(scalings)).select(
        substring_index("metric", ":", 1).alias("metric"),
        "scaling",
        "value_count",
        *[
            ((col(name) - col("centre")) / col("spread")).alias(name)
            for name in _BOX_PLOT_COLUMNS
        ],
        "outlier_count",
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each metric's training values in 50 equal-width bins."""
    return profiling.histograms(STUDY_SPLIT.train(read_panel(spark, data_dir)), METRICS)


def metric_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each metric's training values at 200 points."""
    return profiling.estimate_density_curves(
        STUDY_SPLIT.train(read_panel(spark, data_dir)), METRICS
    )


def approx_observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full observation history per metric in one pass, using bounded-size sketches."""
    quartiles = percentile_approx("value", list(QUARTILES), _QUANTILE_ACCURACY)
    return (
        filter_valid_observations(OBSERVATIONS.read(spark, data_dir))
        .groupBy("metric")
        .agg(
            count("*").alias("value_count"),
            _approx_distinct("country").alias("approx_countries"),
            _approx_distinct("value").alias("approx_values"),
            F.min("value").alias("min_value"),
            *[quartiles[i].alias(f"q{i + 1}") for i in range(3)],
            F.max("value").alias("max_value"),
        )
    )


def _scaling_params(name: str, centre: Column, spread: Column) -> Column:
    divisor = when(spread > 0, spread).otherwise(1.0)
    return struct(
        lit(name).alias("scaling"), centre.alias("centre"), divisor.alias("spread")
    )


def _approx_distinct(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K))
