"""Column profiling: null counts, summary statistics and data for distribution plots.

The tables that are broadcast here have one row per column, regardless of the input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from panelcast.functions.literals import constant, lookup_number, create_local_df
from panelcast.operators.moments import (
    collect_moments,
    column_moments,
    moment_aggregates,
)
from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.reshape import melt, numeric_columns

# Box plot fences lie this many IQRs beyond the quartiles, including a tolerance for rounding.
_IQR_MULTIPLIER = 1.5 + 1e-9

# Kernel density estimation uses bins of 1/40 bandwidth and truncates the kernel at nine bandwidths.
# Each approximation changes the curve by far less than 1%.
_BINS_PER_BANDWIDTH = 40
_KERNEL_RADIUS = 9


def add_missing_metrics(stats_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each metric that is missing from ``stats_df``."""
    metrics_df = create_local_df(
        stats_df.sparkSession, [[metric] for metric in metrics], "metric string"
    )
    count_columns = [name for name, dtype in stats_df.dtypes if dtype == "bigint"]
    return metrics_df.join(stats_df, "metric", "left").fillna(0, count_columns)


def with_quartiles(
    long_df: DataFrame, quartiles: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add ``q1``, ``q2`` and ``q3`` for each row's ``metric``; null if it has no quartiles."""
    rows = [(metric, *values) for metric, values in quartiles.items() if values]
    quartiles_df = create_local_df(
        long_df.sparkSession, rows, "metric string, q1 double, q2 double, q3 double"
    )
    return long_df.join(broadcast(quartiles_df), "metric", "left").select(
        *long_df.columns, "q1", "q2", "q3"
    )


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's row count as ``rows`` and each column's null count under its own name."""
    count_exprs = [
        count_if(isnull(name)).alias(name) for name in df.columns if name not in by
    ]
    return df.groupBy(*by).agg(count("*").alias("rows"), *count_exprs)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``column_moments`` and exact quartiles ``q1``, ``q2`` and ``q3``."""
    moments_df = add_missing_metrics(column_moments(df, columns), columns)
    return with_quartiles(moments_df, exact_quantiles(df, columns))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, counts, exact ``n_unique`` and, if numeric, moments."""
    numeric = numeric_columns(df)
    non_numeric = [
        col(name).cast("string") for name in df.columns if name not in numeric
    ]
    distinct_count = count_distinct("value").alias("n_unique")

    # Aggregate separately to avoid shuffling all the moments with every distinct value.
    distinct_counts_df = melt(df, [], numeric).groupBy("metric").agg(distinct_count)
    profile_df = column_moments(df, numeric).join(distinct_counts_df, "metric")
    if non_numeric:
        strings_df = df.select(*non_numeric).unpivot([], None, "metric", "value")
        string_counts_df = strings_df.groupBy("metric").agg(
            distinct_count,
            count("*").alias("row_count"),
            count("value").alias("value_count"),
        )
        profile_df = profile_df.unionByName(string_counts_df, allowMissingColumns=True)

    data_types = constant(dict(df.dtypes), "map<string, string>")
    return add_missing_metrics(profile_df, df.columns).withColumn(
        "data_type", data_types[col("metric")]
    )


def compute_box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``describe`` output plus ``whisker_low``, ``whisker_high`` and ``outlier_count``."""
    quartiles = exact_quantiles(df, columns)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_inlier = value.between(
        q1 - _IQR_MULTIPLIER * (q3 - q1), q3 + _IQR_MULTIPLIER * (q3 - q1)
    )
    stats_df = (
        with_quartiles(melt(df, [], columns), quartiles)
        .groupBy("metric")
        .agg(
            *moment_aggregates("value"),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )
    return with_quartiles(add_missing_metrics(stats_df, columns), quartiles)


def _compute_kde_ranges(df: DataFrame, moments: dict[str, Row]) -> DataFrame:
    """Return each column's ``low`` and ``high`` bounds and its bandwidth by Scott's rule."""
    rows = [
        (
            name,
            row.min_value,
            row.max_value,
            (row.std_value or 0.0) * row.value_count**-0.2,
        )
        for name, row in moments.items()
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "metric string, low double, high double, bandwidth double",
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Compute equal-width histograms, including empty bins. A constant column gets one bin."""
    ranges_df = _compute_kde_ranges(df, collect_moments(df, columns))
    low = col("low")
    span = col("high") - col("low")
    bin_index = col("bin")

    position = coalesce(try_divide(col("value") - low, span) * bins, lit(0.0))
    counts_df = (
        melt(df, [], columns)
        .dropna(subset="value")
        .join(broadcast(ranges_df), "metric")
        .groupBy("metric", least(position.cast("int"), lit(bins - 1)).alias("bin"))
        .agg(count("*").alias("value_count"))
    )

    last_bin = when(span > 0, bins - 1).otherwise(0)
    all_bins_df = ranges_df.withColumn("bin", explode(sequence(lit(0), last_bin)))
    return all_bins_df.join(counts_df, ["metric", "bin"], "left").select(
        "metric",
        "bin",
        (low + span * bin_index / bins).alias("bin_low"),
        (low + span * (bin_index + 1) / bins).alias("bin_high"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def estimate_density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density of each non-constant column on an evenly spaced grid.

    Values are first aggregated into narrow bins, each represented by its mean. Only the bins,
    rather than the raw values, are then exploded to nearby grid points.
    """
    moments = {
        c: row for c, row in collect_moments(df, columns).items() if row.std_value
    }
    ranges_df = broadcast(_compute_kde_ranges(df, moments))
    low = col("low")
    bandwidth = col("bandwidth")
    centre = col("centre")
    step = (col("high") - low) / (num_points - 1)
    x = when(col("point_no") == num_points - 1, col("high")).otherwise(
        low + step * col("point_no")
    )

    binned_df = (
        melt(df, [], columns)
        .dropna(subset="value")
        .join(ranges_df, "metric")
        .groupBy(
            "metric", floor((col("value") - low) / bandwidth * _BINS_PER_BANDWIDTH)
        )
        .agg(avg("value").alias("centre"), count("*").alias("weight"))
    )
    nearby_points = sequence(
        greatest(floor((centre - _KERNEL_RADIUS * bandwidth - low) / step), lit(0)),
        least(
            ceil((centre + _KERNEL_RADIUS * bandwidth - low) / step),
            lit(num_points - 1),
        ),
    )
    kernel_sums_df = (
        binned_df.join(ranges_df, "metric")
        .withColumn("point_no", explode(nearby_points.cast("array<int>")))
        .groupBy("metric", "point_no")
        .agg(
            F.sum(col("weight") * exp(-(((x - centre) / bandwidth) ** 2) / 2)).alias(
                "mass"
            )
        )
    )

    value_count = lookup_number(
        col("metric"), {c: row.value_count for c, row in moments.items()}
    )
    density = coalesce("mass", lit(0.0)) / (
        value_count * bandwidth * math.sqrt(2 * math.pi)
    )
    grid_df = _compute_kde_ranges(df, moments).withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    )
    return grid_df.join(kernel_sums_df, ["metric", "point_no"], "left").select(
        "metric", "point_no", x.alias("x"), "bandwidth", density.alias("density")
    )
