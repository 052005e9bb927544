"""Feature selection and dimensionality reduction jobs."""

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from panelcast.columns import GDP_PREDICTORS, KEYS, METRICS, get_predictors
from panelcast.functions.literals import create_local_df
from panelcast.hints import ensure_min_parallelism
from panelcast.models import selection
from panelcast.models.selection import ELIMINATION_TREES, IMPORTANCE_TREES, Thresholds
from panelcast.models.trees import Boosting
from panelcast.operators import redundancy
from panelcast.operators.features import with_features
from panelcast.operators.moments import Covariation, column_moments, pair_moments
from panelcast.operators.profiling import add_missing_metrics
from panelcast.operators.reshape import melt
from panelcast.operators.scaling import SCALER_COLUMNS, Scaler
from panelcast.operators.splits import DAILY_SPLIT, STUDY_SPLIT
from panelcast.reporting import report
from panelcast.sources.panel import read_complete_rows, read_signed_log_rows, read_panel
from panelcast.sources.tables import KEY_COLUMNS, Table
from panelcast.sources.warehouse import Warehouse

FEATURE_SCALER = Table(
    "feature_scaler", SCALER_COLUMNS, made_by="select_and_scale_features"
)

_GDP_RATIOS = (
    "investment_to_gdp",
    "fdi_to_gdp",
    "spending_to_gdp",
    "trade_to_gdp",
    "trade_openness",
)


def scaled_table(columns: Sequence[str] = ()) -> Table:
    """Define the scaled features table, whose companion ``FEATURE_SCALER`` lists its columns."""
    return _split_table("scaled_features", columns, made_by="select_and_scale_features")


def reduced_table(features: Sequence[str]) -> Table:
    """Define the output table for recursive feature elimination."""
    return _split_table(
        "reduced_features", ["gdp", *features], "recursive_feature_elimination"
    )


def select_and_scale_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    boosting: Boosting = IMPORTANCE_TREES,
    target: str = "gdp",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Select features for a target, save them as z-scores and return them in long format."""
    ratios = ["investment_to_gdp", "trade_to_gdp"]
    rows = with_features(read_complete_rows(spark, data_dir), ratios).dropna(
        subset=ratios
    )
    scaled = store_selected_features(
        DAILY_SPLIT.label(rows),
        [*get_predictors(target), *ratios],
        target,
        Warehouse(spark, warehouse_dir),
        boosting,
        thresholds,
    )
    return _melt_features(scaled).withColumnRenamed("value", "scaled")


def store_selected_features(
    rows: DataFrame,
    candidates: Sequence[str],
    target: str,
    warehouse: Warehouse,
    boosting: Boosting,
    thresholds: Thresholds,
) -> DataFrame:
    """Run feature selection on any feature table and save the scaled splits with their scaler."""
    train = rows.filter("split = 'train'")
    result, moments = selection.select_features(
        train, candidates, target, boosting, thresholds
    )
    report("feature_selection", **asdict(result))

    scaler = Scaler.from_moments(moments, [*result.selected, target])
    return warehouse.overwrite(
        scaled_table(scaler.columns),
        scaler.scale(rows),
        partition_by=["split"],
        companion=(FEATURE_SCALER, scaler.to_frame(warehouse.spark)),
    )


def read_selected_features(warehouse: Warehouse) -> tuple[DataFrame, Scaler]:
    """Read the scaled splits saved by feature selection, and the scaler needed to unscale them."""
    scaler = Scaler.from_frame(warehouse.read_companion(scaled_table(), FEATURE_SCALER))
    return warehouse.read(scaled_table(scaler.columns)), scaler


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the features whose variance in the training years exceeds each threshold."""
    features = [*GDP_PREDICTORS, *_GDP_RATIOS]
    train = with_features(DAILY_SPLIT.train(read_panel(spark, data_dir)), _GDP_RATIOS)
    variance = col("variance")
    flagged = add_missing_metrics(column_moments(train, features), features).select(
        col("metric").alias("feature"),
        "value_count",
        "variance",
        (variance > redundancy.MIN_VARIANCE).alias("kept"),
        (variance > redundancy.MIN_VARIANCE_STRICT).alias("kept_strict"),
    )
    return flagged.fillna(False)


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the features that are highly correlated with an earlier one in the training years."""
    train = ensure_min_parallelism(DAILY_SPLIT.train(read_panel(spark, data_dir)))
    correlation = Covariation.fit(train, ["year", *GDP_PREDICTORS]).correlation
    redundant = redundancy.find_redundant_features(correlation)
    max_correlations = (
        redundancy.mask_to_earlier_features(correlation)
        .max(axis=1)
        .replace(np.nan, None)
    )
    return create_local_df(
        spark,
        [
            (name, max_corr, name in redundant, redundant.get(name))
            for name, max_corr in max_correlations.items()
        ],
        "feature string, max_abs_correlation double, dropped boolean, dropped_for string",
    )


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = IMPORTANCE_TREES
) -> DataFrame:
    """Rank the features by normalised split gain in boosted trees that predict GDP."""
    train = DAILY_SPLIT.train(read_complete_rows(spark, data_dir))
    importances = selection.importances(
        train, ["year", *GDP_PREDICTORS], "gdp", boosting
    )
    ranked = create_local_df(
        spark,
        [
            (name, importance, rank)
            for rank, (name, importance) in enumerate(importances.items(), start=1)
        ],
        "feature string, importance double, place int",
    )
    return ranked.withColumns(
        {
            "kept": col("importance") > selection.MIN_IMPORTANCE,
            "kept_strict": col("importance") > selection.MIN_IMPORTANCE_STRICT,
        }
    )


def recursive_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    boosting: Boosting = ELIMINATION_TREES,
) -> DataFrame:
    """Repeatedly drop the least important feature until ten remain, and save the reduced table."""
    rows = STUDY_SPLIT.label(read_signed_log_rows(spark, data_dir))
    result = selection.eliminate_features(
        STUDY_SPLIT.train(rows), GDP_PREDICTORS, "gdp", boosting
    )
    Warehouse(spark, warehouse_dir).overwrite(
        reduced_table(sorted(result.importances)), rows, partition_by=["split"]
    )

    selected = [
        (name, True, None, importance)
        for name, importance in result.importances.items()
    ]
    removed = [
        (name, False, round_no, None)
        for round_no, name in enumerate(result.removed, start=1)
    ]
    schema = "feature string, selected boolean, removed_in_round int, importance double"
    return create_local_df(spark, selected + removed, schema)


def correlated_feature_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highly correlated feature pairs, which are the graph edges used for clustering."""
    train = ensure_min_parallelism(
        STUDY_SPLIT.train(read_signed_log_rows(spark, data_dir))
    )
    feature_names = lit(list(GDP_PREDICTORS))
    return (
        pair_moments(train, GDP_PREDICTORS)
        .filter(
            (col("a") < col("b")) & (F.abs("correlation") > redundancy.MAX_CORRELATION)
        )
        .select(
            get(feature_names, "a").alias("feature_a"),
            get(feature_names, "b").alias("feature_b"),
            "correlation",
        )
    )


def correlated_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the features into connected components of the correlation graph."""
    train = ensure_min_parallelism(
        STUDY_SPLIT.train(read_signed_log_rows(spark, data_dir))
    )
    graph = redundancy.build_correlation_graph(
        Covariation.fit(train, GDP_PREDICTORS).correlation
    )
    rows = [
        (name, component[0], len(component), len(graph[name]))
        for component in redundancy.find_connected_components(graph)
        for name in component
    ]
    schema = "feature string, cluster_name string, cluster_size int, link_count int"
    return create_local_df(spark, rows, schema)


def compress_correlated_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each cluster of correlated features with its first principal component."""
    rows = STUDY_SPLIT.label(read_signed_log_rows(spark, data_dir)).drop("gdp")
    train = ensure_min_parallelism(STUDY_SPLIT.train(rows))
    compressor = redundancy.ClusterCompressor.fit(train, GDP_PREDICTORS)
    report("feature_clusters", members=compressor.members)
    return _melt_features(compressor.compress(rows))


def principal_components(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Project the complete rows, centred but not scaled, onto their top principal components."""
    rows = read_complete_rows(spark, data_dir)
    columns = ["year", *METRICS]
    components = redundancy.fit_principal_components(
        Covariation.fit(ensure_min_parallelism(rows), columns), columns, count
    )
    projections = [
        component.projection().alias(f"pc{n}")
        for n, component in enumerate(components, start=1)
    ]
    return rows.select(*KEYS, *projections)


def _split_table(name: str, columns: Sequence[str], made_by: str) -> Table:
    double_columns = dict.fromkeys(columns, "double")
    return Table(name, KEY_COLUMNS | {"split": "string"} | double_columns, made_by)


def _melt_features(rows: DataFrame) -> DataFrame:
    """Unpivot a split-labelled panel so that its schema does not depend on the features selected."""
    id_columns = [*KEYS, "split"]
    long_df = melt(
        rows, id_columns, [name for name in rows.columns if name not in id_columns]
    )
    return long_df.select(*KEYS, col("metric").alias("feature"), "split", "value")
