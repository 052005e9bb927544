"""Two end-to-end experiments, from the stored panel through model evaluation."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from panelcast.columns import KEYS, METRICS
from panelcast.functions.scalars import all_not_null
from panelcast.functions.series import BY_COUNTRY_AND_SPLIT
from panelcast.models import selection
from panelcast.models.forecasting import Learner, PanelForecast
from panelcast.models.regressors import CountryRegression
from panelcast.models.selection import (
    ELIMINATION_TREES,
    IMPORTANCE_TREES,
    MIN_IMPORTANCE_STRICT,
)
from panelcast.models.trees import Boosting
from panelcast.operators import redundancy
from panelcast.operators.encoding import LabelEncoder
from panelcast.operators.features import with_features
from panelcast.operators.outliers import replace_outliers
from panelcast.operators.reshape import numeric_columns
from panelcast.operators.scaling import Scaler
from panelcast.operators.scoring import report_scores
from panelcast.operators.sequences import build_sliding_windows
from panelcast.operators.splits import STUDY_SPLIT, THREE_WAY_SPLIT
from panelcast.plans.cleaning import interpolate_forward_by_split
from panelcast.plans.features import crisis_features_three_way_split
from panelcast.plans.forecasts import SERIES_LENGTHS, report_series
from panelcast.reporting import Tally, report
from panelcast.session import checkpoint
from panelcast.sources.tables import Table
from panelcast.sources.warehouse import Warehouse

STUDY_SERIES = Table(
    "study_series", SERIES_LENGTHS.columns, made_by="leak_safe_forecast_study"
)
STUDY_FORECASTS = Table(
    "study_forecasts",
    {
        "country": "string",
        "status": "string",
        "last_year": "int",
        "predicted": "double",
    },
    made_by="leak_safe_forecast_study",
)

# The leak-safe study keeps each series' first years, so it uses the partial-window variants.
_LOOSE_FEATURES = {
    "inflation_volatility_loose": "inflation_volatility",
    "gdp_volatility_loose": "gdp_volatility",
    "inflation_shock_loose": "inflation_shock",
}
_CONTEXT_FEATURES = (
    "global_avg_gdp_growth",
    "global_avg_inflation",
    "is_crisis_year",
    *_LOOSE_FEATURES,
)


def leak_safe_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, interpolate, replace outliers, log-transform, and scale using training statistics.

    No step leaks test data into the training rows.
    """
    train_nulls, test_nulls = (
        Tally(
            {
                metric: expr(f"split = '{split}' AND {metric} IS NULL")
                for metric in METRICS
            }
        )
        for split in ("train", "test")
    )
    filled_df = train_nulls.watch(
        test_nulls.watch(interpolate_forward_by_split(spark, data_dir))
    )

    complete_df = filled_df.filter(all_not_null(METRICS))
    cleaned_df = checkpoint(
        replace_outliers(complete_df, METRICS, BY_COUNTRY_AND_SPLIT)
    )
    report("nulls_left", train=train_nulls.counts(), test=test_nulls.counts())
    return Scaler.robust(STUDY_SPLIT.train(cleaned_df), METRICS, "signed_log").scale(
        cleaned_df
    )


def leak_safe_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add global average, crisis year, volatility and shock features to the leak-safe panel."""
    features_df = with_features(
        leak_safe_preprocess(spark, data_dir), _CONTEXT_FEATURES
    )
    return features_df.withColumnsRenamed(_LOOSE_FEATURES)


def leak_safe_forecast_study(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    boosting: Boosting = ELIMINATION_TREES,
    learner: Learner = CountryRegression.fit,
) -> DataFrame:
    """Select ten leak-safe features, fit a GDP model, and predict on the test windows.

    All values are in scaled units. Writes each country's next-year forecast to ``study_forecasts``,
    and its window counts and whether it appeared in training to ``study_series``.
    """
    context_df = checkpoint(leak_safe_context_features(spark, data_dir))
    candidates = numeric_columns(context_df, exclude=["year", "gdp"])
    train_df = STUDY_SPLIT.train(context_df)

    low_variance = redundancy.find_low_variance_features(
        train_df, candidates, redundancy.MIN_VARIANCE_STRICT
    )
    clusters = redundancy.ClusterCompressor.fit(
        train_df, [c for c in candidates if c not in low_variance]
    )
    reduced_df = clusters.compress(context_df)
    elimination = selection.eliminate_features(
        STUDY_SPLIT.train(reduced_df), clusters.features, "gdp", boosting
    )
    report(
        "feature_selection",
        low_variance=low_variance,
        clusters=clusters.members,
        **asdict(elimination),
    )

    model = PanelForecast.fit(
        reduced_df, sorted(elimination.importances), "gdp", learner
    )
    warehouse = Warehouse(spark, warehouse_dir)
    report_series(warehouse.overwrite(STUDY_SERIES, model.series()))
    warehouse.overwrite(STUDY_FORECASTS, model.next_year())

    predictions_df = model.test_cases()
    report_scores(predictions_df)
    return predictions_df


def crisis_model_study(
    spark: SparkSession,
    data_dir: str,
    boosting: Boosting = IMPORTANCE_TREES,
    learner: Learner = CountryRegression.fit,
) -> DataFrame:
    """Estimate each year's GDP from selected crisis features for that year and the previous four.

    Returns validation and test predictions in original GDP units. GDP is never used as a feature.
    Windows cross split boundaries because the three validation years cannot fill a window.
    """
    features_df = crisis_features_three_way_split(spark, data_dir)
    train_df = THREE_WAY_SPLIT.train(features_df)

    # Correlations and trees are invariant to linear scaling, so scale after feature selection.
    candidates = numeric_columns(features_df, exclude=["year", "gdp"])
    thresholds = selection.Thresholds(min_importance=MIN_IMPORTANCE_STRICT)
    selection_result, _ = selection.select_features(
        train_df, candidates, "gdp", boosting, thresholds
    )
    report("feature_selection", **asdict(selection_result))
    scaler = Scaler.robust(train_df, [*selection_result.selected, "gdp"], "signed_log")

    scaled_df = LabelEncoder.fit(train_df).encode(
        scaler.scale(features_df.withColumn("actual", col("gdp")))
    )
    windows_df = checkpoint(
        build_sliding_windows(scaled_df, selection_result.selected, horizon=0).select(
            *KEYS,
            "split",
            "country_id",
            "actual",
            "features",
            col("gdp").alias("target"),
        )
    )
    predictions_df = learner(THREE_WAY_SPLIT.train(windows_df)).predict(
        THREE_WAY_SPLIT.held_out(windows_df)
    )

    unscaled = scaler.restore_figure(lit("gdp"), col("predicted"))
    results_df = predictions_df.select(
        *KEYS, "split", "actual", unscaled.alias("predicted")
    )
    report_scores(results_df, ["split"])
    return results_df
