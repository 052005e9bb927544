"""Test that each job with a reference SQL query returns the same rows as that query."""

import pytest

from panelcast.plans import (
    baselines,
    baselines_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    files,
    files_sql,
    ingest,
    ingest_sql,
    panels,
    panels_sql,
    profiles,
    profiles_sql,
    scaling,
    scaling_sql,
    selection,
    selection_sql,
    studies,
    studies_sql,
    windows,
    windows_sql,
)
from panelcast.streaming import observations, observations_sql, responses, responses_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingest.ingest_indicator_panel: ingest_sql.INGEST_INDICATOR_PANEL,
    ingest.ingest_exchange_rates: ingest_sql.INGEST_EXCHANGE_RATES,
    ingest.ingest_all_country_panel: ingest_sql.INGEST_ALL_COUNTRY_PANEL,
    ingest.ingest_fiscal_panel: ingest_sql.INGEST_FISCAL_PANEL,
    files.read_panel_csv: files_sql.READ_PANEL_CSV,
    files.export_sorted_csv: files_sql.EXPORT_SORTED_CSV,
    panels.pivot_observations: panels_sql.PIVOT_OBSERVATIONS,
    panels.latest_observations: panels_sql.LATEST_OBSERVATIONS,
    panels.upsert_panel_revisions: panels_sql.UPSERT_PANEL_REVISIONS,
    panels.merge_panel_and_rates: panels_sql.MERGE_PANEL_AND_RATES,
    panels.preview_requested_countries: panels_sql.PREVIEW_REQUESTED_COUNTRIES,
    cleaning.rule_impute_panel: cleaning_sql.RULE_IMPUTE_PANEL,
    cleaning.interpolate_forward_by_split: cleaning_sql.INTERPOLATE_FORWARD_BY_SPLIT,
    cleaning.interpolate_by_year: cleaning_sql.INTERPOLATE_BY_YEAR,
    cleaning.fill_rule_errors: cleaning_sql.FILL_RULE_ERRORS,
    cleaning.hampel_filter: cleaning_sql.HAMPEL_FILTER,
    cleaning.incomplete_row_loss: cleaning_sql.INCOMPLETE_ROW_LOSS,
    features.extract_features_and_split: features_sql.EXTRACT_FEATURES_AND_SPLIT,
    features.crisis_features_three_way_split: features_sql.CRISIS_FEATURES_THREE_WAY_SPLIT,
    features.lag_and_difference_features: features_sql.LAG_AND_DIFFERENCE_FEATURES,
    features.growth_rates: features_sql.GROWTH_RATES,
    features.rolling_trend_features: features_sql.ROLLING_TREND_FEATURES,
    features.lagged_volatility: features_sql.LAGGED_VOLATILITY,
    features.inflation_shock_flags: features_sql.INFLATION_SHOCK_FLAGS,
    features.yearly_ranks: features_sql.YEARLY_RANKS,
    features.global_year_averages: features_sql.GLOBAL_YEAR_AVERAGES,
    features.ratio_features: features_sql.RATIO_FEATURES,
    features.interaction_and_power_features: features_sql.INTERACTION_AND_POWER_FEATURES,
    features.crisis_flags: features_sql.CRISIS_FLAGS,
    features.inflation_levels: features_sql.INFLATION_LEVELS,
    features.log_transforms: features_sql.LOG_TRANSFORMS,
    profiles.explore_merged_panel: profiles_sql.EXPLORE_MERGED_PANEL,
    profiles.feature_profile: profiles_sql.FEATURE_PROFILE,
    profiles.missing_values_by_year: profiles_sql.MISSING_VALUES_BY_YEAR,
    profiles.correlation_matrix: profiles_sql.CORRELATION_MATRIX,
    profiles.box_plot_summary: profiles_sql.BOX_PLOT_SUMMARY,
    profiles.metric_histograms: profiles_sql.METRIC_HISTOGRAMS,
    scaling.standard_scale: scaling_sql.STANDARD_SCALE,
    scaling.robust_scale: scaling_sql.ROBUST_SCALE,
    scaling.apply_saved_scaler: scaling_sql.APPLY_SAVED_SCALER,
    scaling.label_encode_countries: scaling_sql.LABEL_ENCODE_COUNTRIES,
    scaling.one_hot_countries: scaling_sql.ONE_HOT_COUNTRIES,
    selection.variance_filter: selection_sql.VARIANCE_FILTER,
    selection.correlation_filter: selection_sql.CORRELATION_FILTER,
    selection.correlated_feature_links: selection_sql.CORRELATED_FEATURE_LINKS,
    selection.correlated_feature_clusters: selection_sql.CORRELATED_FEATURE_CLUSTERS,
    windows.next_year_windows: windows_sql.NEXT_YEAR_WINDOWS,
    windows.same_year_windows: windows_sql.SAME_YEAR_WINDOWS,
    windows.latest_windows: windows_sql.LATEST_WINDOWS,
    windows.short_series_report: windows_sql.SHORT_SERIES_REPORT,
    baselines.baseline_forecast_scores: baselines_sql.BASELINE_FORECAST_SCORES,
    baselines.country_forecast_scores: baselines_sql.COUNTRY_FORECAST_SCORES,
    baselines.batch_r2_scores: baselines_sql.BATCH_R2_SCORES,
    studies.leak_safe_preprocess: studies_sql.LEAK_SAFE_PREPROCESS,
    studies.leak_safe_context_features: studies_sql.LEAK_SAFE_CONTEXT_FEATURES,
    responses.stream_ingest_responses: responses_sql.STREAM_INGEST_RESPONSES,
    responses.stream_fetch_health: responses_sql.STREAM_FETCH_HEALTH,
    observations.stream_panel_upsert: observations_sql.STREAM_PANEL_UPSERT,
    observations.stream_year_averages: observations_sql.STREAM_YEAR_AVERAGES,
    observations.stream_inflation_shocks: observations_sql.STREAM_INFLATION_SHOCKS,
    observations.stream_forecast_scores: observations_sql.STREAM_FORECAST_SCORES,
}

LOOKUP_JOBS = [
    features.global_year_averages,
    ingest.ingest_indicator_panel,
    panels.merge_panel_and_rates,
    observations.stream_forecast_scores,
    responses.stream_ingest_responses,
    features.yearly_ranks,
]

# Override the recommended Spark settings to simulate a session configured by another team.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.shuffle.partitions": "3",
}


def _assert_job_matches_sql(spark, job, data_dir):
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_with_non_default_spark_conf(spark, tiny_dir, configure, job):
    for key, value in NON_DEFAULT_SPARK_CONF.items():
        configure(key, value)
    _assert_job_matches_sql(spark, job, tiny_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, job):
    _assert_job_matches_sql(spark, job, awkward_dir)


@pytest.mark.parametrize("job", LOOKUP_JOBS)
def test_job_matches_sql_without_broadcast_joins(spark, awkward_dir, no_broadcast, job):
    _assert_job_matches_sql(spark, job, awkward_dir)
