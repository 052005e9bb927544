"""End-to-end tests for the leak-safe and crisis studies, from the stored panel to their scores."""

import numpy as np
import pandas as pd

from panelcast.columns import KEYS
from panelcast.plans import features, features_sql, studies, studies_sql
from panelcast.sources.tables import COUNTRY_PANEL
from panelcast.sources.warehouse import Warehouse
from tests.support import (
    SMALL_BOOSTING,
    beats_constant_baseline,
    append_parquet_file,
    load_panel,
    rank_correlation,
    rows_of,
    run_sql,
    to_pandas,
    perturb_later_years,
)


def _run_sql_sorted(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas().sort_values(list(KEYS), ignore_index=True)


def test_held_out_values_do_not_leak_into_train_rows(
    spark, awkward_dir, tmp_path, reported
):
    perturbed_dir = append_parquet_file(
        tmp_path, COUNTRY_PANEL, perturb_later_years(load_panel(awkward_dir), 2015)
    )
    before, after = (
        to_pandas(
            studies.leak_safe_context_features(spark, data_dir).where("split = 'train'")
        )
        for data_dir in (awkward_dir, perturbed_dir)
    )
    pd.testing.assert_frame_equal(before, after, rtol=1e-12)

    panel = load_panel(awkward_dir)
    train = panel[panel.year <= 2015]
    null_counts = reported("nulls_left")[0]["train"]
    assert (
        null_counts["exports"]
        == train.groupby("country").exports.ffill().isna().sum()
        > 0
    )


def test_leak_safe_study_predicts_every_test_window(
    spark, economies_dir, warehouse_dir, reported
):
    job = studies.leak_safe_forecast_study
    predictions = to_pandas(job(spark, economies_dir, warehouse_dir, SMALL_BOOSTING))

    feature_rows = _run_sql_sorted(
        studies_sql.LEAK_SAFE_CONTEXT_FEATURES, economies_dir
    )
    train = feature_rows[feature_rows.split == "train"]
    test = feature_rows[feature_rows.split == "test"]
    seen_in_train = test.country.isin(train.country)
    row_index = test.groupby("country").cumcount()
    labelled = test[seen_in_train & (row_index >= 5)]
    np.testing.assert_array_equal(predictions[list(KEYS)], labelled[list(KEYS)])
    np.testing.assert_allclose(predictions.actual, labelled.gdp, atol=1e-9)
    assert beats_constant_baseline(predictions)

    (selection,) = reported("feature_selection")
    variances = train.drop(columns=[*KEYS, "split", "gdp"]).var(ddof=0)
    assert selection["low_variance"] == list(variances.index[variances <= 0.1])
    assert (
        selection["clusters"]
        and selection["removed"]
        and len(selection["importances"]) == 10
    )

    warehouse = Warehouse(spark, warehouse_dir)
    unseen_countries = rows_of(
        warehouse.read(studies.STUDY_SERIES).where("unseen"), "country"
    )
    forecast_countries = rows_of(
        warehouse.read(studies.STUDY_FORECASTS).dropna(), "country"
    )
    assert {name for (name,) in unseen_countries} == set(test.country[~seen_in_train])
    assert {name for (name,) in forecast_countries} == set(
        test.country[seen_in_train & (row_index >= 4)]
    )


def test_crisis_features_report_incomplete_row_counts(spark, awkward_dir, reported):
    complete_df = features.crisis_features_three_way_split(spark, awkward_dir)
    merged_df = features.rolling_trend_features(spark, awkward_dir)
    (report,) = reported("incomplete_rows")
    assert (report["rows_before"], report["rows_after"]) == (
        merged_df.count(),
        complete_df.count(),
    )
    assert report["nulls"]["total_crisis"] == 0 < report["nulls"]["exchange_volatility"]


def test_crisis_study_is_evaluated_on_validation_and_test_splits(
    spark, economies_dir, reported
):
    predictions = to_pandas(
        studies.crisis_model_study(spark, economies_dir, SMALL_BOOSTING)
    )

    feature_rows = _run_sql_sorted(
        features_sql.CRISIS_FEATURES_THREE_WAY_SPLIT, economies_dir
    )
    windows = feature_rows[
        (feature_rows.groupby("country").cumcount() >= 4)
        & (feature_rows.split != "train")
    ]
    np.testing.assert_array_equal(
        predictions.iloc[:, :-1], windows[[*KEYS, "split", "gdp"]]
    )
    assert "gdp" not in reported("feature_selection")[0]["selected"]
    for split in ("val", "test"):
        held_out = predictions[predictions.split == split]
        assert beats_constant_baseline(held_out)
        assert rank_correlation(held_out.actual, held_out.predicted) > 0.9
