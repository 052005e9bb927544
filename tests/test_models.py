"""Tests for model jobs: held-out accuracy, brute-force checks of exact results, and leakage."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from panelcast.columns import GDP_PREDICTORS, KEYS, METRICS
from panelcast.models.selection import Thresholds
from panelcast.models.training import find_best_iteration
from panelcast.plans import cleaning, cleaning_sql, forecasts, outlooks, selection
from panelcast.sources.tables import COUNTRY_PANEL, EXCHANGE_RATES
from panelcast.sources.warehouse import Warehouse
from tests.support import (
    SMALL_BOOSTING,
    SMALL_FOREST,
    compress,
    expected_outlook,
    append_parquet_file,
    load_panel,
    rank_correlation,
    rows_of,
    run_sql,
    to_pandas,
    perturb_later_years,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "economies_dir"])
def sizeable_dir(request):
    """Tables with enough rows to measure a model's accuracy."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def planted_dir(tmp_path):
    """Synthetic panel in which gdp depends strongly on exports and weakly on population.

    fdi is constant, imports is twice gov_debt, and the remaining metrics are noise.
    """
    rng = np.random.default_rng(5)
    panel = pd.DataFrame(rng.uniform(1, 9, (1_200, len(METRICS))), columns=METRICS)
    panel = panel.assign(
        country=(panel.index // 40).astype(str), year=1986 + panel.index % 40
    )
    panel = panel.assign(gdp=10 * panel.exports + 3 * panel.population, fdi=4.0)
    panel.loc[[3, 50, 700], ["gdp", "inflation"]] = [
        [np.nan, 1],
        [1e15, np.inf],
        [-np.inf, 1],
    ]
    return append_parquet_file(
        tmp_path / "planted", COUNTRY_PANEL, panel.assign(imports=panel.gov_debt * 2)
    )


def test_forests_impute_only_nulls_left_by_rules(spark, awkward_dir, reported):
    clean = to_pandas(
        cleaning.clean_merged_panel(spark, awkward_dir, forest=SMALL_FOREST)
    )
    rule_imputed = run_sql(
        cleaning_sql.MERGED_PANEL_BEFORE_FORESTS, awkward_dir
    ).to_pandas()
    rule_imputed = rule_imputed.sort_values(list(KEYS), ignore_index=True).drop(
        columns="filled_cells"
    )

    targets = list(cleaning.FOREST_TARGETS)
    pd.testing.assert_frame_equal(
        clean[rule_imputed.columns], rule_imputed.fillna(clean[targets]), rtol=1e-9
    )
    for target in targets:
        assert (
            clean[target]
            .between(rule_imputed[target].min(), rule_imputed[target].max())
            .all()
        )

    null_counts = rule_imputed[targets].isna().sum()
    assert reported("forest_fills") == [
        {"cells": null_counts[["exports", "gdp_growth"]].to_dict()}
    ]


def test_growth_forest_explains_some_variance(spark, sizeable_dir):
    actual = to_pandas(cleaning.forest_impute_growth(spark, sizeable_dir))
    observed = load_panel(sizeable_dir).gdp_growth
    np.testing.assert_array_equal(actual.observed, observed)
    np.testing.assert_array_equal(actual.was_missing, observed.isna())
    np.testing.assert_array_equal(actual.filled, observed.fillna(actual.estimate))
    assert actual.estimate.between(observed.min(), observed.max()).all()
    assert ((actual.estimate - observed) ** 2).mean() < 0.9 * observed.var(ddof=0)


def test_all_null_column_stays_null(spark, tmp_path):
    key = {"country": "A", "year": 2000}
    append_parquet_file(tmp_path, EXCHANGE_RATES, [key | {"exchange_rate": 1.0}])
    data_dir = append_parquet_file(tmp_path, COUNTRY_PANEL, [key | {"gdp": 1.0}])
    imputed = cleaning.forest_impute_growth(spark, data_dir)
    assert rows_of(imputed) == [("A", 2000, None, True, None, None)]
    assert rows_of(cleaning.clean_merged_panel(spark, data_dir), "gdp", "exports") == [
        (1.0, None)
    ]


def test_importances_recover_synthetic_signal_and_ignore_later_years(
    spark, planted_dir, tmp_path
):
    def rank_features(data_dir):
        ranked = selection.boosted_feature_importance(spark, data_dir, SMALL_BOOSTING)
        return to_pandas(ranked, ["place"])

    ranked = rank_features(planted_dir)
    assert list(ranked.place) == list(range(1, 15))
    assert list(ranked.feature[ranked.kept_strict]) == ["exports", "population"]
    assert ranked.kept.equals(ranked.importance > 0.001)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.set_index("feature").importance["fdi"] == 0

    perturbed = perturb_later_years(load_panel(planted_dir), 2018)[::-1]
    pd.testing.assert_frame_equal(
        rank_features(append_parquet_file(tmp_path, COUNTRY_PANEL, perturbed)), ranked
    )


def test_elimination_removes_least_important_feature_each_round(
    spark, planted_dir, warehouse_dir
):
    job = selection.recursive_feature_elimination
    actual = to_pandas(
        job(spark, planted_dir, warehouse_dir, SMALL_BOOSTING), ["feature"]
    )
    selected = actual[actual.selected]
    removed = actual[~actual.selected]

    assert list(actual.feature) == list(GDP_PREDICTORS)
    assert {"exports", "population"} < set(selected.feature) and "fdi" in set(
        removed.feature
    )
    assert (
        sorted(removed.removed_in_round) == [1, 2, 3]
        and removed.importance.isna().all()
    )
    assert (
        selected.importance.sum() == pytest.approx(1)
        and selected.removed_in_round.isna().all()
    )

    table = selection.reduced_table(list(selected.feature))
    reduced = to_pandas(Warehouse(spark, warehouse_dir).read(table))
    columns = ["gdp", *selected.feature]
    complete = load_panel(planted_dir).dropna()
    np.testing.assert_allclose(reduced[columns], compress(complete[columns]))


def test_selection_applies_three_filters_and_fits_scaler_on_train(
    spark, planted_dir, reported
):
    job = selection.select_and_scale_features
    long_df = to_pandas(job(spark, planted_dir, boosting=SMALL_BOOSTING))
    (report,) = reported("feature_selection")
    assert "fdi" in report["low_variance"]
    assert report["correlated"] == {"imports": "gov_debt"}
    assert {"exports", "population"} <= set(report["selected"])
    assert "life_expectancy" in report["unimportant"]

    scaled = long_df.pivot(index=list(KEYS), columns="feature", values="scaled")
    assert set(scaled) == {*report["selected"], "gdp"}
    panel = load_panel(planted_dir).dropna()
    for column in ("exports", "population", "gdp"):
        train = panel[column][panel.year <= 2018]
        z_scores = (panel[column] - train.mean()) / train.std(ddof=0)
        np.testing.assert_allclose(scaled[column], z_scores)


@pytest.mark.parametrize(
    ("errors", "best"),
    [([3, 2, 1], 3), ([1, 1, 1], 1), ([2, 3, 1, 4], 3), ([2, 3, 3, 1], 1)],
)
def test_find_best_iteration_respects_patience(errors, best):
    assert find_best_iteration(errors, patience=2) == best


def test_every_country_gets_forecast_or_skip_reason(spark, data_dir, reported):
    actual = to_pandas(forecasts.train_and_forecast_gdp(spark, data_dir), ["country"])
    expected = expected_outlook(load_panel(data_dir).dropna())
    exact_columns = ["country", "status", "last_year"]
    np.testing.assert_array_equal(actual[exact_columns], expected[exact_columns])

    is_ok = expected.status == "ok"
    assert set(expected.status) == {"ok", "too_short", "unknown"}
    np.testing.assert_array_equal(
        actual.forecast_year, (expected.last_year + 1).where(is_ok)
    )
    np.testing.assert_array_equal(np.isfinite(actual.forecast_gdp), is_ok)

    window_counts = {
        row["split"]: row["windows"] for row in reported("windows")[0]["per_split"]
    }
    assert window_counts == {
        s: (expected[f"{s}_rows"] - 5).clip(0).sum() for s in ("train", "test")
    }


def test_country_forecasts_track_latest_gdp(spark, sizeable_dir):
    actual = to_pandas(
        forecasts.train_and_forecast_gdp(spark, sizeable_dir), ["country"]
    )
    last_gdp = expected_outlook(load_panel(sizeable_dir).dropna()).last_gdp[
        actual.status == "ok"
    ]
    assert rank_correlation(actual.forecast_gdp.dropna(), last_gdp) > 0.9
    assert 0.8 < (actual.forecast_gdp / last_gdp).median() < 1.25


def test_every_request_gets_exactly_one_response(spark, data_dir):
    responses = to_pandas(
        forecasts.answer_forecast_requests(spark, data_dir), ["request_id"]
    )
    requests = run_sql(
        "SELECT DISTINCT * FROM forecast_requests ORDER BY 1", data_dir
    ).to_pandas()
    expected = requests.assign(country=requests.country_text.str.strip()).merge(
        expected_outlook(load_panel(data_dir).dropna()), "left", "country"
    )
    is_ok = expected.status == "ok"

    assert responses[["request_id", "country"]].equals(
        expected[["request_id", "country"]]
    )
    np.testing.assert_array_equal(responses.status, expected.status.fillna("unknown"))
    np.testing.assert_array_equal(responses.last_year, expected.last_year.where(is_ok))
    np.testing.assert_array_equal(np.isfinite(responses.forecast_gdp), is_ok)
    assert (responses[is_ok].groupby("country").forecast_gdp.nunique() == 1).all()


def _land_years(data_dir, **years):
    metrics = dict.fromkeys(METRICS, 1.0)
    rows = [
        {"country": name, "year": year} | metrics
        for name in years
        for year in years[name]
    ]
    return append_parquet_file(data_dir, COUNTRY_PANEL, rows)


def test_statuses_are_assigned_without_trained_model(spark, tmp_path):
    data_dir = _land_years(tmp_path, A=range(2019, 2026), B=[2018, 2019])
    for job in (forecasts.train_and_forecast_gdp, outlooks.next_year_country_outlook):
        actual = rows_of(
            job(spark, data_dir), "country", "status", "last_year", "forecast_year"
        )
        assert set(actual) == {
            ("A", "unknown", 2025, None),
            ("B", "too_short", 2019, None),
        }


def test_selection_target_and_thresholds_are_configurable(spark, planted_dir, reported):
    thresholds = Thresholds(min_variance=6, max_correlation=1.0, min_importance=0.3)
    long_df = selection.select_and_scale_features(
        spark,
        planted_dir,
        boosting=SMALL_BOOSTING,
        target="gov_debt",
        thresholds=thresholds,
    )
    (report,) = reported("feature_selection")
    assert (report["selected"], report["unimportant"]) == (["imports"], ["gdp"])
    assert rows_of(long_df.select("feature").distinct()) == [
        ("gov_debt",),
        ("imports",),
    ]


def test_forecast_target_and_window_are_configurable(spark, economies_dir, reported):
    job = forecasts.train_and_forecast_gdp
    actual = to_pandas(
        job(spark, economies_dir, target="population", window=3), ["country"]
    )
    panel = load_panel(economies_dir).dropna()
    ratios = (
        actual.forecast_population
        / panel.groupby("country").population.last().to_numpy()
    )
    assert 0.8 < ratios.median() < 1.25
    window_counts = {
        row["split"]: row["windows"] for row in reported("windows")[0]["per_split"]
    }
    assert (
        window_counts["train"] == (expected_outlook(panel).train_rows - 3).clip(0).sum()
    )
