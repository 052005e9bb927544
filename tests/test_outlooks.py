"""Test outlooks, saved-model scoring and grid search against NumPy and synthetic signals."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from panelcast.columns import FORECAST_TARGETS, METRICS
from panelcast.models import regressors
from panelcast.plans import outlooks, tuning
from panelcast.sources.tables import COUNTRY_PANEL, OBSERVATIONS
from tests.support import (
    compress,
    expected_outlook,
    timestamp_at_hour,
    append_parquet_file,
    load_training_examples,
    load_panel,
    rank_correlation,
    to_pandas,
)


def test_every_country_gets_an_outlook_for_three_targets(spark, small_dir, reported):
    actual = to_pandas(
        outlooks.next_year_country_outlook(spark, small_dir), ["target", "country"]
    )
    rows = load_panel(small_dir).dropna()
    expected = expected_outlook(rows)
    by_country = rows.groupby("country")
    is_ok = expected.status == "ok"

    for target in FORECAST_TARGETS:
        target_rows = actual[actual.target == target].reset_index()
        metadata_columns = ["country", "status", "last_year"]
        np.testing.assert_array_equal(
            target_rows[metadata_columns], expected[metadata_columns]
        )
        np.testing.assert_array_equal(target_rows.last_value, by_country[target].last())
        np.testing.assert_array_equal(
            target_rows.forecast_year, (expected.last_year + 1).where(is_ok)
        )
        for column in ("last_predicted", "forecast"):
            np.testing.assert_array_equal(np.isfinite(target_rows[column]), is_ok)
            assert (
                rank_correlation(
                    target_rows[column][is_ok], target_rows.last_value[is_ok]
                )
                > 0.6
            )
    assert len(reported("forecast_scores")[0]["scores"]) == 3

    gdp = actual[actual.target == "gdp"].set_index("country").dropna()
    previous = by_country.nth(-2).set_index("country").gdp
    errors = [
        (pred / gdp.last_value - 1).abs().median()
        for pred in (gdp.last_predicted, previous)
    ]
    assert errors[0] < 0.95 * errors[1]


def test_outlook_extrapolates_constant_growth_by_one_year(spark, tmp_path):
    rng = np.random.default_rng(9)
    panel = pd.DataFrame(rng.uniform(1, 9, (400, len(METRICS))), columns=METRICS)
    panel = panel.assign(
        country=(panel.index // 40).astype(str), year=1986 + panel.index % 40
    )
    data_dir = append_parquet_file(
        tmp_path, COUNTRY_PANEL, panel.assign(gdp=1e9 * 1.1 ** (panel.year - 1986))
    )
    actual = to_pandas(
        outlooks.next_year_country_outlook(spark, data_dir, ["gdp"]), ["country"]
    )
    np.testing.assert_allclose(actual.last_predicted, actual.last_value, rtol=1e-3)
    np.testing.assert_allclose(actual.forecast, 1.1 * actual.last_value, rtol=1e-3)


def test_saved_model_scores_revised_panel_without_refitting(
    spark, economies_dir, tmp_path, warehouse_dir, monkeypatch
):
    panel = load_panel(economies_dir).dropna()
    panel = pd.concat(
        [panel, panel.tail(4).assign(country="Newland")], ignore_index=True
    )
    latest = panel.groupby("country").last()

    def make_observations(country, year_offset, metrics):
        key = {
            "country": country,
            "year": latest.year[country] + year_offset,
            "fetched_at": timestamp_at_hour(0),
        }
        return [
            key | {"obs_id": 1, "metric": m, "value": 1.1 * latest[m][country]}
            for m in metrics
        ]

    observations = make_observations("Land 1", 1, METRICS) + make_observations(
        "Newland", 1, METRICS
    )
    observations += make_observations("Land 2", 0, ["gdp"]) + make_observations(
        "Land 3", 1, ["gdp"]
    )
    append_parquet_file(
        tmp_path, OBSERVATIONS, observations + make_observations("Land 4", -30, ["gdp"])
    )
    data_dir = append_parquet_file(tmp_path, COUNTRY_PANEL, panel)

    def refresh_forecasts():
        forecasts = outlooks.refresh_forecasts_from_saved_model(
            spark, data_dir, warehouse_dir
        )
        return to_pandas(forecasts, ["country"]).set_index("country")

    actual = refresh_forecasts()
    changed = actual[actual.old_forecast != actual.new_forecast]
    assert dict(changed.outcome) == {
        "Land 1": "advanced",
        "Land 2": "revised",
        "Newland": "added",
    }
    assert set(actual.drop(changed.index).outcome) == {"unchanged"}

    rows, inputs = load_training_examples(data_dir)
    design = np.column_stack([inputs, np.ones(len(rows))])
    is_train = rows.year <= 2018
    weights = np.linalg.lstsq(design[is_train], compress(rows.gdp[is_train]))[0]
    for country, forecast in actual.old_forecast.dropna().items():
        window = compress(
            panel[panel.country == country][list(METRICS)].tail(5).to_numpy()
        )
        assert forecast == pytest.approx(
            np.expm1(np.append(window, 1) @ weights), rel=1e-6
        )

    monkeypatch.delattr(regressors, "fit_linear")
    pd.testing.assert_frame_equal(refresh_forecasts(), actual)


@pytest.mark.parametrize(
    "grid",
    [
        (FORECAST_TARGETS, (3, 5, 7), (0.01, 0.1), (0.9, 0.95)),
        (["exports"], (1, 2), (0.5, 1e9), (0.3,)),
    ],
)
def test_grid_search_scores_match_ordinary_least_squares(spark, small_dir, grid):
    keys = ["target", "window_size", "variance_threshold", "correlation_threshold"]
    actual = to_pandas(tuning.tune_forecast_settings(spark, small_dir, *grid), keys)
    rows = load_panel(small_dir).dropna()
    values = compress(rows[list(METRICS)])
    history_length = rows.groupby("country").cumcount()
    assert list(actual[keys].itertuples(index=False)) == list(product(*grid))

    for trial in actual.itertuples():
        predictors = values[rows.year <= 2015].drop(columns=trial.target)
        candidates = predictors.loc[
            :, predictors.var(ddof=0) > trial.variance_threshold
        ]
        is_redundant = np.triu(
            candidates.corr().abs() > trial.correlation_threshold, 1
        ).any(axis=0)
        assert list(trial.features) == list(candidates.columns[~is_redundant])

        by_country = values[[*trial.features, trial.target]].groupby(rows.country)
        lags = [by_country.shift(offset + 1) for offset in range(trial.window_size)]
        design = np.column_stack([*lags, np.ones(len(rows))])
        labels = values[trial.target]
        is_train = (rows.year <= 2015) & (history_length >= trial.window_size)
        residuals = (
            design @ np.linalg.lstsq(design[is_train], labels[is_train])[0] - labels
        )
        squared_errors = (
            residuals[(history_length >= max(grid[1])) & (rows.year > 2015)] ** 2
        )
        assert trial.train_count == is_train.sum()
        expected_rmse = squared_errors.groupby(rows.year > 2018).mean() ** 0.5
        np.testing.assert_allclose(
            [trial.val_rmse, trial.test_rmse], expected_rmse, rtol=1e-8
        )
    assert list(actual.index[actual.best]) == list(
        actual.groupby("target").val_rmse.idxmin()
    )


def test_grid_search_selects_no_best_trial_without_training_rows(spark, tmp_path):
    actual = to_pandas(
        tuning.tune_forecast_settings(
            spark, append_parquet_file(tmp_path, COUNTRY_PANEL, [])
        ),
        [],
    )
    assert len(actual) == 36 and actual.val_rmse.isna().all() and not actual.best.any()
