"""Test approximations, scalers, encoders and PCA with brute-force references and round trips."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.columns import GDP_PREDICTORS, KEYS, METRICS
from panelcast.errors import UnseenLabelError
from panelcast.functions.literals import create_local_df
from panelcast.models.trees import Boosting
from panelcast.operators import redundancy
from panelcast.operators.moments import Covariation
from panelcast.operators.scaling import Scaler
from panelcast.plans import profiles, profiles_sql, scaling, selection
from panelcast.sources.tables import COUNTRY_PANEL, OBSERVATIONS
from tests.support import (
    compress,
    append_parquet_file,
    load_panel,
    rows_of,
    run_sql,
    to_pandas,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_quartiles(values, estimates, relative_error):
    for probability, estimate in zip((0.25, 0.5, 0.75), estimates, strict=True):
        assert (values < estimate).sum() <= (probability + relative_error) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (probability - relative_error) * len(
            values
        ) - 1


def _compute_principal_axes(centred):
    """Compute principal axes with SVD, independently of the method the library uses."""
    axes = np.linalg.svd(centred, full_matrices=False).Vh
    return np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])


def test_approx_observation_profile_is_within_tolerance(spark, data_dir):
    exact = run_sql(
        "SELECT * FROM observations WHERE isfinite(value)", data_dir
    ).to_pandas()
    profile = profiles.approx_observation_profile(spark, data_dir).collect()
    assert sorted(row.metric for row in profile) == sorted(set(exact.metric))
    for row in profile:
        rows = exact[exact.metric == row.metric]
        assert row.value_count == len(rows)
        assert (row.min_value, row.max_value) == (rows.value.min(), rows.value.max())
        assert row.approx_countries == pytest.approx(
            rows.country.nunique(), rel=0.05, abs=2
        )
        assert row.approx_values == pytest.approx(rows.value.nunique(), rel=0.05, abs=2)
        _assert_quartiles(rows.value, (row.q1, row.q2, row.q3), 0.01)


def test_approx_robust_scale_is_within_tolerance(spark, data_dir):
    panel = load_panel(data_dir)
    scaled = to_pandas(scaling.approx_robust_scale(spark, data_dir))
    for metric in METRICS:
        rows = scaled[scaled.metric == metric]
        ((q1, q2, q3),) = rows[["q1", "q2", "q3"]].drop_duplicates().to_numpy()
        _assert_quartiles(
            panel[panel.year <= 2015][metric].dropna(), (q1, q2, q3), 0.001
        )
        np.testing.assert_allclose(
            rows.scaled, (panel[metric].dropna() - q2) / ((q3 - q1) or 1)
        )


def _assert_density_is_close(spark, data_dir):
    keys = ["metric", "point_no"]
    actual = to_pandas(profiles.metric_density_curves(spark, data_dir), keys)
    exact = run_sql(profiles_sql.EXACT_DENSITY_CURVES, data_dir).to_pandas()
    exact = exact.sort_values(keys, ignore_index=True)
    pd.testing.assert_frame_equal(actual.iloc[:, :-1], exact.iloc[:, :-1], rtol=1e-9)
    peak = exact.groupby("metric").density.transform("max")
    assert ((actual.density - exact.density).abs() <= 0.001 * peak).all()


def test_density_curves_are_within_tolerance(spark, data_dir):
    _assert_density_is_close(spark, data_dir)


def test_density_is_within_tolerance_when_values_cluster_between_grid_points(
    spark, tmp_path
):
    values = [-1e6, 1e6, *np.random.default_rng(1).normal(0, 900, 20_000)]
    rows = [
        {"country": str(idx), "year": 2000, "gdp": x} for idx, x in enumerate(values)
    ]
    _assert_density_is_close(spark, append_parquet_file(tmp_path, COUNTRY_PANEL, rows))


@pytest.mark.parametrize("fit", [Scaler.standard, Scaler.robust])
@pytest.mark.parametrize("compression", ["none", "log", "log1p", "signed_log"])
def test_scaler_serialization_and_scaling_round_trip(spark, fit, compression):
    rows = [(0.5, 1e12 + 0.1, None), (7.0, 1e12 + 0.1, None), (3e9, 1e12 + 0.1, None)]
    df = create_local_df(spark, rows, "varied double, flat double, empty double")
    scaler = fit(df, df.columns, compression)
    assert Scaler.from_frame(scaler.to_frame(spark)) == scaler

    scaled_df = scaler.scale(df)
    assert rows_of(scaled_df, "flat", "empty") == [(0.0, None)] * 3
    assert rows_of(scaler.restore(scaled_df)) == [pytest.approx(row) for row in rows]


def test_saved_scaler_is_not_refitted(spark, tmp_path, warehouse_dir):
    panel = [{"country": "A", "year": 2000 + n, "gdp": np.expm1(n)} for n in range(5)]
    observations = [{"obs_id": 1, "metric": "gdp", "value": np.expm1(8)}]
    append_parquet_file(tmp_path / "first", COUNTRY_PANEL, panel)
    for subdir in ("first", "without_panel"):
        data_dir = append_parquet_file(tmp_path / subdir, OBSERVATIONS, observations)
        scaled_df = scaling.apply_saved_scaler(spark, data_dir, warehouse_dir)
        assert scaled_df.first().scaled == pytest.approx(3)


def test_strict_encoding_fails_only_on_an_unseen_country(spark, tmp_path):
    rows = [{"country": "Old", "year": 2018}, {"country": "Old", "year": 2019}]
    data_dir = append_parquet_file(tmp_path, COUNTRY_PANEL, rows)
    assert scaling.label_encode_countries(spark, data_dir, strict=True).count() == 2
    append_parquet_file(tmp_path, COUNTRY_PANEL, [{"country": "New", "year": 2019}])
    with pytest.raises(UnseenLabelError, match="'New'"):
        scaling.label_encode_countries(spark, data_dir, strict=True)


def test_correlation_chain_forms_one_cluster_and_marks_later_features_redundant():
    names = list("adbce")
    correlation = pd.DataFrame(np.eye(5), names, names)
    for left, right, coefficient in [
        ("a", "b", 0.95),
        ("b", "c", -0.95),
        ("c", "d", 0.91),
    ]:
        correlation.loc[left, right] = correlation.loc[right, left] = coefficient
    correlation.loc["a", "e"] = correlation.loc["e", "a"] = 0.9

    assert redundancy.find_redundant_features(correlation) == {"b": "a", "c": "d"}
    clusters = redundancy.find_connected_components(
        redundancy.build_correlation_graph(correlation)
    )
    assert clusters == [list("abcd"), ["e"]]


def test_principal_components_match_svd(spark, data_dir):
    values = load_panel(data_dir).dropna()[["year", *METRICS]]
    centred = (values - values.mean()).to_numpy()
    actual = to_pandas(selection.principal_components(spark, data_dir)).drop(
        columns=list(KEYS)
    )
    np.testing.assert_allclose(
        actual, centred @ _compute_principal_axes(centred)[:5].T, rtol=1e-6
    )


def test_clusters_are_replaced_by_first_component_fitted_on_train_split(
    spark, data_dir, reported
):
    long_df = to_pandas(selection.compress_correlated_clusters(spark, data_dir))
    actual = long_df.pivot(index=list(KEYS), columns="feature", values="value")

    rows = load_panel(data_dir).dropna()
    expected = compress(rows[list(GDP_PREDICTORS)])
    assignments = to_pandas(
        selection.correlated_feature_clusters(spark, data_dir), ["feature"]
    )
    clusters = (
        assignments[assignments.cluster_size > 1]
        .groupby("cluster_name")
        .feature.agg(list)
    )
    members = {f"pca_cluster_{idx}": columns for idx, columns in enumerate(clusters)}
    for cluster_name, columns in members.items():
        centred = expected[columns] - expected[columns][rows.year <= 2015].mean()
        component = centred @ _compute_principal_axes(centred[rows.year <= 2015])[0]
        expected = expected.drop(columns=columns).assign(**{cluster_name: component})

    assert members and reported("feature_clusters") == [{"members": members}]
    assert set(actual) == set(expected)
    np.testing.assert_allclose(actual[expected.columns], expected, atol=1e-9)


@pytest.mark.parametrize("last", [1.0, None, np.nan, np.inf])
def test_fit_dense_matches_pairwise_moments(spark, monkeypatch, last):
    x, y = np.random.default_rng(6).normal(size=(2, 3_000))
    columns = {
        "far": 1e6 + x,
        "skewed": np.exp(25 + 3 * y),
        "flat": np.full(len(x), 0.1),
    }
    columns |= {"year": np.arange(len(x)) % 40, "mixed": [*(x - y)[:-1], last]}
    df = spark.createDataFrame(pa.table(columns))
    expected = Covariation.fit(df, df.columns)
    if last == 1.0:
        monkeypatch.setattr(
            Covariation, "fit", lambda *_: pytest.fail("Measured pair by pair.")
        )

    actual = Covariation.fit_dense(df, df.columns)
    for field in ("counts", "means", "variances", "covariance", "correlation"):
        np.testing.assert_allclose(
            getattr(actual, field), getattr(expected, field), rtol=1e-7
        )
    assert (actual.means["flat"], actual.variances["flat"]) == (0.1, 0)


def test_select_and_scale_features_avoids_pairwise_fit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Covariation, "fit", lambda *_: pytest.fail("Measured pair by pair.")
    )
    panel = pd.DataFrame(
        np.random.default_rng(7).lognormal(20, 1, (2_000, 14)), columns=METRICS
    )
    panel = panel.assign(
        country=(panel.index // 40).astype(str), year=1986 + panel.index % 40
    )
    panel = panel.eval("gdp = 10 * exports + 3 * population").sort_values(list(KEYS))
    data_dir = append_parquet_file(tmp_path, COUNTRY_PANEL, panel)

    long_df = selection.select_and_scale_features(
        spark, data_dir, boosting=Boosting(trees=2, depth=3)
    )
    actual = to_pandas(long_df, [*KEYS, "feature"])
    train = panel[panel.year <= 2018]
    assert {"exports", "gdp"} <= set(actual.feature)
    for name, feature_rows in actual.groupby("feature"):
        expected = (panel[name] - train[name].mean()) / train[name].std(ddof=0)
        np.testing.assert_allclose(feature_rows.scaled, expected, rtol=0, atol=1e-12)
