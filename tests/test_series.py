"""Test imputation, outliers, features and windows against hand-computed values and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from panelcast.columns import KEYS, METRICS
from panelcast.functions import series
from panelcast.functions.literals import create_local_df
from panelcast.operators.features import ALL_FEATURES, with_features
from panelcast.operators.imputation import ImputationStrategy, impute_nulls
from panelcast.operators.outliers import replace_outliers
from panelcast.operators.sequences import build_sliding_windows
from panelcast.plans import features, windows
from panelcast.sources.panel import read_panel
from panelcast.sources.tables import COUNTRY_PANEL
from tests.support import append_parquet_file, load_panel, rows_of, to_pandas


def _make_series_df(spark, values, years=None, name="x"):
    rows = [
        ("A", year, value) for year, value in zip(years or range(2000, 2099), values)
    ]
    return create_local_df(spark, rows, f"country string, year int, `{name}` double")


def _values(df, column="x"):
    return [value for _, value in rows_of(df, "year", column)]


@pytest.mark.parametrize(
    ("rule", "by_time", "expected"),
    [
        (ImputationStrategy.FORWARD, False, [None, 1, 1, 9, 9]),
        (ImputationStrategy.BACKWARD, False, [1, 1, 9, 9, None]),
        (ImputationStrategy.FORWARD_THEN_BACKWARD, False, [1, 1, 1, 9, 9]),
        (ImputationStrategy.LINE, False, [None, 1, 5, 9, None]),
        (ImputationStrategy.LINE_THEN_FORWARD, False, [None, 1, 5, 9, 9]),
        (ImputationStrategy.LINE_THEN_NEAREST, True, [1, 1, 3, 9, 9]),
    ],
)
def test_imputation_strategies(spark, rule, by_time, expected):
    name = "Interest Rate"
    df = _make_series_df(
        spark, [None, 1.0, None, 9.0, None], [1999, 2000, 2001, 2004, 2005], name
    )
    assert _values(impute_nulls(df, {name: rule}, by_time=by_time), name) == expected


def test_interpolation_matches_pandas(spark, awkward_dir):
    strategies = dict.fromkeys(METRICS, ImputationStrategy.LINE_THEN_NEAREST)
    imputed = to_pandas(impute_nulls(read_panel(spark, awkward_dir), strategies))
    by_country = load_panel(awkward_dir).groupby("country")[list(METRICS)]
    expected = by_country.transform(pd.Series.interpolate, limit_direction="both")
    pd.testing.assert_frame_equal(imputed[list(METRICS)], expected, rtol=1e-12)


def test_replace_outliers_removes_spike_but_keeps_sustained_level_shift(spark):
    df = _make_series_df(
        spark, [9.0, 1.0, 1.0, 1.0, 1.0, 50.0, 1.0, 1.0, 1.0, 1.0, 7.0, 7.0, 7.0]
    )
    assert _values(replace_outliers(df, ["x"])) == [9] + [1] * 11 + [7]


def test_series_features_match_pandas(spark, awkward_dir):
    names = [
        "gdp_ma3",
        "inflation_ma3",
        "inflation_volatility",
        "inflation_diff",
        "gdp_change",
    ]
    actual = to_pandas(with_features(read_panel(spark, awkward_dir), names))

    def compute_features(rows):
        lagged = rows.inflation.shift()
        forward_filled = rows.inflation.ffill()
        columns = [
            rows.gdp.rolling(3).apply(np.mean),
            lagged.rolling(3).apply(np.mean),
            lagged.rolling(5).apply(pd.Series.std),
            forward_filled / forward_filled.shift() - 1,
            rows.gdp.diff(),
        ]
        return pd.concat(columns, axis=1, keys=names).replace([np.inf, -np.inf], np.nan)

    expected = pd.concat(
        compute_features(rows) for _, rows in load_panel(awkward_dir).groupby("country")
    )
    pd.testing.assert_frame_equal(actual[names], expected, rtol=1e-12, atol=1e-12)


def test_inflation_shock_flags_only_values_outside_prior_band(spark):
    history_df = _make_series_df(
        spark, [1e15] + [0.1] * 6 + [0.2, None, 99.0], name="inflation"
    )
    flagged_df = with_features(history_df, ["inflation_volatility", "inflation_shock"])
    assert _values(flagged_df, "inflation_shock") == [0] * 7 + [1, 0, 0]
    assert _values(flagged_df, "inflation_volatility")[6:8] == [0.0, 0.0]


def test_series_spec_supports_custom_entity_and_period_columns(spark):
    rows = [(1, 1, 2.0), (1, 2, None), (1, 5, 6.0), (2, 6, 8.0)]
    by_shop = series.SeriesSpec(entity=("shop",), period="day")
    sales_df = create_local_df(spark, rows, "shop int, day int, x double")
    imputed_df = impute_nulls(
        sales_df, {"x": ImputationStrategy.LINE}, by_shop, by_time=True
    )
    growth_df = imputed_df.withColumn(
        "x", series.pct_change(col("x"), by_shop.oldest_first())
    )
    assert rows_of(growth_df, "day", "x") == [(1, None), (2, 0.5), (5, 1.0), (6, None)]


@pytest.mark.parametrize(
    ("rows", "horizon", "count"), [(4, 0, 0), (5, 0, 1), (5, 1, 0), (7, 1, 2)]
)
def test_build_sliding_windows_returns_all_complete_windows(
    spark, rows, horizon, count
):
    windows_df = build_sliding_windows(
        _make_series_df(spark, map(float, range(rows))), ["x"], horizon=horizon
    )
    expected = [[[start + step] for step in range(5)] for start in range(count)]
    assert _values(windows_df, "features") == expected


def test_shuffled_batches_contain_each_window_once_and_are_deterministic(
    spark, economies_dir, configure
):
    batches_df = windows.shuffled_training_batches(spark, economies_dir)
    columns = [*KEYS, "features", "target"]
    unshuffled_df = windows.next_year_windows(spark, economies_dir).where(
        "split = 'train'"
    )
    assert rows_of(batches_df, *columns) == rows_of(unshuffled_df, *columns)

    assignments = rows_of(batches_df, "batch_id", "slot", *KEYS)
    assert [row[:2] for row in assignments] == [
        divmod(idx, 32) for idx in range(len(assignments))
    ]
    assert (
        np.mean(
            [prev[2] == curr[2] for prev, curr in zip(assignments, assignments[1:])]
        )
        < 0.05
    )

    configure("spark.sql.shuffle.partitions", "3")
    rerun_df = windows.shuffled_training_batches(spark, economies_dir)
    assert rows_of(rerun_df, "batch_id", "slot", *KEYS) == assignments


def test_full_feature_table_matches_individual_jobs(spark, awkward_dir):
    table = to_pandas(features.full_feature_table(spark, awkward_dir))
    assert set(ALL_FEATURES) < set(table)
    assert not np.isinf(table.select_dtypes("number")).any(axis=None)
    np.testing.assert_allclose(table.log_gdp, np.log(table.gdp.where(table.gdp > 0)))
    for job in (
        features.ratio_features,
        features.yearly_ranks,
        features.global_year_averages,
    ):
        job_output = to_pandas(job(spark, awkward_dir))
        pd.testing.assert_frame_equal(table[job_output.columns], job_output)


def test_feature_subset_includes_dependencies_and_reads_only_the_panel(spark, tmp_path):
    row = {"country": "A", "year": 2020, "exports": 5, "imports": 2, "gdp": 6}
    data_dir = append_parquet_file(tmp_path, COUNTRY_PANEL, [row])
    table = features.full_feature_table(spark, data_dir, features=["trade_to_gdp"])
    assert table.first().asDict() == row | {"trade_balance": 3, "trade_to_gdp": 0.5}
    with pytest.raises(ValueError, match="Unknown features: happiness"):
        features.full_feature_table(spark, data_dir, features=["happiness"])
