"""Tests for audits and profiles on small inputs with hand-calculated expected results."""

import json
import math

import pytest

from panelcast.columns import METRICS
from panelcast.plans import baselines, cleaning, features, profiles
from panelcast.sources import tables
from tests.support import append_parquet_file, rows_of


@pytest.fixture
def put(tmp_path):
    """Provide a helper that appends tuples of the named columns and returns the data directory."""
    return lambda table, columns, *rows: append_parquet_file(
        tmp_path, table, [dict(zip(columns.split(), row)) for row in rows]
    )


@pytest.fixture
def put_series(put):
    """Provide a helper that writes one country's yearly values for one metric, starting in 1980."""
    return lambda metric, values: put(
        tables.COUNTRY_PANEL,
        f"country year {metric}",
        *[("A", 1980 + offset, value) for offset, value in enumerate(values)],
    )


@pytest.fixture
def listed(put):
    country_rows = (2, "Second", "A"), (1, "First", "A"), (3, "Bee", "B")
    put(tables.COUNTRIES, "entry_id country country_code", *country_rows)


def test_fill_rule_errors(spark, put_series):
    # Only the value 4 is evaluated; its year is a third of the way between those of 1 and 16.
    errors_df = cleaning.fill_rule_errors(
        spark, put_series("gdp", [None, 1, 4, math.nan, 16])
    )
    assert errors_df.count() == 42
    assert rows_of(errors_df.filter("case_count > 0")) == [
        ("gdp", "backward", 1, 12, 12),
        ("gdp", "forward", 1, 3, 3),
        ("gdp", "interpolate", 1, 2, 2),
    ]


def test_incomplete_row_loss(spark, tmp_path):
    cases = [("A", {}), ("A", {"gdp": math.inf}), ("B", {"gdp": None, "fdi": math.nan})]
    defaults = dict.fromkeys(METRICS, 1.0)
    rows = [
        defaults | overrides | {"country": name, "year": year}
        for year, (name, overrides) in enumerate(cases)
    ]
    losses_df = cleaning.incomplete_row_loss(
        spark, append_parquet_file(tmp_path, tables.COUNTRY_PANEL, rows)
    )
    assert rows_of(losses_df)[:3] == [
        ("exports", 0, 0, 0, 3, 1),
        ("fdi", 1, 0, 1, 3, 1),
        ("gdp", 2, 1, 1, 3, 1),
    ]


def test_box_plots(spark, put_series):
    # The mean is 10, and the IQR outlier fences are -2 and 6.
    data_dir = put_series("gdp", [-1, 1, 2, 3, 45, None])
    summary_df = profiles.box_plot_summary(spark, data_dir).filter("metric = 'gdp'")
    stats_by_scaling = {row[1]: row[2:] for row in rows_of(summary_df)}
    raw_stats = (-1, -1, 1, 2, 3, 3, 45)
    stddev = math.sqrt((121 + 81 + 64 + 49 + 1225) / 5)
    assert stats_by_scaling["raw"] == (5, *raw_stats, 1)
    assert stats_by_scaling["robust"] == (5, -1.5, -1.5, -0.5, 0, 0.5, 0.5, 21.5, 1)
    assert stats_by_scaling["standard"] == pytest.approx(
        (5, *[(x - 10) / stddev for x in raw_stats], 1)
    )
    assert stats_by_scaling["log"][::4] == pytest.approx((4, math.log(6) / 2, 1))


def test_histograms(spark, put_series):
    bins_df = profiles.metric_histograms(
        spark, put_series("gdp", [0, 1.9, 2, 50, 99, 100, math.inf])
    )
    assert bins_df.count() == 50
    non_empty_bins = rows_of(bins_df.filter("value_count > 0").drop("metric"))
    assert non_empty_bins == [
        (0, 0, 2, 2),
        (1, 2, 4, 1),
        (25, 50, 52, 1),
        (49, 98, 100, 2),
    ]


def test_inflation_levels(spark, put_series):
    data_dir = put_series("inflation", [-3, 2, 2.01, 5, 10, 10.01, math.inf])
    levels = [row[-2:] for row in rows_of(features.inflation_levels(spark, data_dir))]
    low, normal = ("Low", 0), ("Normal", 1)
    assert levels == [
        low,
        low,
        normal,
        normal,
        ("High", 2),
        ("Extreme", 3),
        (None, None),
    ]


def test_batch_r2_scores(spark, put_series):
    # Every forecast is off by 1; the total sum of squares of n consecutive integers is n * (n * n - 1) / 12.
    first_batch, second_batch = rows_of(
        baselines.batch_r2_scores(spark, put_series("gdp", range(36)))
    )
    assert first_batch == pytest.approx((0, 32, 1 - 32 / 2_728, 1 - 35 / 3_570))
    assert second_batch == pytest.approx((1, 3, 1 - 3 / 2, 1 - 35 / 3_570))
