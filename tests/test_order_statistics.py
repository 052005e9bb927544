"""Test quantiles, ranks and row indexes against NumPy and pandas on edge-case data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from panelcast.operators.ordering import (
    with_approx_percentiles,
    with_row_index,
    with_ranks,
)
from panelcast.operators.quantiles import MAX_SORTED_VALUES, exact_quantiles
from panelcast.plans.features import approx_yearly_ranks
from tests.support import load_panel, rows_of, to_pandas

SIZE = 3_000


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "id": np.arange(SIZE),
            "year": np.where(
                rng.random(SIZE) < 0.5, 2000, rng.integers(2001, 2009, SIZE)
            ),
            "normal": np.where(rng.random(SIZE) < 0.3, np.nan, rng.normal(size=SIZE)),
            "vast": rng.choice([-1, 1], SIZE) * 10 ** rng.uniform(-320, 300, SIZE),
            "narrow": 1e9 + rng.integers(0, 500, SIZE) * np.spacing(1e9),
            "tied": np.where(
                rng.random(SIZE) < 0.6, 2.5, rng.normal(2, 3, SIZE).round()
            ),
            "constant": 0.1,
            "single": np.where(np.arange(SIZE) == 9, -4.0, np.nan),
            "empty": np.nan,
        }
    )


@pytest.fixture
def spread(spark, numbers):
    return spark.createDataFrame(pa.Table.from_pandas(numbers)).repartition(8, "id")


@pytest.mark.parametrize("max_sorted_values", [1, MAX_SORTED_VALUES])
def test_quantiles_are_exact(numbers, spread, max_sorted_values):
    probabilities = [0, 0.01, 0.25, 0.5, 0.75, 1]
    actual = exact_quantiles(spread, list(numbers), probabilities, max_sorted_values)

    assert list(actual) == [column for column in numbers if column != "empty"]
    for column, quantiles in actual.items():
        expected = np.nanquantile(numbers[column], probabilities)
        np.testing.assert_allclose(quantiles, expected, rtol=1e-15, err_msg=column)


def test_quantiles_and_row_index_handle_empty_input(spread):
    assert exact_quantiles(spread.limit(0), ["normal"]) == {}
    assert with_row_index(spread.limit(0), ["id"], "place").count() == 0


@pytest.mark.parametrize(
    "columns", [["normal", "tied"], ["vast", "narrow"], ["constant", "empty"]]
)
def test_ties_get_average_rank(numbers, spread, columns):
    ranked = to_pandas(with_ranks(spread, columns), ["id"])
    for column in columns:
        by_year = numbers.groupby("year")[column]
        np.testing.assert_array_equal(ranked[f"{column}_rank"], by_year.rank())
        np.testing.assert_array_equal(
            ranked[f"{column}_rank_desc"], by_year.rank(ascending=False)
        )


def test_ranking_handles_many_shuffle_partitions(numbers, spread, configure):
    configure("spark.sql.shuffle.partitions", "4000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    top_df = with_ranks(spread, ["normal"]).where("normal_rank_desc = 1")
    assert list(to_pandas(top_df, ["year"]).id) == list(
        numbers.groupby("year").normal.idxmax()
    )


def test_ranking_avoids_partition_skew_for_single_year_with_many_ties(spread):
    ranked = with_ranks(spread.withColumn("year", lit(2000)), ["tied"])
    per_task = ranked.groupBy(spark_partition_id()).agg(
        F.count("tied_rank").alias("rows")
    )
    assert max(row_count for (row_count,) in rows_of(per_task, "rows")) < SIZE / 2


def _assert_percentiles(numbers, result, columns):
    for column in columns:
        by_year = numbers.groupby("year")[column]
        actual = result[f"{column}_percentile"]
        count = by_year.transform("count")
        tolerance = 0.01 + 1 / count
        within_tolerance = actual.between(
            (by_year.rank("min") - 1) / count - tolerance,
            by_year.rank("max") / count + tolerance,
        )
        assert within_tolerance.equals(numbers[column].notna())
        assert actual.isna().equals(numbers[column].isna())

        per_value = result.groupby(["year", column])[f"{column}_percentile"].agg(
            ["min", "max"]
        )
        assert per_value["min"].equals(per_value["max"])
        assert not (per_value.groupby("year")["min"].diff() < 0).any()


def test_approx_percentiles_are_within_tolerance_and_monotonic(numbers, spread):
    columns = ["normal", "tied", "single", "empty"]
    result = to_pandas(with_approx_percentiles(spread, columns), ["id"])
    _assert_percentiles(numbers, result, columns)


def test_approx_yearly_ranks_cover_every_panel_row(spark, awkward_dir):
    result = to_pandas(approx_yearly_ranks(spark, awkward_dir))
    _assert_percentiles(load_panel(awkward_dir), result, ["gdp", "inflation"])


def test_row_index_is_contiguous_in_global_sort_order(numbers, spread):
    indexed_df = with_row_index(spread, ["year", desc("id")], "place")
    expected = numbers.sort_values(["year", "id"], ascending=[True, False]).id
    assert rows_of(indexed_df, "place", "id") == list(enumerate(expected))
