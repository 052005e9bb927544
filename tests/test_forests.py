"""Tests for random forests on large datasets, which are trained as several sub-forests."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import array, col, isnotnull, spark_partition_id

from panelcast.models.gap_filling import impute_with_forests
from panelcast.models.training import (
    to_labelled_examples,
    repartition_for_training,
    split_and_repartition,
    predict,
)
from panelcast.models.trees import Boosting, Forest
from panelcast.plans import cleaning, daily
from panelcast.session import run_concurrently
from tests.support import to_pandas

SHALLOW_FOREST = Forest(trees=51, depth=2)


@pytest.fixture
def grown(monkeypatch):
    """Record every forest that Spark ML fits during a test."""
    original_fit = RandomForestRegressor.fit
    forests = []

    def fit_and_record(self, examples):
        forests.append(forest := original_fit(self, examples))
        return forest

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_and_record)
    return forests


@pytest.fixture
def as_if_large(monkeypatch):
    """Partition a few hundred rows as if they were a few hundred thousand."""
    monkeypatch.setattr("panelcast.models.training._ROWS_OF_ONE_TASK", 1)


@pytest.fixture
def panel(spark):
    return spark.range(1_200).selectExpr(
        "string(id div 40) AS country",
        "id % 40 AS year",
        "if(id % 7 = 0, NULL, id % 40 / 2) AS x",
    )


def test_large_imputation_splits_trees_across_subforests(panel, as_if_large, grown):
    imputed = to_pandas(impute_with_forests(panel, ["x"], SHALLOW_FOREST))
    assert [forest.getNumTrees for forest in grown] == [17, 17, 17]
    assert len({forest.getSeed() for forest in grown}) == 3
    assert list(imputed) == panel.columns and imputed.x.count() == 1_200
    assert (imputed.x - imputed.year / 2).abs().max() < 3


def test_large_input_is_partitioned_by_country(panel, as_if_large):
    complete_df, missing_df = split_and_repartition(panel, isnotnull("x"))
    assert (complete_df.count(), missing_df.count()) == (1_028, 172)
    for df in (complete_df, missing_df):
        partitioned = to_pandas(df.withColumn("task", spark_partition_id()))
        assert set(partitioned.groupby("country").task.nunique()) == {1}
        assert partitioned.task.nunique() > 1


@pytest.mark.parametrize(("count", "sizes"), [(1_200, [27]), (10**6, [13, 14])])
def test_forest_predicts_mean_of_all_trees(panel, grown, count, sizes):
    df = repartition_for_training(panel.dropna(), count)
    features = array("year")
    examples = to_labelled_examples(df, features, col("x"))
    model = Forest(trees=27, depth=2).fit(examples)
    assert sorted(forest.getNumTrees for forest in grown) == sizes

    trees = [tree for forest in grown for tree in forest.trees]
    means = [
        np.mean([tree.predict(vector) for tree in trees])
        for vector, _ in examples.take(12)
    ]
    assert [
        row.predicted for row in predict(model, df, features).take(12)
    ] == pytest.approx(means)


def test_run_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("caller", "test")
    steps = [lambda n=n: (n, context.getLocalProperty("caller")) for n in range(5)]
    assert run_concurrently(spark, steps, 2) == [(n, "test") for n in range(5)]


def test_daily_run_trains_each_forest_as_subforests(
    spark, small_dir, warehouse_dir, as_if_large, grown, reported
):
    model_params = {"forest": SHALLOW_FOREST, "boosting": Boosting(trees=2)}
    actual = daily.daily_forecast_run(spark, small_dir, warehouse_dir, **model_params)
    actual, (report,) = to_pandas(actual, ["country"]), reported("forest_fills")
    assert grown and [forest.getNumTrees for forest in grown] == [17] * 3 * len(
        report["cells"]
    )
    np.testing.assert_array_equal(
        np.isfinite(actual.forecast_gdp), actual.status == "ok"
    )


def test_growth_estimates_are_independent_of_fit_parallelism(
    spark, tiny_dir, as_if_large, grown, monkeypatch
):
    def estimate_growth(parallelism):
        monkeypatch.setattr(
            "panelcast.models.trees.fits_at_once", lambda _: parallelism
        )
        return to_pandas(
            cleaning.forest_impute_growth(spark, tiny_dir, SHALLOW_FOREST)
        ).estimate

    np.testing.assert_allclose(
        estimate_growth(1), estimate_growth(2), rtol=1e-9, equal_nan=False
    )
    assert [forest.getNumTrees for forest in grown] == [17] * 6
