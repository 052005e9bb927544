"""Tests for histogram-based trees against Spark ML and brute force, and for jobs that use them."""

import gc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import array, col, lit, signum

from panelcast.columns import METRICS
from panelcast.models import binned_trees
from panelcast.models.binned import Block, binned
from panelcast.models.binned_trees import TreeEnsembleModel
from panelcast.models.selection import eliminate_features, importances
from panelcast.models.training import (
    to_labelled_examples,
    repartition_for_training,
    predict,
)
from panelcast.models.trees import Boosting, Forest, gain_importances
from panelcast.plans import cleaning, daily, selection, studies
from panelcast.sources.tables import COUNTRY_PANEL
from tests.support import (
    beats_constant_baseline,
    append_parquet_file,
    load_panel,
    to_pandas,
)

SHALLOW_FOREST = Forest(trees=6, depth=3)
SHORT_BOOSTING = Boosting(trees=2, depth=3)


@pytest.fixture
def bin_everything(monkeypatch):
    """Return a function that forces binned training at any size and fails Spark ML tree fits."""

    def force_binning():
        monkeypatch.setattr("panelcast.models.trees._BINNED_FROM_ROWS", 1)
        monkeypatch.setattr("panelcast.models.trees.is_large", lambda _: True)
        for estimator in (GBTRegressor, RandomForestRegressor):
            monkeypatch.setattr(
                estimator, "fit", lambda *_: pytest.fail("Fitted row by row.")
            )

    return force_binning


@pytest.fixture(scope="module")
def rows(spark):
    """Training data with five features.

    Two are continuous, one is low-cardinality, one has a missing-value sentinel, one is constant.
    """
    rng = np.random.default_rng(3)
    row_ids = np.arange(1_500)
    x = rng.normal(size=(len(row_ids), 5))
    x[:, 2], x[::7, 3], x[:, 4] = row_ids % 6, -1e300, 2.0
    y = (
        50
        + 4 * x[:, 0]
        + x[:, 1] * x[:, 2]
        + 3 * (x[:, 3] < -9)
        + rng.normal(size=len(x))
    )
    columns = {
        "country": (row_ids // 30).astype(str),
        "year": row_ids,
        "x": x.tolist(),
        "y": y,
    }
    return repartition_for_training(
        spark.createDataFrame(pa.table(columns)), len(row_ids)
    )


def _examples(df):
    return to_labelled_examples(df, col("x"), col("y"))


def _predictions(model, df):
    return to_pandas(predict(model, df, col("x"))).predicted


@pytest.mark.parametrize(
    "boosting",
    [
        Boosting(trees=3, depth=5, bins=32, min_leaf=60),
        Boosting(trees=27, depth=1, bins=301),
    ],
)
def test_boosting_predictions_and_importances_match_spark_ml(
    rows, bin_everything, boosting
):
    examples = _examples(rows)
    expected = boosting.fit(examples)
    bin_everything()
    actual = boosting.fit(examples)
    np.testing.assert_allclose(
        _predictions(actual, rows), _predictions(expected, rows), rtol=1e-9
    )
    assert gain_importances(actual, examples) == pytest.approx(
        gain_importances(expected, examples), abs=1e-9
    )


def test_early_stopping_matches_spark_ml(rows, bin_everything):
    boosting = Boosting(trees=6, depth=1, rate=0.5, bins=32)
    validation = _examples(rows.withColumn("y", 50 + 3 * signum(col("x")[0])))
    expected, expected_errors = boosting.fit_until_stale(
        _examples(rows), validation, patience=2
    )
    bin_everything()
    actual, errors = boosting.fit_until_stale(_examples(rows), validation, patience=2)
    assert errors == pytest.approx(expected_errors)
    assert actual.getNumTrees == expected.getNumTrees < boosting.trees
    np.testing.assert_allclose(
        _predictions(actual, rows), _predictions(expected, rows), rtol=1e-9
    )


def test_all_rows_are_binned_when_edges_come_from_a_sample(rows, monkeypatch):
    monkeypatch.setattr("panelcast.models.binned._ROWS_FOR_EDGES", 100)
    with binned(_examples(rows), 1_500, 8, seed=1) as cached:
        block_ids, bins, labels = zip(*cached.blocks.collect())
    assert not cached.blocks.is_cached and len(set(block_ids)) == len(block_ids) > 1

    source = to_pandas(rows, ["y"])
    labels = np.hstack(labels)
    expected = (np.stack(source.x)[:, :, None] > cached.edges).sum(axis=2)
    np.testing.assert_array_equal(np.sort(labels), source.y)
    np.testing.assert_array_equal(np.hstack(bins).T[labels.argsort()], expected)


def test_forest_matches_spark_ml_accuracy_for_any_task_count(
    rows, bin_everything, monkeypatch
):
    forest = Forest(trees=150, depth=4, bins=32, min_leaf=5)
    labels = to_pandas(rows).y
    expected = _predictions(forest.fit(_examples(rows)), rows)
    bin_everything()
    model = forest.fit(_examples(rows))
    actual = _predictions(model, rows)
    assert (actual - labels).std() == pytest.approx((expected - labels).std(), rel=0.1)
    assert len({tree.totals[1] for tree in model.trees}) == forest.trees
    assert np.mean([tree.totals[1].real for tree in model.trees]) == pytest.approx(
        1_500, rel=0.01
    )
    assert (
        min(total.real for tree in model.trees for total in tree.totals.values()) >= 5
    )

    monkeypatch.setattr("panelcast.models.binned._tasks", lambda _: 1)
    np.testing.assert_allclose(
        _predictions(forest.fit(_examples(rows)), rows), actual, rtol=1e-9
    )


def test_constant_label_gives_zero_feature_importances(rows, bin_everything):
    bin_everything()
    examples = _examples(rows.withColumn("y", lit(0.1)))
    model = SHORT_BOOSTING.fit(examples)
    assert gain_importances(model, examples) == [0] * 5
    np.testing.assert_allclose(_predictions(model, rows), 0.1)


def test_large_table_is_binned_automatically(spark):
    df = spark.range(300_000).selectExpr(
        "string(id div 40) AS country", "id % 40 AS year"
    )
    examples = to_labelled_examples(
        repartition_for_training(df, 300_000), array("year"), col("year") >= 10
    )
    for ensemble in (Forest(trees=2, depth=1), Boosting(trees=1, depth=1)):
        model = ensemble.fit(examples)
        assert isinstance(model, TreeEnsembleModel)
        assert model.errors(examples)[-1] == pytest.approx(0)
    assert model.trees[0].totals[1] == complex(300_000, 225_000)


def test_daily_run_trains_all_trees_on_binned_features(
    spark, small_dir, warehouse_dir, bin_everything, reported
):
    bin_everything()
    model_params = {"forest": SHALLOW_FOREST, "boosting": SHORT_BOOSTING}
    actual = daily.daily_forecast_run(spark, small_dir, warehouse_dir, **model_params)
    actual = to_pandas(actual, ["country"])
    assert (
        reported("forest_fills")[0]["cells"]
        and reported("feature_selection")[0]["selected"]
    )
    np.testing.assert_array_equal(
        np.isfinite(actual.forecast_gdp), actual.status == "ok"
    )
    assert (
        actual.dropna()[["forecast_gdp", "last_gdp"]].rank().corr().min(axis=None) > 0.7
    )


def test_binned_forest_estimates_growth_for_every_row(spark, small_dir, bin_everything):
    bin_everything()
    actual = to_pandas(
        cleaning.forest_impute_growth(spark, small_dir, Forest(trees=10))
    )
    observed = load_panel(small_dir).gdp_growth
    np.testing.assert_array_equal(actual.filled, observed.fillna(actual.estimate))
    assert actual.estimate.between(observed.min(), observed.max()).all()
    assert ((actual.estimate - observed) ** 2).mean() < 0.9 * observed.var(ddof=0)


def test_binned_leak_safe_study_selects_ten_features(
    spark, small_dir, bin_everything, reported
):
    bin_everything()
    predictions = to_pandas(
        studies.leak_safe_forecast_study(spark, small_dir, boosting=SHORT_BOOSTING)
    )
    (report,) = reported("feature_selection")
    assert len(report["importances"]) == 10 and report["removed"]
    assert sum(report["importances"].values()) == pytest.approx(1)
    assert beats_constant_baseline(predictions)


def test_binning_preserves_crisis_study_estimates(spark, small_dir, bin_everything):
    expected = to_pandas(studies.crisis_model_study(spark, small_dir, SHORT_BOOSTING))
    bin_everything()
    actual = to_pandas(studies.crisis_model_study(spark, small_dir, SHORT_BOOSTING))
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-6)


def test_binning_preserves_feature_ranking(spark, small_dir, bin_everything):
    def rank_features():
        ranked = selection.boosted_feature_importance(spark, small_dir, SHORT_BOOSTING)
        return to_pandas(ranked, ["place"])

    expected = rank_features()
    bin_everything()
    pd.testing.assert_frame_equal(rank_features(), expected, rtol=1e-9)


def test_binning_preserves_feature_selection_and_scaling(
    spark, tmp_path, bin_everything
):
    # Use independent metrics so that no two features produce the same split at a node.
    panel = pd.DataFrame(
        np.random.default_rng(5).uniform(1, 9, (1_200, 14)), columns=METRICS
    )
    panel = panel.assign(
        country=(panel.index // 40).astype(str), year=1986 + panel.index % 40
    )
    data_dir = append_parquet_file(
        tmp_path, COUNTRY_PANEL, panel.eval("gdp = 10 * exports + 3 * population")
    )

    def select_and_scale():
        long_df = selection.select_and_scale_features(
            spark, data_dir, boosting=SHORT_BOOSTING
        )
        return to_pandas(long_df, ["country", "year", "feature"])

    expected = select_and_scale()
    bin_everything()
    pd.testing.assert_frame_equal(select_and_scale(), expected, rtol=1e-9)


def test_tied_splits_assign_gain_to_first_feature(rows, bin_everything):
    bin_everything()
    feature = col("x")[2]
    examples = to_labelled_examples(
        rows, array(feature, -feature, feature * 3), col("y")
    )
    assert gain_importances(SHORT_BOOSTING.fit(examples), examples) == [1, 0, 0]


@pytest.mark.parametrize(
    ("inputs", "bins"), [(1, 2), (4, 16), (5, 32), (3, 128), (2, 256)]
)
def test_histogram_subtraction_recovers_all_node_histograms(inputs, bins, monkeypatch):
    monkeypatch.setattr(binned_trees, "_ROWS_AT_ONCE", 500)
    rng = np.random.default_rng(4)
    num_rows = 2_003
    shape = (inputs, bins)
    block = Block(
        7,
        rng.integers(0, bins, (inputs, num_rows), np.uint8),
        rng.normal(size=num_rows),
    )
    draws = np.random.default_rng([9, 0, 1, 7]).integers(
        2**16, size=num_rows, dtype=np.uint16
    )
    totals = binned_trees._BOOTSTRAP_COUNTS[draws] * (1 + 1j * block.labels)

    tree = binned_trees.Tree(1.0)
    histograms = {}
    node_ids = np.ones(num_rows, int)
    for level in range(7):
        if not tree.level(level):
            break
        _, computed = next(
            binned_trees._compute_forest_histograms({0: tree}, level, shape, 9, [block])
        )
        assert not level or computed[:, 0].real.sum() <= totals.real.sum() / 2
        _, (tree, histograms) = binned_trees._split_level(
            level, 30, 9, (0, (computed, (tree, histograms)))
        )
        for node in tree.level(level):
            in_node = node_ids == node
            expected = totals[in_node] @ (
                block.bins[:, in_node, None] == np.arange(bins)
            )
            np.testing.assert_allclose(histograms[node], expected, atol=1e-9)
            if split := tree.splits.get(node):
                node_ids[in_node] = 2 * node + (
                    block.bins[split.input, in_node] > split.bin
                )


def test_elimination_refits_only_changed_trees_and_matches_full_refit(
    rows, bin_everything, monkeypatch
):
    bin_everything()
    features = list("abcde")
    boosting = Boosting(trees=4, depth=2, rate=0.5)
    train = rows.withColumns({name: col("x")[i] for i, name in enumerate(features)})
    removed = []
    while (
        len(
            scores := importances(
                train, sorted({*features} - {*removed}), "y", boosting
            )
        )
        > 2
    ):
        removed.append(list(scores)[-1])

    calls, grow = [], binned_trees._grow_alone
    monkeypatch.setattr(
        binned_trees, "_grow_alone", lambda *args: calls.append(1) or grow(*args)
    )
    actual = eliminate_features(train, features, "y", boosting, keep=2)
    assert actual.removed == removed
    assert actual.importances == pytest.approx(scores, rel=1e-12)
    assert boosting.trees < len(calls) < 2 * boosting.trees


@pytest.mark.parametrize("depth", [0, 2, 4, 9])
def test_only_deep_tree_levels_use_per_row_lookups(depth, monkeypatch):
    rng = np.random.default_rng(8)
    num_leaves = 2**depth
    matrix = rng.choice([-1e300, 0.0, 1.0, 2.0, np.nan], (200, 3))
    split_features = rng.integers(3, size=num_leaves)
    leaf_values = rng.normal(size=num_leaves)
    thresholds = rng.choice([-1.0, 0.5, 1.0, np.inf], num_leaves)

    def predict_row(row, node=1):
        while node < num_leaves:
            node = 2 * node + int(row[split_features[node]] > thresholds[node])
        return leaf_values[node - num_leaves]

    lookups = []
    monkeypatch.setattr(
        binned_trees, "_take", lambda table, idx: lookups.append(table) or table[idx]
    )
    (actual,) = binned_trees._iter_tree_contributions(
        [(split_features, thresholds, leaf_values)], pa.array(matrix.tolist())
    )
    assert actual.tolist() == list(map(predict_row, matrix))
    assert sum(table is thresholds for table in lookups) == max(depth - 4, 0)


def test_boosting_workers_exclude_modules_from_gc_scans(rows):
    def gc_scans_modules(blocks):
        list(
            binned_trees._compute_tree_histograms(
                binned_trees.Tree(1.0), 0, (5, 8), blocks
            )
        )
        yield any(obj is vars(np) for obj in gc.get_objects())

    with binned(_examples(rows), 1_500, 8, seed=1) as cached:
        assert set(cached.blocks.mapPartitions(gc_scans_modules).collect()) == {False}
