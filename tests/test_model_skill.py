"""Tests for minimum model accuracy on synthetic signals and reproducibility across machines."""

import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from panelcast.columns import KEYS, METRICS
from panelcast.models.gap_filling import impute_with_forests
from panelcast.models.training import repartition_for_training, training_partition_count
from panelcast.models.trees import Boosting, Forest
from panelcast.plans import cleaning
from panelcast.sources.tables import COUNTRY_PANEL, EXCHANGE_RATES
from tests.support import compress, append_parquet_file, to_pandas


def _make_noise_panel(num_countries, seed):
    rng = np.random.default_rng(seed)
    panel = pd.DataFrame(
        rng.uniform(1, 9, (num_countries * 40, len(METRICS))), columns=METRICS
    )
    return panel.assign(
        country=(panel.index // 40).astype(str), year=1986 + panel.index % 40
    )


def _land_growth_panel(data_dir, crash_indices=()):
    """Write a panel in which GDP growth depends on the previous year's interest rate.

    GDP drops by about a third at each row in `crash_indices`.
    """
    panel = _make_noise_panel(40, seed=6)
    growth = 0.03 * (5 - panel.groupby("country").interest_rate.shift().fillna(5))
    growth[list(crash_indices)] = -0.4
    gdp = 1e9 * np.exp(growth.groupby(panel.country).cumsum())
    return append_parquet_file(data_dir, COUNTRY_PANEL, panel.assign(gdp=gdp))


@pytest.mark.parametrize(
    ("best", "budgets"), [(10, [23]), (21, [23, 67]), (40, [23, 200]), (200, [23, 200])]
)
def test_early_stopping_skips_intermediate_budget_while_error_decreases(
    spark, monkeypatch, best, budgets
):
    errors = [abs(num_trees - best) for num_trees in range(1, 201)]
    fitted_budgets = []

    def fake_fit(self, examples):
        fitted_budgets.append(self.trees)
        return SimpleNamespace(evaluateEachIteration=lambda *_: errors[: self.trees])

    monkeypatch.setattr(Boosting, "fit", fake_fit)
    monkeypatch.setattr(
        "panelcast.models.trees._first_trees", lambda model, count, spark: count
    )
    assert Boosting().fit_until_stale(spark.range(1), spark.range(1)) == (
        best,
        errors[: best + 5],
    )
    assert fitted_budgets == budgets


def test_forest_imputation_beats_constant_baseline(spark, tmp_path):
    ground_truth = _make_noise_panel(30, seed=7).assign(exchange_rate=1.0)
    predictors = ["gdp", "population", "fdi", "gov_debt", "inflation"]
    targets = list(cleaning.FOREST_TARGETS)
    ground_truth[targets] = 10 * ground_truth[predictors].to_numpy()
    masked = ground_truth.copy()
    for i, target in enumerate(targets):
        masked.loc[masked.country.isin([str(i), "9"]), target] = np.nan
    append_parquet_file(tmp_path, EXCHANGE_RATES, ground_truth)
    data_dir = append_parquet_file(tmp_path, COUNTRY_PANEL, masked)

    clean = to_pandas(
        cleaning.clean_merged_panel(spark, data_dir, forest=Forest(trees=12))
    )
    imputed = masked[list(KEYS)].merge(clean)[targets]
    held_out = ground_truth[targets].where(masked[targets].isna())
    assert (
        (imputed - held_out).abs().mean()
        < 0.4 * (held_out - held_out.median()).abs().mean()
    ).all()


def test_training_partition_count_scales_with_row_count():
    assert [training_partition_count(n) for n in (0, 8_000, 72_000, 10**9)] == [
        2,
        2,
        6,
        2_000,
    ]


@pytest.mark.parametrize(
    ("count", "tasks"), [(0, 2), (72_000, 6), (4 * 10**6, 12), (10**7, 24)]
)
def test_training_exceeds_twelve_partitions_only_to_fit_in_memory(spark, count, tasks):
    df = spark.range(10).selectExpr("string(id) AS country", "2000 AS year")
    assert repartition_for_training(df, count).rdd.getNumPartitions() == tasks


def test_complete_and_incomplete_rows_share_one_partition_budget(spark):
    panel = spark.range(200_000).selectExpr(
        "string(id div 40) AS country",
        "id % 40 AS year",
        "if(id % 3 = 0, NULL, id % 40 / 2) AS x",
    )
    imputed = impute_with_forests(panel, ["x"], Forest(trees=1, depth=1))
    assert imputed.rdd.getNumPartitions() == 12
    assert imputed.dropna().count() == 200_000


_FIT_AND_PRINT_SCRIPT = """
import json, sys
from panelcast.models.trees import Boosting, Forest
from panelcast.plans import cleaning, selection
from panelcast.session import build_session

cores, data_dir = sys.argv[1:]
spark = build_session(f"local[{cores}]", {"spark.sql.shuffle.partitions": cores})
filled = cleaning.forest_impute_growth(spark, data_dir, Forest(trees=3, depth=4))
ranked = selection.boosted_feature_importance(spark, data_dir, Boosting(trees=2))
found = filled.where("year = 2000").select("country", "estimate"), ranked["feature", "importance"]
print(json.dumps(dict(row for df in found for row in df.collect())))
"""


def test_imputations_and_importances_are_independent_of_core_count(tmp_path):
    data_dir = append_parquet_file(
        tmp_path, COUNTRY_PANEL, _make_noise_panel(1_100, seed=8)
    )

    def fit_with_cores(cores):
        command = [sys.executable, "-c", _FIT_AND_PRINT_SCRIPT, str(cores), data_dir]
        output = subprocess.check_output(
            command, cwd=Path(__file__).parents[1], timeout=600
        )
        return json.loads(output.splitlines()[-1])

    assert fit_with_cores(2) == pytest.approx(fit_with_cores(5), rel=1e-9)
