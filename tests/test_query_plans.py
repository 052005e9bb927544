"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from panelcast.cli import discover_jobs
from panelcast.columns import METRICS
from panelcast.sources.tables import COUNTRY_PANEL, INDICATOR_RESPONSES, INDICATORS
from tests.support import append_parquet_file

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, tiny_dir, no_broadcast, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(job_name):
        JOBS[job_name](spark, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("crisis_flags", 0),
        ("interaction_and_power_features", 0),
        ("log_transforms", 0),
        ("principal_components", 0),
        ("robust_scale", 0),
        ("country_forecast_scores", 1),
        ("growth_rates", 1),
        ("hampel_filter", 1),
        ("inflation_shock_flags", 1),
        ("interpolate_by_year", 1),
        ("interpolate_forward_by_split", 1),
        ("lagged_volatility", 1),
        ("same_year_windows", 1),
        ("latest_observations", 2),
        ("pivot_observations", 2),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("Exchange") == shuffles
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_fill_rule_errors_sorts_wide_rows_once_before_exploding(plan_of):
    operators = re.findall(r"- (Generate|Sort) ", plan_of("fill_rule_errors"))
    assert operators[-2:] == ["Generate", "Sort"]


def test_hampel_filter_partition_size_stays_bounded_as_panel_grows(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    metric_values = dict.fromkeys(METRICS, 1.0)

    def append_and_get_max_partition_size(file_ids):
        for file_id in file_ids:
            rows = [
                {"country": f"{file_id}-{n}", "year": 2000} | metric_values
                for n in range(1_400)
            ]
            append_parquet_file(tmp_path, COUNTRY_PANEL, rows)
        cells_df = JOBS["hampel_filter"](spark, str(tmp_path))
        per_task = (
            cells_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        return max(count for _, count in per_task.collect())

    single_file_max = append_and_get_max_partition_size([0])
    assert append_and_get_max_partition_size([1, 2, 3]) < 1.5 * single_file_max


def test_latest_observations_uses_partial_aggregation_instead_of_windows(plan_of):
    plan = plan_of("latest_observations")
    assert "partial_" in plan and "Window" not in plan
