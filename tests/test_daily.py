"""Tests for the daily run: output, failure handling, retries and resumption."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from panelcast.columns import KEYS
from panelcast.errors import MissingInputError, NoDataError
from panelcast.functions.literals import create_local_df
from panelcast.plans import cleaning, daily, features_sql
from panelcast.sources import tables
from panelcast.sources.warehouse import Warehouse
from tests.support import (
    SMALL_BOOSTING,
    SMALL_FOREST,
    expected_outlook,
    append_parquet_file,
    rank_correlation,
    rows_of,
    run_sql,
    to_pandas,
)

QUICK_MODEL_PARAMS = {"forest": SMALL_FOREST, "boosting": SMALL_BOOSTING}
STAGES = list(daily.STAGES)


def _get_stage_names(events):
    return [event["stage"] for event in events]


def _inject_stage_failure(monkeypatch, stage_name, times):
    """Make a stage fail the given number of times after it has done its work."""
    stage = daily.STAGES[stage_name]
    failures = iter(range(times))

    def flaky_work(*args):
        stage.work(*args)
        if next(failures, None) is not None:
            raise OSError("connection lost")

    monkeypatch.setitem(daily.STAGES, stage_name, replace(stage, work=flaky_work))


def test_run_produces_forecasts_from_raw_responses(
    spark, economies_dir, warehouse_dir, tmp_path, reported
):
    forecast_df = daily.daily_forecast_run(
        spark, economies_dir, warehouse_dir, **QUICK_MODEL_PARAMS
    )
    actual = to_pandas(forecast_df, ["country"])
    assert _get_stage_names(reported("stage_finished")) == STAGES
    assert {"mse", "mae", "r2"} < set(reported("forecast_scores")[0]["scores"][0])

    clean = to_pandas(Warehouse(spark, warehouse_dir).read(cleaning.CLEAN_PANEL))
    clean_dir = append_parquet_file(tmp_path / "clean", tables.COUNTRY_PANEL, clean)
    features = run_sql(features_sql.EXTRACT_FEATURES_AND_SPLIT, clean_dir).to_pandas()
    expected = expected_outlook(features.sort_values(list(KEYS)))
    pd.testing.assert_frame_equal(actual[expected.columns], expected, check_dtype=False)

    is_ok = actual.status == "ok"
    np.testing.assert_array_equal(np.isfinite(actual.forecast_gdp), is_ok)
    assert rank_correlation(actual.forecast_gdp[is_ok], actual.last_gdp[is_ok]) > 0.8


def test_run_retries_once_and_resumes_from_failed_stage(
    spark, tiny_dir, warehouse_dir, monkeypatch, reported
):
    def run(**options):
        return daily.daily_forecast_run(
            spark,
            tiny_dir,
            warehouse_dir,
            run_id="monday",
            **QUICK_MODEL_PARAMS,
            **options,
        )

    _inject_stage_failure(monkeypatch, STAGES[1], times=1)
    _inject_stage_failure(monkeypatch, STAGES[3], times=2)
    with pytest.raises(OSError, match="connection lost"):
        run()
    assert _get_stage_names(reported("stage_retried")) == [STAGES[1], STAGES[3]]

    resumed_df = run()
    assert _get_stage_names(reported("stage_skipped")) == STAGES[:3]
    assert _get_stage_names(reported("stage_finished")) == STAGES

    assert run(stage=STAGES[4]) is None
    rerun_df = run()
    assert _get_stage_names(reported("stage_finished")) == STAGES + STAGES[4:]
    assert rows_of(rerun_df.drop("forecast_gdp")) == rows_of(
        resumed_df.drop("forecast_gdp")
    )


@pytest.mark.parametrize(("stage", "needed"), [(2, 0), (3, 2), (4, 3), (5, 4)])
def test_missing_input_error_names_upstream_stage(spark, tiny_dir, stage, needed):
    with pytest.raises(MissingInputError, match=f"Run {STAGES[needed]} first"):
        daily.daily_forecast_run(spark, tiny_dir, stage=STAGES[stage])


@pytest.mark.parametrize("metric", ["population", "exchange_rate"])
def test_missing_required_indicator_fails_run_before_cleaning(
    spark, tiny_dir, tmp_path, warehouse_dir, metric
):
    for table in (tables.COUNTRIES, tables.INDICATORS):
        append_parquet_file(
            tmp_path, table, run_sql(f"FROM {table.name}", tiny_dir).to_pylist()
        )
    query = (
        f"FROM indicator_responses NATURAL JOIN indicators WHERE metric <> '{metric}'"
    )
    append_parquet_file(
        tmp_path, tables.INDICATOR_RESPONSES, run_sql(query, tiny_dir).to_pylist()
    )

    with pytest.raises(NoDataError, match=metric):
        daily.daily_forecast_run(spark, str(tmp_path), warehouse_dir)
    assert not Warehouse(spark, warehouse_dir).has(cleaning.CLEAN_PANEL)


def _copy_landing_data(source_dir, data_dir):
    for table in (tables.COUNTRIES, tables.INDICATORS, tables.INDICATOR_RESPONSES):
        append_parquet_file(
            data_dir, table, run_sql(f"FROM {table.name}", source_dir).to_pylist()
        )
    return str(data_dir)


def test_missing_indicator_marked_required_in_catalogue_fails_run(
    spark, tiny_dir, tmp_path
):
    entry = {"metric": "rainfall", "source": "main"}
    entries = [
        entry | {"indicator_code": code, "required": code == "WET"}
        for code in ("WET", "X")
    ]
    data_dir = append_parquet_file(
        _copy_landing_data(tiny_dir, tmp_path), tables.INDICATORS, entries
    )
    with pytest.raises(NoDataError, match=r"indicators: rainfall \(WET\)$"):
        daily.daily_forecast_run(spark, data_dir)


def test_same_day_rerun_ingests_new_responses(
    spark, tiny_dir, tmp_path, warehouse_dir, monkeypatch, reported
):
    monkeypatch.setattr(
        daily, "STAGES", {name: daily.STAGES[name] for name in STAGES[:2]}
    )
    warehouse = Warehouse(spark, warehouse_dir)
    table = daily.forecast_table()
    warehouse.overwrite(table, create_local_df(spark, [], table.schema))
    data_dir = _copy_landing_data(tiny_dir, tmp_path / "landed")

    for _ in range(2):
        daily.daily_forecast_run(spark, data_dir, warehouse_dir, run_id="monday")
    assert _get_stage_names(reported("stage_skipped")) == STAGES[:2]

    gdp_query = "FROM indicator_responses NATURAL JOIN indicators WHERE metric = 'gdp'"
    response = run_sql(gdp_query, tiny_dir).to_pylist()[0] | {
        "response_id": -1,
        "http_status": 200,
    }
    response |= {"country_code": "NEW", "body": '[{}, [{"date": "2004", "value": 7}]]'}
    append_parquet_file(data_dir, tables.INDICATOR_RESPONSES, [response])
    daily.daily_forecast_run(spark, data_dir, warehouse_dir, run_id="monday")
    panel = warehouse.read(tables.COUNTRY_PANEL)
    assert rows_of(panel.where("country = 'NEW'"), "year", "gdp") == [(2004, 7.0)]
