"""Streaming results do not depend on batch boundaries, arrival order or restarts."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.functions.literals import create_local_df
from panelcast.sources.folders import VersionedFolder
from panelcast.sources.tables import OBSERVATIONS, Table
from panelcast.sources.warehouse import Warehouse
from panelcast.streaming import observations, observations_sql, responses, responses_sql
from panelcast.streaming.runner import Pace
from panelcast.streaming.sinks import AppendTable, UpsertTable
from tests.support import (
    assert_same_rows,
    timestamp_at_hour,
    append_parquet_file,
    rows_of,
    run_sql,
)

SQL_BY_STREAM = {
    responses.stream_ingest_responses: responses_sql.STREAM_INGEST_RESPONSES,
    responses.stream_fetch_health: responses_sql.STREAM_FETCH_HEALTH,
    observations.stream_panel_upsert: observations_sql.STREAM_PANEL_UPSERT,
    observations.stream_year_averages: observations_sql.STREAM_YEAR_AVERAGES,
    observations.stream_inflation_shocks: observations_sql.STREAM_INFLATION_SHOCKS,
    observations.stream_forecast_scores: observations_sql.STREAM_FORECAST_SCORES,
}


def _land_inflation_observations(data_dir, *records):
    """Append inflation observations given as (obs_id, country, year, value); obs_id is also the fetch hour."""
    rows = [
        {
            "obs_id": obs_id,
            "fetched_at": timestamp_at_hour(obs_id),
            "metric": "inflation",
        }
        | {"country": country, "year": year, "value": value}
        for obs_id, country, year, value in records
    ]
    return append_parquet_file(data_dir, OBSERVATIONS, rows)


@pytest.mark.parametrize("job", SQL_BY_STREAM)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, awkward_dir, warehouse_dir, monkeypatch, job
):
    original_publish = VersionedFolder.publish
    failed_paths = set()

    def publish_then_fail(self, number, *args):
        version = original_publish(self, number, *args)
        if number == 1 and self.path not in failed_paths:
            failed_paths.add(self.path)
            raise OSError("connection lost")
        return version

    monkeypatch.setattr(VersionedFolder, "publish", publish_then_fail)
    result_df = None
    while result_df is None:
        try:
            result_df = job(spark, awkward_dir, warehouse_dir, Pace(files_per_batch=1))
        except StreamingQueryException as error:
            assert "connection lost" in str(error)

    assert failed_paths
    assert_same_rows(result_df, run_sql(SQL_BY_STREAM[job], awkward_dir))


def test_alerts_are_raised_updated_and_retracted(spark, tmp_path, warehouse_dir):
    def ingest_and_get_alerts(*records):
        data_dir = _land_inflation_observations(tmp_path, *records)
        return rows_of(
            observations.stream_inflation_shocks(spark, data_dir, warehouse_dir)
        )

    baseline = [(10 + offset, "A", 2000 + offset, 2.0) for offset in range(5)]
    assert ingest_and_get_alerts(*baseline[1:], (20, "A", 2005, 9.0)) == []
    assert ingest_and_get_alerts(baseline[0]) == [("A", 2005, 9.0, 2.0)]
    assert ingest_and_get_alerts((21, "A", 2005, 8.0), (1, "A", 2005, 2.0)) == [
        ("A", 2005, 8.0, 2.0)
    ]
    assert ingest_and_get_alerts((22, "B", 2005, 1.0)) == [("A", 2005, 8.0, 2.0)]
    assert ingest_and_get_alerts((23, "A", 2003, 30.0)) == []


def test_average_keeps_precision_after_retracting_large_value(
    spark, tmp_path, warehouse_dir
):
    def ingest_and_get_averages(*records):
        data_dir = _land_inflation_observations(tmp_path, *records)
        averages_df = observations.stream_year_averages(spark, data_dir, warehouse_dir)
        return rows_of(averages_df, "country_count", "mean_value")

    assert ingest_and_get_averages((1, "A", 2000, None)) == []
    assert ingest_and_get_averages((2, "A", 2000, 0.25), (3, "B", 2000, 1e300)) == [
        (2, 5e299)
    ]
    assert ingest_and_get_averages((4, "B", 2000, -1.0), (5, "C", 2000, 0.0)) == [
        (3, -0.25)
    ]


def test_upserts_are_consistent_across_replays_and_compaction(spark, warehouse_dir):
    table = Table("letters", {"key": "int", "letter": "string"}, made_by="the test")
    sink = UpsertTable(Warehouse(spark, warehouse_dir), table, ["key"], compact_every=3)
    batches = [{1: "a", 2: "b"}, {2: "c"}, {}, {3: "d", 1: None}, {3: "e"}]

    expected = {}
    for batch_id, changes in enumerate(batches):
        for _ in ("first attempt", "replay"):
            sink.upsert(create_local_df(spark, changes.items(), table.schema), batch_id)
        assert rows_of(sink.read(before=batch_id)) == sorted(expected.items())
        expected |= changes
        assert rows_of(sink.read()) == sorted(expected.items())

    assert len(_get_input_dirs(sink.read())) == 1


def _get_input_dirs(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_small_upsert_reads_and_rewrites_only_affected_buckets(spark, warehouse_dir):
    table = Table("numbers", {"key": "bigint", "value": "bigint"}, made_by="the test")
    warehouse = Warehouse(spark, warehouse_dir)
    initial_df = spark.range(20_000).selectExpr("id AS key", "0L AS value")
    UpsertTable(warehouse, table, ["key"], buckets=20).upsert(initial_df, 0)

    sink = UpsertTable(warehouse, table, ["key"], buckets=3, compact_every=2)
    written_counts = []
    for batch_id in range(1, 6):
        update_df = create_local_df(spark, [(7, batch_id)], table.schema)
        previous_df = sink.read(batch_id, matching=update_df.select("key"))
        assert rows_of(previous_df) == [(7, batch_id - 1)]
        assert len({folder.name for folder in _get_input_dirs(previous_df)}) == 1
        sink.upsert(update_df, batch_id)
        written_counts.append(spark.read.parquet(warehouse.current(table).path).count())

    assert written_counts[::2] == [1, 1, 1] and all(
        900 < count < 1_100 for count in written_counts[1::2]
    )
    assert tuple(sink.read().selectExpr("count(*)", "sum(value)").first()) == (
        20_000,
        5,
    )


def test_append_compacts_batches_and_deletes_only_own_directories(spark, warehouse_dir):
    table = Table("numbers", {"id": "bigint"}, made_by="the test")
    warehouse = Warehouse(spark, warehouse_dir)
    AppendTable(warehouse, table).append(spark.range(1), 0)
    previous_run_path = warehouse.current(table).path

    sink = AppendTable(warehouse, table, compact_every=3)
    for batch_id in [1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10]:
        sink.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows_of(sink.read()) == list(zip(range(11)))
    assert len(_get_input_dirs(sink.read())) == 3
    assert warehouse.versions(table).expired() == [previous_run_path]
