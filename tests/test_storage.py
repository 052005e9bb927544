"""Test the warehouse and the side outputs and metrics that jobs produce."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from panelcast.columns import KEYS, METRICS
from panelcast.errors import MissingInputError, NoDataError
from panelcast.plans import features, files, ingest, panels
from panelcast.sources import csv_files, tables
from panelcast.sources.warehouse import Warehouse
from tests.support import timestamp_at_hour, append_parquet_file, rows_of

NUMBERS_TABLE = tables.Table("numbers", {"id": "bigint"}, made_by="count_up")


def _land_api_calls(data_dir, metrics, calls):
    """Write mock (code, metric, status, values) responses, plus lookup tables if given metrics."""
    if metrics:
        indicators = [
            {"indicator_code": m.upper(), "metric": m, "source": "main"}
            for m in metrics
        ]
        append_parquet_file(data_dir, tables.INDICATORS, indicators)
        countries = [
            {"entry_id": ord(c), "country": c * 3, "country_code": c} for c in "ABCDE"
        ]
        append_parquet_file(data_dir, tables.COUNTRIES, countries)
    rows = [
        {
            "response_id": idx + (0 if metrics else 100),
            "fetched_at": timestamp_at_hour(0),
            "country_code": code,
            "indicator_code": metric.upper(),
            "http_status": status,
            "body": json.dumps(
                [{}, [{"date": "2004", "value": value} for value in values]]
            ),
        }
        for idx, (code, metric, status, values) in enumerate(calls)
    ]
    return append_parquet_file(data_dir, tables.INDICATOR_RESPONSES, rows)


def test_overwrite_supports_reading_from_target_table(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite(NUMBERS_TABLE, spark.range(5))
    warehouse.overwrite(NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).filter("id > 2"))
    assert rows_of(warehouse.read(NUMBERS_TABLE)) == [(3,), (4,)]


def test_failed_write_preserves_existing_table(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite(NUMBERS_TABLE, spark.range(1))
    failing_expr = when(col("id") == 7, raise_error("stopped")).otherwise(col("id"))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.overwrite(
            NUMBERS_TABLE, spark.range(8).withColumn("id", failing_expr)
        )
    assert rows_of(warehouse.read(NUMBERS_TABLE)) == [(0,)]
    assert warehouse.overwrite(NUMBERS_TABLE, spark.range(8)).count() == 8


def test_all_but_latest_two_versions_expire(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    paths = []
    for size in range(4):
        warehouse.overwrite(NUMBERS_TABLE, spark.range(size))
        paths.append(warehouse.current(NUMBERS_TABLE).path)
        assert warehouse.versions(NUMBERS_TABLE).expired() == paths[:-2]


def test_missing_table_error_includes_path_and_upstream_job(
    spark, tmp_path, warehouse_dir
):
    with pytest.raises(MissingInputError, match=f"{warehouse_dir}/numbers.*count_up"):
        Warehouse(spark, warehouse_dir).read(NUMBERS_TABLE)
    with pytest.raises(MissingInputError, match="export_sorted_csv"):
        csv_files.read_csv(Warehouse(spark, warehouse_dir), files.PANEL_EXPORT)
    with pytest.raises(
        FileNotFoundError, match="country_panel.parquet.*ingest_indicator_panel"
    ):
        features.extract_features_and_split(spark, str(tmp_path))


def test_indicator_without_data_raises_and_preserves_existing_panel(
    spark, tmp_path, warehouse_dir
):
    data_dir = _land_api_calls(
        tmp_path, METRICS, [("A", metric, 200, [1]) for metric in METRICS]
    )
    ingest.ingest_indicator_panel(spark, data_dir, warehouse_dir)

    _land_api_calls(tmp_path, [], [("A", "fdi", 200, [None]), ("A", "gdp", 200, [2])])
    with pytest.raises(NoDataError, match=r"indicators: fdi \(FDI\)$"):
        ingest.ingest_indicator_panel(spark, data_dir, warehouse_dir)
    stored_df = Warehouse(spark, warehouse_dir).read(tables.COUNTRY_PANEL)
    assert rows_of(stored_df, "country", "fdi", "gdp") == [("AAA", 1.0, 1.0)]


def test_countries_without_rates_are_stored_with_reason(spark, tmp_path, warehouse_dir):
    calls = [
        ("A", 200, [1]),
        ("A", 503, []),
        ("B", 429, [1]),
        ("C", 200, []),
        ("D", 200, ["n/a"]),
    ]
    data_dir = _land_api_calls(
        tmp_path,
        ["exchange_rate"],
        [(code, "exchange_rate", *rest) for code, *rest in calls],
    )
    rates_df = ingest.ingest_exchange_rates(spark, data_dir, warehouse_dir)
    assert rows_of(rates_df) == [("AAA", "A", 2004, 1.0)]
    assert rows_of(Warehouse(spark, warehouse_dir).read(ingest.RATE_GAPS)) == [
        ("BBB", "B", "failed"),
        ("CCC", "C", "empty"),
        ("DDD", "D", "dataless"),
        ("EEE", "E", "never_called"),
    ]


def test_stored_rates_are_sorted_across_files(spark, small_dir):
    rates_df = ingest.ingest_exchange_rates(spark, small_dir)
    rows_in_file_order = rows_of(
        rates_df, "_metadata.file_name", "_metadata.row_index", *KEYS
    )
    assert len({row[0] for row in rows_in_file_order}) > 1
    assert [row[2:] for row in rows_in_file_order] == rows_of(rates_df, *KEYS)


def test_ingestion_reports_counts(spark, awkward_dir, warehouse_dir, reported):
    ingest.ingest_fiscal_panel(spark, awkward_dir, warehouse_dir)
    stored_df = Warehouse(spark, warehouse_dir).read(ingest.FISCAL_VALUES)
    cell_counts = reported("ingested_cells")[0]["per_indicator"]
    assert cell_counts == dict(rows_of(stored_df.groupBy("metric").count())) | {
        "fiscal_balance": 0
    }

    ingest.ingest_all_country_panel(spark, awkward_dir)
    record_counts = reported("ingested_records")[0]["per_indicator"]
    assert record_counts["unemployment"] == 0 < record_counts["gdp"]
    assert sum(reported("failed_calls")[0]["per_indicator"].values()) > 0


def test_csv_line_counts_reconcile_with_input(
    spark, awkward_dir, warehouse_dir, reported
):
    accepted_df = files.read_panel_csv(spark, awkward_dir, warehouse_dir)
    rejected_df = Warehouse(spark, warehouse_dir).read(files.REJECTED_LINES)

    counts = {
        "accepted": accepted_df.count(),
        "rejected": rejected_df.count(),
        "skipped": 5,
    }
    assert reported("csv_lines") == [counts]
    assert (
        sum(counts.values()) == tables.PANEL_CSV_LINES.read(spark, awkward_dir).count()
    )
    assert rows_of(rejected_df.groupBy("reason").count()) == [
        ("bad_number", 7),
        ("bad_quoting", 2),
        ("bad_year", 5),
        ("empty_country", 2),
        ("field_count", 3),
    ]


def test_csv_files_can_be_read_in_place(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(
        b'country,year\r\n"A, ""B""",2004' + b",1" * 14 + b"\r\n"
    )
    lines_df = csv_files.classify_panel_lines(
        csv_files.read_lines(spark, str(tmp_path))
    )
    assert rows_of(csv_files.parse_accepted_lines(lines_df, "file_name")) == [
        ("old.csv", 'A, "B"', 2004, *[1.0] * 14)
    ]


def test_export_is_sorted_across_files_and_replaces_previous_export(
    spark, tiny_dir, awkward_dir, warehouse_dir
):
    files.export_sorted_csv(spark, tiny_dir, warehouse_dir)
    files.export_sorted_csv(spark, awkward_dir, warehouse_dir)

    manifest = Path(warehouse_dir, files.PANEL_EXPORT.name, csv_files.MANIFEST)
    part_paths = list(map(Path, manifest.read_text().splitlines()))
    assert part_paths == sorted(part_paths[0].parent.glob("*.csv"))
    keys = []
    for part_path in part_paths:
        with part_path.open(encoding="utf-8", newline="") as part_file:
            keys += [
                (row["country"], int(row["year"])) for row in csv.DictReader(part_file)
            ]
    assert len(part_paths) > 1
    assert keys == rows_of(tables.COUNTRY_PANEL.read(spark, awkward_dir), *KEYS)
    current_df = csv_files.read_csv(Warehouse(spark, warehouse_dir), files.PANEL_EXPORT)
    assert rows_of(current_df, *KEYS) == keys


def test_upsert_panel_revisions_is_idempotent(spark, awkward_dir, warehouse_dir):
    first_df = panels.upsert_panel_revisions(spark, awkward_dir, warehouse_dir)
    second_df = panels.upsert_panel_revisions(spark, awkward_dir, warehouse_dir)
    assert rows_of(second_df.drop("outcome")) == rows_of(first_df.drop("outcome"))
    assert rows_of(second_df.select("outcome").distinct()) == [("unchanged",)]


def test_feature_table_is_partitioned_by_split(spark, tiny_dir, warehouse_dir):
    stored_df = features.extract_features_and_split(spark, tiny_dir, warehouse_dir)
    table_path = Warehouse(spark, warehouse_dir).current(features.feature_table()).path
    for split, year_filter in (("train", "year <= 2018"), ("test", "year > 2018")):
        partition_df = spark.read.parquet(f"{table_path}/split={split}")
        assert rows_of(partition_df) == rows_of(
            stored_df.filter(year_filter).drop("split")
        )
