"""Tests for the cleaning and feature stages with CSV directories as input and output."""

import numpy as np
import pandas as pd
import pytest

from panelcast.columns import KEYS
from panelcast.errors import MissingInputError
from panelcast.plans import cleaning_sql, features_sql, files
from panelcast.sources import csv_files, tables
from panelcast.sources.warehouse import Warehouse
from tests.support import (
    SMALL_FOREST,
    append_parquet_file,
    load_panel,
    rows_of,
    run_sql,
    to_pandas,
)


def _sort_by_keys(df):
    return df.sort_values(list(KEYS), ignore_index=True)


def _read_table_with_pandas(warehouse_dir, table):
    with open(f"{warehouse_dir}/{table.name}/{csv_files.MANIFEST}") as manifest:
        parts = [pd.read_csv(path) for path in manifest.read().splitlines()]
    return _sort_by_keys(pd.concat(part for part in parts if len(part)))


def test_csv_pipeline_writes_train_and_test_files(
    spark, economies_dir, tmp_path, warehouse_dir
):
    panel = load_panel(economies_dir)
    for subdir in ("panel", "rates"):
        (tmp_path / subdir).mkdir()
    # Write each row twice with a higher fdi and once with a lower one, so the mean after
    # deduplication equals the original value.
    for name, offset in (("high", 1e6), ("again", 1e6), ("low", -1e6)):
        shifted = panel.assign(fdi=panel.fdi + offset)
        shifted.to_csv(
            tmp_path / "panel" / f"{name}.csv", index=False, lineterminator="\r\n"
        )
    (tmp_path / "panel" / "broken.csv").write_text("Land 1,2004,too short\n")
    rates = pd.read_parquet(f"{economies_dir}/exchange_rates.parquet")
    rates.to_csv(tmp_path / "rates" / "all.csv", index=False)

    job = files.prepare_features_from_csv
    options = {"rates_dir": str(tmp_path / "rates"), "forest": SMALL_FOREST}
    actual = to_pandas(job(spark, str(tmp_path), warehouse_dir, **options))

    clean = _read_table_with_pandas(warehouse_dir, files.CLEAN_CSV).drop(
        columns="exchange_rate"
    )
    rule_imputed = run_sql(
        cleaning_sql.MERGED_PANEL_BEFORE_FORESTS, economies_dir
    ).to_pandas()
    rule_imputed = _sort_by_keys(rule_imputed)[clean.columns].fillna(
        clean[["gdp_growth"]]
    )
    pd.testing.assert_frame_equal(
        clean, rule_imputed, check_dtype=False, rtol=1e-8, atol=1e-6
    )

    clean_dir = append_parquet_file(tmp_path / "clean", tables.COUNTRY_PANEL, clean)
    expected = _sort_by_keys(
        run_sql(features_sql.EXTRACT_FEATURES_AND_SPLIT, clean_dir).to_pandas()
    )
    pd.testing.assert_frame_equal(actual[expected.columns], expected, check_dtype=False)
    np.testing.assert_allclose(
        actual.exchange_rate, actual[list(KEYS)].merge(rates).exchange_rate
    )
    for split, table in files.SPLIT_CSV.items():
        exported = _read_table_with_pandas(warehouse_dir, table)
        np.testing.assert_allclose(exported.gdp, actual.gdp[actual.split == split])

    rejected = Warehouse(spark, warehouse_dir).read(files.REJECTED_FILE_LINES)
    assert rows_of(rejected, "file_name", "reason") == [("broken.csv", "field_count")]


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match=f"{tmp_path}/exchange_rates"):
        files.prepare_features_from_csv(spark, str(tmp_path), panel_dir=str(tmp_path))
