"""Helpers for writing input tables and comparing results."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from panelcast.columns import KEYS, METRICS
from panelcast.models.trees import Boosting, Forest
from panelcast.sources.tables import Table

# Small ensembles for testing the pipeline code around a model.
SMALL_FOREST = Forest(trees=8)
SMALL_BOOSTING = Boosting(trees=8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at_hour(hour_offset: int) -> datetime:
    return datetime(2026, 3, 1) + timedelta(hours=int(hour_offset))


def append_parquet_file(
    data_dir: Path | str, table: Table, rows: Sequence[Mapping] | pd.DataFrame
) -> str:
    """Append a Parquet file to the table's directory, filling missing columns with nulls."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = rows.to_dict("records") if isinstance(rows, pd.DataFrame) else list(rows)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(data_dir)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sorted_rows(table: pa.Table, float_cols: Sequence[str]) -> list[dict]:
    sort_cols = [name for name in table.column_names if name not in float_cols] + list(
        float_cols
    )
    return sorted(
        table.to_pylist(), key=lambda row: [(row[c] is None, row[c]) for c in sort_cols]
    )


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    for row, expected_row in zip(
        _sorted_rows(actual, float_cols), _sorted_rows(expected, float_cols)
    ):
        mismatches = {
            c: (row[c], expected_row[c])
            for c in row
            if not _close(row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {row}"


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls last."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def to_pandas(df: DataFrame, keys: Sequence[str] = KEYS) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


def load_panel(data_dir: Path | str) -> pd.DataFrame:
    """Load the panel sorted by key, replacing non-finite values with NaN."""
    panel = pd.read_parquet(Path(data_dir) / "country_panel.parquet")
    return panel.replace([np.inf, -np.inf], np.nan).sort_values(
        list(KEYS), ignore_index=True
    )


def compress(values):
    return np.sign(values) * np.log1p(np.abs(values))


def load_training_examples(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return complete rows that have five lags, and their flattened signed-log lag features."""
    rows = load_panel(data_dir).dropna()
    by_country = rows.groupby("country")[list(METRICS)]
    lag_features = pd.concat(
        [by_country.shift(lag) for lag in range(5, 0, -1)], axis=1
    ).dropna()
    return rows.loc[lag_features.index], compress(lag_features.to_numpy())


def expected_outlook(rows: pd.DataFrame) -> pd.DataFrame:
    """Return row counts, latest values and forecast status per country. Rows must be sorted."""
    outlook = rows.groupby("country", as_index=False).agg(
        train_rows=("year", lambda years: (years <= 2018).sum()),
        test_rows=("year", lambda years: (years > 2018).sum()),
        last_year=("year", "last"),
        last_gdp=("gdp", "last"),
    )
    conditions = [outlook.train_rows == 0, outlook.test_rows < 5]
    return outlook.assign(status=np.select(conditions, ["unknown", "too_short"], "ok"))


def perturb_later_years(panel: pd.DataFrame, cutoff_year: int) -> pd.DataFrame:
    """Return a copy with metrics scaled after ``cutoff_year``, preserving missing values."""
    perturbed = panel.copy()
    perturbed.loc[perturbed.year > cutoff_year, list(METRICS)] *= 3.7
    return perturbed


def rank_correlation(left: pd.Series, right: pd.Series) -> float:
    return left.rank().corr(right.rank())


def beats_constant_baseline(predictions: pd.DataFrame) -> bool:
    """Return whether the MAE beats that of the median, the best constant predictor under MAE."""
    baseline_mae = (predictions.actual - predictions.actual.median()).abs().mean()
    return (predictions.actual - predictions.predicted).abs().mean(
        skipna=False
    ) < baseline_mae
