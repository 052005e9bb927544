"""Jobs that read and write the panel as CSV."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from panelcast.columns import KEYS, METRICS
from panelcast.errors import MissingInputError
from panelcast.models.trees import Forest
from panelcast.operators.ordering import with_row_index
from panelcast.plans import cleaning, features
from panelcast.reporting import Tally, report
from panelcast.session import checkpoint
from panelcast.sources import csv_files, folders, tables
from panelcast.sources.panel import MERGED_METRICS, read_panel, with_mean_rate
from panelcast.sources.tables import KEY_COLUMNS, PANEL_COLUMNS, PANEL_CSV_LINES, Table
from panelcast.sources.warehouse import Warehouse

REJECTED_LINES = Table(
    "rejected_csv_lines",
    {"file_name": "string", "line_no": "int", "line": "string", "reason": "string"},
    made_by="read_panel_csv",
)
PANEL_EXPORT = Table(
    "panel_csv",
    KEY_COLUMNS | {"row_index": "bigint"} | PANEL_COLUMNS,
    made_by="export_sorted_csv",
)

REJECTED_FILE_LINES = Table(
    "rejected_file_lines",
    dict.fromkeys(["file_name", "file_path", "line", "reason"], "string"),
    made_by="prepare_features_from_csv",
)
CLEAN_CSV = Table(
    "clean_panel_csv", cleaning.CLEAN_PANEL.columns, "prepare_features_from_csv"
)
FEATURES_CSV = Table(
    "features_csv",
    features.feature_table(MERGED_METRICS).columns,
    "prepare_features_from_csv",
)
SPLIT_CSV = {
    split: replace(FEATURES_CSV, name=f"{split}_csv") for split in ("train", "test")
}


def read_panel_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse archived CSV lines into panel rows, quarantining malformed lines with a reason."""
    lines = PANEL_CSV_LINES.read(spark, data_dir)
    return _validate_and_parse_lines(
        lines, Warehouse(spark, warehouse_dir), REJECTED_LINES
    )


def prepare_features_from_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    panel_dir: str | None = None,
    rates_dir: str | None = None,
    forest: Forest = Forest(),
) -> DataFrame:
    """Run the cleaning and feature stages with CSV input and output.

    The input directories default to ``panel`` and ``exchange_rates`` under ``data_dir``.
    Exact duplicate panel rows are dropped, and the rest are averaged per country and year. The
    clean panel, the features, and the train and test sets are each written as CSV with headers.
    """
    panel_dir = panel_dir or f"{data_dir}/panel"
    rates_dir = rates_dir or f"{data_dir}/exchange_rates"
    for path in (panel_dir, rates_dir):
        if not folders.exists(spark, path):
            raise MissingInputError(path, "the upload of the CSV files")

    warehouse = Warehouse(spark, warehouse_dir)
    parsed = _validate_and_parse_lines(
        csv_files.read_lines(spark, panel_dir), warehouse, REJECTED_FILE_LINES
    )
    avg_exprs = [avg(metric).alias(metric) for metric in METRICS]
    panel = parsed.select(*PANEL_COLUMNS).distinct().groupBy(*KEYS).agg(*avg_exprs)
    rates = csv_files.read_csv_folder(spark, rates_dir, tables.EXCHANGE_RATES)

    clean_panel = cleaning.clean(checkpoint(with_mean_rate(panel, rates)), forest)
    csv_files.write_csv(warehouse, CLEAN_CSV, clean_panel)
    features_df = checkpoint(features.build_daily_features(clean_panel, MERGED_METRICS))
    csv_files.write_csv(warehouse, FEATURES_CSV, features_df)
    for split, table in SPLIT_CSV.items():
        csv_files.write_csv(warehouse, table, features_df.filter(col("split") == split))
    return csv_files.read_csv(warehouse, FEATURES_CSV)


def export_sorted_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the panel as CSV files sorted by country and year, and read them back.

    The output is range-partitioned, and file name order matches the global sort order.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sorted_panel = with_row_index(read_panel(spark, data_dir), KEYS, "row_index")
    report(
        "csv_export", folder=csv_files.write_csv(warehouse, PANEL_EXPORT, sorted_panel)
    )
    return csv_files.read_csv(warehouse, PANEL_EXPORT)


def _validate_and_parse_lines(
    lines: DataFrame, warehouse: Warehouse, reject_table: Table
) -> DataFrame:
    classified = csv_files.classify_panel_lines(lines)
    verdict_tally = Tally.of_values("verdict", ["accepted", "rejected", "skipped"])
    warehouse.overwrite(
        reject_table, verdict_tally.watch(classified).filter("verdict = 'rejected'")
    )
    report("csv_lines", **verdict_tally.counts())
    return csv_files.parse_accepted_lines(classified, "file_name")
