"""Lossless CSV export and import, and a strict parser for archived panel lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    substr,
    when,
)

from panelcast.columns import METRICS
from panelcast.functions.scalars import finite
from panelcast.functions.text import DECIMAL_PATTERN
from panelcast.hints import with_expensive_columns
from panelcast.sources import folders
from panelcast.sources.tables import PANEL_COLUMNS, Table
from panelcast.sources.warehouse import Warehouse

MANIFEST = "manifest.txt"

# RFC 4180 quoting, preserving leading and trailing whitespace in fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_NUMBER = rf"(?:{DECIMAL_PATTERN}|(?i:nan|-?inf))?"
_NUMBER_FIELD = rf'(?:"{_NUMBER}"|{_NUMBER})'
_YEAR_FIELD = r'(?:"\d{1,4}"|\d{1,4})'
_EMPTY_COUNTRY = r'(?:"")?,'
_HEADER = r'^(?:country|"country"),(?:year|"year")(?:,|\z)'
_VALID_LINE = rf"^(?!{_EMPTY_COUNTRY}){_FIELD},{_YEAR_FIELD}(?:,{_NUMBER_FIELD}){{{len(METRICS)}}}\z"


def write_csv(warehouse: Warehouse, table: Table, df: DataFrame) -> str:
    """Overwrite the table with one CSV file per partition of ``df`` and return the output path.

    For external consumers, the ``MANIFEST`` file in the table's root directory lists the
    current files in order, one path per line.
    """
    spark = warehouse.spark
    versions = warehouse.versions(table)
    output_dir = versions.replace(
        df.select(*table.columns).write.options(**CSV_OPTIONS).csv
    ).path
    files = [
        name
        for name in folders.list_child_names(spark, output_dir)
        if name.endswith(".csv")
    ]
    manifest_text = "".join(f"{output_dir}/{name}\n" for name in files)
    folders.write_text(spark, f"{versions.path}/{MANIFEST}", manifest_text)
    return output_dir


def read_csv(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the latest table version written by ``write_csv``."""
    return read_csv_folder(warehouse.spark, warehouse.current(table).path, table)


def read_csv_folder(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files with a header using the table's schema. Malformed records fail the job."""
    # Unquoted empty fields are always null; the sentinel only preserves quoted empty strings.
    reader = spark.read.schema(table.schema).options(**CSV_OPTIONS, nullValue="\0null")
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files under ``path`` into ``file_name``, ``file_path`` and ``line`` columns."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        "_metadata.file_name", "_metadata.file_path", col("value").alias("line")
    )


def classify_panel_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each ``line`` and add a ``verdict``: accepted, skipped, or rejected with a ``reason``.

    Spark's CSV parser is permissive, and an unclosed quote makes it consume subsequent lines.
    Matching each line against a regex rejects malformed lines without affecting the others.
    """
    line = col("line")
    verdict = (
        when(line.rlike(_VALID_LINE), "accepted")
        .when((line == "") | line.rlike(_HEADER), "skipped")
        .otherwise("rejected")
    )
    stripped = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    classified_df = with_expensive_columns(
        lines_df.withColumn("line", stripped), {"verdict": verdict}
    )
    reason = when(col("verdict") == "rejected", _rejection_reason(line))
    return classified_df.withColumn("reason", reason)


def _rejection_reason(line: Column) -> Column:
    return (
        when(~line.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z"), "bad_quoting")
        .when(
            ~line.rlike(rf"^{_FIELD}(?:,{_FIELD}){{{len(PANEL_COLUMNS) - 1}}}\z"),
            "field_count",
        )
        .when(line.rlike(f"^{_EMPTY_COUNTRY}"), "empty_country")
        .when(~line.rlike(f"^{_FIELD},{_YEAR_FIELD},"), "bad_year")
        .otherwise("bad_number")
    )


def parse_accepted_lines(classified_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the lines accepted by ``classify_panel_lines`` into the panel schema."""
    accepted_df = classified_df.filter(col("verdict") == "accepted")
    with_name_df = accepted_df.withColumn(
        "name", regexp_extract("line", f"^{_FIELD}", 0)
    )

    # Only the country name can contain a comma, so the rest of the line is safe to split on commas.
    name = col("name")
    remainder = substr("line", length(name) + 2)
    fields_df = with_name_df.withColumn(
        "numbers", split(replace(remainder, lit('"')), ",")
    )

    unquoted = replace(substr(name, lit(2), length(name) - 2), lit('""'), lit('"'))
    numeric_cols = [
        get("numbers", index).try_cast(PANEL_COLUMNS[column]).alias(column)
        for index, column in enumerate(("year", *METRICS))
    ]
    typed_df = fields_df.select(
        *passthrough_cols,
        when(name.startswith('"'), unquoted).otherwise(name).alias("country"),
        *numeric_cols,
    )
    return typed_df.withColumns({metric: finite(metric) for metric in METRICS})
