"""The input tables and their declared schemas.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import METRICS
from panelcast.errors import MissingInputError
from panelcast.sources import folders


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its schema and the upstream step that produces it."""

    name: str
    columns: Mapping[str, str]
    made_by: str

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def locate(self, spark: SparkSession, data_dir: str) -> str:
        """Return the table's path under ``data_dir``, or raise ``MissingInputError`` if absent."""
        path = f"{data_dir}/{self.name}.parquet"
        if not folders.exists(spark, path):
            raise MissingInputError(path, self.made_by)
        return path

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.locate(spark, data_dir))


KEY_COLUMNS = {"country": "string", "year": "int"}
PANEL_COLUMNS = KEY_COLUMNS | dict.fromkeys(METRICS, "double")
LONG_PANEL_COLUMNS = KEY_COLUMNS | {"metric": "string", "value": "double"}

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "indicator_code": "string",
    "http_status": "int",
    "body": "string",
}

COUNTRIES = Table(
    "countries",
    {"entry_id": "bigint", "country": "string", "country_code": "string"},
    made_by="the upload of the country list",
)
INDICATORS = Table(
    "indicators",
    {
        "indicator_code": "string",
        "metric": "string",
        "label": "string",
        "source": "string",
        "required": "boolean",
    },
    made_by="the upload of the indicator catalogue",
)
INDICATOR_RESPONSES = Table(
    "indicator_responses",
    _RESPONSE_COLUMNS | {"country_code": "string", "attempt": "int"},
    made_by="the per-country fetch",
)
BULK_RESPONSES = Table(
    "bulk_responses",
    _RESPONSE_COLUMNS | {"page": "int"},
    made_by="the all-country fetch",
)
FISCAL_RESPONSES = Table(
    "fiscal_responses",
    _RESPONSE_COLUMNS | {"requested_codes": "string"},
    made_by="the fiscal fetch",
)
OBSERVATIONS = Table(
    "observations",
    {"obs_id": "bigint"} | LONG_PANEL_COLUMNS | {"fetched_at": "timestamp_ntz"},
    made_by="the fetch that logs observations",
)
COUNTRY_PANEL = Table("country_panel", PANEL_COLUMNS, made_by="ingest_indicator_panel")
EXCHANGE_RATES = Table(
    "exchange_rates",
    {
        "country": "string",
        "country_code": "string",
        "year": "int",
        "exchange_rate": "double",
    },
    made_by="ingest_exchange_rates",
)
PANEL_CSV_LINES = Table(
    "panel_csv_lines",
    {"line_id": "bigint", "file_name": "string", "line_no": "int", "line": "string"},
    made_by="the upload of the CSV archive",
)
FORECAST_REQUESTS = Table(
    "forecast_requests",
    {"request_id": "bigint", "requested_at": "timestamp_ntz", "country_text": "string"},
    made_by="the export of the request log",
)
