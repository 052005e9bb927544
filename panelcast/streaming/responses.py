"""Streaming jobs over the per-country API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date

from panelcast.operators.catalog import with_country_name, with_metric
from panelcast.plans.ingest import PANEL_YEARS
from panelcast.sources import responses, tables
from panelcast.sources.tables import Table
from panelcast.sources.warehouse import Warehouse
from panelcast.streaming.runner import Pace, read_stream, run_stream
from panelcast.streaming.sinks import AppendTable, UpsertTable

STREAMED_VALUES = Table(
    "streamed_figures",
    {"response_id": "bigint", "record_no": "int"} | tables.LONG_PANEL_COLUMNS,
    made_by="stream_ingest_responses",
)

_HEALTH_KEYS = {"fetch_day": "date", "indicator_code": "string"}
_HEALTH_COUNTS = (
    "calls",
    "ok_calls",
    "unanswered",
    "rate_limited",
    "other_errors",
    "retries",
)
FETCH_HEALTH = Table(
    "fetch_health",
    _HEALTH_KEYS | dict.fromkeys(_HEALTH_COUNTS, "bigint"),
    made_by="stream_fetch_health",
)


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse incoming responses and append their values to a long-format table exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    sink = AppendTable(warehouse, STREAMED_VALUES)

    def append_values(batch: DataFrame, batch_id: int) -> None:
        with_metrics = with_metric(batch, tables.INDICATORS.read(spark, data_dir))
        enriched = with_country_name(
            with_metrics, tables.COUNTRIES.read(spark, data_dir)
        )
        parsed = responses.with_record_list(enriched)
        values = responses.figures(
            parsed, PANEL_YEARS, "response_id", "country", "metric"
        )
        sink.append(values, batch_id)

    stream = read_stream(spark, tables.INDICATOR_RESPONSES, data_dir, pace)
    new_responses = stream.filter(responses.succeeded()).dropDuplicates(["response_id"])
    run_stream(new_responses, append_values, warehouse, STREAMED_VALUES, pace)
    return sink.read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count calls, failures, rate limits and retries per UTC day and indicator."""
    warehouse = Warehouse(spark, warehouse_dir)
    sink = UpsertTable(warehouse, FETCH_HEALTH, list(_HEALTH_KEYS))

    status = col("http_status")
    counts = (
        read_stream(spark, tables.INDICATOR_RESPONSES, data_dir, pace)
        .drop("body", "country_code")
        .dropDuplicates(["response_id"])
        .groupBy(to_date("fetched_at").alias("fetch_day"), "indicator_code")
        .agg(
            count("*").alias("calls"),
            count_if(status == 200).alias("ok_calls"),
            count_if(status.isNull()).alias("unanswered"),
            count_if(status == 429).alias("rate_limited"),
            count_if(~status.isin(200, 429)).alias("other_errors"),
            count_if(col("attempt") > 1).alias("retries"),
        )
    )
    run_stream(counts, sink.upsert, warehouse, FETCH_HEALTH, pace)
    return sink.read()
