"""Jobs that ingest landed API responses into panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, max_by, size, struct, when

from panelcast.columns import KEYS, METRICS
from panelcast.errors import NoDataError
from panelcast.operators.catalog import entries_for, with_country_name, with_metric
from panelcast.operators.reshape import pivot_mean
from panelcast.reporting import Tally, report
from panelcast.session import checkpoint
from panelcast.sources import responses, tables
from panelcast.sources.tables import Table
from panelcast.sources.warehouse import Warehouse

# Inclusive year range in which each source is considered reliable.
PANEL_YEARS = (1980, 2025)
RATE_YEARS = (1980, 2024)
RECENT_YEARS = (2000, 2024)

ALL_COUNTRY_METRICS = ("gdp", "inflation", "unemployment", "population", "tax_revenue")
FISCAL_METRICS = (
    "gov_debt",
    "current_account",
    "interest_rate",
    "exchange_rate",
    "fiscal_balance",
)

_MAX_REPORTED_ENTRIES = 100

RATE_GAPS = Table(
    "exchange_rate_gaps",
    {"country": "string", "country_code": "string", "problem": "string"},
    made_by="ingest_exchange_rates",
)
FISCAL_VALUES = Table(
    "fiscal_figures", tables.LONG_PANEL_COLUMNS, made_by="ingest_fiscal_panel"
)


def ingest_indicator_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a wide panel built from the latest successful response per country and indicator.

    If any metric has no values, the job fails and the existing panel is left unchanged.
    """
    entries = entries_for(tables.INDICATORS.read(spark, data_dir), "main", METRICS)
    responses_df = tables.INDICATOR_RESPONSES.read(spark, data_dir).filter(
        responses.succeeded()
    )
    latest = _get_latest_bodies(with_metric(responses_df, entries))
    enriched = with_country_name(latest, tables.COUNTRIES.read(spark, data_dir))
    values = responses.figures(
        responses.with_record_list(enriched), PANEL_YEARS, "country", "metric"
    )

    return Warehouse(spark, warehouse_dir).overwrite(
        tables.COUNTRY_PANEL,
        pivot_mean(values, METRICS),
        check=lambda panel: require_metric_values(panel, METRICS, entries),
    )


def require_metric_values(
    wide_df: DataFrame, metrics: Sequence[str], entries: DataFrame
) -> None:
    """Raise ``NoDataError`` listing any metrics with no values and their codes from ``entries``."""
    counts = wide_df.agg(*map(F.count, metrics)).first()
    if empty_metrics := [metric for metric, count in zip(metrics, counts) if not count]:
        by_metric = entries.filter(col("metric").isin(empty_metrics)).groupBy("metric")
        codes = dict(by_metric.agg(F.min("indicator_code")).collect())
        names = ", ".join(
            f"{metric} ({codes.get(metric, 'not catalogued')})"
            for metric in empty_metrics
        )
        raise NoDataError(f"No data for the required indicators: {names}")


def validate_required_indicators(
    responses_df: DataFrame, indicators: DataFrame
) -> None:
    """Raise ``NoDataError`` listing any ``required`` main-source indicators with no values."""
    required = indicators.filter("required AND source = 'main'")
    if required.isEmpty():
        return
    latest = _get_latest_bodies(
        with_metric(responses_df.filter(responses.succeeded()), required)
    )
    values = responses.figures(
        responses.with_record_list(latest), PANEL_YEARS, "indicator_code"
    )
    missing = required.join(
        values.select("indicator_code").distinct(), "indicator_code", "left_anti"
    )
    if missing_entries := missing.orderBy("metric").take(_MAX_REPORTED_ENTRIES):
        names = ", ".join(
            f"{entry.metric} ({entry.indicator_code})" for entry in missing_entries
        )
        raise NoDataError(f"No data for the required indicators: {names}")


def ingest_exchange_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the yearly exchange rates of all listed countries, sorted by country and year.

    Listed countries with no rate are written to ``exchange_rate_gaps`` with the reason.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    countries = tables.COUNTRIES.read(spark, data_dir)
    entries = entries_for(
        tables.INDICATORS.read(spark, data_dir), "main", ["exchange_rate"]
    )
    responses_df = with_metric(
        tables.INDICATOR_RESPONSES.read(spark, data_dir), entries
    )
    parsed = checkpoint(
        responses.with_record_list(_get_latest_bodies(responses_df)).drop("body")
    )

    values = responses.figures(parsed, RATE_YEARS, "country_code")
    matched = values.join(countries, "country_code").withColumnRenamed(
        "value", "exchange_rate"
    )
    rates = warehouse.overwrite(tables.EXCHANGE_RATES, matched.orderBy(*KEYS))

    gap_reason = (
        when(col("succeeded").isNull(), "never_called")
        .when(~col("succeeded"), "failed")
        .when(size("records") > 0, "dataless")
        .otherwise("empty")
    )
    unmatched = countries.join(
        rates.select("country_code").distinct(), "country_code", "left_anti"
    )
    gaps = unmatched.join(parsed, "country_code", "left").withColumn(
        "problem", gap_reason
    )
    gap_tally = Tally.of_values(
        "problem", ["never_called", "failed", "dataless", "empty"]
    )
    warehouse.overwrite(RATE_GAPS, gap_tally.watch(gaps))
    report("exchange_rate_gaps", countries=gap_tally.counts())
    return rates


def ingest_all_country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of five indicators from the paginated all-country responses.

    Every country and year present for any indicator gets a row, even if all its values are null.
    """
    entries = entries_for(
        tables.INDICATORS.read(spark, data_dir), "main", ALL_COUNTRY_METRICS
    )
    responses_df = with_metric(tables.BULK_RESPONSES.read(spark, data_dir), entries)
    failed = (
        responses_df.filter(~responses.succeeded())
        .select("response_id", "metric")
        .distinct()
    )
    report(
        "failed_calls", per_indicator=dict(failed.groupBy("metric").count().collect())
    )

    pages = responses.with_record_list(
        _deduplicate_successful_calls(responses_df), with_country=True
    )
    parsed = responses.dated_records(pages, RECENT_YEARS, "metric").select(
        col("record.country.value").alias("country"),
        col("record.country.id").alias("country_code"),
        "year",
        "metric",
        "value",
    )
    metric_tally = Tally.of_values("metric", ALL_COUNTRY_METRICS)
    records = checkpoint(
        metric_tally.watch(parsed.dropna(subset=["country", "country_code"]))
    )
    report("ingested_records", per_indicator=metric_tally.counts())
    return pivot_mean(
        records, ALL_COUNTRY_METRICS, keys=["country", "country_code", "year"]
    )


def ingest_fiscal_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fiscal source's values in long format, and return them as a wide panel.

    The source provides only country codes, so they are used in place of country names.
    """
    entries = entries_for(
        tables.INDICATORS.read(spark, data_dir), "fiscal", FISCAL_METRICS
    )
    responses_df = with_metric(tables.FISCAL_RESPONSES.read(spark, data_dir), entries)
    values = responses.fiscal_figures(
        _deduplicate_successful_calls(responses_df), RECENT_YEARS, "metric"
    )

    metric_tally = Tally.of_values("metric", FISCAL_METRICS)
    long_df = Warehouse(spark, warehouse_dir).overwrite(
        FISCAL_VALUES,
        metric_tally.watch(values.withColumnRenamed("country_code", "country")),
    )
    report("ingested_cells", per_indicator=metric_tally.counts())
    return pivot_mean(long_df, FISCAL_METRICS).withColumnRenamed(
        "country", "country_code"
    )


def _get_latest_bodies(responses_df: DataFrame) -> DataFrame:
    """Return the latest successful ``body`` per country and indicator, and whether any call ``succeeded``."""
    is_success = responses.succeeded()
    return responses_df.groupBy("country_code", "indicator_code", "metric").agg(
        bool_or(is_success).alias("succeeded"),
        max_by("body", when(is_success, struct("fetched_at", "response_id"))).alias(
            "body"
        ),
    )


def _deduplicate_successful_calls(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter(responses.succeeded()).dropDuplicates(["response_id"])
