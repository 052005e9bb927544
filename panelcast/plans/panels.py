"""Jobs that build, revise, merge and preview the wide panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, row_number

from panelcast.columns import KEYS, METRICS
from panelcast.functions.series import BY_COUNTRY
from panelcast.functions.text import strip
from panelcast.operators import revisions
from panelcast.operators.joins import lookup_join
from panelcast.operators.reshape import pivot_mean
from panelcast.sources import tables
from panelcast.sources.panel import read_panel, sanitise
from panelcast.sources.tables import KEY_COLUMNS, PANEL_COLUMNS, Table
from panelcast.sources.warehouse import Warehouse

REVISED_PANEL = Table(
    "revised_panel",
    KEY_COLUMNS | {"outcome": "string"} | PANEL_COLUMNS,
    made_by="upsert_panel_revisions",
)
MERGED_PANEL = Table(
    "merged_panel",
    PANEL_COLUMNS | {"exchange_rate": "double"},
    made_by="merge_panel_and_rates",
)


def pivot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the observations into a wide panel, averaging values per country, year and metric."""
    observations = revisions.filter_valid_observations(
        tables.OBSERVATIONS.read(spark, data_dir), METRICS
    )
    return pivot_mean(observations.drop("fetched_at").distinct(), METRICS)


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value, original value and version count per country, year and metric."""
    observations = revisions.filter_valid_observations(
        tables.OBSERVATIONS.read(spark, data_dir)
    )
    return revisions.summarise_revisions(observations).select(
        *revisions.CELL_KEYS,
        "newest.obs_id",
        "newest.value",
        col("oldest.value").alias("original_value"),
        "versions",
    )


def upsert_panel_revisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest observations into the warehouse's copy of the panel.

    The first run creates that copy. An interrupted upsert leaves the panel unchanged, and
    reapplying the same observations does not change any metric values.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(REVISED_PANEL):
        initial_panel = read_panel(spark, data_dir).withColumn(
            "outcome", lit("unchanged")
        )
        warehouse.overwrite(REVISED_PANEL, initial_panel)

    updates = revisions.build_latest_panel(
        tables.OBSERVATIONS.read(spark, data_dir), METRICS
    )
    merged = revisions.upsert(warehouse.read(REVISED_PANEL), updates, METRICS)
    return warehouse.overwrite(REVISED_PANEL, merged)


def merge_panel_and_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the panel to the exchange rates and save it. Duplicate rates each produce a row."""
    rates = sanitise(tables.EXCHANGE_RATES.read(spark, data_dir), ["exchange_rate"])
    merged = lookup_join(
        rates, read_panel(spark, data_dir), KEYS, "inner", measure=False
    )
    return Warehouse(spark, warehouse_dir).overwrite(MERGED_PANEL, merged)


def preview_requested_countries(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Return the earliest rows for each country named in a forecast request."""
    requests = tables.FORECAST_REQUESTS.read(spark, data_dir)
    countries = requests.select(strip("country_text").alias("country")).distinct()
    requested = read_panel(spark, data_dir).join(countries, "country", "left_semi")
    row_no = row_number().over(BY_COUNTRY.oldest_first())
    return requested.select(*KEYS, row_no.alias("row_no"), *METRICS).filter(
        col("row_no") <= rows
    )
