"""Streaming jobs over the observations, which may arrive late, duplicated or revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_add

from panelcast.columns import FORECAST_TARGETS, KEYS, METRICS
from panelcast.operators import revisions, scoring
from panelcast.operators.features import with_features
from panelcast.operators.joins import lookup_join, filter_by_keys
from panelcast.operators.reshape import melt
from panelcast.operators.running_means import MEAN_COLUMNS, update_running_means
from panelcast.operators.splits import DAILY_SPLIT
from panelcast.session import checkpoint
from panelcast.sources.panel import read_panel
from panelcast.sources.tables import KEY_COLUMNS, OBSERVATIONS, PANEL_COLUMNS, Table
from panelcast.sources.warehouse import Warehouse
from panelcast.streaming.runner import Pace, read_stream, run_stream
from panelcast.streaming.sinks import UpsertTable

_GROUP_COLUMNS = {"metric": "string", "year": "int"}
_GROUP_KEYS = list(_GROUP_COLUMNS)

LIVE_PANEL = Table("live_panel", PANEL_COLUMNS, made_by="stream_panel_upsert")
AVERAGED_OBSERVATIONS = Table(
    "averaged_figures", OBSERVATIONS.columns, made_by="stream_year_averages"
)
YEAR_AVERAGES = Table(
    "year_averages", _GROUP_COLUMNS | MEAN_COLUMNS, made_by="stream_year_averages"
)
INFLATION_OBSERVATIONS = Table(
    "inflation_figures", OBSERVATIONS.columns, made_by="stream_inflation_shocks"
)
INFLATION_ALERTS = Table(
    "inflation_alerts",
    KEY_COLUMNS
    | {"inflation": "double", "prior_limit": "double", "standing": "boolean"},
    made_by="stream_inflation_shocks",
)
RUNNING_SCORES = Table(
    "running_scores",
    _GROUP_COLUMNS
    | scoring.TOTAL_COLUMNS
    | {"mse": "double", "mae": "double", "r2": "double"},
    made_by="stream_forecast_scores",
)


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a wide panel with the latest value for each country, year and metric."""
    warehouse = Warehouse(spark, warehouse_dir)
    sink = UpsertTable(warehouse, LIVE_PANEL, KEYS, pace.buckets)
    panel = revisions.build_latest_panel(
        read_stream(spark, OBSERVATIONS, data_dir, pace), METRICS
    )
    run_stream(panel, sink.upsert, warehouse, LIVE_PANEL, pace)
    return sink.read()


def stream_year_averages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the global average per metric and year, using each country's latest value.

    Averages are updated incrementally: a revision subtracts the old value from the stored sums.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    observations = UpsertTable(
        warehouse, AVERAGED_OBSERVATIONS, revisions.CELL_KEYS, pace.buckets
    )
    averages = UpsertTable(warehouse, YEAR_AVERAGES, _GROUP_KEYS)

    def update_averages(batch: DataFrame, batch_id: int) -> None:
        old_rows, new_rows = _upsert_observations(observations, batch, batch_id)
        previous = averages.read(batch_id, matching=new_rows.select(*_GROUP_KEYS))
        averages.upsert(
            update_running_means(previous, new_rows, old_rows, _GROUP_KEYS), batch_id
        )

    stream = revisions.filter_valid_observations(
        read_stream(spark, OBSERVATIONS, data_dir, pace)
    )
    run_stream(stream, update_averages, warehouse, YEAR_AVERAGES, pace)
    country_count = col("value_count").alias("country_count")
    return averages.read().select(*_GROUP_KEYS, country_count, "mean_value")


def stream_inflation_shocks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Raise an alert for every inflation shock, and retract alerts invalidated by later data.

    Each batch re-evaluates only the countries it contains. A retracted alert stays in the
    stored table with ``standing`` set to false, so downstream consumers can see the retraction.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    observations = UpsertTable(
        warehouse, INFLATION_OBSERVATIONS, revisions.CELL_KEYS, pace.buckets
    )
    alerts = UpsertTable(warehouse, INFLATION_ALERTS, KEYS, pace.buckets)

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        _, new_rows = _upsert_observations(observations, batch, batch_id)
        countries = new_rows.select("country")
        series = observations.read(batch_id + 1, countries).withColumnRenamed(
            "value", "inflation"
        )
        flagged = with_features(series, ["prior_limit", "inflation_shock"])

        previous = alerts.read(batch_id, countries).select(
            *KEYS, col("standing").alias("stood")
        )
        joined = flagged.join(previous, list(KEYS), "left")
        changes = joined.withColumn("standing", col("inflation_shock") == 1)
        alerts.upsert(changes.filter("standing OR stood"), batch_id)

    stream = revisions.filter_valid_observations(
        read_stream(spark, OBSERVATIONS, data_dir, pace), ["inflation"]
    )
    run_stream(stream, update_alerts, warehouse, INFLATION_ALERTS, pace)
    return alerts.read().filter("standing").drop("standing")


def stream_forecast_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score a naive forecast (the panel's prior-year value) against each incoming actual."""
    warehouse = Warehouse(spark, warehouse_dir)
    scores = UpsertTable(warehouse, RUNNING_SCORES, _GROUP_KEYS)

    recent = read_panel(spark, data_dir).filter(
        col("year") >= DAILY_SPLIT.train_through
    )
    forecasts = (
        melt(recent.withColumn("year", try_add("year", lit(1))), KEYS, FORECAST_TARGETS)
        .dropna()
        .withColumnRenamed("value", "predicted")
    )

    def update_scores(batch: DataFrame, batch_id: int) -> None:
        actuals = checkpoint(batch)
        matched_forecasts = filter_by_keys(
            forecasts, actuals.select(*revisions.CELL_KEYS)
        )
        batch_totals = scoring.error_totals(
            lookup_join(actuals, matched_forecasts, revisions.CELL_KEYS, "inner"),
            _GROUP_KEYS,
        )
        totals = scoring.merge_totals(scores.read(batch_id), batch_totals, _GROUP_KEYS)
        scores.upsert(scoring.with_scores(totals, flat_is_null=True), batch_id)

    stream = revisions.filter_valid_observations(
        read_stream(spark, OBSERVATIONS, data_dir, pace), FORECAST_TARGETS
    )
    new_actuals = (
        DAILY_SPLIT.held_out(stream)
        .select("obs_id", *revisions.CELL_KEYS, col("value").alias("actual"))
        .dropDuplicates(["obs_id"])
    )
    run_stream(new_actuals, update_scores, warehouse, RUNNING_SCORES, pace)
    return scores.read().select(*_GROUP_KEYS, "case_count", "mse", "mae", "r2")


def _upsert_observations(
    observations: UpsertTable, batch: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest observation per key; return the old and new rows for the batch's keys."""
    incoming = checkpoint(revisions.get_latest_observations(batch))
    previous = checkpoint(
        observations.read(batch_id, matching=incoming.select(*revisions.CELL_KEYS))
    )
    latest = revisions.get_latest_observations(previous.unionByName(incoming))
    return previous, observations.upsert(latest, batch_id)
