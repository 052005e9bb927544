"""Deduplicates an observation log to the latest value per country, year and metric.

Uses aggregation rather than a ``row_number`` window, so even a heavily skewed key is reduced
to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from panelcast.columns import KEYS
from panelcast.functions.scalars import is_finite

CELL_KEYS = (*KEYS, "metric")

# Versions of a cell are ordered by fetch time, with the observation id as tiebreaker.
_VERSION = "struct(fetched_at, obs_id, value)"


def filter_valid_observations(
    observations: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Keep observations with a finite value, optionally restricted to ``metrics``."""
    valid_df = observations.filter(is_finite("value"))
    return (
        valid_df if metrics is None else valid_df.filter(col("metric").isin(*metrics))
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each country, year and metric."""
    latest = F.max(expr(_VERSION)).alias("newest")
    return observations.groupBy(*CELL_KEYS).agg(latest).select(*CELL_KEYS, "newest.*")


def summarise_revisions(observations: DataFrame) -> DataFrame:
    """Return each cell's ``newest`` and ``oldest`` observation and its number of ``versions``."""
    version = expr(_VERSION)
    return (
        observations.distinct()
        .groupBy(*CELL_KEYS)
        .agg(
            F.max(version).alias("newest"),
            F.min(version).alias("oldest"),
            count("*").alias("versions"),
        )
    )


def build_latest_panel(observations: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Build a wide panel of each cell's latest finite value. Also supports streaming input."""
    indexed_df = filter_valid_observations(observations, metrics).withColumn(
        "place", array_position(lit(list(metrics)), col("metric"))
    )
    return indexed_df.groupBy(*KEYS).agg(
        *[
            expr(f"max({_VERSION}) FILTER (WHERE place = {position})")["value"].alias(
                metric
            )
            for position, metric in enumerate(metrics, start=1)
        ]
    )


def upsert(panel: DataFrame, updates: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Upsert the non-null values of ``updates`` into ``panel``.

    The ``outcome`` column marks each row as inserted, updated or unchanged.
    """
    existing_df = panel.withColumn("_stored", lit(True)).alias("old")
    joined_df = existing_df.join(updates.alias("new"), list(KEYS), "full")
    merged = [
        coalesce(f"new.{metric}", f"old.{metric}").alias(metric) for metric in metrics
    ]
    is_unchanged = struct(*merged).eqNullSafe(
        struct(*[f"old.{metric}" for metric in metrics])
    )
    outcome = (
        when(col("_stored").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(*KEYS, outcome.alias("outcome"), *merged)
