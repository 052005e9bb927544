"""Daily pipeline: six persisted stages from landed API responses to country forecasts.

Scheduling is handled by an external orchestrator.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, max_by

from panelcast.columns import get_predictors
from panelcast.models.forecasting import Learner
from panelcast.models.regressors import CountryRegression
from panelcast.models.selection import IMPORTANCE_TREES, Thresholds
from panelcast.models.trees import Boosting, Forest
from panelcast.operators.catalog import entries_for
from panelcast.operators.sequences import WINDOW_LENGTH
from panelcast.plans import cleaning, features, forecasts, ingest, selection
from panelcast.reporting import report
from panelcast.sources import folders, tables
from panelcast.sources.panel import MERGED_METRICS, sanitise, with_mean_rate
from panelcast.sources.tables import COUNTRY_PANEL, EXCHANGE_RATES, INDICATORS, Table
from panelcast.sources.warehouse import Warehouse

FEATURES = features.feature_table(MERGED_METRICS)


def forecast_table(target: str = "gdp") -> Table:
    """Return the pipeline's output table definition for the given target."""
    columns = {
        "country": "string",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "last_year": "int",
        f"last_{target}": "double",
        "status": "string",
        f"forecast_{target}": "double",
    }
    return Table("country_forecasts", columns, made_by="train_and_forecast_gdp")


@dataclass(frozen=True)
class Run:
    """Run context: input and output locations, forecast target and model settings."""

    spark: SparkSession
    data_dir: str
    warehouse: Warehouse
    forest: Forest
    boosting: Boosting
    learner: Learner
    target: str
    window: int
    thresholds: Thresholds


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and the warehouse tables, landing tables and settings it depends on."""

    work: Callable[[Run], None]
    inputs: Sequence[Table] = ()
    landed: Sequence[Table] = ()
    settings: Sequence[str] = ()

    def fingerprint(self, run: Run) -> str:
        """Hash the stage's input table versions, landed files and settings to detect changes."""
        paths = [table.locate(run.spark, run.data_dir) for table in self.landed]
        dependencies = (
            [run.warehouse.current(table).number for table in self.inputs],
            folders.fingerprint(run.spark, paths) if paths else None,
            [getattr(run, name) for name in self.settings],
        )
        return hashlib.sha256(repr(dependencies).encode()).hexdigest()[:16]


def _ingest_panel(run: Run) -> None:
    ingest.ingest_indicator_panel(run.spark, run.data_dir, run.warehouse.root)


def _ingest_rates(run: Run) -> None:
    rates = ingest.ingest_exchange_rates(run.spark, run.data_dir, run.warehouse.root)
    indicators = INDICATORS.read(run.spark, run.data_dir)
    entries = entries_for(indicators, "main", ["exchange_rate"])
    ingest.require_metric_values(rates, ["exchange_rate"], entries)

    responses_df = tables.INDICATOR_RESPONSES.read(run.spark, run.data_dir)
    ingest.validate_required_indicators(
        responses_df, indicators.filter(~col("metric").isin(*MERGED_METRICS))
    )


def _clean_panel(run: Run) -> None:
    panel = run.warehouse.read(COUNTRY_PANEL)
    rates = run.warehouse.read(EXCHANGE_RATES)
    cleaning.store_clean_panel(
        with_mean_rate(sanitise(panel), rates), run.warehouse, run.forest
    )


def _extract_features(run: Run) -> None:
    features.store_features(
        run.warehouse.read(cleaning.CLEAN_PANEL), MERGED_METRICS, run.warehouse
    )


def _select_features(run: Run) -> None:
    features_df = run.warehouse.read(FEATURES)
    candidates = (
        *get_predictors(run.target),
        "exchange_rate",
        *features.DAILY_FEATURES,
    )
    selection.store_selected_features(
        features_df, candidates, run.target, run.warehouse, run.boosting, run.thresholds
    )


def _forecast(run: Run) -> None:
    scaled, scaler = selection.read_selected_features(run.warehouse)
    feature_cols = [name for name in scaler.columns if name != run.target]
    predictions = forecasts.forecast(
        scaler.restore(scaled),
        feature_cols,
        run.target,
        run.warehouse,
        run.learner,
        run.window,
    )

    is_train = col("split") == "train"
    by_country = run.warehouse.read(FEATURES).groupBy("country")
    summary = by_country.agg(
        count_if(is_train).alias("train_rows"),
        count_if(~is_train).alias("test_rows"),
        max_by(run.target, "year").alias(f"last_{run.target}"),
    )
    run.warehouse.overwrite(
        forecast_table(run.target), summary.join(predictions, "country")
    )


_LANDING_TABLES = (tables.INDICATOR_RESPONSES, INDICATORS, tables.COUNTRIES)

STAGES = {
    "ingest_indicator_panel": Stage(_ingest_panel, landed=_LANDING_TABLES),
    "ingest_exchange_rates": Stage(_ingest_rates, landed=_LANDING_TABLES),
    "clean_merged_panel": Stage(
        _clean_panel, [COUNTRY_PANEL, EXCHANGE_RATES], settings=["forest"]
    ),
    "extract_features_and_split": Stage(_extract_features, [cleaning.CLEAN_PANEL]),
    "select_and_scale_features": Stage(
        _select_features, [FEATURES], settings=["target", "thresholds", "boosting"]
    ),
    "train_and_forecast_gdp": Stage(
        _forecast,
        [selection.scaled_table(), FEATURES],
        settings=["target", "window", "learner"],
    ),
}


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    stage: str | None = None,
    run_id: str | None = None,
    forest: Forest = Forest(),
    boosting: Boosting = IMPORTANCE_TREES,
    learner: Learner = CountryRegression.fit,
    target: str = "gdp",
    window: int = WINDOW_LENGTH,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame | None:
    """Run all stages in order and return the forecasts, or run only the given ``stage``.

    A failed stage is retried once. Rerunning with the same ``run_id`` (default: today's date in
    UTC) skips completed stages, unless new files have landed or their input tables or settings
    have changed.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(
            f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}."
        )
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run(
        spark,
        data_dir,
        warehouse,
        forest,
        boosting,
        learner,
        target,
        window,
        thresholds,
    )
    run_dir = f"{warehouse.root}/runs/{run_id or datetime.now(UTC).date()}"

    for name in [stage] if stage else STAGES:
        marker_path = f"{run_dir}/{name}"
        fingerprint = STAGES[name].fingerprint(run)
        if stage is None and folders.read_text(spark, marker_path) == fingerprint:
            report("stage_skipped", stage=name)
            continue
        folders.write_text(spark, marker_path, "")
        try:
            STAGES[name].work(run)
        except Exception as error:
            report("stage_retried", stage=name, error=str(error))
            STAGES[name].work(run)
        folders.write_text(spark, marker_path, fingerprint)
        report("stage_finished", stage=name)

    return None if stage else warehouse.read(forecast_table(target))
