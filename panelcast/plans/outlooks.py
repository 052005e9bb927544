"""Jobs that forecast one year beyond each country's latest data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from panelcast.columns import FORECAST_TARGETS, KEYS, METRICS
from panelcast.functions.scalars import signed_exp, signed_log
from panelcast.models import regressors
from panelcast.models.saved import SAVED_MODEL, SavedModel
from panelcast.operators import revisions
from panelcast.operators.scoring import report_scores
from panelcast.operators.sequences import WINDOW_LENGTH, with_history_window
from panelcast.operators.splits import DAILY_SPLIT
from panelcast.plans.backtests import gdp_examples
from panelcast.session import checkpoint
from panelcast.sources.panel import read_complete_rows, read_panel
from panelcast.sources.tables import OBSERVATIONS, Table
from panelcast.sources.warehouse import Warehouse

REFRESHED_FORECASTS = Table(
    "refreshed_forecasts",
    {
        "country": "string",
        "outcome": "string",
        "old_last_year": "int",
        "old_forecast": "double",
        "new_last_year": "int",
        "new_forecast": "double",
    },
    made_by="refresh_forecasts_from_saved_model",
)


def next_year_country_outlook(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = FORECAST_TARGETS
) -> DataFrame:
    """Forecast each country's GDP, inflation and unemployment for the year after its data ends.

    ``last_predicted`` is the same model's prediction for the last observed year, for comparison
    with ``last_value``. Both predictions are null if the country's status is 'unknown' (no rows in
    the training years) or 'too_short' (less than a full window of rows after the training years).
    """
    inputs = checkpoint(_build_forecast_inputs(read_complete_rows(spark, data_dir)))
    predictions = checkpoint(
        reduce(DataFrame.unionByName, [_fit_and_predict(inputs, t) for t in targets])
    )
    report_scores(
        predictions.filter("NOT ahead").dropna(subset="predicted"), ["target"]
    )

    is_forecast = col("ahead")
    is_ok = col("status") == "ok"
    latest_grouped = predictions.filter("is_last").groupBy(
        "country", "target", "status"
    )
    return latest_grouped.agg(
        F.max("year").alias("last_year"),
        F.max("actual").alias("last_value"),
        F.max(when(is_ok & ~is_forecast, col("predicted"))).alias("last_predicted"),
        F.max(when(is_ok, col("year") + 1)).alias("forecast_year"),
        F.max(when(is_ok & is_forecast, col("predicted"))).alias("forecast"),
    )


def _build_forecast_inputs(complete_rows: DataFrame) -> DataFrame:
    """Add each row's history window, and repeat each country's last row as an ``ahead`` row."""
    by_country = Window.partitionBy("country")
    in_train = col("year") <= DAILY_SPLIT.train_through
    status = (
        when(count_if(in_train).over(by_country) == 0, "unknown")
        .when(count_if(~in_train).over(by_country) < WINDOW_LENGTH, "too_short")
        .otherwise("ok")
    )
    log_columns = {f"{metric}_compressed": signed_log(metric) for metric in METRICS}
    rows = with_history_window(
        complete_rows.withColumns(log_columns), list(log_columns), value_type="double"
    )
    rows = rows.withColumns(
        {"status": status, "is_last": col("year") == F.max("year").over(by_country)}
    )

    ahead_flags = when(col("is_last"), lit([False, True])).otherwise(lit([False]))
    shifted_window = array_append(
        F.slice("features", 2, WINDOW_LENGTH), array(*log_columns)
    )
    features = (
        when(col("ahead"), shifted_window).otherwise(col("features")).alias("features")
    )
    exploded = rows.withColumn("ahead", explode(ahead_flags))
    return exploded.select(*KEYS, *METRICS, "status", "is_last", "ahead", features)


def _fit_and_predict(inputs: DataFrame, target: str) -> DataFrame:
    """Fit a target's yearly change and predict the test rows, keeping every country's last row."""
    labelled = inputs.withColumn("target", signed_log(target))
    differenced = regressors.difference_windows(labelled, METRICS.index(target))
    full_windows = differenced.dropna(subset="features")

    train = checkpoint(
        DAILY_SPLIT.train(full_windows).filter("NOT ahead").select("features", "target")
    )
    skip_training = train.isEmpty() and inputs.filter("status = 'ok'").isEmpty()
    model = (
        regressors.NullModel()
        if skip_training
        else regressors.fit_median_regression(train)
    )

    in_test = col("year") > DAILY_SPLIT.train_through
    unscored = differenced.filter(col("is_last") & (isnull("features") | ~in_test))
    predictions = model.predict(full_windows.filter(in_test)).unionByName(
        unscored, True
    )
    return predictions.select(
        *KEYS,
        "status",
        "is_last",
        "ahead",
        lit(target).alias("target"),
        col(target).alias("actual"),
        signed_exp(col("anchor") + col("predicted")).alias("predicted"),
    )


def refresh_forecasts_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    refit: bool = False,
) -> DataFrame:
    """Compare a saved model's GDP forecasts before and after applying panel revisions.

    The model is fitted on the stored panel only if the warehouse has none or ``refit`` is set.
    ``outcome`` records whether the observations 'added' a country's window, 'advanced' it to a
    later year, 'revised' it or left it 'unchanged'.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if refit or not warehouse.has(SAVED_MODEL):
        train = DAILY_SPLIT.train(read_complete_rows(spark, data_dir))
        fitted = regressors.fit_linear(checkpoint(gdp_examples(train))).model
        weights = fitted.coefficients.toArray().tolist()
        SavedModel("gdp", METRICS, WINDOW_LENGTH, fitted.intercept, weights).store(
            warehouse
        )
    model = SavedModel.load(warehouse)

    panel = read_panel(spark, data_dir)
    updates = revisions.build_latest_panel(OBSERVATIONS.read(spark, data_dir), METRICS)
    old_forecasts = _forecast_latest_windows(panel, model, "old")
    new_forecasts = _forecast_latest_windows(
        revisions.upsert(panel, updates, METRICS), model, "new"
    )
    outcome = (
        when(isnull("old_last_year"), "added")
        .when(col("new_last_year") > col("old_last_year"), "advanced")
        .when(col("new_rows") != col("old_rows"), "revised")
        .otherwise("unchanged")
    )
    comparison = new_forecasts.join(old_forecasts, "country", "left").withColumn(
        "outcome", outcome
    )
    return warehouse.overwrite(REFRESHED_FORECASTS, comparison)


def _forecast_latest_windows(
    panel: DataFrame, model: SavedModel, prefix: str
) -> DataFrame:
    """Return each country's latest window of complete rows, with its last year and forecast."""
    row = struct("year", array(*model.inputs).alias("inputs"))
    by_country = panel.dropna(subset=model.inputs).groupBy("country")
    histories = by_country.agg(sort_array(collect_list(row)).alias("rows"))
    latest_window = F.slice("rows", -model.window, model.window)
    return histories.filter(size("rows") >= model.window).select(
        "country",
        latest_window.alias(f"{prefix}_rows"),
        array_max("rows.year").alias(f"{prefix}_last_year"),
        model.forecast(latest_window["inputs"]).alias(f"{prefix}_forecast"),
    )
