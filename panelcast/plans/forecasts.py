"""Jobs that forecast next year's GDP for all countries and answer user forecast requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from panelcast.columns import METRICS, get_predictors
from panelcast.functions.scalars import signed_exp, signed_log
from panelcast.functions.text import strip
from panelcast.models.forecasting import Learner, PanelForecast
from panelcast.models.regressors import CountryRegression
from panelcast.operators.joins import lookup_join
from panelcast.operators.reshape import map_columns
from panelcast.operators.scoring import report_scores
from panelcast.operators.sequences import WINDOW_LENGTH
from panelcast.operators.splits import DAILY_SPLIT
from panelcast.reporting import report
from panelcast.sources.panel import read_complete_rows, read_signed_log_rows
from panelcast.sources.tables import FORECAST_REQUESTS, Table
from panelcast.sources.warehouse import Warehouse

SERIES_LENGTHS = Table(
    "series_lengths",
    {
        "country": "string",
        "split": "string",
        "row_count": "int",
        "window_count": "int",
        "unseen": "boolean",
    },
    made_by="train_and_forecast_gdp",
)


def train_and_forecast_gdp(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    learner: Learner = CountryRegression.fit,
    target: str = "gdp",
    window: int = WINDOW_LENGTH,
) -> DataFrame:
    """Fit a model on sliding windows of years, evaluate it, and forecast next year's GDP by country.

    For a different ``target``, the forecast column is named after that metric.
    """
    panel = DAILY_SPLIT.label(read_complete_rows(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    return forecast(panel, get_predictors(target), target, warehouse, learner, window)


def forecast(
    panel: DataFrame,
    features: Sequence[str],
    target: str,
    warehouse: Warehouse,
    learner: Learner,
    window: int,
) -> DataFrame:
    """Train, evaluate and forecast on any unscaled panel with a ``split`` column.

    The model is fitted on signed logs so that small and large economies carry equal weight.
    """
    log_panel = map_columns(panel, [*features, target], signed_log)
    model = PanelForecast.fit(log_panel, features, target, learner, window)
    report_series(warehouse.overwrite(SERIES_LENGTHS, model.series()))
    report_scores(map_columns(model.test_cases(), ["actual", "predicted"], signed_exp))
    return _forecast_next_year(model, target)


def report_series(series: DataFrame) -> None:
    """Report per-split counts of windows, countries with too little history and unseen countries."""
    totals = series.groupBy("split").agg(
        F.sum("window_count").alias("windows"),
        count_if(col("window_count") == 0).alias("too_short"),
        count_if("unseen").alias("unseen"),
    )
    report("windows", per_split=[row.asDict() for row in totals.collect()])


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a GDP forecast for each requested country, or a status explaining why there is none.

    A single model predicts once per country; requests are then joined to those forecasts.
    """
    log_panel = DAILY_SPLIT.label(read_signed_log_rows(spark, data_dir))
    forecasts = _forecast_next_year(PanelForecast.fit(log_panel, METRICS, "gdp"), "gdp")

    raw_requests = FORECAST_REQUESTS.read(spark, data_dir)
    requests = raw_requests.select(
        "request_id", strip("country_text").alias("country")
    ).distinct()
    return lookup_join(requests, forecasts, ["country"]).select(
        "request_id",
        "country",
        coalesce("status", lit("unknown")).alias("status"),
        when(col("status") == "ok", col("last_year")).alias("last_year"),
        "forecast_gdp",
    )


def _forecast_next_year(model: PanelForecast, target: str) -> DataFrame:
    return model.next_year().select(
        "country",
        "status",
        "last_year",
        when(col("status") == "ok", col("last_year") + 1).alias("forecast_year"),
        signed_exp("predicted").alias(f"forecast_{target}"),
    )
