"""Jobs that scale metrics and encode countries, fitting on training data only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelcast.columns import KEYS, METRICS
from panelcast.operators.encoding import LabelEncoder
from panelcast.operators.profiling import with_quartiles
from panelcast.operators.quantiles import QUARTILES
from panelcast.operators.reshape import melt
from panelcast.operators.scaling import SCALER_COLUMNS, Scaler
from panelcast.operators.splits import DAILY_SPLIT, STUDY_SPLIT, THREE_WAY_SPLIT
from panelcast.sources.panel import read_panel, sanitise
from panelcast.sources.tables import COUNTRY_PANEL, OBSERVATIONS, Table
from panelcast.sources.warehouse import Warehouse

LOG_ROBUST_SCALER = Table(
    "log_robust_scaler", SCALER_COLUMNS, made_by="apply_saved_scaler"
)

# Maximum rank error of an approximate quartile, as a fraction of the value count.
_RANK_ERROR = 0.0005


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all metrics to z-scores."""
    panel = DAILY_SPLIT.label(read_panel(spark, data_dir))
    return Scaler.standard(DAILY_SPLIT.train(panel), METRICS).scale(panel)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all metrics by their exact median and interquartile range."""
    panel = THREE_WAY_SPLIT.label(read_panel(spark, data_dir))
    return Scaler.robust(THREE_WAY_SPLIT.train(panel), METRICS).scale(panel)


def approx_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust-scale all non-null values using approximate quartiles computed in a single pass."""
    panel = STUDY_SPLIT.label(read_panel(spark, data_dir))
    quartiles = STUDY_SPLIT.train(panel).approxQuantile(METRICS, QUARTILES, _RANK_ERROR)
    long_df = melt(panel, [*KEYS, "split"], METRICS)
    non_null_df = long_df.select(*KEYS, "metric", "split", "value").dropna(
        subset="value"
    )

    iqr = col("q3") - col("q1")
    scaled = (col("value") - col("q2")) / when(iqr > 0, iqr).otherwise(1.0)
    return with_quartiles(non_null_df, dict(zip(METRICS, quartiles))).withColumn(
        "scaled", scaled
    )


def apply_saved_scaler(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Scale observations with the saved log-robust scaler, then inverse-transform them.

    The scaler is fitted on the panel's training years and saved only if the warehouse has none,
    so observations fetched later are scaled with the same parameters.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(LOG_ROBUST_SCALER):
        fitted = Scaler.robust(
            STUDY_SPLIT.train(read_panel(spark, data_dir)), METRICS, "log1p"
        )
        warehouse.overwrite(LOG_ROBUST_SCALER, fitted.to_frame(spark))
    scaler = Scaler.from_frame(warehouse.read(LOG_ROBUST_SCALER))

    metric = col("metric")
    observations = sanitise(OBSERVATIONS.read(spark, data_dir), ["value"]).filter(
        metric.isin(*METRICS)
    )
    return (
        observations.select("obs_id", "metric", "value")
        .distinct()
        .select(
            "obs_id",
            "metric",
            scaler.scale_figure(metric, col("value")).alias("scaled"),
        )
        .withColumn("restored", scaler.restore_figure(metric, col("scaled")))
    )


def label_encode_countries(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode countries as dense IDs. Flag those unseen in training, or raise if ``strict``."""
    rows = DAILY_SPLIT.label(COUNTRY_PANEL.read(spark, data_dir).select(*KEYS))
    encoder = LabelEncoder.fit(DAILY_SPLIT.train(rows))
    return encoder.encode(rows, strict).withColumns(
        {
            "unseen": col("country_id").isNull(),
            "class_count": lit(encoder.class_count()),
        }
    )


def one_hot_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode countries consistently across rows with GDP growth and rows to be imputed."""
    row_use = when(col("gdp_growth").isNotNull(), "fit").otherwise("fill")
    rows = read_panel(spark, data_dir).select(*KEYS, row_use.alias("row_use"))
    return LabelEncoder.fit(rows.filter("row_use = 'fit'")).one_hot(rows)
