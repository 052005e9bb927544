"""The exact results of ``panelcast.plans.profiles`` in DuckDB SQL."""

from collections.abc import Sequence

from panelcast.columns import METRICS
from panelcast.plans.shared_sql import (
    CELLS,
    MERGED_PANEL,
    PANEL,
    unpivot_panel,
    render_each,
)


def correlations_sql(panel: str, columns: Sequence[str]) -> str:
    """The pairwise-complete correlation of every ordered pair of the panel's columns."""
    numbers = render_each("CAST({m} AS DOUBLE) AS {m}", columns)
    keyed = f"(SELECT country, year AS period, {numbers} FROM {panel})"
    return f"""(
        WITH cells AS {unpivot_panel(keyed, columns)}
        SELECT a.metric AS column_a, b.metric AS column_b, count(a.value + b.value) AS pair_count,
               CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
                     AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
                    THEN corr(a.value, b.value) END AS correlation
        FROM cells AS a JOIN cells AS b USING (country, period) GROUP BY ALL
    )"""


def _cast_year_to_double(panel: str) -> str:
    return f"(SELECT * REPLACE (CAST(year AS DOUBLE) AS year) FROM {panel})"


EXPLORE_MERGED_PANEL = f"""
    SELECT metric AS column_name, count(*) AS row_count, count(value) AS non_null,
           1 - non_null / row_count AS null_fraction, avg(value) AS mean_value,
           stddev_samp(value) AS std_value, min(value) AS min_value,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
           quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {unpivot_panel(_cast_year_to_double(MERGED_PANEL), ["year", *METRICS, "exchange_rate"])}
    GROUP BY metric
"""

FEATURE_PROFILE = f"""
    WITH profiled AS (
        SELECT metric AS column_name, if(metric = 'year', 'int', 'double') AS data_type,
               count(*) - count(value) AS missing, 100 * missing / count(*) AS missing_pct,
               count(DISTINCT value) AS n_unique, avg(value) AS mean_value,
               stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
        FROM {unpivot_panel(_cast_year_to_double(PANEL), ["year", *METRICS])} GROUP BY metric
        UNION ALL
        SELECT 'country', 'string', 0, 0, count(DISTINCT country), NULL, NULL, NULL, NULL
        FROM country_panel
    )
    SELECT column_name,
           CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS place,
           * EXCLUDE (column_name)
    FROM profiled
"""

MISSING_VALUES_BY_YEAR = f"""
    SELECT year, metric, count(*) AS row_count, count(*) - count(value) AS missing,
           missing / row_count AS missing_fraction,
           (SELECT count(DISTINCT country) FROM country_panel) - count(DISTINCT country)
               AS absent_countries
    FROM {CELLS} GROUP BY year, metric
"""

CORRELATION_MATRIX = f"SELECT * FROM {correlations_sql(PANEL, ['year', *METRICS])}"

BOX_PLOT_SUMMARY = f"""
    WITH fitted AS (
        SELECT metric, if(min(value) = max(value), min(value), avg(value)) AS mean,
               if(min(value) = max(value), 1, stddev_pop(value)) AS deviation,
               median(value) AS middle,
               coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1)
                   AS iqr
        FROM {CELLS} GROUP BY metric
    ), scaled AS (
        SELECT metric, unnest(['raw', 'standard', 'robust', 'log']) AS scaling,
               unnest([value, (value - mean) / deviation, (value - middle) / iqr,
                       CASE WHEN value > 0 THEN ln(value) END]) AS x
        FROM {CELLS} JOIN fitted USING (metric)
    ), boxes AS (
        SELECT metric, scaling, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
               quantile_cont(x, 0.75) AS q3, q3 - q1 AS r
        FROM scaled GROUP BY metric, scaling
    ), placed AS (
        SELECT *, (q1 - 1.5 * r) - x > 1e-9 * r OR x - (q3 + 1.5 * r) > 1e-9 * r AS is_outlier
        FROM scaled JOIN boxes USING (metric, scaling)
    )
    SELECT metric, scaling, count(x) AS value_count, min(x) AS min_value,
           min(x) FILTER (NOT is_outlier) AS whisker_low, q1, q2, q3,
           max(x) FILTER (NOT is_outlier) AS whisker_high, max(x) AS max_value,
           count(*) FILTER (is_outlier) AS outlier_count
    FROM placed GROUP BY ALL
"""

_TRAIN_VALUES = (
    f"(SELECT metric, value FROM {CELLS} WHERE year <= 2015 AND value IS NOT NULL)"
)

METRIC_HISTOGRAMS = f"""
    WITH ranges AS (
        SELECT metric, min(value) AS lo, max(value) AS hi FROM {_TRAIN_VALUES} GROUP BY metric
    ), binned AS (
        SELECT metric, value, if(hi = lo, 0, least(floor((value - lo) / (hi - lo) * 50), 49)) AS bin
        FROM {_TRAIN_VALUES} JOIN ranges USING (metric)
    ), bins AS (
        SELECT *, CAST(unnest(range(if(hi = lo, 1, 50))) AS INTEGER) AS bin FROM ranges
    )
    SELECT metric, bins.bin, lo + (hi - lo) * bins.bin / 50 AS bin_low,
           lo + (hi - lo) * (bins.bin + 1) / 50 AS bin_high, count(value) AS value_count
    FROM bins LEFT JOIN binned USING (metric, bin) GROUP BY ALL
"""

# The true curves, from every single value, which the job approximates.
EXACT_DENSITY_CURVES = f"""
    WITH points AS (
        SELECT metric, CAST(unnest(range(200)) AS INTEGER) AS point_no, min(value) AS lo,
               max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
        FROM {_TRAIN_VALUES} GROUP BY metric HAVING min(value) < max(value)
    )
    SELECT metric, point_no, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM (SELECT *, lo + (hi - lo) * point_no / 199 AS x FROM points)
    JOIN {_TRAIN_VALUES} USING (metric) GROUP BY ALL
"""
