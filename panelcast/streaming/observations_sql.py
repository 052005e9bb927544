"""DuckDB reference queries for the final output of ``panelcast.streaming.observations``."""

from panelcast.plans.baselines_sql import R2_UNLESS_CONSTANT
from panelcast.plans.panels_sql import LATEST_PANEL
from panelcast.plans.shared_sql import CELLS, LATEST_VALID_OBSERVATIONS, shock_threshold

STREAM_PANEL_UPSERT = LATEST_PANEL

STREAM_YEAR_AVERAGES = f"""
    SELECT metric, year, count(*) AS country_count, avg(value) AS mean_value
    FROM {LATEST_VALID_OBSERVATIONS} GROUP BY ALL
"""

STREAM_INFLATION_SHOCKS = f"""
    SELECT country, year, value AS inflation, {shock_threshold("value")} AS prior_limit
    FROM {LATEST_VALID_OBSERVATIONS} WHERE metric = 'inflation' QUALIFY value - prior_limit > 1e-9
"""

STREAM_FORECAST_SCORES = f"""
    WITH cases AS (
        SELECT DISTINCT obs_id, metric, year, value AS actual, value - forecast AS miss
        FROM observations
        JOIN (SELECT country, year + 1 AS year, metric, value AS forecast FROM {CELLS})
            USING (country, year, metric)
        WHERE metric IN ('gdp', 'inflation', 'unemployment') AND year > 2018
          AND isfinite(value) AND forecast IS NOT NULL
    )
    SELECT metric, year, count(*) AS case_count, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
           {R2_UNLESS_CONSTANT} AS r2
    FROM cases GROUP BY ALL
"""
