"""DuckDB SQL equivalents of the preprocessing in ``panelcast.plans.studies``."""

from panelcast.plans.cleaning_sql import INTERPOLATE_FORWARD_BY_SPLIT, hampel_filter_sql
from panelcast.plans.features_sql import IS_CRISIS_YEAR, is_shock
from panelcast.plans.scaling_sql import robust_scaler_fit_sql
from panelcast.plans.shared_sql import (
    IS_COMPLETE,
    unpivot_panel,
    rolling,
    shock_threshold,
    wide,
)

LEAK_SAFE_PREPROCESS = f"""
    WITH whole AS (SELECT * FROM ({INTERPOLATE_FORWARD_BY_SPLIT}) WHERE {IS_COMPLETE}),
    compressed AS (
        SELECT country, year, split, metric, sign(cleaned) * ln(1 + abs(cleaned)) AS value
        FROM {hampel_filter_sql(unpivot_panel("whole"), "country, split")}
    )
    SELECT country, year, split, {wide("(value - centre) / spread")}
    FROM compressed LEFT JOIN {robust_scaler_fit_sql("compressed")} USING (metric) GROUP BY ALL
"""

LEAK_SAFE_CONTEXT_FEATURES = f"""
    SELECT *, avg(gdp_growth) OVER (PARTITION BY year) AS global_avg_gdp_growth,
           avg(inflation) OVER (PARTITION BY year) AS global_avg_inflation,
           {IS_CRISIS_YEAR} AS is_crisis_year,
           coalesce({rolling("stddev_samp", "inflation", 5, 1, 2)}, 0) AS inflation_volatility,
           coalesce({rolling("stddev_samp", "gdp_growth", 5, 1, 2)}, 0) AS gdp_volatility,
           {is_shock(shock_threshold("inflation", needed=2))} AS inflation_shock
    FROM ({LEAK_SAFE_PREPROCESS})
"""
