"""DuckDB reference queries for the exact results of ``panelcast.plans.scaling``."""

from panelcast.plans.shared_sql import (
    CELLS,
    PANEL,
    SPLIT_AT_2018,
    SPLIT_TRAIN_VAL_TEST,
    render_each,
    wide,
)


def robust_scaler_fit_sql(long_panel: str, value: str = "value") -> str:
    """Build a subquery for each metric's median (``centre``) and IQR (``spread``) through 2015."""
    iqr = f"quantile_cont({value}, 0.75) - quantile_cont({value}, 0.25)"
    return f"""(
        SELECT metric, quantile_cont({value}, 0.5) AS centre,
               coalesce(nullif({iqr}, 0), 1) AS spread
        FROM {long_panel} WHERE year <= 2015 GROUP BY metric
    )"""


def country_encoding_sql(source: str) -> str:
    """Build a subquery that assigns a ``country_id`` to each distinct country in ``source``."""
    return f"""(
        SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS country_id
        FROM {source} GROUP BY country
    )"""


STANDARD_SCALE = f"""
    WITH fitted AS (
        SELECT metric, if(min(value) = max(value), min(value), avg(value)) AS centre,
               if(min(value) = max(value), 1, stddev_pop(value)) AS spread
        FROM {CELLS} WHERE year <= 2018 GROUP BY metric
    )
    SELECT country, year, {SPLIT_AT_2018} AS split, {wide("(value - centre) / spread")}
    FROM {CELLS} LEFT JOIN fitted USING (metric) GROUP BY ALL
"""

ROBUST_SCALE = f"""
    SELECT country, year, {SPLIT_TRAIN_VAL_TEST} AS split, {wide("(value - centre) / spread")}
    FROM {CELLS} LEFT JOIN {robust_scaler_fit_sql(CELLS)} USING (metric) GROUP BY ALL
"""

_LOG1P = "CASE WHEN isfinite(value) AND value > -1 THEN ln(1 + value) END"

APPLY_SAVED_SCALER = f"""
    SELECT obs_id, metric, ({_LOG1P} - centre) / spread AS scaled,
           CASE WHEN scaled IS NOT NULL THEN value END AS restored
    FROM (SELECT DISTINCT * FROM observations)
    LEFT JOIN {robust_scaler_fit_sql(CELLS, _LOG1P)} USING (metric)
    WHERE metric IN ({render_each("'{m}'")})
"""

LABEL_ENCODE_COUNTRIES = f"""
    WITH classes AS {country_encoding_sql("country_panel WHERE year <= 2018")}
    SELECT country, year, {SPLIT_AT_2018} AS split, country_id, country_id IS NULL AS unseen,
           (SELECT CAST(count(*) AS INTEGER) FROM classes) AS class_count
    FROM country_panel LEFT JOIN classes USING (country)
"""

ONE_HOT_COUNTRIES = f"""
    WITH categories AS (
        SELECT * FROM {country_encoding_sql("country_panel WHERE isfinite(gdp_growth)")} WHERE country_id > 0
    )
    SELECT country, year, if(gdp_growth IS NULL, 'fill', 'fit') AS row_use,
           (SELECT CAST(count(*) AS INTEGER) FROM categories) AS width,
           if(country_id IS NULL, [], [country_id - 1]) AS hot_places
    FROM {PANEL} LEFT JOIN categories USING (country)
"""
