"""DuckDB reference queries for the ``panelcast.plans.selection`` jobs that do not fit a model."""

from panelcast.columns import GDP_PREDICTORS
from panelcast.plans.profiles_sql import correlations_sql
from panelcast.plans.shared_sql import SIGNED_LOG_ROWS, PANEL

_TRAIN = f"(SELECT * FROM {PANEL} WHERE year <= 2018)"

VARIANCE_FILTER = f"""
    WITH candidates AS (
        SELECT * EXCLUDE (country, year, gdp),
               investment / nullif(gdp, 0) AS investment_to_gdp, fdi / nullif(gdp, 0) AS fdi_to_gdp,
               gov_spending / nullif(gdp, 0) AS spending_to_gdp,
               (exports - imports) / nullif(gdp, 0) AS trade_to_gdp,
               (exports + imports) / nullif(gdp, 0) AS trade_openness
        FROM {_TRAIN}
    )
    SELECT feature, count(value) AS value_count, var_pop(value) AS variance,
           coalesce(variance > 0.01, false) AS kept, coalesce(variance > 0.1, false) AS kept_strict
    FROM candidates UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*))) GROUP BY feature
"""

CORRELATION_FILTER = f"""
    WITH pairs AS (
        SELECT column_a AS feature, column_b AS other, replace(column_b, 'year', '') AS other_order,
               CASE WHEN other_order < replace(column_a, 'year', '') THEN abs(correlation) END AS r
        FROM {correlations_sql(_TRAIN, ["year", *GDP_PREDICTORS])}
    )
    SELECT feature, max(r) AS max_abs_correlation, coalesce(max(r) > 0.9, false) AS dropped,
           arg_min(other, other_order) FILTER (r > 0.9) AS dropped_for
    FROM pairs GROUP BY feature
"""

_SIGNED_LOG_CORRELATIONS = correlations_sql(
    f"(SELECT * FROM {SIGNED_LOG_ROWS} WHERE year <= 2015)", GDP_PREDICTORS
)

CORRELATED_FEATURE_LINKS = f"""
    SELECT column_a AS feature_a, column_b AS feature_b, correlation FROM {_SIGNED_LOG_CORRELATIONS}
    WHERE column_a < column_b AND abs(correlation) > 0.9
"""

CORRELATED_FEATURE_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT column_a, column_b FROM {_SIGNED_LOG_CORRELATIONS}
        WHERE abs(correlation) > 0.9 OR column_a = column_b
    ), reach (feature, member) AS (
        SELECT * FROM links
        UNION
        SELECT feature, column_b FROM reach JOIN links ON member = column_a
    )
    SELECT feature, min(member) AS cluster_name, CAST(count(*) AS INTEGER) AS cluster_size,
           (SELECT CAST(count(*) - 1 AS INTEGER) FROM links WHERE column_a = feature) AS link_count
    FROM reach GROUP BY feature
"""
