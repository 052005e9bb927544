"""DuckDB reference queries for ``panelcast.plans.panels``."""

from panelcast.plans.shared_sql import (
    BY_YEAR,
    LATEST_VALID_OBSERVATIONS,
    PANEL,
    render_each,
    strip_whitespace,
    wide,
)

PIVOT_OBSERVATIONS = f"""
    SELECT country, year, {wide("value")} FROM (SELECT DISTINCT * FROM observations)
    WHERE isfinite(value) AND metric IN ({render_each("'{m}'")}) GROUP BY ALL
"""

LATEST_OBSERVATIONS = """
    SELECT country, year, metric,
           last(obs_id ORDER BY fetched_at, obs_id) AS obs_id,
           last(value ORDER BY fetched_at, obs_id) AS value,
           first(value ORDER BY fetched_at, obs_id) AS original_value, count(*) AS versions
    FROM (SELECT DISTINCT * FROM observations) WHERE isfinite(value) GROUP BY ALL
"""

LATEST_PANEL = f"""
    SELECT country, year, {wide("value")} FROM {LATEST_VALID_OBSERVATIONS}
    WHERE metric IN ({render_each("'{m}'")}) GROUP BY ALL
"""

_IS_UPDATED = render_each(
    "(fresh.{m} IS NOT NULL AND fresh.{m} IS DISTINCT FROM kept.{m})", separator=" OR "
)

UPSERT_PANEL_REVISIONS = f"""
    SELECT country, year,
           CASE WHEN kept.year IS NULL THEN 'inserted' WHEN {_IS_UPDATED} THEN 'updated'
                ELSE 'unchanged' END AS outcome,
           {render_each("coalesce(fresh.{m}, kept.{m}) AS {m}")}
    FROM {PANEL} AS kept FULL JOIN ({LATEST_PANEL}) AS fresh USING (country, year)
"""

MERGE_PANEL_AND_RATES = f"""
    SELECT panel.*, CASE WHEN isfinite(exchange_rate) THEN exchange_rate END AS exchange_rate
    FROM {PANEL} AS panel JOIN exchange_rates USING (country, year)
"""

PREVIEW_REQUESTED_COUNTRIES = f"""
    SELECT country, year, CAST(row_number() OVER ({BY_YEAR}) AS INTEGER) AS row_no, {render_each("{m}")}
    FROM {PANEL} WHERE country IN (SELECT {strip_whitespace("country_text")} FROM forecast_requests)
    QUALIFY row_no <= 5
"""
