"""DuckDB SQL equivalents of the jobs in ``panelcast.plans.ingest``."""

from panelcast.plans.shared_sql import (
    CANONICAL_COUNTRY_NAMES,
    render_each,
    parse_records,
    parse_number,
    wide,
    parse_year,
)

_LATEST_RESPONSES = """(
    SELECT country_code, metric, body
    FROM indicator_responses JOIN indicators USING (indicator_code)
    WHERE http_status = 200 AND source = 'main'
    QUALIFY row_number() OVER (
        PARTITION BY country_code, indicator_code ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

INGEST_INDICATOR_PANEL = f"""
    SELECT coalesce(first_name, country_code) AS country, year, {wide("value")}
    FROM {parse_records(_LATEST_RESPONSES)} LEFT JOIN {CANONICAL_COUNTRY_NAMES} USING (country_code)
    WHERE metric IN ({render_each("'{m}'")}) AND year BETWEEN 1980 AND 2025 AND value IS NOT NULL
    GROUP BY ALL
"""

INGEST_EXCHANGE_RATES = f"""
    SELECT country, country_code, year, value AS exchange_rate
    FROM {parse_records(_LATEST_RESPONSES)} JOIN countries USING (country_code)
    WHERE metric = 'exchange_rate' AND year BETWEEN 1980 AND 2024 AND value IS NOT NULL
"""

_BULK_METRICS = ("gdp", "inflation", "unemployment", "population", "tax_revenue")
_PAGES = f"""(
    SELECT DISTINCT response_id, metric, body
    FROM bulk_responses JOIN indicators USING (indicator_code)
    WHERE http_status = 200 AND source = 'main' AND metric IN ({render_each("'{m}'", _BULK_METRICS)})
)"""

INGEST_ALL_COUNTRY_PANEL = f"""
    SELECT record ->> '$.country.value' AS country, record ->> '$.country.id' AS country_code,
           year, {wide("value", _BULK_METRICS)}
    FROM {parse_records(_PAGES)}
    WHERE year BETWEEN 2000 AND 2024 AND country IS NOT NULL AND country_code IS NOT NULL
    GROUP BY ALL
"""

FISCAL_ENTRIES = """(
    SELECT indicator_code, entry.key AS country_code, entry.value AS cells
    FROM (SELECT DISTINCT response_id, indicator_code,
                 CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS data
          FROM fiscal_responses WHERE http_status = 200),
         LATERAL json_each(data) AS entry
    WHERE json_type(data) = 'OBJECT' AND entry.type = 'OBJECT'
)"""

_FISCAL = (
    "gov_debt",
    "current_account",
    "interest_rate",
    "exchange_rate",
    "fiscal_balance",
)

INGEST_FISCAL_PANEL = f"""
    SELECT country_code, year, {wide("figure", _FISCAL)}
    FROM (SELECT indicator_code, country_code,
                 {parse_year("cell.key")} AS year, {parse_number("(cell.value ->> '$')")} AS figure
          FROM {FISCAL_ENTRIES}, LATERAL json_each(cells) AS cell)
    JOIN indicators USING (indicator_code)
    WHERE source = 'fiscal' AND metric IN ({render_each("'{m}'", _FISCAL)})
      AND year BETWEEN 2000 AND 2024 AND figure IS NOT NULL
    GROUP BY ALL
"""
