"""DuckDB reference queries for ``panelcast.plans.audits``."""

from panelcast.plans.ingest_sql import FISCAL_ENTRIES
from panelcast.plans.shared_sql import (
    CANONICAL_COUNTRY_NAMES,
    parse_records,
    explode_records,
    strip_whitespace,
)

REJECTED_RESPONSE_RECORDS = f"""
    WITH successes AS (SELECT DISTINCT * FROM indicator_responses WHERE http_status = 200)
    SELECT * FROM (
        SELECT response_id, 0 AS record_no, country_code, indicator_code,
               CASE WHEN coalesce({strip_whitespace("body")}, '') = '' THEN 'empty_body'
                    WHEN NOT json_valid(body) THEN 'invalid_json'
                    WHEN json_type(body, '$[1]') IS DISTINCT FROM 'ARRAY' THEN 'no_record_list'
               END AS reason
        FROM successes
        UNION ALL
        SELECT response_id, record_no, country_code, indicator_code,
               CASE WHEN (record ->> '$.value') IS NULL THEN 'null_value'
                    WHEN regexp_full_match({strip_whitespace("(record ->> '$.date')")}, '[0-9]+')
                         IS NOT TRUE THEN 'bad_year'
                    WHEN (year BETWEEN 1980 AND 2025) IS NOT TRUE THEN 'year_out_of_range'
                    WHEN value IS NULL THEN 'bad_value'
               END
        FROM {parse_records("successes")}
    ) WHERE reason IS NOT NULL
"""

FETCH_OUTCOME_REPORT = """
    WITH wanted AS (
        SELECT DISTINCT country_code, indicator_code, required
        FROM countries JOIN indicators ON required
    ), made AS (
        SELECT country_code, indicator_code, count(*) AS calls,
               count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
               count(*) FILTER (attempt > 1) AS retries,
               last(http_status ORDER BY fetched_at, response_id) AS status
        FROM (SELECT DISTINCT * FROM indicator_responses) GROUP BY ALL
    )
    SELECT country_code, indicator_code, required IS NOT NULL AS expected,
           coalesce(calls, 0) AS calls, coalesce(failed_calls, 0) AS failed_calls,
           coalesce(retries, 0) AS retries,
           CASE WHEN made.calls IS NULL THEN 'never_called' WHEN status IS NULL THEN 'no_answer'
                WHEN status = 200 THEN 'ok' WHEN status = 429 THEN 'rate_limited'
                WHEN status = 404 THEN 'not_found' ELSE 'http_error' END AS outcome
    FROM wanted FULL JOIN made USING (country_code, indicator_code)
"""

INDICATOR_COMPLETENESS = """
    SELECT metric, required, count(DISTINCT country) AS country_count, count(year) AS cell_count,
           min(year) AS first_year, max(year) AS last_year,
           CASE WHEN count(year) > 0 THEN 'ok' WHEN required THEN 'missing_required'
                ELSE 'missing_optional' END AS status
    FROM (SELECT metric, bool_or(required) AS required FROM indicators GROUP BY metric)
    LEFT JOIN (SELECT DISTINCT metric, country, year FROM observations WHERE isfinite(value))
        USING (metric)
    GROUP BY metric, required
"""

REQUESTED_COUNTRY_GAPS = f"""
    WITH asked AS (
        SELECT response_id, indicator_code, {strip_whitespace("item")} AS country_code
        FROM (SELECT *, unnest(string_split(requested_codes, ',')) AS item FROM fiscal_responses)
        WHERE country_code <> ''
        UNION
        SELECT response_id, indicator_code, country_code
        FROM fiscal_responses JOIN countries ON requested_codes IS NULL
    )
    SELECT indicator_code, country_code, count(*) AS times_requested,
           country_code IN (SELECT country_code FROM countries) AS listed
    FROM asked ANTI JOIN {FISCAL_ENTRIES} USING (indicator_code, country_code)
    GROUP BY indicator_code, country_code
"""

COUNTRY_NAME_CONFLICTS = f"""
    WITH spellings AS (
        SELECT DISTINCT record ->> '$.country.id' AS country_code,
                        record ->> '$.country.value' AS source_name
        FROM {explode_records("(SELECT * FROM bulk_responses WHERE http_status = 200)")}
        WHERE country_code IS NOT NULL AND source_name IS NOT NULL
    )
    SELECT country_code, source_name, coalesce(first_name, country_code) AS country,
           CASE WHEN first_name IS NULL THEN 'unlisted'
                WHEN first_name = source_name THEN 'same'
                WHEN EXISTS (SELECT 1 FROM countries AS listed WHERE listed.country = source_name
                             AND listed.country_code = spellings.country_code) THEN 'second_name'
                ELSE 'different' END AS verdict
    FROM spellings LEFT JOIN {CANONICAL_COUNTRY_NAMES} USING (country_code)
"""

SOURCE_KEY_MISMATCHES = """
    SELECT country, count(*) FILTER (in_panel AND in_rates) AS matched_years,
           count(*) FILTER (in_rates IS NULL) AS panel_only_years,
           count(*) FILTER (in_panel IS NULL) AS rate_only_years,
           CASE WHEN count(in_rates) = 0 THEN 'panel_only'
                WHEN count(in_panel) = 0 THEN 'rates_only'
                WHEN matched_years = count(*) THEN 'same' ELSE 'years_differ' END AS status
    FROM (SELECT DISTINCT country, year, true AS in_panel FROM country_panel)
    FULL JOIN (SELECT DISTINCT country, year, true AS in_rates FROM exchange_rates)
        USING (country, year)
    GROUP BY country
"""

INDICATOR_COUNTRY_SET_DIFFERENCE = """
    WITH sets AS (SELECT metric, list(DISTINCT country) AS members FROM observations GROUP BY ALL)
    SELECT a.metric AS metric_a, b.metric AS metric_b,
           len(list_intersect(a.members, b.members)) AS in_both,
           len(a.members) - in_both AS only_a, len(b.members) - in_both AS only_b,
           only_a = 0 AND only_b = 0 AS same_set
    FROM sets AS a JOIN sets AS b ON a.metric < b.metric
"""
