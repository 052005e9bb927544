"""DuckDB reference queries for the final output of ``panelcast.streaming.responses``."""

from panelcast.plans.shared_sql import CANONICAL_COUNTRY_NAMES, parse_records

STREAM_INGEST_RESPONSES = f"""
    SELECT response_id, record_no, coalesce(first_name, country_code) AS country,
           year, metric, value
    FROM {parse_records("(SELECT DISTINCT * FROM indicator_responses WHERE http_status = 200)")}
    JOIN indicators USING (indicator_code) LEFT JOIN {CANONICAL_COUNTRY_NAMES} USING (country_code)
    WHERE year BETWEEN 1980 AND 2025 AND value IS NOT NULL
"""

STREAM_FETCH_HEALTH = """
    SELECT CAST(fetched_at AS DATE) AS fetch_day, indicator_code, count(*) AS calls,
           count(*) FILTER (http_status = 200) AS ok_calls,
           count(*) FILTER (http_status IS NULL) AS unanswered,
           count(*) FILTER (http_status = 429) AS rate_limited,
           calls - ok_calls - unanswered - rate_limited AS other_errors,
           count(*) FILTER (attempt > 1) AS retries
    FROM (SELECT DISTINCT * FROM indicator_responses) GROUP BY fetch_day, indicator_code
"""
