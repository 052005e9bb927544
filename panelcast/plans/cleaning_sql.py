"""DuckDB reference queries for ``panelcast.plans.cleaning``, excluding random forest imputation."""

from panelcast.plans.shared_sql import (
    CELLS,
    IS_COMPLETE,
    MERGED_PANEL,
    PANEL,
    SPLIT_AT_2015,
    unpivot_panel,
    render_each,
    with_interpolation,
    wide,
)

ALL_METRICS = f"""(SELECT unnest([{render_each("'{m}'")}]) AS metric)"""


def _impute_by_rules_sql(panel: str) -> str:
    return f"""
        WITH carried AS (
            SELECT *, metric IN ('inflation', 'interest_rate', 'unemployment') AS is_rate,
                   CASE WHEN metric IN ('gdp_growth', 'gov_debt', 'population') THEN value
                        WHEN is_rate THEN coalesce(value, a, b)
                        ELSE coalesce(value, line, a, b) END AS near
            FROM {with_interpolation(unpivot_panel(panel))}
        ), filled AS (
            SELECT *, coalesce(
                near, CASE WHEN is_rate THEN median(near) OVER (PARTITION BY metric) END) AS final
            FROM carried
        )
        SELECT country, year, {wide("final")},
               CAST(count(final) - count(value) AS INTEGER) AS filled_cells
        FROM filled GROUP BY ALL
    """


def hampel_filter_sql(relation: str, partition_by: str = "country") -> str:
    """Build a Hampel filter subquery over a long-format relation. Values must be non-null."""
    return f"""(
        SELECT *,
               list_median(list_transform(recent, lambda v: abs(v - window_median))) AS window_mad,
               abs(value - window_median) > 3 * 1.4826::DOUBLE * window_mad AS is_outlier,
               CASE WHEN is_outlier THEN window_median ELSE value END AS cleaned
        FROM (SELECT *, list_median(recent) AS window_median FROM (
            SELECT *, list(value) OVER (
                PARTITION BY {partition_by}, metric ORDER BY year ROWS 4 PRECEDING) AS recent
            FROM {relation}))
    )"""


RULE_IMPUTE_PANEL = _impute_by_rules_sql(PANEL)

MERGED_PANEL_BEFORE_FORESTS = _impute_by_rules_sql(MERGED_PANEL)

INTERPOLATE_FORWARD_BY_SPLIT = f"""
    SELECT country, year, split, {wide("coalesce(value, line, a)")}
    FROM {with_interpolation(f"(SELECT *, {SPLIT_AT_2015} AS split FROM {CELLS})", "country, split")}
    GROUP BY ALL
"""

INTERPOLATE_BY_YEAR = f"""
    WITH used AS (SELECT * FROM {PANEL} WHERE year BETWEEN 1980 AND 2025),
    calendar AS (
        SELECT country, CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year
        FROM used GROUP BY country
    ), unbroken AS (
        SELECT *, used.year IS NULL AS added FROM calendar LEFT JOIN used USING (country, year)
    )
    SELECT country, year, added, {wide("coalesce(value, line, a, b)")}
    FROM {with_interpolation(unpivot_panel("unbroken"), place="year")} GROUP BY ALL
"""

FILL_RULE_ERRORS = f"""
    WITH misses AS (
        SELECT metric, unnest(['forward', 'backward', 'interpolate']) AS method,
               value - unnest([a, b, line]) AS miss
        FROM {ALL_METRICS} LEFT JOIN (
            SELECT * FROM {with_interpolation(CELLS)} WHERE value IS NOT NULL AND line IS NOT NULL
        ) USING (metric)
    )
    SELECT metric, method, count(miss) AS case_count, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss)) AS rmse
    FROM misses GROUP BY ALL
"""

HAMPEL_FILTER = f"""
    SELECT country, year, metric, value, window_median, window_mad, is_outlier, cleaned
    FROM {hampel_filter_sql(f"(SELECT * FROM {CELLS} WHERE value IS NOT NULL)")}
"""

INCOMPLETE_ROW_LOSS = f"""
    WITH gaps AS (
        SELECT *, count(value) OVER (PARTITION BY country, year) AS known_in_row,
               count(value) OVER (PARTITION BY country, metric) AS known_in_series
        FROM {CELLS} QUALIFY value IS NULL
    )
    SELECT metric, count(country) AS rows_missing,
           count(*) FILTER (known_in_row = 13) AS rows_lost_alone,
           count(DISTINCT country) FILTER (known_in_series = 0) AS countries_without,
           (SELECT count(*) FROM country_panel) AS rows_before,
           (SELECT count(*) FROM {PANEL} WHERE {IS_COMPLETE}) AS rows_after
    FROM {ALL_METRICS} LEFT JOIN gaps USING (metric) GROUP BY metric
"""
