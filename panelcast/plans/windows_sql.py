"""DuckDB SQL equivalents of ``panelcast.plans.windows``, except for the shuffled batches."""

from panelcast.columns import GDP_PREDICTORS
from panelcast.plans.scaling_sql import country_encoding_sql
from panelcast.plans.shared_sql import (
    COMPLETE_ROWS,
    IS_COMPLETE,
    PANEL,
    SPLIT_AT_2018,
    SPLIT_TRAIN_VAL_TEST,
    render_each,
)

_TIMESTEP_VECTOR = f"[{render_each('CAST({m} AS FLOAT)', GDP_PREDICTORS)}]"

NEXT_YEAR_WINDOWS = f"""
    SELECT country, year, split, country_id, lag(year, 5) OVER w AS first_year,
           list({_TIMESTEP_VECTOR}) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS features,
           CAST(gdp AS FLOAT) AS target
    FROM (SELECT *, {SPLIT_AT_2018} AS split FROM {COMPLETE_ROWS})
    LEFT JOIN {country_encoding_sql(f"{COMPLETE_ROWS} WHERE year <= 2018")} USING (country)
    WINDOW w AS (PARTITION BY country, split ORDER BY year) QUALIFY first_year IS NOT NULL
"""

SAME_YEAR_WINDOWS = f"""
    SELECT country, year, split, lag(year, 4) OVER w AS first_year,
           list({_TIMESTEP_VECTOR}) OVER (w ROWS 4 PRECEDING) AS features, CAST(gdp AS FLOAT) AS target
    FROM (SELECT *, {SPLIT_TRAIN_VAL_TEST} AS split FROM {COMPLETE_ROWS})
    WINDOW w AS (PARTITION BY country, split ORDER BY year) QUALIFY first_year IS NOT NULL
"""

LATEST_WINDOWS = f"""
    SELECT country, if(count(year) >= 5, 'ok', 'too_short') AS status, count(year) AS usable_rows,
           max(year) AS last_year,
           CASE WHEN count(year) >= 5 THEN list({_TIMESTEP_VECTOR} ORDER BY year)[-5:] END AS features
    FROM (SELECT DISTINCT country FROM country_panel)
    LEFT JOIN (SELECT * FROM {COMPLETE_ROWS} WHERE year > 2018) USING (country) GROUP BY country
"""

SHORT_SERIES_REPORT = f"""
    SELECT country, {SPLIT_AT_2018} AS split, count(*) AS row_count, min(year) AS first_year,
           max(year) AS last_year, count(*) FILTER ({IS_COMPLETE}) AS complete_rows,
           greatest(complete_rows - 5, 0) AS window_count,
           CASE WHEN complete_rows < 5 THEN 'skipped' WHEN complete_rows = 5 THEN 'no_label'
                ELSE 'ok' END AS status
    FROM {PANEL} GROUP BY country, split
"""
