"""DuckDB reference queries for ``panelcast.plans.baselines``."""

from panelcast.plans.shared_sql import CELLS, SPLIT_TRAIN_VAL_TEST

_FORECAST_CASES = f"""(
    SELECT country, year, metric AS target, value AS actual,
           value - lag(value) OVER (PARTITION BY country, metric ORDER BY year) AS miss
    FROM {CELLS} WHERE metric IN ('gdp', 'inflation', 'unemployment') QUALIFY miss IS NOT NULL
)"""

_ERROR_METRICS = """
    count(*) AS case_count, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae
"""

_R2 = """
    1 - sum(miss * miss) / (if(min(actual) = max(actual), 0, var_pop(actual) * count(*)) + 1e-7)
"""

R2_UNLESS_CONSTANT = f"CASE WHEN min(actual) < max(actual) THEN {_R2} END"

BASELINE_FORECAST_SCORES = f"""
    SELECT target, {SPLIT_TRAIN_VAL_TEST} AS split, {_ERROR_METRICS}, {_R2} AS r2 FROM {_FORECAST_CASES} GROUP BY ALL
"""

COUNTRY_FORECAST_SCORES = f"""
    SELECT country, {_ERROR_METRICS}, {R2_UNLESS_CONSTANT} AS r2
    FROM {_FORECAST_CASES} WHERE target = 'gdp' AND year > 2018 GROUP BY country
"""

BATCH_R2_SCORES = f"""
    WITH batched AS (
        SELECT *, (row_number() OVER (ORDER BY country, year) - 1) // 32 AS batch_id
        FROM {_FORECAST_CASES} WHERE target = 'gdp'
    )
    SELECT batch_id, count(*) AS case_count, {_R2} AS r2, (SELECT {_R2} FROM batched) AS overall_r2
    FROM batched GROUP BY batch_id
"""
