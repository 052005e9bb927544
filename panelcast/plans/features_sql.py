"""DuckDB SQL equivalents of the jobs in ``panelcast.plans.features``."""

from panelcast.plans.shared_sql import (
    BY_YEAR,
    CELLS,
    MERGED_PANEL,
    LATEST_VALID_OBSERVATIONS,
    PANEL,
    SPLIT_AT_2018,
    SPLIT_TRAIN_VAL_TEST,
    render_each,
    rolling,
    shock_threshold,
)

IS_CRISIS_YEAR = """
    CAST(year IN (1980, 1981, 1982, 1990, 1991, 1997, 1998, 2001, 2008, 2009, 2020) AS INTEGER)
"""


def is_shock(threshold: str) -> str:
    """Return a SQL flag: 1 if inflation exceeds the threshold by more than a tolerance, else 0."""
    return f"CASE WHEN inflation - {threshold} > 1e-9 THEN 1 ELSE 0 END"


def _growth_rate(column: str) -> str:
    return f"{column} / nullif(lag({column} IGNORE NULLS) OVER ({BY_YEAR}), 0) - 1"


def _mean_rank(column: str, direction: str) -> str:
    min_rank = (
        f"rank() OVER (PARTITION BY year ORDER BY {column} {direction} NULLS LAST)"
    )
    tie_count = f"nullif(count({column}) OVER (PARTITION BY year, {column}), 0)"
    return f"{min_rank} + ({tie_count} - 1) / 2"


def _finite_or_null(expression: str) -> str:
    return f"CASE WHEN isfinite({expression}) THEN {expression} END"


_GROWTH_AND_RATIOS = f"""
    exports - imports AS trade_balance,
    {_growth_rate("inflation")} AS inflation_diff,
    {_growth_rate("unemployment")} AS unemployment_diff,
    {_growth_rate("gdp")} AS gdp_growth_calc,
    {_growth_rate("population")} AS population_growth,
    {_growth_rate("investment")} AS investment_growth,
    investment / nullif(gdp, 0) AS investment_to_gdp,
    (exports - imports) / nullif(gdp, 0) AS trade_to_gdp
"""

EXTRACT_FEATURES_AND_SPLIT = f"""
    SELECT * FROM (
        SELECT country, year, {SPLIT_AT_2018} AS split, {render_each("{m}")}, {_GROWTH_AND_RATIOS},
               {rolling("stddev_samp", "inflation", 5, 1)} AS inflation_volatility,
               {is_shock(shock_threshold("inflation"))} AS inflation_shock
        FROM {PANEL}
    ) WHERE COLUMNS(*) IS NOT NULL
"""

CRISIS_FEATURES_THREE_WAY_SPLIT = f"""
    SELECT * FROM (
        SELECT country, year, {SPLIT_TRAIN_VAL_TEST} AS split, {render_each("{m}")}, exchange_rate,
               CAST(year IN (2008, 2009, 2020, 2021, 2022, 2023) AS INTEGER) AS total_crisis,
               {_GROWTH_AND_RATIOS},
               {rolling("avg", "inflation", 3, 1)} AS inflation_ma3,
               {rolling("stddev_samp", "inflation", 5, 1)} AS inflation_volatility,
               {rolling("stddev_samp", "exchange_rate", 5, 1)} AS exchange_volatility,
               {is_shock(shock_threshold("inflation"))} AS inflation_shock
        FROM {MERGED_PANEL}
    ) WHERE COLUMNS(*) IS NOT NULL
"""

LAG_AND_DIFFERENCE_FEATURES = f"""
    SELECT country, year, lag(year) OVER w AS previous_year, lag(gdp) OVER w AS gdp_lag1,
           lag(inflation) OVER w AS inflation_lag1, lag(unemployment) OVER w AS unemployment_lag1,
           gdp - gdp_lag1 AS gdp_change, inflation - inflation_lag1 AS inflation_change,
           unemployment - unemployment_lag1 AS unemployment_change
    FROM {PANEL} WINDOW w AS ({BY_YEAR})
"""

GROWTH_RATES = f"""
    WITH bridged AS (
        SELECT *, last_value(value IGNORE NULLS) OVER (
            PARTITION BY country, metric ORDER BY year) AS padded
        FROM {CELLS}
    )
    SELECT country, year, metric, value / nullif(lag(value) OVER w, 0) - 1 AS growth_strict,
           padded / nullif(lag(padded) OVER w, 0) - 1 AS growth_padded
    FROM bridged WINDOW w AS (PARTITION BY country, metric ORDER BY year)
"""

ROLLING_TREND_FEATURES = f"""
    SELECT country, year,
           {rolling("avg", "gdp", 2, 0)} AS gdp_ma3,
           {rolling("avg", "inflation", 2, 0)} AS inflation_ma3,
           {rolling("stddev_samp", "gdp", 2, 0)} AS gdp_std3,
           {rolling("stddev_samp", "inflation", 4, 0)} AS inflation_std5,
           {rolling("stddev_samp", "exchange_rate", 4, 0)} AS exchange_std5
    FROM {MERGED_PANEL}
"""

LAGGED_VOLATILITY = f"""
    SELECT country, year,
           {rolling("avg", "inflation", 3, 1)} AS inflation_ma3,
           {rolling("stddev_samp", "inflation", 5, 1)} AS inflation_volatility,
           coalesce({rolling("stddev_samp", "inflation", 5, 1, 2)}, 0)
               AS inflation_volatility_loose,
           coalesce({rolling("stddev_samp", "gdp_growth", 5, 1, 2)}, 0) AS gdp_volatility_loose
    FROM {PANEL}
"""

INFLATION_SHOCK_FLAGS = f"""
    SELECT country, year, inflation, {shock_threshold("inflation")} AS prior_limit,
           {shock_threshold("inflation", 4, 0)} AS inclusive_limit, {is_shock("prior_limit")} AS shock
    FROM {PANEL}
"""

YEARLY_RANKS = f"""
    SELECT country, year, {_mean_rank("gdp", "ASC")} AS gdp_rank,
           {_mean_rank("gdp", "DESC")} AS gdp_rank_desc,
           {_mean_rank("inflation", "ASC")} AS inflation_rank
    FROM {PANEL}
"""

GLOBAL_YEAR_AVERAGES = f"""
    SELECT country, year, gdp_growth, inflation,
           avg(gdp_growth) OVER (PARTITION BY year) AS global_avg_gdp_growth,
           avg(inflation) OVER (PARTITION BY year) AS global_avg_inflation
    FROM {PANEL}
"""

RATIO_FEATURES = f"""
    WITH accounts AS (
        SELECT country, year, value AS current_account FROM {LATEST_VALID_OBSERVATIONS}
        WHERE metric = 'current_account'
    ), joined AS (
        SELECT *, nullif(gdp, 0) AS output, nullif(population, 0) AS heads,
               last_value(gov_debt / nullif(gdp, 0) IGNORE NULLS) OVER ({BY_YEAR}) AS padded
        FROM {PANEL} LEFT JOIN accounts USING (country, year)
    )
    SELECT country, year, exports - imports AS trade_balance, gov_debt / output AS debt_to_gdp,
           padded / nullif(lag(padded) OVER ({BY_YEAR}), 0) - 1 AS debt_to_gdp_growth,
           fdi / output AS fdi_to_gdp, gov_spending / output AS spending_to_gdp,
           investment / output AS investment_to_gdp, (exports + imports) / output AS trade_openness,
           current_account / output AS current_account_to_gdp,
           exports / heads AS exports_per_capita, imports / heads AS imports_per_capita,
           gov_debt / heads AS debt_per_capita, gov_spending / heads AS spending_per_capita
    FROM joined
"""

INTERACTION_AND_POWER_FEATURES = f"""
    SELECT country, year,
           {_finite_or_null("inflation * unemployment")} AS inflation_unemployment,
           {_finite_or_null("gdp * investment")} AS gdp_investment,
           {_finite_or_null("interest_rate * inflation")} AS interest_inflation,
           {_finite_or_null("gov_debt * interest_rate")} AS debt_interest,
           {_finite_or_null("gdp_per_capita * gdp_per_capita")} AS gdp_per_capita_squared,
           CASE WHEN inflation >= 0 THEN sqrt(inflation) END AS inflation_sqrt,
           CAST(year AS BIGINT) * year AS year_squared, year - 2000 AS years_since_2000
    FROM {PANEL}
"""

CRISIS_FLAGS = f"""
    SELECT country, year, CAST(year IN (2008, 2009) AS INTEGER) AS financial_crisis,
           CAST(year IN (2020, 2021) AS INTEGER) AS covid_crisis,
           CAST(year IN (2022, 2023) AS INTEGER) AS energy_crisis,
           financial_crisis + covid_crisis + energy_crisis AS total_crisis,
           total_crisis * gdp_growth AS crisis_impact, {IS_CRISIS_YEAR} AS is_crisis_year
    FROM {PANEL}
"""

INFLATION_LEVELS = f"""
    SELECT country, year, inflation,
           CASE WHEN inflation <= 2 THEN 'Low' WHEN inflation <= 5 THEN 'Normal'
                WHEN inflation <= 10 THEN 'High' WHEN inflation > 10 THEN 'Extreme'
           END AS inflation_level,
           CASE inflation_level WHEN 'Low' THEN 0 WHEN 'Normal' THEN 1 WHEN 'High' THEN 2
                WHEN 'Extreme' THEN 3 END AS level_order
    FROM {PANEL}
"""

LOG_TRANSFORMS = f"""
    SELECT country, year, metric, CASE WHEN value > 0 THEN ln(value) END AS log_value,
           CASE WHEN value > -1 THEN ln(1 + value) END AS log1p_value,
           sign(value) * ln(1 + abs(value)) AS signed_log
    FROM {CELLS}
"""
