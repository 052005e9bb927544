"""The feature catalogue: every derived column, defined once by its inputs and its formula."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    get,
    lit,
    ln,
    sqrt,
    stddev_samp,
    try_divide,
)

from panelcast.functions import series
from panelcast.functions.scalars import finite, flag, right_closed_bin
from panelcast.functions.series import BY_COUNTRY
from panelcast.operators.joins import lookup_join
from panelcast.operators.ordering import with_ranks
from panelcast.operators.reshape import map_columns

# Inclusive year ranges of the three recent global crises.
FINANCIAL_CRISIS = (2008, 2009)
COVID_CRISIS = (2020, 2021)
ENERGY_CRISIS = (2022, 2023)

# Years of global recession or financial crisis since 1980.
CRISIS_YEARS = (1980, 1981, 1982, 1990, 1991, 1997, 1998, 2001, 2008, 2009, 2020)

# Inflation bin labels, and the inclusive upper bounds (in per cent) of the first three bins.
INFLATION_LEVELS = ("Low", "Normal", "High", "Extreme")
INFLATION_LEVEL_EDGES = (2, 5, 10)


class Feature:
    """A column that ``formula`` computes from ``inputs``, which are columns or other features."""

    def __init__(
        self, formula: Callable[..., Column], *inputs: str, windowed: bool = False
    ):
        self.formula = formula
        self.inputs = inputs
        self.windowed = windowed

    def expression(self) -> Column:
        """Build the column expression for a DataFrame that contains the feature's inputs."""
        return self.formula(*map(col, self.inputs))


def _window_feature(
    window_func: Callable[..., Column], column: str, **options
) -> Feature:
    return Feature(
        lambda x: window_func(x, BY_COUNTRY.oldest_first(), **options),
        column,
        windowed=True,
    )


def _rolling_feature(
    agg_func: Callable[[Column], Column], column: str, size: int, **options
) -> Feature:
    return _window_feature(
        partial(series.rolling, agg_func), column, size=size, **options
    )


def _null_tolerant_volatility(x: Column, over: WindowSpec) -> Column:
    """Return the sample stddev of the previous five rows, or 0 if fewer than two are non-null."""
    stddev = series.rolling(stddev_samp, x, over, 5, lagged=True, min_values=2)
    return coalesce(stddev, lit(0.0))


def _year_range_feature(year_range: tuple[int, int]) -> Feature:
    return Feature(lambda year: flag(year.between(*year_range)), "year")


# Features computed from a single country's data.
COUNTRY_FEATURES = {
    # Ratios
    "trade_balance": Feature(operator.sub, "exports", "imports"),
    "trade_to_gdp": Feature(try_divide, "trade_balance", "gdp"),
    "trade_openness": Feature(
        lambda exports, imports, gdp: try_divide(exports + imports, gdp),
        "exports",
        "imports",
        "gdp",
    ),
    "investment_to_gdp": Feature(try_divide, "investment", "gdp"),
    "debt_to_gdp": Feature(try_divide, "gov_debt", "gdp"),
    "fdi_to_gdp": Feature(try_divide, "fdi", "gdp"),
    "spending_to_gdp": Feature(try_divide, "gov_spending", "gdp"),
    "current_account_to_gdp": Feature(try_divide, "current_account", "gdp"),
    "exports_per_capita": Feature(try_divide, "exports", "population"),
    "imports_per_capita": Feature(try_divide, "imports", "population"),
    "debt_per_capita": Feature(try_divide, "gov_debt", "population"),
    "spending_per_capita": Feature(try_divide, "gov_spending", "population"),
    # Products, powers and logarithms
    "inflation_unemployment": Feature(operator.mul, "inflation", "unemployment"),
    "gdp_investment": Feature(operator.mul, "gdp", "investment"),
    "interest_inflation": Feature(operator.mul, "interest_rate", "inflation"),
    "debt_interest": Feature(operator.mul, "gov_debt", "interest_rate"),
    "gdp_per_capita_squared": Feature(lambda x: x * x, "gdp_per_capita"),
    "inflation_sqrt": Feature(sqrt, "inflation"),
    "log_gdp": Feature(ln, "gdp"),
    "log_population": Feature(ln, "population"),
    "level_order": Feature(
        lambda x: right_closed_bin(x, INFLATION_LEVEL_EDGES), "inflation"
    ),
    "inflation_level": Feature(
        lambda n: get(lit(list(INFLATION_LEVELS)), n), "level_order"
    ),
    # Calendar features
    "year_squared": Feature(lambda year: year.cast("bigint") * year, "year"),
    "years_since_2000": Feature(lambda year: year - 2000, "year"),
    "financial_crisis": _year_range_feature(FINANCIAL_CRISIS),
    "covid_crisis": _year_range_feature(COVID_CRISIS),
    "energy_crisis": _year_range_feature(ENERGY_CRISIS),
    "total_crisis": Feature(
        lambda *flags: sum(flags), "financial_crisis", "covid_crisis", "energy_crisis"
    ),
    "crisis_impact": Feature(operator.mul, "total_crisis", "gdp_growth"),
    "is_crisis_year": Feature(lambda year: flag(year.isin(*CRISIS_YEARS)), "year"),
    # Lags and absolute changes
    "previous_year": _window_feature(series.previous, "year"),
    "gdp_lag1": _window_feature(series.previous, "gdp"),
    "inflation_lag1": _window_feature(series.previous, "inflation"),
    "unemployment_lag1": _window_feature(series.previous, "unemployment"),
    "gdp_change": Feature(operator.sub, "gdp", "gdp_lag1"),
    "inflation_change": Feature(operator.sub, "inflation", "inflation_lag1"),
    "unemployment_change": Feature(operator.sub, "unemployment", "unemployment_lag1"),
    # Relative changes
    "inflation_diff": _window_feature(series.padded_growth, "inflation"),
    "unemployment_diff": _window_feature(series.padded_growth, "unemployment"),
    "gdp_growth_calc": _window_feature(series.padded_growth, "gdp"),
    "population_growth": _window_feature(series.padded_growth, "population"),
    "investment_growth": _window_feature(series.padded_growth, "investment"),
    "debt_to_gdp_growth": _window_feature(series.padded_growth, "debt_to_gdp"),
    # Rolling statistics that include the current year
    "gdp_ma3": _rolling_feature(avg, "gdp", 3),
    "inflation_trend3": _rolling_feature(avg, "inflation", 3),
    "gdp_std3": _rolling_feature(stddev_samp, "gdp", 3),
    "inflation_std5": _rolling_feature(stddev_samp, "inflation", 5),
    "exchange_std5": _rolling_feature(stddev_samp, "exchange_rate", 5),
    "inclusive_limit": _window_feature(series.shock_limit, "inflation", lagged=False),
    # Lagged rolling statistics (prior years only)
    "inflation_ma3": _rolling_feature(avg, "inflation", 3, lagged=True),
    "inflation_volatility": _rolling_feature(stddev_samp, "inflation", 5, lagged=True),
    "exchange_volatility": _rolling_feature(
        stddev_samp, "exchange_rate", 5, lagged=True
    ),
    "inflation_volatility_loose": _window_feature(
        _null_tolerant_volatility, "inflation"
    ),
    "gdp_volatility_loose": _window_feature(_null_tolerant_volatility, "gdp_growth"),
    "prior_limit": _window_feature(series.shock_limit, "inflation"),
    "prior_limit_loose": _window_feature(series.shock_limit, "inflation", min_values=2),
    "inflation_shock": Feature(series.shock_flag, "inflation", "prior_limit"),
    "inflation_shock_loose": Feature(
        series.shock_flag, "inflation", "prior_limit_loose"
    ),
}

# Features computed across all countries in a year, mapped to their source columns.
WORLD_AVERAGES = {
    "global_avg_gdp_growth": "gdp_growth",
    "global_avg_inflation": "inflation",
}
WORLD_RANKS = {"gdp_rank": "gdp", "gdp_rank_desc": "gdp", "inflation_rank": "inflation"}

ALL_FEATURES = (*COUNTRY_FEATURES, *WORLD_AVERAGES, *WORLD_RANKS)


def _inputs(name: str) -> Sequence[str]:
    if name in COUNTRY_FEATURES:
        return COUNTRY_FEATURES[name].inputs
    source_column = (WORLD_AVERAGES | WORLD_RANKS).get(name)
    return [source_column] if source_column else []


def resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return ``names`` and their transitive dependencies in topological order."""
    ordered = {}
    for name in names:
        ordered |= dict.fromkeys([*resolve_dependencies(_inputs(name)), name])
    return list(ordered)


def with_features(panel: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append the named features to a panel. NaN and infinite results become null.

    All per-country window features share one shuffle and one sort.
    """
    if unknown := [name for name in names if name not in ALL_FEATURES]:
        raise ValueError(f"Unknown features: {', '.join(unknown)}")

    features_df = _with_world_features(panel, names)
    pending = {
        n: COUNTRY_FEATURES[n]
        for n in resolve_dependencies(names)
        if n in COUNTRY_FEATURES
    }
    while pending:
        ready = [
            name
            for name, feature in pending.items()
            if not pending.keys() & feature.inputs
        ]
        # Compute row-wise features first so that all window features can be added in one step.
        ready = [name for name in ready if not pending[name].windowed] or ready
        features_df = features_df.withColumns(
            {name: pending.pop(name).expression() for name in ready}
        )
        double_columns = [
            name
            for name, dtype in features_df.dtypes
            if name in ready and dtype == "double"
        ]
        features_df = map_columns(features_df, double_columns, finite)
    return features_df.select(*dict.fromkeys([*panel.columns, *names]))


def _with_world_features(panel: DataFrame, names: Sequence[str]) -> DataFrame:
    features_df = panel
    if rank_columns := sorted(
        {WORLD_RANKS[name] for name in names if name in WORLD_RANKS}
    ):
        features_df = with_ranks(panel, rank_columns)
    if mean_exprs := [
        avg(c).alias(name) for name, c in WORLD_AVERAGES.items() if name in names
    ]:
        features_df = lookup_join(
            features_df, panel.groupBy("year").agg(*mean_exprs), ["year"]
        )
    return features_df
