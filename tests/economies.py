"""Synthetic economies regular enough to forecast, with a few missing values, zeros and outliers."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd

from panelcast.sources import tables
from panelcast.sources.panel import MERGED_METRICS
from tests.support import timestamp_at_hour, append_parquet_file

# Most series cover every year; the rest are too short or start after the training period.
FIRST_YEARS = [1980] * 36 + [2013, 2016, 2019, 2023]


def write_synthetic_economies(data_dir: Path) -> None:
    """Write the panel, the exchange rates and the API responses from which both can be ingested."""
    rng = np.random.default_rng(11)
    panel = pd.concat(
        _simulate_economy(rng, first_year).assign(
            country=f"Land {i}", country_code=f"L{i}"
        )
        for i, first_year in enumerate(FIRST_YEARS)
    )
    append_parquet_file(data_dir, tables.COUNTRY_PANEL, panel)
    append_parquet_file(
        data_dir, tables.EXCHANGE_RATES, panel[np.isfinite(panel.exchange_rate)]
    )

    countries = panel.drop_duplicates("country")
    append_parquet_file(
        data_dir, tables.COUNTRIES, countries.assign(entry_id=range(len(countries)))
    )
    indicators = [
        {"indicator_code": m, "metric": m, "source": "main"} for m in MERGED_METRICS
    ]
    append_parquet_file(data_dir, tables.INDICATORS, indicators)

    responses = pd.DataFrame(
        {
            "country_code": code,
            "indicator_code": metric,
            "body": _make_response_body(rows.year, rows[metric]),
        }
        for code, rows in panel.groupby("country_code")
        for metric in MERGED_METRICS
    )
    ok_responses = responses.assign(
        response_id=responses.index, fetched_at=timestamp_at_hour(0), http_status=200
    )
    append_parquet_file(data_dir, tables.INDICATOR_RESPONSES, ok_responses)


def _simulate_economy(rng, first_year):
    years = np.arange(first_year, 2026)

    def random_walk(low, high, volatility=0.03):
        return rng.uniform(low, high) * np.exp(
            rng.normal(0, volatility, len(years)).cumsum()
        )

    growth = rng.normal(3, 1.5, len(years)) - 6 * np.isin(years, [1991, 2009, 2020])
    gdp = 10 ** rng.uniform(9, 12) * np.cumprod(1 + growth / 100)
    population = random_walk(1e6, 5e7, volatility=0.005)
    gdp_share_metrics = ["exports", "imports", "investment", "gov_spending"]
    rate_metrics = [
        "inflation",
        "interest_rate",
        "unemployment",
        "gov_debt",
        "life_expectancy",
    ]
    df = pd.DataFrame(
        {"gdp": gdp, "gdp_growth": growth, "population": population}
        | {
            "gdp_per_capita": gdp / population,
            "fdi": gdp * rng.normal(0.02, 0.02, len(years)),
        }
        | {metric: gdp * random_walk(0.15, 0.35) for metric in gdp_share_metrics}
        | {metric: random_walk(2, 12, volatility=0.1) for metric in rate_metrics}
    )
    for factor in rng.choice([math.nan, math.nan, math.inf, 0, 6], len(years) // 15):
        df.iloc[rng.integers(len(years)), rng.integers(df.shape[1])] *= factor
    return df.assign(year=years, exchange_rate=random_walk(1, 90))


def _make_response_body(years, values):
    records = [
        {"date": str(year), "value": value if math.isfinite(value) else None}
        for year, value in zip(years, values)
    ]
    return json.dumps([{"page": 1}, records])
