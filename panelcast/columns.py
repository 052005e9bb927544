"""Panel column names. A panel has one row per country and year, and one column per metric."""

KEYS = ("country", "year")

METRICS = (
    "exports",
    "fdi",
    "gdp",
    "gdp_growth",
    "gdp_per_capita",
    "gov_debt",
    "gov_spending",
    "imports",
    "inflation",
    "interest_rate",
    "investment",
    "life_expectancy",
    "population",
    "unemployment",
)

FORECAST_TARGETS = ("gdp", "inflation", "unemployment")


def get_predictors(target: str) -> tuple[str, ...]:
    """Return all metrics except ``target``, which must be a known metric."""
    if target not in METRICS:
        raise ValueError(
            f"Unknown target {target!r}; the metrics are {', '.join(METRICS)}."
        )
    return tuple(metric for metric in METRICS if metric != target)


GDP_PREDICTORS = get_predictors("gdp")
