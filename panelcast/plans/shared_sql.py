"""DuckDB subqueries and expressions shared by the other ``*_sql`` modules.

Years and thresholds are deliberately hard-coded so that mistakes in a job's constants are caught.
"""

from collections.abc import Iterable

from panelcast.columns import METRICS


def render_each(
    template: str, names: Iterable[str] = METRICS, separator: str = ", "
) -> str:
    """Substitute each name for ``{m}`` in the template and join the results."""
    return separator.join(template.replace("{m}", name) for name in names)


def strip_whitespace(text: str) -> str:
    """Build an expression that strips leading and trailing whitespace from ``text``."""
    return rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def parse_year(text: str) -> str:
    """Build an expression that parses a digit string as an integer, or null if invalid."""
    digits = strip_whitespace(text)
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]+') THEN try_cast({digits} AS INTEGER) END"


DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_number(text: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if invalid."""
    number = f"try_cast({strip_whitespace(text)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({strip_whitespace(text)}, '{DECIMAL_PATTERN}')"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


def explode_records(responses: str) -> str:
    """Build a subquery that explodes responses into one row per ``record``, with ``record_no``."""
    return f"""(
        SELECT * EXCLUDE (body, list), unnest(list) AS record,
               CAST(generate_subscripts(list, 1) AS INTEGER) AS record_no
        FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[1][*]') END AS list
              FROM {responses})
    )"""


def parse_records(responses: str) -> str:
    """Extend ``explode_records`` with parsed ``year`` and ``value`` columns; either may be null."""
    return f"""(
        SELECT *, {parse_year("(record ->> '$.date')")} AS year,
               {parse_number("(record ->> '$.value')")} AS value
        FROM {explode_records(responses)}
    )"""


def unpivot_panel(panel: str, metrics: Iterable[str] = METRICS) -> str:
    """Build a subquery that unpivots the panel into ``metric`` and ``value``, keeping nulls."""
    columns = render_each("{m}", metrics)
    return f"(SELECT * FROM {panel} UNPIVOT INCLUDE NULLS (value FOR metric IN ({columns})))"


def with_interpolation(
    long_panel: str, partition_by: str = "country", place: str | None = None
) -> str:
    """Add the previous and next non-null values (``a``, ``b``) and their interpolation, ``line``."""
    window_spec = f"PARTITION BY {partition_by}, metric ORDER BY year"
    return f"""(
        SELECT *, a + (b - a) * (t - s) / (u - s) AS line
        FROM (
            SELECT *,
                   lag(value IGNORE NULLS) OVER w AS a,
                   lead(value IGNORE NULLS) OVER w AS b,
                   lag(CASE WHEN value IS NOT NULL THEN t END IGNORE NULLS) OVER w AS s,
                   lead(CASE WHEN value IS NOT NULL THEN t END IGNORE NULLS) OVER w AS u
            FROM (SELECT *, {place or f"row_number() OVER ({window_spec})"} AS t FROM {long_panel})
            WINDOW w AS ({window_spec})
        )
    )"""


def wide(value: str, metrics: Iterable[str] = METRICS) -> str:
    """Build aggregate expressions that pivot long-format rows into one mean column per metric."""
    return render_each(f"avg({value}) FILTER (metric = '{{m}}') AS {{m}}", metrics)


def rolling(
    aggregate: str, column: str, max_lag: int, min_lag: int, needed: int | None = None
) -> str:
    """Build a per-country rolling aggregate over lags ``max_lag`` to ``min_lag``, inclusive.

    The result is null unless at least ``needed`` values (by default, all) are non-null.
    """
    lags = [
        f"lag({column}, {offset}) OVER ({BY_YEAR})"
        for offset in range(max_lag, min_lag - 1, -1)
    ]
    values = f"[{', '.join(lags)}]"
    has_min_periods = f"list_count({values}) >= {needed or len(lags)}"
    return f"CASE WHEN {has_min_periods} THEN list_{aggregate}({values}) END"


def shock_threshold(
    column: str, max_lag: int = 5, min_lag: int = 1, needed: int | None = None
) -> str:
    """Build an expression for the ``rolling`` mean plus two sample standard deviations."""
    rolling_args = (column, max_lag, min_lag, needed)
    return f"({rolling('avg', *rolling_args)} + 2 * {rolling('stddev_samp', *rolling_args)})"


BY_YEAR = "PARTITION BY country ORDER BY year"

SPLIT_AT_2018 = "CASE WHEN year <= 2018 THEN 'train' ELSE 'test' END"
SPLIT_AT_2015 = "CASE WHEN year <= 2015 THEN 'train' ELSE 'test' END"
SPLIT_TRAIN_VAL_TEST = (
    "CASE WHEN year <= 2015 THEN 'train' WHEN year <= 2018 THEN 'val' ELSE 'test' END"
)

PANEL = f"""(
    SELECT country, year, {render_each("CASE WHEN isfinite({m}) THEN {m} END AS {m}")} FROM country_panel
)"""

CELLS = unpivot_panel(PANEL)

IS_COMPLETE = render_each("{m} IS NOT NULL", separator=" AND ")

COMPLETE_ROWS = f"(SELECT * FROM {PANEL} WHERE {IS_COMPLETE})"

SIGNED_LOG_ROWS = f"""(
    SELECT country, year, {render_each("sign({m}) * ln(1 + abs({m})) AS {m}")} FROM {COMPLETE_ROWS}
)"""

MERGED_PANEL = f"""(
    SELECT * FROM {PANEL} JOIN (
        SELECT country, year, avg(exchange_rate) FILTER (isfinite(exchange_rate)) AS exchange_rate
        FROM exchange_rates GROUP BY country, year
    ) USING (country, year)
)"""

LATEST_VALID_OBSERVATIONS = """(
    SELECT * FROM observations WHERE isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY country, year, metric ORDER BY fetched_at DESC, obs_id DESC) = 1
)"""

CANONICAL_COUNTRY_NAMES = """(
    SELECT country_code, arg_min(country, entry_id) AS first_name FROM countries GROUP BY ALL
)"""
