"""Small synthetic versions of every input table, with deliberately malformed and edge-case rows."""

import json
import math
from pathlib import Path

import numpy as np

from panelcast.columns import METRICS
from panelcast.sources import tables
from tests.support import timestamp_at_hour, append_parquet_file

# The last two sort differently by code point than by UTF-16 code unit.
NAMES = [
    "Aland",
    "aland",
    "Aland ",
    " Borea, Rep.",
    'Cyra "New"',
    "Doré",
    "Doré",
    "Ελλάρα",
    "#Hash\\land",
    "Two\nLines\r\nLand",
    "country",
    "",
    "Ａland",
    "\U0001d400land",
]
CODES = [f"C{i}" for i in range(len(NAMES))]

MAIN_METRICS = (*METRICS, "exchange_rate", "tax_revenue", "poverty_rate")
FISCAL_METRICS = (
    "gov_debt",
    "current_account",
    "interest_rate",
    "exchange_rate",
    "fiscal_balance",
)

INVALID_BODIES = [
    None,
    "",
    " \n\t",
    "null",
    "42",
    '"text"',
    "<html>busy</html>",
    '{"notice": "later"}',
    '{"data": null}',
    '{"data": [1, 2]}',
    '{"data": {"C1": {"2004": 1.5}',
    '[{"data": {"C1": {"2004": 1.5}}}]',
    "[]",
    '[{"page": 1}]',
    '[{"page": 1}, null]',
    '[{"page": 1}, []]',
    '[{"page": 1}, {"date": "2004", "value": 1}]',
    '[{"page": 1}, "[{\\"date\\": 2004, \\"value\\": 1}]"]',
    '[{"page": 1}, [{"date": "2004", "value": 1}',
    '[{"page": 1}, [{"date": "2004", "value": 1}]',
    '[{"page": 1}, [{"date": "2004", "value": 1}]] trailing',
    '[{"page": 1}, [{"date": "2004", "value": 1}]]]',
    "[{'page': 1}, [{'date': '2004', 'value': 1}]]",
]
EDGE_CASE_DATES = [
    1979,
    "1980",
    " 2004 ",
    "\t2005\n",
    "02006",
    2024,
    "2025",
    "2026",
    2007.5,
    "2019Q3",
]
EDGE_CASE_DATES += [
    "",
    None,
    "-2004",
    "99999999999999999999",
    "２００４",
    ["2004"],
    True,
]
EDGE_CASE_VALUES = [
    None,
    "12.5",
    "-.5e1",
    "+7.",
    0,
    "n/a",
    "1,204.5",
    "",
    "NaN",
    "Infinity",
    "1e999",
]
EDGE_CASE_VALUES += ["1d", "0x1p3", {"amount": 1}, [1], True, 12345678901234567890]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write each table as three Parquet files of shuffled rows, adding duplicates to log tables."""
    rng = np.random.default_rng(7)
    datasets = [
        (tables.COUNTRIES, _make_countries(), None),
        (tables.INDICATORS, _make_indicators(), None),
        (tables.COUNTRY_PANEL, _make_panel(rng), None),
        (tables.EXCHANGE_RATES, _make_rates(rng), None),
        (tables.PANEL_CSV_LINES, _make_csv_lines(), None),
        (tables.OBSERVATIONS, _make_observations(rng), "obs_id"),
        (tables.INDICATOR_RESPONSES, _make_indicator_responses(rng), "response_id"),
        (tables.BULK_RESPONSES, _make_bulk_responses(rng), "response_id"),
        (tables.FISCAL_RESPONSES, _make_fiscal_responses(rng), "response_id"),
        (tables.FORECAST_REQUESTS, _make_forecast_requests(), "request_id"),
    ]
    for table, rows, id_column in datasets:
        if id_column:
            for i, row in zip(rng.permutation(len(rows)), rows):
                timestamp = timestamp_at_hour(rng.integers(6) * 13)
                row.update(
                    {
                        id_column: i - 3,
                        "fetched_at": timestamp,
                        "requested_at": timestamp,
                    }
                )
            rows += rows[::7] + rows[:1] * 20
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        for part in range(3):
            append_parquet_file(data_dir, table, shuffled[part::3])


def _random_choice(rng, choices):
    return choices[rng.integers(len(choices))]


def _make_countries():
    entries = [*zip(NAMES[:-2], CODES), ("Second Name", "C0"), ("Never Fetched", "ZZ")]
    return [
        {"entry_id": i, "country": name, "country_code": code}
        for i, (name, code) in enumerate(entries)
    ]


def _make_indicators():
    return [
        {
            "indicator_code": f"{source}.{metric}",
            "metric": metric,
            "label": metric,
            "source": source,
            "required": source == "main" and metric != "tax_revenue",
        }
        for source, metrics in (("main", MAIN_METRICS), ("fiscal", FISCAL_METRICS))
        for metric in metrics
    ]


def _make_panel(rng):
    year_ranges = [
        (1978, 2027),
        (2019, 2025),
        (2018, 2018),
        (2012, 2015),
        (2014, 2018),
        (2013, 2018),
    ]
    rows = []
    for i, name in enumerate(NAMES):
        first_year, last_year = (
            year_ranges[i] if i < len(year_ranges) else (1990 + i, 2025)
        )
        gdp = 10 ** rng.uniform(7, 12)
        for year in range(first_year, last_year + 1):
            gdp *= rng.uniform(0.95, 1.12)
            row = {metric: gdp * rng.uniform(0.1, 0.4) for metric in METRICS} | {
                "country": name,
                "year": year,
                "gdp": gdp,
                "fdi": gdp * rng.normal(0, 0.02),
                "gdp_growth": round(rng.normal(2, 3), 1),
                "gdp_per_capita": rng.uniform(500, 50_000),
                "gov_debt": 40.0 if rng.random() < 0.9 else rng.uniform(10, 90),
                "inflation": _random_choice(
                    rng, [-1.0, -0.0, 2.0, 2.0, 5.0, 10.0, rng.normal(9, 20)]
                ),
                "interest_rate": round(rng.normal(3, 4)),
                "life_expectancy": 70.1,
                "unemployment": rng.uniform(2, 15),
            }
            if i == 6:
                row["inflation"] = 90.0 if year == 2010 else 0.1
            if i in (7, 8):
                row |= dict.fromkeys(
                    ["exports", "unemployment"] if i == 7 else ["population"]
                )
            if last_year - first_year > 10:
                for metric in rng.choice(METRICS, rng.poisson(0.35)):
                    finite_value = 70.1 if metric == "life_expectancy" else 0.0
                    row[metric] = _random_choice(
                        rng, [None, None, math.nan, math.inf, -math.inf, finite_value]
                    )
                if rng.random() < 0.08:
                    continue
            rows.append(row)
    return [*rows, {"country": "Nothing Known", "year": 2001}]


def _make_rates(rng):
    rows = [
        {
            "country": name,
            "country_code": "XX",
            "year": year,
            "exchange_rate": 3.3 if i % 3 == 0 else rng.uniform(0.5, 900),
        }
        for i, name in enumerate([*NAMES[:-1], "ALAND"])
        for year in ([2018] if i == 2 else range(1985, 2025))
    ]
    edge_case_rates = [math.nan, math.inf, 7.0, 1e15]
    revised = [
        row | {"exchange_rate": _random_choice(rng, edge_case_rates)}
        for row in rows[::23]
    ]
    return rows + rows[::11] + revised + rows[20:21] * 200


def _make_observations(rng):
    metrics = [*METRICS[1:], "current_account", "GDP", *["inflation"] * 6, *["gdp"] * 2]
    rows = [
        {
            "country": _random_choice(rng, [*NAMES[:8], "Newcomer"]),
            "year": int(rng.integers(2008, 2027)),
            "metric": _random_choice(rng, metrics),
            "value": _random_choice(
                rng, [None, math.nan, -math.inf, 40.0, *rng.lognormal(1, 1, 8)]
            ),
        }
        for _ in range(1500)
    ]
    hot_key = {"country": "Aland", "year": 2020, "metric": "gdp"}
    rows += [hot_key | {"value": rng.uniform(1e9, 2e9)} for _ in range(700)]
    rows.append(
        {"country": "Loner", "year": 1980, "metric": "poverty_rate", "value": None}
    )
    rows.append(
        {"country": "aland", "year": 2019, "metric": "life_expectancy", "value": 70.1}
    )
    return rows


def _make_response_body(rng, countries):
    records = []
    for country in countries:
        years = rng.integers(1998, 2026, 6)
        records += [
            {"country": country, "date": str(y), "value": rng.normal()} for y in years
        ]
        records += [
            {
                "country": country,
                "date": _random_choice(rng, EDGE_CASE_DATES),
                "value": 2.5,
            }
        ]
        records += [
            {
                "country": country,
                "date": "2010",
                "value": _random_choice(rng, EDGE_CASE_VALUES),
            }
        ]
    malformed_records = [
        None,
        5,
        "text",
        [1],
        {},
        {"date": "2011"},
        {"value": 1, "note": '"[x'},
    ]
    records.insert(2, _random_choice(rng, malformed_records))
    json_options = {
        "indent": _random_choice(rng, [None, 2]),
        "ensure_ascii": rng.random() < 0.5,
    }
    return json.dumps([{"page": 1}, records], **json_options)


def _make_response(rng, indicator_code, body):
    status = _random_choice(rng, [200] * 8 + [None, 404, 429, 503])
    return {"indicator_code": indicator_code, "http_status": status, "body": body}


def _make_indicator_responses(rng):
    rows = [
        _make_response(
            rng,
            f"main.{metric}",
            _make_response_body(rng, [{"id": code, "value": "Other"}]),
        )
        | {"country_code": code, "attempt": attempt}
        for code in [*CODES[:5], CODES[-1], "c0"]
        for metric in [*MAIN_METRICS[:-1], "uncatalogued"]
        for attempt in range(1, rng.integers(1, 5))
    ]
    return rows + [
        {
            "country_code": _random_choice(rng, CODES[3:9]),
            "indicator_code": _random_choice(
                rng, ["main.gdp", "main.exchange_rate", "fiscal.gov_debt"]
            ),
            "attempt": 1,
            "http_status": 200,
            "body": body,
        }
        for body in INVALID_BODIES
    ]


def _make_bulk_responses(rng):
    country_variants = [{"id": code, "value": name} for name, code in zip(NAMES, CODES)]
    country_variants += [
        {"id": "C0", "value": "Second Name"},
        {"id": "C1", "value": "Second Name"},
    ]
    country_variants += [{"id": "C2"}, {"id": None, "value": "Aland"}, "Aland", None]
    rows = [
        _make_response(
            rng, f"main.{metric}", _make_response_body(rng, country_variants[page::4])
        )
        | {"page": page}
        for metric in ("gdp", "inflation", "population", "tax_revenue", "exports")
        for page in (0, 1, 2, 3, 3)
    ]
    invalid_template = {"indicator_code": "main.gdp", "page": 9, "http_status": 200}
    return rows + [invalid_template | {"body": body} for body in INVALID_BODIES]


def _make_fiscal_responses(rng):
    rows = []
    for metric in [*FISCAL_METRICS[:-1], "uncatalogued"] * 4:
        series = [
            {str(y): rng.normal() for y in rng.integers(1998, 2027, 5)} for _ in "ab"
        ]
        series[0] |= {
            str(_random_choice(rng, EDGE_CASE_DATES)): 1.5,
            "2010": _random_choice(rng, EDGE_CASE_VALUES),
        }
        data = {_random_choice(rng, CODES[:3]): series[0], "c4": series[1]}
        data["C5"] = _random_choice(
            rng, [None, "withheld", '{"2004": 1}', [{"2004": 1}], {}, 3]
        )
        requested_codes = _random_choice(
            rng, [None, "C0,C1", " C1 ,\tC5,,C1, c4", "C4,XX,", "", " "]
        )
        response = _make_response(
            rng, f"fiscal.{metric}", json.dumps({"data": data, "edition": 1})
        )
        rows.append(response | {"requested_codes": requested_codes})
    invalid_template = {"indicator_code": "fiscal.fiscal_balance", "http_status": 200}
    return rows + [
        invalid_template | {"body": body, "requested_codes": "C1"}
        for body in INVALID_BODIES
    ]


def _make_csv_lines():
    metric_fields = ",1.5" * 13
    header = ",".join(["country", "year", *METRICS])
    names = [
        "Aland",
        '"Borea, Rep."',
        '"Cyra ""New"""',
        " padded ",
        'in"side',
        "country",
        '""""',
    ]
    names += ["", '""', '"open', '"shut"tight']
    years = ["7", '"2004"', "FY2004", "20045", "", " 2004", "-204"]
    values = [
        "",
        '""',
        '"2.5"',
        "NaN",
        "-INF",
        "+inf",
        "1.2E+09",
        "-.5",
        "1e999",
        "4.1%",
        "..",
    ]
    values += ['"1,204.5"', " 1", "1d", "Infinity", "1,2"]
    lines = [
        header,
        header + "\r",
        '"country","year"',
        "",
        "\r",
        " ",
        f"Short,2004{metric_fields}",
    ]
    lines += [f"{name},2004,1{metric_fields}" for name in [*names, "Aland"]]
    lines += [f"Aland,{year},1{metric_fields}\r" for year in years]
    lines += [f"Aland,2005{metric_fields},{value}" for value in values]
    return [
        {"line_id": i, "file_name": f"{i % 2}.csv", "line_no": i + 1, "line": line}
        for i, line in enumerate(lines)
    ]


def _make_forecast_requests():
    user_inputs = [
        None,
        "",
        " \t",
        "ALAND",
        "Alan",
        "C0",
        "Aland ",
        "\n Doré\t\r\n",
        "Borea, Rep.",
    ]
    return [
        {"country_text": text}
        for text in [*user_inputs, *NAMES[6:], "aland", *["Aland"] * 30]
    ]
