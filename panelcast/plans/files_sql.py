"""DuckDB SQL equivalents of the jobs in ``panelcast.plans.files``."""

from panelcast.plans.shared_sql import DECIMAL_PATTERN, PANEL, render_each

_NUMBER = f"(?:{DECIMAL_PATTERN.replace('(', '(?:')}|(?i:nan|inf|-inf))?"
_VALID_LINE_PATTERN = (
    '^("(?:[^"]|"")+"|[^",][^,]*),([0-9]{1,4}|"[0-9]{1,4}")'
    + render_each(f',({_NUMBER}|"{_NUMBER}")', separator="")
    + r"\r?$"
)
_AS_DOUBLE = """try_cast(trim(fields.{m}, '"') AS DOUBLE)"""

READ_PANEL_CSV = f"""
    SELECT file_name,
           CASE WHEN fields.country LIKE '"%' THEN replace(fields.country[2:-2], '""', '"')
                ELSE fields.country END AS country,
           try_cast(trim(fields.year, '"') AS INTEGER) AS year,
           {render_each(f"CASE WHEN isfinite({_AS_DOUBLE}) THEN {_AS_DOUBLE} END AS {{m}}")}
    FROM (SELECT file_name,
                 regexp_extract(line, '{_VALID_LINE_PATTERN}', ['country', 'year', {render_each("'{m}'")}]) AS fields
          FROM panel_csv_lines WHERE regexp_matches(line, '{_VALID_LINE_PATTERN}'))
"""

EXPORT_SORTED_CSV = f"""
    SELECT country, year, row_number() OVER (ORDER BY country, year) - 1 AS row_index, {render_each("{m}")}
    FROM {PANEL}
"""
