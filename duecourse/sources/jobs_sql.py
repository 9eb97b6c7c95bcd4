"""The CSV loads stated in DuckDB SQL. Tests compare the two."""

from __future__ import annotations

from duecourse.functions.parsing import MISSING_TOKENS
from duecourse.schema import CONTACT_FIELDS, DUE_FIELDS, Columns

_CELL_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_TIME_PATTERN = r"[ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?$"

# Each date form with its shape and the format that reads it.
_DATE_FORMATS = {
    "iso": (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    "year_first": (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
    "month_first": (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    "day_first": (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    "day_name": (r"\d{1,2} [A-Za-z]{3} \d{4}", "%d %b %Y"),
    "name_day": (r"[A-Za-z]{3} \d{1,2}, \d{4}", "%b %d, %Y"),
    "compact": (r"\d{8}", "%Y%m%d"),
}


def _parse_date_sql(text: str, form: str) -> str:
    shape, layout = _DATE_FORMATS[form]
    day = f"regexp_replace(trim({text}, ' '), '{_TIME_PATTERN}', '')"
    return f"""CASE WHEN regexp_full_match({day}, '{shape}')
                     AND year(try_strptime({day}, '{layout}')) > 0
                    THEN try_strptime({day}, '{layout}')::DATE END"""


def detect_date_format(text: str) -> str:
    """The name of the first date form that reads the text."""
    cases = (
        f"WHEN {_parse_date_sql(text, form)} IS NOT NULL THEN '{form}'"
        for form in _DATE_FORMATS
    )
    return f"CASE WHEN {text} IS NULL THEN 'missing' {' '.join(cases)} ELSE 'unreadable' END"


def cast_cell(text: str, kind: str) -> str:
    """A cell's text as a value of that type, or null."""
    decimal = rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    exact = f"try_cast({text} AS DECIMAL(38, 18))"
    clock = f"substr(regexp_extract(trim({text}, ' '), '{_TIME_PATTERN}'), 2)"
    day = (
        f"coalesce({', '.join(_parse_date_sql(text, form) for form in _DATE_FORMATS)})"
    )
    return {
        "string": text,
        "double": f"CASE WHEN {decimal} THEN try_cast({text} AS DOUBLE) END",
        "bigint": f"CASE WHEN {decimal} AND {exact} % 1 = 0 THEN try_cast({exact} AS BIGINT) END",
        "timestamp_ntz": f"({day} + coalesce(nullif({clock}, ''), '0:00')::TIME)",
    }[kind]


def parsed_lines(lines: str, fields: Columns) -> str:
    """Every data line with whether it is ``loaded``, and each field's text unless missing."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    texts = (f"texts[list_position(names, '{name}')] AS {name}" for name in fields)
    return f"""(
    WITH split AS (
        SELECT *, regexp_full_match(line_text, '({_CELL_PATTERN})(,({_CELL_PATTERN}))*') AS well_quoted,
               [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                FOR cell IN regexp_extract_all(line_text || ',', '({_CELL_PATTERN}),', 1)] AS cells
        FROM {lines})
    SELECT line_id, file_name, well_quoted AND len(texts) <= len(names) AS loaded,
           {", ".join(texts)}
    FROM (SELECT *, [CASE WHEN cell NOT IN ({tokens}) THEN cell END FOR cell IN cells] AS texts
          FROM split WHERE line_no > 1 AND trim(line_text, ' ') <> '')
    JOIN (SELECT file_name, cells AS names FROM split WHERE line_no = 1) USING (file_name))"""


def loaded_rows(lines: str, fields: Columns, row_id: str = "line_id") -> str:
    """The typed rows of an export."""
    values = ", ".join(
        f"{cast_cell(name, kind)} AS {name}" for name, kind in fields.items()
    )
    return f"(SELECT line_id AS {row_id}, {values} FROM {parsed_lines(lines, fields)} WHERE loaded)"


DUE_CSV_LOAD_SQL = f"SELECT * FROM {loaded_rows('due_csv', DUE_FIELDS)}"

CONTACT_CSV_LOAD_SQL = f"SELECT * FROM {loaded_rows('contact_csv', CONTACT_FIELDS)}"
