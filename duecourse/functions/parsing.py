"""Parse CSV lines into cells, numbers and timestamps. Malformed input yields null."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values treated as null. These match the default NA values of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Supported date formats. Each may be followed by a time of day.
DATE_FORMATS = {
    "iso": r"(?<year>\d{4})-(?<month>\d\d)-(?<day>\d\d)",
    "year_first": r"(?<year>\d{4})/(?<month>\d\d?)/(?<day>\d\d?)",
    "month_first": r"(?<month>0?[1-9]|1[0-2])/(?<day>\d\d?)/(?<year>\d{4})",
    "day_first": r"(?<day>\d\d?)/(?<month>0?[1-9]|1[0-2])/(?<year>\d{4})",
    "day_name": r"(?<day>\d\d?) (?<name>[A-Za-z]{3}) (?<year>\d{4})",
    "name_day": r"(?<name>[A-Za-z]{3}) (?<day>\d\d?), (?<year>\d{4})",
    "compact": r"(?<year>\d{4})(?<month>\d\d)(?<day>\d\d)",
}

# Format precedence for ambiguous dates: 05/03/2024 is May 3 (month first) or March 5 (day first).
MONTH_FIRST_FORMATS = tuple(DATE_FORMATS)
DAY_FIRST_FORMATS = ("day_first", *(fmt for fmt in DATE_FORMATS if fmt != "day_first"))

_TIME_REGEX = r"(?<clock>(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)?)"
_GROUP_NAME_REGEX = re.compile(r"\?<(\w+)>")
_PATTERN_TOKEN_REGEX = re.compile(
    r"'(?P<quoted>[^']*)'|(?P<field>[A-Za-z])(?P=field)*|."
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long notes.
_CSV_FIELD_REGEX = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_DECIMAL_REGEX = r"\A *[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"
_INTEGER_REGEX = r"\A *[+-]?\d++(?:\.0*+)? *\z"


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null if its quoting is malformed.

    Quoting is malformed when an opening quote is never closed or text follows a closing quote.
    Backslashes, and quotes inside an unquoted cell, are treated as literal characters.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_REGEX}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_REGEX}(?:,{_CSV_FIELD_REGEX})*+\z"),
        F.transform(raw_cells, _unquote),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the last cell has an unclosed quote and all earlier cells are well formed."""
    return line.rlike(rf'\A(?:{_CSV_FIELD_REGEX},)*+"[^"]*+(?:""[^"]*+)*+\z')


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def unless_missing(cell: Column) -> Column:
    """Return the cell, or null if it exactly matches one of ``MISSING_TOKENS``."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent. ``inf`` and ``1,200`` yield null."""
    value = F.when(text.rlike(_DECIMAL_REGEX), text.cast("double"))
    return _bind_once(value, lambda parsed: F.when(F.abs(parsed) < math.inf, parsed))


def parse_long(text: Column) -> Column:
    """Parse an integral decimal, such as ``7``, ``7.0`` or ``7e2``, as an exact 64-bit integer."""
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_REGEX, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    integer_places = F.length(integer_part) + F.when(exponent == "", 0).otherwise(
        exponent.try_cast("short")
    )
    return F.when(
        text.rlike(_INTEGER_REGEX), F.substring_index(text, ".", 1).try_cast("long")
    ).when(
        text.rlike(_DECIMAL_REGEX)
        & (num_digits <= F.greatest(integer_places, F.lit(0))),
        text.try_cast("decimal(20,0)").try_cast("long"),
    )


def parse_time(text: Column, forms: Sequence[str] = MONTH_FIRST_FORMATS) -> Column:
    """Parse a timestamp using the first matching format. The time of day defaults to midnight.

    Each entry in ``forms`` is a ``DATE_FORMATS`` key or a Spark datetime pattern without a time
    zone, such as ``MMMM d, yyyy``. Patterns are tried after all named formats.
    """
    names, patterns = _split_formats_by_kind(forms)
    candidates = [_parse_named_formats(text, names)] if names else []
    return F.coalesce(
        *candidates, *(_parse_with_pattern(text, pattern) for pattern in patterns)
    )


def _split_formats_by_kind(forms: Sequence[str]) -> tuple[list[str], list[str]]:
    names = [fmt for fmt in forms if fmt in DATE_FORMATS]
    return names, [fmt for fmt in forms if fmt not in names]


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse the text as UTC so the result does not depend on the session time zone.

    Each failed parse throws an exception internally, which is slow, so the text is prefiltered with
    a regex derived from the pattern. The regex requires a month from 1 to 12, which rules out most
    day-first dates when the pattern is month-first.
    """

    def token_to_regex(token: re.Match) -> str:
        if token[0] in ("M", "MM"):
            return r"0*(?:[1-9]|1[0-2])"
        if token["field"]:
            return r"\p{L}+" if re.fullmatch("[ML]{3,}|[aEG]+", token[0]) else r"\d+"
        return {"[": "(?:", "]": ")?"}.get(token[0]) or re.escape(
            token["quoted"] or token[0][0]
        )

    matched_text = F.when(
        text.rlike(rf"(?i)\A *{_PATTERN_TOKEN_REGEX.sub(token_to_regex, pattern)} *\z"),
        text,
    )
    instant = F.try_to_timestamp(
        F.concat(F.trim(matched_text), F.lit("|Z")), F.lit(f"{pattern}|X")
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def _parse_named_formats(text: Column, forms: Sequence[str]) -> Column:
    """Normalize the text to ISO with one regex over all formats, then cast it without a time zone.

    Capture groups of non-matching formats are empty, so they add nothing to the replacement.
    """
    alternatives = "|".join(DATE_FORMATS[fmt] for fmt in forms)
    pattern = rf"\A(?: *(?:{alternatives}){_TIME_REGEX} *|(?s:.*))\z"
    group_refs = dict.fromkeys(["name", "year", "month", "day", "clock"], "")
    for group_index, group_name in enumerate(
        _GROUP_NAME_REGEX.findall(pattern), start=1
    ):
        group_refs[group_name] += f"${group_index}"
    replacement = "{name}{year}-{month}-{day}{clock}".format(**group_refs)
    return _bind_once(
        F.regexp_replace(text, _GROUP_NAME_REGEX.sub("", pattern), replacement),
        _parse_iso,
    )


def _parse_iso(text: Column) -> Column:
    """Cast ``2024-3-25``, or the month-name-prefixed ``Mar2024--25``, to ``timestamp_ntz``."""
    month = F.find_in_set(F.lower(text.substr(1, 3)), F.lit(",".join(MONTH_NAMES)))
    numeric_date = F.concat(
        text.substr(4, 5), month.cast("string"), F.substr(text, F.lit(9))
    )
    timestamp = (
        F.when(text >= "A", numeric_date)
        .when(text != "--", text)
        .try_cast("timestamp_ntz")
    )
    return _bind_once(timestamp, lambda parsed: F.when(F.year(parsed) > 0, parsed))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def date_form(text: Column, forms: Sequence[str] = MONTH_FIRST_FORMATS) -> Column:
    """Return the format that ``parse_time`` uses for the text, or null if parsing fails."""
    names, patterns = _split_formats_by_kind(forms)
    matches = [
        F.when(text.rlike(rf"\A *{DATE_FORMATS[name]}{_TIME_REGEX} *\z"), name)
        for name in names
    ]
    matches += [
        F.when(_parse_with_pattern(text, pattern).isNotNull(), pattern)
        for pattern in patterns
    ]
    return F.when(parse_time(text, forms).isNotNull(), F.coalesce(*matches))


def get_type_parser(
    data_type: str, forms: Sequence[str] = MONTH_FIRST_FORMATS
) -> Callable[[Column], Column]:
    """Return the function that parses a string column into the given Spark SQL type."""
    return {
        "string": lambda text: text,
        "bigint": parse_long,
        "double": parse_double,
        "timestamp_ntz": lambda text: parse_time(text, forms),
    }[data_type]
