"""Parsers that convert raw string columns to typed values. Unparseable values become null.

Each parser takes a column name and builds a single SQL expression from built-in functions, so it
supports codegen, is cheap to plan for wide tables and never throws under ANSI mode. Keep them short:
the JVM does not JIT-compile generated methods larger than 8,000 bytes.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, try_to_date, when

# Strings that CSV producers use to represent null.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Markers treated as null even when padded with whitespace.
PADDED_MARKERS = ("nan", "NaN", "None")

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR_1678_TO_2261_PATTERN = (
    r"(?:2[01][0-9][0-9]|1[7-9][0-9][0-9]|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
)
_TIME_OF_DAY_PATTERN = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_DATE_FIELD_PATTERNS = {
    "yyyy": f"(?<year>{_YEAR_1678_TO_2261_PATTERN})",
    "MMM": "(?<month>[A-Za-z]{3})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}

# Formats accepted by `iso_date`.
ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces in a file header are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_read(name: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    col_sql = quoted(name)
    return expr(
        f"CASE WHEN {col_sql} NOT IN {_sql_in_list(MISSING_MARKERS)} THEN {col_sql} END"
    )


def stripped(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would miss tabs and non-breaking spaces."""
    col_sql = quoted(name)
    return expr(
        f"CASE WHEN {_is_unpadded_sql(col_sql)} THEN {col_sql} ELSE {_trim_sql(col_sql)} END"
    )


def tidied(name: str) -> Column:
    """Replace missing-value markers with null, then trim. A padded `NA` or whitespace-only value stays non-null."""
    col_sql = quoted(name)
    return expr(
        rf"""CASE WHEN {col_sql} IN {_sql_in_list(MISSING_MARKERS)} THEN NULL
                  WHEN {_is_unpadded_sql(col_sql)} THEN {col_sql}
                  WHEN {col_sql} NOT RLIKE r'(?U)^\s*+(?:{"|".join(PADDED_MARKERS)})\s*+\z' THEN {_trim_sql(col_sql)} END"""
    )


def number(name: str) -> Column:
    """Parse a finite double in decimal or scientific notation; `1,250`, `12d`, `NaN` and `inf` become null."""
    double_sql = f"try_cast({_extract_or_null_sql(name, _NUMBER_PATTERN)} AS DOUBLE)"
    return expr(
        f"nullif(nullif({double_sql}, double('Infinity')), double('-Infinity'))"
    )


def whole_number(name: str) -> Column:
    """Parse a 64-bit integer, truncating toward zero, so `12.0` and `12.7` both give 12."""
    col_sql = quoted(name)
    match_sql = _extract_or_empty_sql(name, _NUMBER_PATTERN)
    return expr(
        rf"""CASE WHEN {col_sql} RLIKE r'^[0-9]{{1,18}}\z' THEN cast({col_sql} AS BIGINT)
                  WHEN abs(try_cast({match_sql} AS DOUBLE)) < 1 THEN 0
                  ELSE try_cast(try_cast({match_sql} AS DECIMAL(38, 18)) AS BIGINT) END"""
    )


def iso_date(name: str) -> Column:
    """Parse a `yyyy-MM-dd` date, dropping any trailing time of day."""
    match_sql = _extract_or_null_sql(
        name,
        _YEAR_1678_TO_2261_PATTERN + "-[0-9][0-9]-[0-9][0-9]",
        ignored=_TIME_OF_DAY_PATTERN,
    )
    return expr(f"try_cast({match_sql} AS DATE)")


def iso_month(name: str) -> Column:
    """Parse a `yyyy-MM` value as the first day of that month."""
    match_sql = _extract_or_null_sql(name, _YEAR_1678_TO_2261_PATTERN + "-[0-9][0-9]")
    return expr(f"try_cast({match_sql} AS DATE)")


def day_first_date(name: str) -> Column:
    """Parse a `d-M-yyyy` date."""
    match_sql = _extract_or_null_sql(
        name, "[0-9]{1,2}-[0-9]{1,2}-" + _YEAR_1678_TO_2261_PATTERN
    )
    return expr(f"try_cast(array_join(reverse(split({match_sql}, '-')), '-') AS DATE)")


def formatted_date(name: str, formats: Sequence[str]) -> Column:
    """Parse a date with the first of `formats` that accepts the full value; a time of day is validated and dropped.

    A format consists of `yyyy`, `MM`, `M`, `MMM` (English, case-insensitive), `dd`, `d`, `HH`, `mm`, `ss`
    and separators. Only `M` and `d` may omit the leading zero.
    """
    return coalesce(
        *(_parse_date(col(quoted(name)), date_format) for date_format in formats)
    )


def _parse_date(column: Column, date_format: str) -> Column:
    tokens = [
        match[0] for match in re.finditer(r"([A-Za-z])\1*|.", date_format, re.DOTALL)
    ]
    fields = [token for token in tokens if token.isalpha() and token != "T"]
    if not set(fields) <= _DATE_FIELD_PATTERNS.keys() or sorted(
        field[0] for field in fields if field[0] in "yMd"
    ) != [*"Mdy"]:
        raise ValueError(
            f"Date format {date_format!r} needs one year, month and day, and only {', '.join(_DATE_FIELD_PATTERNS)}"
        )
    pattern = rf"(?U)^\s*+{''.join(_DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)}\s*+\z"
    ymd_string = when(
        column.rlike(pattern),
        regexp_replace(column, pattern, "${year}-${month}-${day}"),
    )
    return (
        try_to_date(ymd_string, "yyyy-MMM-d")
        if "MMM" in tokens
        else ymd_string.try_cast("date")
    )


def _sql_in_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def _trim_sql(col_sql: str) -> str:
    return rf"regexp_replace({col_sql}, r'(?U)^\s++|(?<!\s)\s++\z', '')"


def _is_unpadded_sql(col_sql: str) -> str:
    """Build a check that both ends are visible ASCII, so most values can skip the much slower regex trim."""
    last_byte = f"substring(binary({col_sql}), -1)"
    return f"{col_sql} >= '!' AND {col_sql} <= '~' AND {last_byte} >= binary('!') AND {last_byte} <= binary('~')"


def _extract_or_empty_sql(name: str, pattern: str, ignored: str = "") -> str:
    """Build SQL that returns the trimmed value if it fully matches `pattern`, otherwise an empty string."""
    return rf"regexp_extract({quoted(name)}, r'(?U)^\s*+({pattern}){ignored}\s*+\z', 1)"


def _extract_or_null_sql(name: str, pattern: str, ignored: str = "") -> str:
    """Like `_extract_or_empty_sql`, but null on a mismatch, since failed casts are much slower than successful ones."""
    return f"nullif({_extract_or_empty_sql(name, pattern, ignored)}, '')"
