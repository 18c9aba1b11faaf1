"""DuckDB SQL reference implementations of the named queries, written for clarity rather than scale.

Each `.sql` file is a single SELECT over the raw tables, which must be registered as views of the same name.
A file may select from another file by name, and may apply the parser macros below to a column.
"""

import re
from importlib import resources

from fundloom.functions.cells import MISSING_MARKERS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def _date_parser_sql(pattern: str, text_expr: str, date_format: str) -> str:
    parsed = f"try_strptime({text_expr}, '{date_format}')"
    is_valid = f"regexp_full_match(strip(@), '{pattern}') AND year({parsed}) BETWEEN 1678 AND 2261"
    return f"if({is_valid}, {parsed}::DATE, NULL)"


# SQL template for each macro, with @ as the column placeholder. Macros are expanded in order,
# so each may only reference those defined after it.
_PARSER_MACROS = {
    "tidy": "if(strip(@) IN ('nan', 'NaN', 'None') OR as_read(@) IS NULL, NULL, strip(@))",
    "as_read": f"if(@::VARCHAR IN {MISSING_MARKERS}, NULL, @)",
    "whole_number": "if(number(@) IS NULL, NULL, try_cast(trunc(try_cast(strip(@) AS DECIMAL(38, 12))) AS BIGINT))",
    "number": f"if(regexp_full_match(strip(@), '{_NUMBER_PATTERN}') AND isfinite(to_double(@)), to_double(@), NULL)",
    "to_double": "try_cast(strip(@) AS DOUBLE)",
    "iso_date": _date_parser_sql(_ISO_DATE_PATTERN, "strip(@)[:10]", "%Y-%m-%d"),
    "iso_month": _date_parser_sql(r"\d{4}-\d\d", "strip(@)", "%Y-%m"),
    "day_first_date": _date_parser_sql(r"\d\d?-\d\d?-\d{4}", "strip(@)", "%d-%m-%Y"),
    "named_month_date": _date_parser_sql(
        r"\d\d?-[A-Za-z]{3}-\d{4}", "strip(@)", "%d-%b-%Y"
    ),
    "strip": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "scaled": "(exact(@) * 100000000)::HUGEINT",
    "exact": "(@::VARCHAR::DECIMAL(23, 8))",
}


def names() -> list[str]:
    """Return the sorted names of all SQL files, without the extension."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the self-contained SQL statement for the named file."""
    return expand(_read_sql_file(name))


def expand(query: str) -> str:
    """Make a SELECT self-contained by prepending its dependencies as CTEs and expanding parser macros."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"
        for name in _resolve_dependencies(query)
    )
    sql = f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query
    for macro, body in _PARSER_MACROS.items():
        sql = re.sub(
            rf"\b{macro}\(([\w.\[\]]+)\)",
            lambda match, body=body: body.replace("@", match[1]),
            sql,
        )
    return sql


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)).intersection(names())
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql_file(name)), name)
        )
    )
