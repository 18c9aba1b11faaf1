"""Parse the daily price feed: semicolon-delimited records mixed with header, title and notice lines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, size, split

from fundloom.functions import cells
from fundloom.operators.columns import prevent_filter_pushdown

DATE_FORMATS = ("d-MMM-yyyy",)

# Parser for each record field, in the order the fields appear in a line.
_FIELD_PARSERS = {
    "scheme_code": cells.whole_number,
    "isin_growth_or_div_payout": cells.stripped,
    "isin_div_reinvestment": cells.stripped,
    "scheme_name": cells.stripped,
    "net_asset_value": cells.number,
    "date": cells.formatted_date,
}
_HEADER_PREFIX = "Scheme Code"


def is_record() -> Column:
    """Return a predicate that is true when `line_text` has the expected field count and is not a header."""
    fields = split("line_text", ";", -1)
    return (size(fields) == len(_FIELD_PARSERS)) & ~col("line_text").rlike(
        rf"(?U)^\s*+{_HEADER_PREFIX}\s*+;"
    )


def parse_feed_records(
    lines_df: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse each record line into a typed row; unparseable values become null. Supports streaming DataFrames."""
    parsers = _FIELD_PARSERS | {
        "date": partial(cells.formatted_date, formats=date_formats)
    }
    return (
        lines_df.filter(is_record())
        .select("row_no", split("line_text", ";", -1).alias("fields"))
        .select(
            "row_no",
            *(get("fields", index).alias(name) for index, name in enumerate(parsers)),
        )
        .withColumns({name: parse(name) for name, parse in parsers.items()})
    )


def validate_feed_records(lines_df: DataFrame) -> DataFrame:
    """Parse the feed and add `is_valid`, which is true for records with a scheme code, a date and a positive price."""
    records_df = prevent_filter_pushdown(
        parse_feed_records(lines_df), ["scheme_code", "date", "net_asset_value"]
    )
    is_valid = "scheme_code IS NOT NULL AND date IS NOT NULL AND coalesce(net_asset_value > 0, false)"
    return records_df.withColumn("is_valid", expr(is_valid))
