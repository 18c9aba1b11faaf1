"""Standardise the date format of prices, orders and feed records."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    lit,
    regexp_extract,
    struct,
    substring_index,
)

from fundloom.cleaning import DATE_COLUMNS
from fundloom.functions import cells
from fundloom.operators.columns import prevent_filter_pushdown, union_by_name
from fundloom.runtime import run_concurrently, materialize_with_stats
from fundloom.sources import feed, raw
from fundloom.sources.csv import write_csv

_DEFAULT_FORMATS = {
    raw.NAV_HISTORY: cells.ISO_FORMATS,
    raw.FUND_TRANSACTIONS: cells.ISO_FORMATS,
    raw.NAV_FEED_LINES: feed.DATE_FORMATS,
}


def standardise_dates(
    spark: SparkSession,
    source: str,
    output: str,
    date_formats: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse the dates of prices, orders and feed records, and rewrite them as yyyy-MM-dd.

    `date_formats` maps table names to ordered lists of formats; other tables use their defaults. The
    first matching format is used, and a value is ambiguous if a later format parses it to a different
    date. Rows with unparseable dates are quarantined unchanged. Previous outputs are overwritten.
    The rewritten prices and orders are gzipped. Returns the parse result for each row.
    """
    formats = {
        table: (date_formats or {}).get(table.name, defaults)
        for table, defaults in _DEFAULT_FORMATS.items()
    }
    raw_dfs = {table: raw.read_raw(spark, source, table) for table in formats}
    jobs = [
        partial(_standardise_table_dates, df, table, formats[table], output)
        for table, df in raw_dfs.items()
    ]
    parsed_df = union_by_name(run_concurrently(spark, jobs))
    counts_df = parsed_df.groupBy("table_name", "date_format").agg(
        count("*").alias("row_count"), count_if("is_ambiguous").alias("ambiguous_rows")
    )
    write_csv(counts_df, f"{output}/date_formats.csv")
    return parsed_df


def _standardise_table_dates(
    rows: DataFrame, table: raw.RawTable, formats: Sequence[str], output: str
) -> DataFrame:
    if table is raw.NAV_FEED_LINES:
        rows = rows.filter(feed.is_record())
        column = "line_text"
        raw_date = substring_index(column, ";", -1)
        prefix = regexp_extract(f"row.{column}", "(?s)^.*;", 0)
    else:
        column = DATE_COLUMNS[table]
        raw_date, prefix = col(column), lit("")

    candidate_dates = array(
        *(cells.formatted_date("cell", [date_format]) for date_format in formats)
    )
    candidates_df = rows.select(
        struct("*").alias("row"), raw_date.alias("cell")
    ).select("row", candidate_dates.alias("days"))
    parsed_date = get(array_compact("days"), 0)
    parsed_df = materialize_with_stats(
        prevent_filter_pushdown(candidates_df, ["days"]).select(
            "row",
            parsed_date.alias("date"),
            get(
                lit(list(formats)), array_position("days", parsed_date).cast("int") - 1
            ).alias("date_format"),
            coalesce(array_min("days") != array_max("days"), lit(False)).alias(
                "is_ambiguous"
            ),
        )
    )
    standardised_row = (
        col("row")
        .withField(column, concat(prefix, col("date").cast("string")))
        .alias("row")
    )
    valid_df = (
        parsed_df.dropna(subset=["date"]).select(standardised_row).select("row.*")
    )
    write_csv(
        valid_df, raw.csv_location(output, table), compressed=table in raw.LARGE_TABLES
    )
    write_csv(
        parsed_df.filter(isnull("date")).select("row.*"),
        f"{output}/quarantine_{table.name}.csv",
    )
    return parsed_df.select(
        lit(table.name).alias("table_name"),
        "row.row_no",
        "date",
        "date_format",
        "is_ambiguous",
    )
