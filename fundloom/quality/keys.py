"""Key coverage and uniqueness checks for raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from fundloom.functions import cells
from fundloom.operators.columns import (
    prevent_filter_pushdown,
    nullify_missing_markers,
    union_by_name,
)
from fundloom.operators.dedup import find_duplicate_candidates
from fundloom.sources import raw

# Each table's expected unique key columns, mapped to the function that parses each column.
INTENDED_KEYS = {
    raw.FUND_MASTER: {"scheme_code": col},
    raw.NAV_HISTORY: {"scheme_code": col, "date": cells.iso_date},
    raw.SCHEME_PERFORMANCE: {"scheme_code": col},
    raw.FUND_TRANSACTIONS: {"transaction_id": cells.tidied},
    raw.FUND_BENCHMARKS: {"scheme_code": col, "benchmark": cells.tidied},
}


def key_coverage(master_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each scheme code with its row counts in the master and the price history.

    A fund in the master with no prices fails the check; codes found only in the history are just reported.
    """
    codes_df = (
        _select_scheme_codes(master_df, in_master=True)
        .union(_select_scheme_codes(history_df, in_master=False))
        .dropna()
    )
    counts_df = codes_df.groupBy("scheme_code").agg(
        count_if("in_master").alias("master_rows"),
        count_if(~col("in_master")).alias("nav_rows"),
    )
    missing_in_nav = col("nav_rows") == 0
    extra_in_nav = col("master_rows") == 0
    status = (
        when(missing_in_nav, "missing_in_nav")
        .when(extra_in_nav, "extra_in_nav")
        .otherwise("matched")
    )
    return counts_df.withColumns({"status": status, "fails_check": missing_in_nav})


def duplicate_keys(tables: Mapping[raw.RawTable, DataFrame]) -> DataFrame:
    """Find keys that appear in more than one raw row. A `version_count` of 1 means the rows are exact duplicates."""
    return union_by_name(
        [_find_duplicate_keys(table, df) for table, df in tables.items()]
    )


def _select_scheme_codes(df: DataFrame, in_master: bool) -> DataFrame:
    code = raw.try_cast_column("scheme_code", dict(df.dtypes)["scheme_code"], "bigint")
    return df.select(code.alias("scheme_code"), lit(in_master).alias("in_master"))


def _find_duplicate_keys(table: raw.RawTable, df: DataFrame) -> DataFrame:
    key_columns = {
        f"_key_{name}": parse(name) for name, parse in INTENDED_KEYS[table].items()
    }
    keyed_df = prevent_filter_pushdown(
        nullify_missing_markers(df).withColumns(key_columns), list(key_columns)
    ).dropna(subset=list(key_columns))
    candidates_df = find_duplicate_candidates(keyed_df, list(key_columns))
    versions_df = candidates_df.groupBy(*key_columns, *table.columns).agg(
        count("*").alias("copies"),
        F.min("row_no").alias("first"),
        F.max("row_no").alias("last"),
    )
    key_counts_df = versions_df.groupBy(*key_columns).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min("first").alias("first_row_no"),
        F.max("last").alias("last_row_no"),
    )
    return (
        key_counts_df.filter(col("row_count") > 1)
        .select(
            lit(table.name).alias("table_name"),
            concat_ws("|", *key_columns).alias("key_value"),
            "*",
        )
        .drop(*key_columns)
    )
