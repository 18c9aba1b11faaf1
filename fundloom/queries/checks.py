"""Profiling and data quality queries for the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundloom import cleaning
from fundloom.dataset import FundData
from fundloom.operators.columns import union_by_name
from fundloom.plans.warehouse_load import find_violations
from fundloom.quality import keys, prices, profiles, rejects
from fundloom.runtime import run_concurrently, scratch_folder, write_and_read
from fundloom.sources import documents, raw


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, columns, duplicate rows and null cells in each of the ten raw tables."""
    profile_dfs = {
        name: profiles.table_profile(df)
        for name, df in _read_source_cells(spark, folder).items()
    }
    return union_by_name(
        [
            df.select(lit(name).alias("table_name"), "*")
            for name, df in profile_dfs.items()
        ]
    ).drop("columns")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type and the null, distinct and numeric counts for every column of the ten raw tables."""
    return profiles.column_profile(_read_source_cells(spark, folder))


def domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows for each fund house, scheme type, category and risk value in the raw master."""
    return profiles.domain_profile(
        raw.source_cells(raw.read_landed(spark, folder, raw.FUND_MASTER))
    )


def key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the master and the price history contain the same scheme codes."""
    data = FundData(spark, folder)
    return keys.key_coverage(data.read(raw.FUND_MASTER), data.read(raw.NAV_HISTORY))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the raw tables, covering both exact duplicates and conflicting versions."""
    data = FundData(spark, folder)
    data.require(keys.INTENDED_KEYS)
    return keys.duplicate_keys(
        {table: data.read(table) for table in keys.INTENDED_KEYS}
    )


def warehouse_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cleaned row that violates a star schema constraint, with the constraint violated."""
    return find_violations(spark, folder)


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the order rows that cleaning drops, with their raw values, and return the rejection reasons."""
    rejected_df = rejects.rejected_orders(
        raw.read_raw(spark, folder, raw.FUND_TRANSACTIONS)
    )
    return write_and_read(rejected_df, scratch_folder(spark, "order-quarantine")).drop(
        "raw_cells"
    )


def nav_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each fund's current price document with its stored history."""
    data = FundData(spark, folder)
    fetched_df = documents.price_history(data.price_documents)
    return prices.reconcile_sources(
        fetched_df, cleaning.get_valid_prices(data.read(raw.NAV_HISTORY))
    )


def nav_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than a week in each fund's price history."""
    return prices.find_price_gaps(FundData(spark, folder).prices)


def _read_source_cells(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raw_dfs = run_concurrently(
        spark,
        [partial(raw.read_landed, spark, folder, table) for table in raw.FILE_TABLES],
    )
    return {
        table.name: raw.source_cells(df) for table, df in zip(raw.FILE_TABLES, raw_dfs)
    }
