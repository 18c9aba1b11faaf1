"""Queries for the ten cleaned tables. Each writes its table as CSV and returns it."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.cleaning import drop_landing_columns
from fundloom.dataset import FundData
from fundloom.plans.warehouse_load import write_cleaned
from fundloom.runtime import materialize_with_stats, scratch_folder
from fundloom.sources import raw


def clean_fund_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per fund, with a risk grade."""
    return _publish_cleaned_table(spark, folder, raw.FUND_MASTER)


def clean_nav_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one NAV per fund and calendar day, with forward-filled days flagged."""
    return _publish_cleaned_table(spark, folder, raw.NAV_HISTORY)


def clean_house_aum(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly assets under management (AUM) per fund house."""
    return _publish_cleaned_table(spark, folder, raw.HOUSE_AUM)


def clean_monthly_sip(spark: SparkSession, folder: str) -> DataFrame:
    """Return market-wide monthly systematic investment plan (SIP) contributions and account counts."""
    return _publish_cleaned_table(spark, folder, raw.MONTHLY_SIP)


def clean_category_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported monthly flows per category."""
    return _publish_cleaned_table(spark, folder, raw.CATEGORY_INFLOWS)


def clean_folio_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly folio (investor account) counts per fund."""
    return _publish_cleaned_table(spark, folder, raw.FOLIO_COUNTS)


def clean_scheme_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund's reported performance, with anomalous values flagged."""
    return _publish_cleaned_table(spark, folder, raw.SCHEME_PERFORMANCE)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid, deduplicated orders with standardised transaction type and KYC status."""
    return _publish_cleaned_table(spark, folder, raw.FUND_TRANSACTIONS)


def clean_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the securities held by each fund."""
    return _publish_cleaned_table(spark, folder, raw.FUND_HOLDINGS)


def clean_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund's benchmark indices and their returns."""
    return _publish_cleaned_table(spark, folder, raw.FUND_BENCHMARKS)


def _publish_cleaned_table(
    spark: SparkSession, folder: str, table: raw.RawTable
) -> DataFrame:
    cleaned_df = materialize_with_stats(
        drop_landing_columns(FundData(spark, folder).clean(table))
    )
    write_cleaned(cleaned_df, table, scratch_folder(spark, "cleaned"))
    return cleaned_df
