"""End-to-end jobs and the loads that keep persisted tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.dataset import FundData
from fundloom.functions.dates import key_date
from fundloom.plans.extracts import publish_extracts
from fundloom.plans.factsheets import publish_factsheets
from fundloom.plans.ingest import ingest_documents
from fundloom.plans.order_load import load_orders_by_year
from fundloom.plans.performance import derive_performance
from fundloom.plans.quality_report import report_quality
from fundloom.plans.refresh import refresh_from_documents
from fundloom.plans.report_pack import publish_reports
from fundloom.plans.standard_dates import standardise_dates
from fundloom.plans.upserts import merge_feed, refresh_series, update_funds
from fundloom.plans.warehouse_load import build_warehouse, reload_table
from fundloom.plans.watch_list import ingest_watch_list
from fundloom.runtime import scratch_folder
from fundloom.sources import raw
from fundloom.warehouse import star
from fundloom.warehouse.store import Warehouse

_COMMON_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "d-MMM-yyyy",
)


def ingest_nav_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fund master and NAV history parsed from the price documents; return the fetch summary."""
    return ingest_documents(spark, folder, scratch_folder(spark, "ingest"))


def publish_market_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ten market extracts; return their row counts."""
    return publish_extracts(spark, folder, scratch_folder(spark, "extracts"))


def derive_scheme_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the one-year, three-year and total return of each fund in the master."""
    return derive_performance(spark, folder, scratch_folder(spark, "performance"))


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the data quality report for the ten raw tables; return its findings."""
    return report_quality(spark, folder, scratch_folder(spark, "quality"))


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging tables and the star schema; return the row count report."""
    return build_warehouse(spark, folder, scratch_folder(spark, "warehouse"))


def feed_to_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline from price documents to the warehouse; return a summary of the loaded funds."""
    return refresh_from_documents(spark, folder, scratch_folder(spark, "refresh"))


def publish_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse and publish its ten reports, with AUM as of the latest month; return control totals."""
    warehouse_path = scratch_folder(spark, "warehouse")
    build_warehouse(
        spark, folder, warehouse_path, tables=[*star.SOURCES, raw.MONTHLY_SIP]
    )
    latest_month = (
        Warehouse(spark, warehouse_path)
        .table(star.FACT_AUM.name)
        .agg(F.max(key_date("month_date_key")))
        .first()[0]
    )
    return publish_reports(
        spark, warehouse_path, scratch_folder(spark, "report-pack"), latest_month
    )


def ingest_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the funds graded Very High risk, using their fund master labels; return each fund's status."""
    very_high_risk_funds = FundData(spark, folder).funds.filter(
        "risk_grade = 'Very High'"
    )
    watch_list = very_high_risk_funds.selectExpr(
        "amfi_code AS scheme_code", "scheme_label"
    )
    return ingest_watch_list(
        spark, folder, scratch_folder(spark, "watch-list"), watch_list
    )


def standardise_raw_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise NAV, order and feed dates from six common formats; return each row's parse result."""
    tables = raw.NAV_HISTORY, raw.FUND_TRANSACTIONS, raw.NAV_FEED_LINES
    formats_by_table = {table.name: _COMMON_DATE_FORMATS for table in tables}
    return standardise_dates(
        spark, folder, scratch_folder(spark, "standard-dates"), formats_by_table
    )


def publish_fund_factsheets(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one fact sheet per fund."""
    return publish_factsheets(spark, folder, scratch_folder(spark, "factsheets"))


def load_dim_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the fund dimension."""
    return reload_table(
        spark, folder, scratch_folder(spark, "warehouse"), star.DIM_FUND
    )


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the date dimension."""
    return reload_table(
        spark, folder, scratch_folder(spark, "warehouse"), star.DIM_DATE
    )


def load_fact_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the daily NAV fact table."""
    return reload_table(
        spark, folder, scratch_folder(spark, "warehouse"), star.FACT_NAV
    )


def load_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the transactions fact table."""
    return reload_table(
        spark, folder, scratch_folder(spark, "warehouse"), star.FACT_TRANSACTIONS
    )


def load_fact_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the performance fact table."""
    return reload_table(
        spark, folder, scratch_folder(spark, "warehouse"), star.FACT_PERFORMANCE
    )


def load_fact_aum(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the AUM fact table."""
    return reload_table(
        spark, folder, scratch_folder(spark, "warehouse"), star.FACT_AUM
    )


def upsert_nav_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the observed NAVs, upsert the daily feed into them and return the result."""
    return merge_feed(spark, folder, scratch_folder(spark, "prices"))


def upsert_dim_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned funds, upsert changes from the price documents and return the result."""
    return update_funds(spark, folder, scratch_folder(spark, "funds"))


def incremental_transaction_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders incrementally, one batch per delivery year; return the load log."""
    return load_orders_by_year(spark, folder, scratch_folder(spark, "order-ledger"))


def refresh_filled_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily NAV series as of 30 days ago, apply the records landed since and return the changes."""
    return refresh_series(spark, folder, scratch_folder(spark, "daily-series"))
