"""Queries that parse the price documents, scheme list and daily feed, and summarise raw NAV history."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import summaries
from fundloom.dataset import FundData
from fundloom.runtime import scratch_folder
from fundloom.sources import documents, feed, raw
from fundloom.sources.csv import write_csv


def flatten_nav_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each fund's latest price document into one typed row per item."""
    return documents.price_history(FundData(spark, folder).price_documents)


def extract_fund_master(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw fund master from the latest price documents."""
    return documents.fund_master(FundData(spark, folder).price_documents)


def skipped_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skipped API responses, each with its skip reason."""
    responses = raw.read_raw(spark, folder, raw.API_RESPONSES)
    parsed_pages = documents.parse_list_responses(responses)
    parsed_prices = documents.parse_price_responses(responses)
    return documents.skipped(parsed_pages).union(documents.skipped(parsed_prices))


def parse_scheme_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scheme catalogue, with fund house and plan flags inferred from scheme names."""
    return FundData(spark, folder).catalogue


def parse_nav_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse NAV records from the lines of the daily feed."""
    return feed.parse_feed_records(raw.read_raw(spark, folder, raw.NAV_FEED_LINES))


def holdings_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw holdings as CSV and read them back."""
    export_path = scratch_folder(spark, "holdings-export")
    write_csv(
        raw.read_raw(spark, folder, raw.FUND_HOLDINGS),
        raw.csv_location(export_path, raw.FUND_HOLDINGS),
    )
    return raw.source_cells(raw.read_raw(spark, export_path, raw.FUND_HOLDINGS))


def watchlist_latest_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw NAV record for each fund on the watch list."""
    watch_list = summaries.watch_list(raw.read_raw(spark, folder, raw.API_RESPONSES))
    return summaries.get_watchlist_prices(_read_nav_history(spark, folder), watch_list)


def latest_nav_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recent item in each fund's latest price document."""
    return summaries.get_latest_records(flatten_nav_documents(spark, folder), "item_no")


def fund_house_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count catalogue entries per fund house."""
    return summaries.house_counts(FundData(spark, folder).catalogue)


def category_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted, distinct categories in the raw NAV history."""
    return summaries.category_list(_read_nav_history(spark, folder))


def scheme_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fund count, record count and mean NAV per scheme type."""
    return summaries.type_summary(_read_nav_history(spark, folder))


def scheme_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fund count, record count and NAV range per category."""
    return summaries.category_summary(_read_nav_history(spark, folder))


def nav_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness of each fund's raw NAV history."""
    return summaries.completeness(_read_nav_history(spark, folder), "row_no")


def _read_nav_history(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.parse_history(raw.read_raw(spark, folder, raw.NAV_HISTORY))
