"""The ten standard reports, computed directly from the raw tables without a persisted warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundloom import cleaning
from fundloom.dataset import FundData
from fundloom.sources import raw
from fundloom.warehouse import reports, star


def top_funds_by_aum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five rows of the AUM fact table by AUM."""
    return reports.top_funds_by_aum(*_load_fact_and_funds(spark, folder, star.FACT_AUM))


def monthly_avg_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean daily NAV per fund name and month."""
    return reports.monthly_avg_nav(*_load_fact_and_funds(spark, folder, star.FACT_NAV))


def sip_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual SIP contributions and their year-on-year growth."""
    return reports.sip_yoy_growth(FundData(spark, folder).clean(raw.MONTHLY_SIP))


def transactions_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the order count and total amount per investor state."""
    return reports.transactions_by_state(
        FundData(spark, folder).star_rows(star.FACT_TRANSACTIONS)
    )


def low_expense_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funds with an expense ratio below 1%."""
    return reports.low_expense_funds(
        *_load_fact_and_funds(spark, folder, star.FACT_PERFORMANCE)
    )


def top_funds_by_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five funds by reported one-year return."""
    return reports.top_funds_by_return(
        *_load_fact_and_funds(spark, folder, star.FACT_PERFORMANCE)
    )


def monthly_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the order count and total amount per month and transaction type."""
    return reports.monthly_transactions(
        FundData(spark, folder).star_rows(star.FACT_TRANSACTIONS)
    )


def latest_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest observed NAV for each fund."""
    data = FundData(spark, folder)
    latest_prices = cleaning.get_latest_prices(data.read(raw.NAV_HISTORY)).withColumn(
        "nav_filled_flag", lit(False)
    )
    return reports.latest_nav(star.price_rows(latest_prices), data.funds)


def aum_by_fund_house(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the AUM fact table by fund house."""
    return reports.aum_by_fund_house(
        *_load_fact_and_funds(spark, folder, star.FACT_AUM)
    )


def return_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funds whose reported total return is anomalous."""
    return reports.return_anomalies(
        *_load_fact_and_funds(spark, folder, star.FACT_PERFORMANCE)
    )


def _load_fact_and_funds(
    spark: SparkSession, folder: str, fact_table: star.StarTable
) -> tuple[DataFrame, DataFrame]:
    data = FundData(spark, folder)
    return data.star_rows(fact_table, check_funds=False), data.funds
