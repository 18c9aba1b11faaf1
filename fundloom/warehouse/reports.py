"""The ten standard reports. DataFrame parameters are named after the warehouse tables they read.

Year and month are derived from the date key to avoid joining fact tables to `dim_date`, and
facts are aggregated per fund before fund names are joined.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lag, lit, max_by, year

from fundloom.analytics.flows import turnover
from fundloom.functions import exact
from fundloom.functions.dates import (
    date_key,
    key_date,
    month_from_date_key,
    year_from_date_key,
)
from fundloom.operators.joins import skew_safe_join


def top_funds_by_aum(
    fact_aum: DataFrame, dim_fund: DataFrame, count: int = 5, month: date | None = None
) -> DataFrame:
    """Return the top `count` rows by AUM for `month`, or all months. Ties go to the lower code, then earlier month."""
    return (
        _join_dim_fund(_filter_by_month(fact_aum, month), dim_fund)
        .orderBy(desc("aum_crore"), "amfi_code", "month_date_key")
        .select("scheme_name", "fund_house", "aum_crore")
        .limit(count)
    )


def monthly_avg_nav(fact_nav: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Return the average daily NAV per fund name and month. Funds with the same name are aggregated together."""
    monthly_totals_df = fact_nav.groupBy("amfi_code", *_year_and_month("date_key")).agg(
        exact.total("nav").alias("nav_total"), F.count("*").alias("days")
    )
    group_keys = ["scheme_name", "year", "month"]
    return (
        _join_dim_fund(monthly_totals_df, dim_fund)
        .groupBy(*group_keys)
        .agg(exact.total("nav_total").alias("nav_total"), F.sum("days").alias("days"))
        .select(
            *group_keys,
            exact.divide_and_round("nav_total", "days", 2).alias("avg_monthly_nav")
        )
        .orderBy(*group_keys)
    )


def sip_yoy_growth(clean_04_monthly_sip: DataFrame) -> DataFrame:
    """Return yearly systematic investment plan (SIP) contributions and growth over the previous reported year."""
    yearly_totals_df = clean_04_monthly_sip.groupBy(
        year("month").cast("string").alias("year")
    ).agg(exact.total("sip_contribution_crore").alias("total_sip_crore"))
    return (
        yearly_totals_df.withColumn(
            "previous_year_sip", lag("total_sip_crore").over(Window.orderBy("year"))
        )
        .withColumn("rise", exact.difference("total_sip_crore", "previous_year_sip"))
        .withColumn(
            "yoy_growth_percent",
            exact.divide_and_round("rise", "previous_year_sip", 2, times=100),
        )
        .drop("rise")
    )


def transactions_by_state(fact_transactions: DataFrame) -> DataFrame:
    """Return the transaction count and turnover per investor state. Redemptions add to turnover."""
    return turnover(fact_transactions, ["state"], decimals=2).orderBy(
        desc("total_amount"), "state"
    )


def low_expense_funds(
    fact_performance: DataFrame, dim_fund: DataFrame, below: float = 1.0
) -> DataFrame:
    """Return the funds whose expense ratio is strictly less than `below`, lowest first."""
    return (
        _join_dim_fund(fact_performance.filter(col("expense_ratio") < below), dim_fund)
        .orderBy("expense_ratio", "amfi_code")
        .select("scheme_name", "fund_house", "expense_ratio")
    )


def top_funds_by_return(
    fact_performance: DataFrame, dim_fund: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` funds by reported one-year return. Nulls sort last and ties go to the lower code."""
    return (
        _join_dim_fund(fact_performance, dim_fund)
        .orderBy(desc_nulls_last("one_year_return_percent"), "amfi_code")
        .select("scheme_name", "one_year_return_percent")
        .limit(count)
    )


def monthly_transactions(fact_transactions: DataFrame) -> DataFrame:
    """Return the transaction count and turnover per month and transaction type."""
    group_keys = [*_year_and_month("transaction_date_key"), "transaction_type"]
    return turnover(fact_transactions, group_keys, decimals=2).orderBy(
        "year", "month", "transaction_type"
    )


def latest_nav(fact_nav: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Return the latest available NAV for each fund, sorted by fund name."""
    latest_df = fact_nav.groupBy("amfi_code").agg(
        max_by("nav", "date_key").alias("nav"), F.max("date_key").alias("date_key")
    )
    return (
        _join_dim_fund(latest_df, dim_fund)
        .orderBy("scheme_name", "amfi_code")
        .select("scheme_name", "nav", key_date("date_key").alias("full_date"))
    )


def aum_by_fund_house(
    fact_aum: DataFrame, dim_fund: DataFrame, month: date | None = None
) -> DataFrame:
    """Sum AUM per fund house for `month`, or across all months.

    Each fund's row holds the total AUM of its fund house, so that total is counted once per fund.
    """
    return (
        _join_dim_fund(_filter_by_month(fact_aum, month), dim_fund)
        .groupBy("fund_house")
        .agg(exact.total("aum_crore", decimals=2).alias("total_aum_crore"))
        .orderBy(desc("total_aum_crore"), "fund_house")
    )


def return_anomalies(fact_performance: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Return the funds whose reported total return is flagged as anomalous."""
    return _join_dim_fund(
        fact_performance.filter(col("return_anomaly_flag") == 1), dim_fund
    ).select("scheme_name", "total_return_percent", "return_anomaly_flag")


def _join_dim_fund(fact_df: DataFrame, dim_fund: DataFrame) -> DataFrame:
    return skew_safe_join(fact_df, dim_fund, ["amfi_code"], "inner")


def _filter_by_month(fact_aum: DataFrame, month: date | None) -> DataFrame:
    return (
        fact_aum.filter(col("month_date_key") == date_key(lit(month.replace(day=1))))
        if month
        else fact_aum
    )


def _year_and_month(date_key_column: str) -> tuple[Column, Column]:
    return year_from_date_key(date_key_column).alias("year"), month_from_date_key(
        date_key_column
    ).alias("month")


# Maps each report function to its input tables.
REPORTS = {
    top_funds_by_aum: ("fact_aum", "dim_fund"),
    monthly_avg_nav: ("fact_nav", "dim_fund"),
    sip_yoy_growth: ("clean_04_monthly_sip",),
    transactions_by_state: ("fact_transactions",),
    low_expense_funds: ("fact_performance", "dim_fund"),
    top_funds_by_return: ("fact_performance", "dim_fund"),
    monthly_transactions: ("fact_transactions",),
    latest_nav: ("fact_nav", "dim_fund"),
    aum_by_fund_house: ("fact_aum", "dim_fund"),
    return_anomalies: ("fact_performance", "dim_fund"),
}
MONTHLY_REPORTS = (top_funds_by_aum, aum_by_fund_house)
