"""Order and investor analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from fundloom import cleaning
from fundloom.analytics import (
    baskets,
    fees,
    flows,
    gains,
    investors,
    oversight,
    portfolios,
    positions,
    returns,
    xirr,
)
from fundloom.dataset import FundData
from fundloom.runtime import materialize_with_stats, scratch_folder, write_and_read
from fundloom.sources import raw
from fundloom.warehouse import star


def price_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Price each order at its fund's next available NAV and compute the units traded."""
    return _priced_orders(FundData(spark, folder))


def investor_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute positions per investor and fund, valued at the fund's latest NAV."""
    data = FundData(spark, folder)
    return positions.positions(_priced_orders(data), data.prices)


def fifo_realised_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the realised gain on each redemption using FIFO lot matching."""
    return gains.realised_gains(_priced_orders(FundData(spark, folder)))


def capital_gains_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute short-term and long-term capital gains per investor and financial year."""
    return gains.gains_by_holding_period(_priced_orders(FundData(spark, folder)))


def fund_asset_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each fund's monthly change in value into purchases, redemptions and market movement."""
    data = FundData(spark, folder)
    return positions.asset_bridge(
        _priced_orders(data), returns.monthly_returns(data.prices)
    )


def investor_fee_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fund expenses paid per investor, fund and year."""
    data = FundData(spark, folder)
    prices = materialize_with_stats(data.prices)
    priced_orders = positions.price_orders(data.orders, prices)
    return fees.fee_statement(
        priced_orders,
        cleaning.forward_fill_prices(prices),
        data.clean(raw.SCHEME_PERFORMANCE),
    )


def house_switch_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly amounts that investors switched between and within fund houses."""
    data = FundData(spark, folder)
    return flows.house_switches(data.orders, data.funds)


def investor_sector_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each investor's look-through sector exposure."""
    data = FundData(spark, folder)
    positions_df = positions.positions(_priced_orders(data), data.prices)
    return positions.look_through(
        positions_df, portfolios.sector_exposure(data.clean(raw.FUND_HOLDINGS))
    )


def investor_xirr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each investor's annualised money-weighted return (XIRR)."""
    data = FundData(spark, folder)
    return xirr.money_weighted_returns(_priced_orders(data), data.prices)


def sip_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each SIP's streaks of consecutive months."""
    return investors.sip_streaks(FundData(spark, folder).orders)


def investor_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the investors in each monthly cohort who still make purchases in later months."""
    return investors.cohort_retention(FundData(spark, folder).orders)


def approx_active_investors(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly investor sketches per fund house and return approximate distinct investor counts."""
    data = FundData(spark, folder)
    sketches = investors.investor_sketches(
        data.star_rows(star.FACT_TRANSACTIONS, check_funds=False), data.funds
    )
    return investors.active_investors(
        write_and_read(sketches, scratch_folder(spark, "investor-sketches"))
    )


def funds_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find fund pairs co-purchased by at least five investors."""
    return baskets.find_co_purchased_funds(FundData(spark, folder).orders)


def kyc_exposure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up order amounts without verified KYC by state and risk grade."""
    data = FundData(spark, folder)
    return oversight.kyc_exposure(
        data.star_rows(star.FACT_TRANSACTIONS, check_funds=False), data.funds
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order amount per transaction type and state."""
    return oversight.amount_quantiles(FundData(spark, folder).orders)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of orders, stratified by state and KYC status."""
    return oversight.audit_sample(FundData(spark, folder).orders)


def _priced_orders(data: FundData) -> DataFrame:
    return positions.price_orders(data.orders, data.prices)
