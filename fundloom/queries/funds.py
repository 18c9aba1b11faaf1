"""Fund analytics queries: returns, risk, peers, portfolios, flows and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from fundloom import cleaning
from fundloom.analytics import (
    adjustments,
    flows,
    identity,
    peers,
    portfolios,
    returns,
    variants,
)
from fundloom.dataset import FundData
from fundloom.sources import feed, raw


def monthly_fund_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly open, high, low and close prices, with month-on-month returns."""
    return returns.monthly_returns(FundData(spark, folder).prices)


def rolling_one_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing one-year return and price range for every date with a NAV."""
    return returns.rolling_year(FundData(spark, folder).prices)


def fund_risk_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's volatility and maximum drawdown."""
    return returns.risk_metrics(FundData(spark, folder).prices)


def adjust_nav_for_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust NAVs for face value changes, payouts and decimal point errors."""
    data = FundData(spark, folder)
    has_actions = raw.locate(spark, folder, raw.FUND_ACTIONS)
    actions = (
        cleaning.clean_corporate_actions(data.read(raw.FUND_ACTIONS))
        if has_actions
        else None
    )
    return adjustments.adjusted_prices(data.prices, data.funds, actions)


def benchmark_excess_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each fund's reported returns with those of its benchmark indices."""
    data = FundData(spark, folder)
    benchmarks = data.clean(raw.FUND_BENCHMARKS)
    performance = data.clean(raw.SCHEME_PERFORMANCE)
    return returns.excess_over_benchmarks(benchmarks, performance, data.funds)


def category_return_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank funds within each category by one-year NAV return."""
    data = FundData(spark, folder)
    trailing_returns = returns.trailing_returns(
        data.read(raw.FUND_MASTER), data.read(raw.NAV_HISTORY)
    )
    return peers.category_ranks(trailing_returns, data.funds)


def fund_category_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's beta and alpha relative to its category."""
    data = FundData(spark, folder)
    return peers.category_beta(returns.monthly_returns(data.prices), data.funds)


def closest_peer_fund(spark: SparkSession, folder: str) -> DataFrame:
    """For each fund, find the competing fund with the most correlated monthly returns."""
    data = FundData(spark, folder)
    return peers.closest_peers(returns.monthly_returns(data.prices), data.funds)


def sector_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each fund's holdings by sector."""
    return portfolios.sector_exposure(FundData(spark, folder).clean(raw.FUND_HOLDINGS))


def portfolio_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find fund pairs whose portfolios overlap by at least 50%."""
    return portfolios.overlapping_portfolios(
        FundData(spark, folder).clean(raw.FUND_HOLDINGS)
    )


def category_net_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each category's net inflow and add a running total."""
    return flows.category_net_flows(FundData(spark, folder).clean(raw.CATEGORY_INFLOWS))


def allocated_aum_per_folio(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each fund house's AUM equally across its funds and compute AUM per folio."""
    data = FundData(spark, folder)
    allocated_aum = flows.allocated_assets(data.clean(raw.HOUSE_AUM), data.funds)
    return flows.assets_per_folio(allocated_aum, data.clean(raw.FOLIO_COUNTS))


def fund_monthly_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly inflows, outflows and active investors per fund."""
    return flows.monthly_fund_flows(FundData(spark, folder).orders)


def fund_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change history of each fund's name, fund house, type and category."""
    return identity.build_attribute_history(
        cleaning.get_prices_with_attributes(
            raw.read_raw(spark, folder, raw.NAV_HISTORY)
        )
    )


def fund_lineage_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group fund codes that belong to the same scheme, linking them by shared ISINs."""
    return identity.build_lineages(raw.read_raw(spark, folder, raw.FUND_MASTER))


def match_plan_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Match every scheme in the master, feed or catalogue to its underlying fund."""
    data = FundData(spark, folder)
    master = data.read(raw.FUND_MASTER)
    feed_records = feed.parse_feed_records(data.read(raw.NAV_FEED_LINES))
    return variants.match_variants(
        {"master": master, "feed": feed_records, "catalogue": data.catalogue}
    )
