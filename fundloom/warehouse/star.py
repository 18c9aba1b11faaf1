"""The six star schema tables: their schemas, constraints and transformations from cleaned data."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    unix_date,
    year,
)

from fundloom.functions import funds
from fundloom.functions.dates import date_key
from fundloom.operators.columns import conform_to_schema
from fundloom.operators.constraints import Constraints, ForeignKey
from fundloom.operators.joins import skew_safe_join
from fundloom.sources import raw


@dataclass(frozen=True, eq=False)
class StarTable:
    """A dimension or fact table, built by applying the `shape` transformation to the cleaned `sources`.

    The first source is the primary one. If `surrogate_key` is set, that column holds a row number
    ordered by `surrogate_order`. Large fact tables are partitioned by the year of `partition_key`.
    """

    name: str
    columns: str
    sources: Sequence[raw.RawTable]
    shape: Callable[..., DataFrame]
    constraints: Constraints
    surrogate_key: str | None = None
    surrogate_order: Sequence[str] = ()
    partition_key: str | None = None


def fund_rows(cleaned_funds: DataFrame) -> DataFrame:
    """Build the `dim_fund` rows, which hold the attributes of each fund."""
    return conform_to_schema(cleaned_funds, DIM_FUND.columns)


def date_rows(
    prices: DataFrame,
    orders: DataFrame | None = None,
    house_aum: DataFrame | None = None,
) -> DataFrame:
    """Build the `dim_date` rows: every date spanned by a fund's price history, plus order and AUM dates."""
    date_ranges_df = prices.groupBy("amfi_code").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    epoch_days_df = date_ranges_df.select(
        explode(sequence(unix_date("first"), unix_date("last"))).alias("day")
    )
    dates_df = epoch_days_df.select(date_from_unix_date("day").alias("full_date"))
    for source_df, date_column in ((orders, "transaction_date"), (house_aum, "month")):
        if source_df is not None:
            dates_df = dates_df.union(source_df.select(date_column))
    return dates_df.distinct().select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        month("full_date").alias("month"),
        date_format("full_date", "MMMM").alias("month_name"),
        dayofmonth("full_date").alias("day"),
    )


def price_rows(daily_prices: DataFrame) -> DataFrame:
    """Build the `fact_nav` rows, one per fund and date."""
    return daily_prices.select(
        "amfi_code",
        date_key("date").alias("date_key"),
        "nav",
        col("nav_filled_flag").cast("int"),
    )


def order_rows(orders: DataFrame) -> DataFrame:
    """Build the `fact_transactions` rows, one per order."""
    return orders.select(
        "transaction_id",
        "investor_id",
        "amfi_code",
        "transaction_type",
        date_key("transaction_date").alias("transaction_date_key"),
        "amount",
        "kyc_status",
        "state",
    )


def performance_rows(performance: DataFrame) -> DataFrame:
    """Build the `fact_performance` rows, one set of fact sheet measures per fund."""
    flags = (
        col(flag).cast("int")
        for flag in ("return_anomaly_flag", "expense_ratio_anomaly_flag")
    )
    return performance.select("amfi_code", *raw.PERFORMANCE_MEASURES, *flags, "row_no")


def asset_rows(house_aum: DataFrame, cleaned_funds: DataFrame) -> DataFrame:
    """Build the `fact_aum` rows, repeating each fund house's total monthly AUM for each of its funds.

    Summing these rows therefore multiplies a fund house's AUM by its number of funds. For an
    additive allocation, see `analytics.flows.allocated_assets`.
    """
    return skew_safe_join(
        cleaned_funds.select("amfi_code", "fund_house"),
        house_aum,
        ["fund_house"],
        "inner",
    ).select("amfi_code", date_key("month").alias("month_date_key"), "aum_crore")


def _foreign_keys(date_column: str | None = None) -> dict[str, ForeignKey]:
    keys = {"unknown_fund": ForeignKey("amfi_code", "dim_fund", "amfi_code")}
    if date_column:
        keys["unknown_date"] = ForeignKey(date_column, "dim_date", "date_key")
    return keys


def _in_list_sql(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


DIM_FUND = StarTable(
    "dim_fund",
    """amfi_code bigint, scheme_label string, scheme_name string, fund_house string, scheme_type string,
    scheme_category string, risk_grade string, isin_growth string, isin_div_reinvestment string""",
    sources=[raw.FUND_MASTER],
    shape=fund_rows,
    constraints=Constraints(
        key=["amfi_code"], checks={"not_null": "amfi_code IS NOT NULL"}
    ),
)
DIM_DATE = StarTable(
    "dim_date",
    "date_key int, full_date date, year int, quarter int, month int, month_name string, day int",
    sources=[raw.NAV_HISTORY, raw.FUND_TRANSACTIONS, raw.HOUSE_AUM],
    shape=date_rows,
    constraints=Constraints(
        key=["date_key"], checks={"not_null": "full_date IS NOT NULL"}
    ),
)
FACT_NAV = StarTable(
    "fact_nav",
    "nav_id bigint, amfi_code bigint, date_key int, nav double, nav_filled_flag int",
    sources=[raw.NAV_HISTORY],
    shape=price_rows,
    constraints=Constraints(
        key=["amfi_code", "date_key"],
        checks={
            "not_null": "amfi_code IS NOT NULL AND date_key IS NOT NULL AND nav IS NOT NULL",
            "positive": "nav > 0",
        },
        foreign_keys=_foreign_keys("date_key"),
    ),
    surrogate_key="nav_id",
    surrogate_order=["amfi_code", "date_key"],
    partition_key="date_key",
)
FACT_TRANSACTIONS = StarTable(
    "fact_transactions",
    """transaction_id string, investor_id string, amfi_code bigint, transaction_type string,
    transaction_date_key int, amount double, kyc_status string, state string""",
    sources=[raw.FUND_TRANSACTIONS],
    shape=order_rows,
    constraints=Constraints(
        key=["transaction_id"],
        checks={
            "not_null": "amfi_code IS NOT NULL",
            "positive": "amount > 0",
            "allowed_value": " AND ".join(
                [
                    _in_list_sql("transaction_type", funds.ORDER_TYPES),
                    _in_list_sql("kyc_status", funds.KYC_STATUSES),
                ]
            ),
        },
        foreign_keys=_foreign_keys("transaction_date_key"),
    ),
    partition_key="transaction_date_key",
)
FACT_PERFORMANCE = StarTable(
    "fact_performance",
    """performance_id bigint, amfi_code bigint, latest_nav double, first_nav double,
    one_year_return_percent double, three_year_return_percent double, total_return_percent double,
    expense_ratio double, return_anomaly_flag int, expense_ratio_anomaly_flag int""",
    sources=[raw.SCHEME_PERFORMANCE],
    shape=performance_rows,
    constraints=Constraints(
        key=["amfi_code"],
        checks={
            "not_null": "amfi_code IS NOT NULL",
            "expense_ratio_range": "expense_ratio BETWEEN {}D AND {}D".format(
                *funds.EXPENSE_RATIO_RANGE
            ),
        },
        foreign_keys=_foreign_keys(),
    ),
    surrogate_key="performance_id",
    surrogate_order=["row_no", "amfi_code"],
)
FACT_AUM = StarTable(
    "fact_aum",
    "aum_id bigint, amfi_code bigint, month_date_key int, aum_crore double",
    sources=[raw.HOUSE_AUM, raw.FUND_MASTER],
    shape=asset_rows,
    constraints=Constraints(
        key=["amfi_code", "month_date_key", "aum_crore"],
        checks={
            "not_null": "amfi_code IS NOT NULL AND month_date_key IS NOT NULL",
            "positive": "aum_crore > 0",
        },
        foreign_keys=_foreign_keys("month_date_key"),
    ),
    surrogate_key="aum_id",
    surrogate_order=["amfi_code", "month_date_key", "aum_crore"],
)

DIMENSIONS = (DIM_FUND, DIM_DATE)
FACTS = (FACT_NAV, FACT_TRANSACTIONS, FACT_PERFORMANCE, FACT_AUM)
TABLES = DIMENSIONS + FACTS
SOURCES = tuple(dict.fromkeys(source for table in TABLES for source in table.sources))
