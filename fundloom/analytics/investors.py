"""Investor behaviour over time. Orders are aggregated by month before any per-investor window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from fundloom.functions import exact
from fundloom.functions.dates import (
    month_from_date_key,
    year_from_date_key,
    month_number,
    month_start,
)
from fundloom.functions.funds import is_redemption, is_sip
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.timeseries import sessionize_spans
from fundloom.runtime import materialize

PLAN_KEY = ["investor_id", "amfi_code"]

# 2^14 registers take about 16 kB and give a standard error below 1 percent.
_HLL_LG_CONFIG_K = 14


def aggregate_plan_months(orders: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute `instalments`, `amount` and any extra `aggregates` per SIP (recurring plan) and month.

    Non-SIP orders are grouped under a null plan key, so the latest month across all orders is preserved.
    """
    plan_cols = (when(is_sip(), col(name)).alias(name) for name in PLAN_KEY)
    return orders.groupBy(
        *plan_cols, month_start("transaction_date").alias("month")
    ).agg(
        count("*").alias("instalments"),
        exact.total("amount").alias("amount"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def sip_streaks(orders: DataFrame) -> DataFrame:
    """Return each SIP's streaks of consecutive months with an instalment, flagging those active in the latest month."""
    sessions = sessionize_spans(
        aggregate_plan_months(orders),
        PLAN_KEY,
        month_number("month"),
        month_number("month"),
        max_gap=1,
    )
    streaks = sessions.groupBy(*PLAN_KEY, "run_no").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count("*").cast("int").alias("month_count"),
        F.sum("instalments").alias("instalment_count"),
        exact.total("amount").alias("total_amount"),
    )
    streaks = materialize(streaks.drop("run_no"))
    latest_month = streaks.agg(F.max("last_month")).scalar()
    return streaks.dropna(subset=PLAN_KEY).withColumn(
        "is_running", col("last_month") == latest_month
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute investor retention by first-purchase month and months since the first purchase."""
    monthly_purchases = (
        orders.filter(~is_redemption())
        .groupBy("investor_id", month_start("transaction_date").alias("month"))
        .agg(exact.total("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("investor_id"))
        )
    )
    cohort_age = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = (
        monthly_purchases.groupBy("cohort_month", cohort_age)
        .agg(
            count("*").alias("active_investors"),
            exact.total("amount").alias("purchase_amount"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_investors").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = (100 * col("active_investors") / col("cohort_size")).alias(
        "retention_percent"
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_investors",
        retention,
        "purchase_amount",
    )


def investor_sketches(fact_transactions: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of investors per fund house and month."""
    return (
        skew_safe_join(
            fact_transactions,
            dim_fund.select("amfi_code", "fund_house"),
            ["amfi_code"],
            "inner",
        )
        .groupBy(
            "fund_house",
            year_from_date_key("transaction_date_key").alias("year"),
            month_from_date_key("transaction_date_key").alias("month"),
        )
        .agg(
            count("*").alias("order_count"),
            # Hash the id first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("investor_id"), _HLL_LG_CONFIG_K).alias(
                "investors"
            ),
        )
    )


def active_investors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct investors per fund house by month, by year and overall by merging monthly sketches."""
    periods = array(
        format_string("%d-%02d", "year", "month"),
        col("year").cast("string"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("fund_house", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("investors")).alias("active_investors"),
        )
    )
