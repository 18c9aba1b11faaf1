"""Compliance and audit reports on orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    grouping_id,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sha2,
    when,
    zeroifnull,
)

from fundloom.functions import exact
from fundloom.operators.dedup import top_n_per_key
from fundloom.operators.joins import skew_safe_join

_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def kyc_exposure(fact_transactions: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Aggregate total and KYC-unverified orders for funds in `dim_fund` by state and risk grade, with subtotals."""
    with_risk_grade = skew_safe_join(
        fact_transactions,
        dim_fund.select("amfi_code", "risk_grade"),
        ["amfi_code"],
        "inner",
    )
    # Pre-aggregate verified orders to one row per group, because the cube expands each row into four.
    unverified_id = when(col("kyc_status") != "Verified", col("investor_id")).alias(
        "unverified_id"
    )
    pre_aggregated = with_risk_grade.groupBy("state", "risk_grade", unverified_id).agg(
        count("*").alias("orders"), exact.total("amount").alias("amount")
    )
    is_unverified = isnotnull("unverified_id")
    grouping_levels = array(*map(lit, ("state_and_risk", "state", "risk", "all")))
    cube = pre_aggregated.cube("state", "risk_grade").agg(
        grouping_levels[grouping_id().cast("int")].alias("group_level"),
        F.sum("orders").alias("order_count"),
        exact.total("amount").alias("total_amount"),
        zeroifnull(F.sum(when(is_unverified, col("orders")))).alias("unverified_count"),
        exact.total(when(is_unverified, col("amount"))).alias("unverified_amount"),
        count_distinct("unverified_id").alias("unverified_investors"),
    )
    return cube.select("group_level", *cube.drop("group_level").columns)


def amount_quantiles(orders: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Compute approximate percentiles of order amount per transaction type and state, using mergeable sketches."""
    percentiles = percentile_approx(
        "amount", list(_QUANTILES.values()), round(1 / relative_error)
    )
    return orders.groupBy("transaction_type", "state").agg(
        count("*").alias("order_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def audit_sample(orders: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Draw a deterministic sample stratified by state and KYC status, taking the orders with the lowest id hashes."""
    stratum_cols = ["state", "kyc_status"]
    population = orders.select("transaction_id", *stratum_cols, "amount")
    # Count `amount` so that both branches of the plan read the same columns and can reuse one shuffle.
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        count("amount").alias("stratum_size")
    )
    sample = top_n_per_key(
        population, stratum_cols, [sha2("transaction_id", 256)], per_stratum, "_draw"
    ).drop("_draw")
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return skew_safe_join(sample, stratum_sizes, stratum_cols).withColumn(
        "sample_weight", weight
    )
