"""Anomaly scoring for orders."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    greatest,
    hypot,
    lit,
    log,
    rint,
    row_number,
    sqrt,
    struct,
    when,
)

from fundloom.operators.joins import skew_safe_join
from fundloom.runtime import run_concurrently, materialize, materialize_with_stats

# Grouping keys of the peer groups that an order is compared with, from coarsest to finest.
_GROUP_KEYS = {
    "market": ["transaction_type"],
    "fund": ["amfi_code", "transaction_type"],
    "investor": ["investor_id", "transaction_type"],
}
# Each group's statistics are shrunk toward the coarser group's, a prior weighted as this many orders.
_PRIOR_WEIGHT = 2
# Amounts are compared on a log scale, and each group's standard deviation is floored at this value.
_MIN_STDDEV = 0.35
_Z_SCORE_THRESHOLD = 3

# Each matching rule adds one point to an order's score.
_WARNING_RULES = {
    "identity_rejected": "kyc_status = 'Rejected'",
    "unknown_fund": "risk_grade IS NULL",
    "only_high_risk_order": "risk_grade = 'Very High' AND investor.high_risk_orders = 1 AND investor.orders >= 10",
}


def score_orders(
    orders: DataFrame, funds: DataFrame, queue_length: int = 500
) -> DataFrame:
    """Compute an anomaly `score` and `reasons` for every order, and a `queue_position` for the top scores.

    `investor_deviation` and `fund_deviation` are z-scores of the log amount against other orders of
    the same type from that investor and in that fund, respectively. The statistics are leave-one-out,
    so a single large outlier cannot mask itself.
    """
    output_cols = [
        "transaction_id",
        "investor_id",
        "amfi_code",
        "transaction_type",
        "transaction_date",
        "amount",
    ]
    orders_with_risk = skew_safe_join(
        orders, funds.select("amfi_code", "risk_grade"), ["amfi_code"]
    )
    features = materialize(
        orders_with_risk.select(
            *output_cols, "kyc_status", "risk_grade", log("amount").alias("size")
        )
    )

    group_stats = run_concurrently(
        orders.sparkSession,
        [partial(_group_stats, features, name) for name in _GROUP_KEYS],
    )
    with_stats = features.withColumns({"mean": col("size"), "variance": lit(1.0)})
    for name, stats in zip(_GROUP_KEYS, group_stats):
        with_stats = _update_prior_with_group(
            skew_safe_join(with_stats, stats, _GROUP_KEYS[name]), name
        )

    warning_flags = {
        name: coalesce(expr(condition), lit(False))
        for name, condition in _WARNING_RULES.items()
    }
    outlier_flags = {
        f"amount_for_{name}": F.abs(f"{name}_deviation") >= _Z_SCORE_THRESHOLD
        for name in ("investor", "fund")
    }
    score = sum(
        (flag.cast("int") for flag in warning_flags.values()),
        hypot("investor_deviation", "fund_deviation"),
    )
    reasons = concat_ws(
        ",",
        *(when(flag, name) for name, flag in (outlier_flags | warning_flags).items()),
    )
    scored = materialize(
        with_stats.select(
            *output_cols,
            "investor_deviation",
            "fund_deviation",
            score.alias("score"),
            reasons.alias("reasons"),
        )
    )

    sort_order = [desc("score"), "transaction_id"]
    position = row_number().over(Window.orderBy(*sort_order)).alias("queue_position")
    queue = (
        scored.orderBy(*sort_order)
        .limit(queue_length)
        .select("transaction_id", position)
    )
    return skew_safe_join(scored, queue, ["transaction_id"])


def _group_stats(orders: DataFrame, name: str) -> DataFrame:
    """Aggregate each group's counts and sums into a struct column called `name`."""
    stats = struct(
        count("*").alias("orders"),
        count_if(col("risk_grade") == "Very High").alias("high_risk_orders"),
        F.sum("size").alias("total"),
        F.sum(col("size") * col("size")).alias("squares"),
    )
    return materialize_with_stats(
        orders.groupBy(*_GROUP_KEYS[name]).agg(stats.alias(name))
    )


def _update_prior_with_group(df: DataFrame, name: str) -> DataFrame:
    """Update the prior `mean` and `variance` with this group's leave-one-out statistics, and add the z-score."""
    log_amount = col("size")
    weight = col(f"{name}.orders") - 1 + _PRIOR_WEIGHT
    mean = (col(f"{name}.total") - log_amount + _PRIOR_WEIGHT * col("mean")) / weight
    prior_second_moment = col("variance") + col("mean") * col("mean")
    second_moment = (
        col(f"{name}.squares")
        - log_amount * log_amount
        + _PRIOR_WEIGHT * prior_second_moment
    ) / weight
    variance = greatest(second_moment - mean * mean, lit(_MIN_STDDEV**2))
    z_score = (log_amount - col("mean")) / sqrt("variance")
    updated = df.withColumns({"mean": mean, "variance": variance})
    return updated.withColumn(f"{name}_deviation", rint(z_score * 1000) / 1000)
