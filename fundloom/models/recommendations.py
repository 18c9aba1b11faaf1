"""Recommend funds using item-to-item collaborative filtering on purchase history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from fundloom.functions.funds import if_purchase
from fundloom.models.outcome import ModelResult
from fundloom.operators.columns import union_by_name
from fundloom.operators.dedup import top_n_per_key
from fundloom.operators.joins import semi_join, skew_safe_join
from fundloom.operators.partitions import num_partitions_for
from fundloom.operators.ranks import add_exclusive_prefix_sum
from fundloom.operators.timeseries import ordered_window
from fundloom.runtime import materialize, materialize_with_stats

_HOLDING_KEY = ["investor_id", "amfi_code"]

# Small enough that popularity mainly ranks the funds that have no transition from a held fund.
_POPULARITY_WEIGHT = 0.001


def recommend_funds(
    orders: DataFrame, top_n: int = 5, test_days: int = 90
) -> ModelResult:
    """Recommend `top_n` funds that each investor does not hold, training on all but the last `test_days`.

    The model is a Markov chain over funds. Each consecutive pair of an investor's first purchases
    counts as a transition in both directions. A fund's score is its highest transition probability
    from any held fund, plus a small popularity term. The ranking is exact over all funds: for an
    investor holding n funds, the best candidates are within the first n + `top_n` of each ranked list.
    The report counts hits in the test period for both the model and a popularity baseline.
    """
    # Group redemptions under a null holding key so that they still count toward the latest order date.
    holdings = materialize(
        orders.groupBy(*(if_purchase(name).alias(name) for name in _HOLDING_KEY)).agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    cutoff = lit(holdings.agg(date_sub(F.max("last_date"), test_days)).first()[0]).cast(
        "date"
    )
    purchases = holdings.dropna(subset=_HOLDING_KEY).drop("last_date")
    train_df = purchases.filter(col("first_date") <= cutoff)
    holdout_df = purchases.filter(col("first_date") > cutoff)

    basket_sizes = train_df.groupBy("investor_id").agg(count("*").alias("basket"))
    buyer_counts = train_df.groupBy("amfi_code").count()
    popularity = materialize_with_stats(
        add_exclusive_prefix_sum(
            buyer_counts, [], [desc("count"), "amfi_code"], lit(1), "place"
        ).drop("count")
    )
    transitions = materialize_with_stats(_rank_transitions(train_df, popularity))
    candidates = _transition_candidates(
        skew_safe_join(train_df, basket_sizes, ["investor_id"]), transitions, top_n
    )
    num_partitions = num_partitions_for(orders)
    recommendations = materialize(
        _select_top_unheld_funds(
            [candidates, _popular_candidates(basket_sizes, popularity, top_n)],
            train_df,
            top_n,
            num_partitions,
        )
    )

    test_df = semi_join(
        semi_join(holdout_df, popularity, ["amfi_code"]), basket_sizes, ["investor_id"]
    )
    test_investors = test_df.select("investor_id").distinct()
    test_basket_sizes, test_investor_holdings = (
        semi_join(df, test_investors, ["investor_id"])
        for df in (basket_sizes, train_df)
    )
    baseline = _select_top_unheld_funds(
        [_popular_candidates(test_basket_sizes, popularity, top_n)],
        test_investor_holdings,
        top_n,
        num_partitions,
    )
    return ModelResult(
        recommendations,
        _count_hits(test_df, {"hits": recommendations, "baseline_hits": baseline}),
    )


def _rank_transitions(train_df: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return every `neighbour` of each fund with its `score` and its rank in `choice`, where 1 is best."""
    next_fund = lead("amfi_code").over(
        ordered_window(["investor_id"], "first_date", "amfi_code")
    )
    transitions = (
        train_df.withColumn("following", next_fund)
        .dropna(subset=["following"])
        .selectExpr(
            "stack(2, amfi_code, following, following, amfi_code) AS (amfi_code, neighbour)"
        )
        .groupBy("amfi_code", "neighbour")
        .count()
    )
    transitions = skew_safe_join(
        transitions,
        popularity.withColumnRenamed("amfi_code", "neighbour"),
        ["neighbour"],
    )
    probability = col("count") / F.sum("count").over(Window.partitionBy("amfi_code"))
    rank = row_number().over(ordered_window(["amfi_code"], desc("score"), "neighbour"))
    return transitions.select(
        "amfi_code", "neighbour", (probability + _popularity_score()).alias("score")
    ).withColumn("choice", rank)


def _transition_candidates(
    holdings: DataFrame, transitions: DataFrame, top_n: int
) -> DataFrame:
    """Return enough neighbours of each held fund that `top_n` remain after excluding the investor's holdings."""
    neighbour_counts = transitions.groupBy("amfi_code").agg(
        F.max("choice").alias("choices")
    )
    ranks = explode(
        sequence(lit(1), least("choices", (col("basket") + top_n).cast("int")))
    )
    exploded = skew_safe_join(
        holdings, neighbour_counts, ["amfi_code"], "inner"
    ).withColumn("choice", ranks)
    return skew_safe_join(exploded, transitions, ["amfi_code", "choice"]).selectExpr(
        "investor_id", "neighbour AS amfi_code", "score"
    )


def _popularity_score() -> Column:
    return _POPULARITY_WEIGHT / (col("place") + 1)


def _popular_candidates(
    basket_sizes: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return enough of the most popular funds that `top_n` remain after excluding the investor's holdings."""
    ranks = explode(sequence(lit(0), col("basket") + top_n - 1)).alias("place")
    return skew_safe_join(
        basket_sizes.select("investor_id", ranks), popularity, ["place"], "inner"
    ).select(*_HOLDING_KEY, _popularity_score().alias("score"))


def _select_top_unheld_funds(
    candidate_dfs: list[DataFrame], holdings: DataFrame, top_n: int, num_partitions: int
) -> DataFrame:
    # Repartition first: candidates have few duplicates, so map-side aggregation would hold nearly all of a task's rows in memory.
    scored = (
        union_by_name(
            [*candidate_dfs, holdings.select(*_HOLDING_KEY, lit(True).alias("held"))]
        )
        .repartition(num_partitions, *_HOLDING_KEY)
        .groupBy(*_HOLDING_KEY)
        .agg(F.max("score").alias("score"), count("held").alias("held"))
        .filter(col("held") == 0)
    )
    top_funds = top_n_per_key(
        scored, ["investor_id"], [desc("score"), "amfi_code"], top_n, "rank_no"
    )
    return top_funds.select("investor_id", "rank_no", "amfi_code", "score")


def _count_hits(
    test_df: DataFrame, recommendations_by_metric: dict[str, DataFrame]
) -> DataFrame:
    def count_investors_with_hit(rank_col: str) -> Column:
        return count_distinct(when(isnotnull(rank_col), col("investor_id"))).alias(
            rank_col
        )

    for metric, recommendations in recommendations_by_metric.items():
        test_df = test_df.join(
            recommendations.select(*_HOLDING_KEY, col("rank_no").alias(metric)),
            _HOLDING_KEY,
            "left",
        )
    return test_df.agg(
        count_distinct("investor_id").alias("tested_investors"),
        *map(count_investors_with_hit, recommendations_by_metric)
    )
