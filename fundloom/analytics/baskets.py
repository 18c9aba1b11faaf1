"""Market basket analysis of funds bought by the same investors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode_outer,
    greatest,
    least,
    lit,
    size,
    struct,
)

from fundloom.functions.funds import is_redemption
from fundloom.operators.dedup import top_n_per_key
from fundloom.operators.joins import anti_join, skew_safe_join
from fundloom.operators.tiles import group_by_tile, generate_tile_pairs
from fundloom.runtime import materialize

_PURCHASE_KEY = ["investor_id", "amfi_code"]
_PAIR_KEY = ["code_a", "code_b"]


def find_co_purchased_funds(
    orders: DataFrame, min_buyers: int = 5, wide_basket: int = 64
) -> DataFrame:
    """Return every fund pair with at least `min_buyers` common buyers, with its lift. Counts are exact.

    A pooled account can hold nearly every fund, so generating all of its pairs is too expensive. Since
    a pair needs `min_buyers` buyers, each fund can exclude the `min_buyers - 1` buyers with the largest
    baskets (above `wide_basket` funds) without losing a qualifying pair. The excluded buyers are then
    added back to the candidate pairs' counts. The rest of each large basket is paired in bounded tiles.
    """
    purchases = materialize(
        orders.filter(~is_redemption()).select(*_PURCHASE_KEY).distinct()
    )
    basket_sizes = purchases.groupBy("investor_id").agg(count("*").alias("basket"))
    with_basket_size = skew_safe_join(purchases, basket_sizes, ["investor_id"], "inner")
    large_baskets = materialize(with_basket_size.filter(col("basket") > wide_basket))
    excluded_buyers = top_n_per_key(
        large_baskets,
        ["amfi_code"],
        [desc("basket"), "investor_id"],
        min_buyers - 1,
        "place",
    )

    purchases_to_pair = anti_join(
        with_basket_size.filter(col("basket") > 1), excluded_buyers, _PURCHASE_KEY
    )
    tiles = group_by_tile(
        purchases_to_pair, "investor_id", "amfi_code", "basket", wide_basket
    )
    code_cols = "one.amfi_code", "other.amfi_code"
    pair_counts = (
        generate_tile_pairs(tiles, "amfi_code", struct("amfi_code"))
        .groupBy(
            least(*code_cols).alias("code_a"), greatest(*code_cols).alias("code_b")
        )
        .agg(count("*").alias("counted"))
    )

    pairs = _add_excluded_buyers(
        pair_counts, excluded_buyers, large_baskets, min_buyers
    )
    buyer_counts = purchases.groupBy("amfi_code").count()
    for side in "ab":
        pairs = skew_safe_join(
            pairs, buyer_counts.toDF(f"code_{side}", f"buyers_{side}"), [f"code_{side}"]
        )
    num_investors = basket_sizes.agg(count("*").cast("double")).scalar()
    buyer_count_product = col("buyers_a").cast("double") * col("buyers_b")
    return pairs.withColumn(
        "lift", col("common_buyers") * num_investors / buyer_count_product
    )


def _add_excluded_buyers(
    pair_counts: DataFrame,
    excluded_buyers: DataFrame,
    large_baskets: DataFrame,
    min_buyers: int,
) -> DataFrame:
    """Add excluded buyers who bought both funds to each pair's count, and keep pairs that reach `min_buyers`."""
    excluded_by_fund = excluded_buyers.groupBy("amfi_code").agg(
        collect_list("investor_id")
    )
    for side in "ab":
        pair_counts = skew_safe_join(
            pair_counts,
            excluded_by_fund.toDF(f"code_{side}", f"aside_{side}"),
            [f"code_{side}"],
        )
    excluded_ids = array_union(*(coalesce(f"aside_{side}", array()) for side in "ab"))
    candidates = pair_counts.filter(
        col("counted") + size(excluded_ids) >= min_buyers
    ).select(*_PAIR_KEY, "counted", explode_outer(excluded_ids).alias("investor_id"))
    for side in "ab":
        purchase_flags = large_baskets.select(
            "investor_id",
            col("amfi_code").alias(f"code_{side}"),
            lit(True).alias(f"has_{side}"),
        )
        candidates = skew_safe_join(
            candidates, purchase_flags, ["investor_id", f"code_{side}"]
        )
    return (
        candidates.groupBy(*_PAIR_KEY)
        .agg(
            (F.max("counted") + count_if(col("has_a") & col("has_b"))).alias(
                "common_buyers"
            )
        )
        .filter(col("common_buyers") >= min_buyers)
    )
