"""Pairwise comparison within groups of any size, split into tiles (block pairs) of bounded size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)


def group_by_tile(
    df: DataFrame, group_col: str, member_col: str, group_size_col: str, block_size: int
) -> GroupedData:
    """Hash each group into blocks of about `block_size` members, and group its rows by block pair.

    Each pair of members occurs in exactly one tile as an `in_left` and an `in_right` row.
    When a block is paired with itself, its rows are on both sides. A small group forms a single tile.
    """
    return (
        df.withColumn("_blocks", ceil(col(group_size_col) / block_size))
        .withColumn("_block", pmod(xxhash64(member_col), "_blocks"))
        .withColumn("_other", explode(sequence(lit(0), col("_blocks") - 1)))
        .withColumns(
            {
                "in_left": col("_block") <= col("_other"),
                "in_right": col("_block") >= col("_other"),
                "_left_block": least("_block", "_other"),
                "_right_block": greatest("_block", "_other"),
            }
        )
        .drop("_blocks", "_block", "_other")
        .groupBy(group_col, "_left_block", "_right_block")
    )


def generate_tile_pairs(
    tiles: GroupedData, member_col: str, payload: Column
) -> DataFrame:
    """Generate each unordered pair in a tile exactly once, as the struct columns `one` and `other`.

    `payload` is a struct that includes `member_col`. Pairs are streamed within the task, so a
    downstream filter or aggregation is applied before anything is shuffled.
    """
    tile_members = tiles.agg(
        collect_list(when(col("in_left"), payload)).alias("_left"),
        collect_list(when(col("in_right"), payload)).alias("_right"),
    )
    is_canonical_pair = (col("_left_block") != col("_right_block")) | (
        col("one")[member_col] < col("other")[member_col]
    )
    return (
        tile_members.withColumn("one", explode("_left"))
        .withColumn("other", explode("_right"))
        .filter(is_canonical_pair)
        .select("one", "other")
    )
