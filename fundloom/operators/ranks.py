"""Prefix sums, consecutive IDs, ranks and medians over groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from fundloom.functions import exact
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.partitions import num_partitions_for_rows
from fundloom.runtime import materialize


def add_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the sum of `amount` over the key's preceding rows by `order`, or 0 for the first row.

    A plain window would process an entire key in one task. Instead, the rows are range-partitioned
    evenly, each partition is summed independently, and a key that spans partitions is offset by its
    total from earlier ones. Range boundaries are sampled, so the partitions are checkpointed before use.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(amount).alias("_carried"))
        .withColumn(
            "_carried",
            F.sum("_carried").over(
                preceding_frame.partitionBy(*keys).orderBy("_slice")
            ),
        )
        .dropna(subset=["_carried"])
    )
    local_sum = F.sum(amount).over(
        preceding_frame.partitionBy(*keys, "_slice").orderBy(*order)
    )
    # Only a partition's first key can start in an earlier one, so `offsets` has at most one row per partition.
    return (
        skew_safe_join(partitioned, broadcast(offsets), [*keys, "_slice"])
        .withColumn(output_col, zeroifnull(local_sum) + zeroifnull("_carried"))
        .drop("_slice", "_carried")
    )


def add_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add `output_col`, numbering the rows from 1 to n by `order` without a global sort.

    Offsets are computed from the row count per value of the leading sort column. Rows that share
    that value are numbered in one task, so the column must be non-null and identify a group of
    bounded size, such as a fund's daily rows.
    """
    leading_col = order[0]
    group_sizes = df.groupBy(leading_col).agg(count("*").alias("_size"))
    offsets = add_exclusive_prefix_sum(
        group_sizes, [], [leading_col], col("_size"), "_offset"
    )
    row_count = offsets.agg(zeroifnull(F.sum("_size"))).first()[0]
    partitioned = df.repartition(
        num_partitions_for_rows(df.sparkSession, row_count), leading_col
    )
    numbered = partitioned.withColumn(
        output_col, row_number().over(Window.partitionBy(leading_col).orderBy(*order))
    )
    return (
        numbered.join(offsets, leading_col)
        .withColumn(output_col, col("_offset") + col(output_col))
        .drop("_offset", "_size")
    )


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return rank statistics for each distinct non-null value per key.

    `tied` counts the rows with that value, `above` those with a greater value and `peers` all with a non-null value.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("tied"))
    )
    ranked = add_exclusive_prefix_sum(
        counts, keys, [desc(value_col)], col("tied"), "above"
    )
    return skew_safe_join(
        ranked, ranked.groupBy(*keys).agg(F.sum("tied").alias("peers")), keys
    )


def median_of_ranked(
    ranked: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per key from `rank_values` output: the middle value, or the mean of the middle two."""
    midpoint = col("peers") / 2
    middle_values = ranked.filter(
        (col("above") <= midpoint) & (col("above") + col("tied") >= midpoint)
    )
    return middle_values.groupBy(*keys).agg(
        (exact.total(value_col) / count("*")).alias(output_col)
    )
