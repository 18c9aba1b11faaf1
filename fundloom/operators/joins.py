"""Skew-safe joins and Bloom filter pre-filtering of a large DataFrame against a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `table` on `keys` with null-safe equality, tolerating key skew in `rows`.

    There is no broadcast hint: Spark broadcasts `table` only if it is small enough, and otherwise
    adaptive query execution (AQE) splits the skewed partitions of `rows`. AQE can split them only
    if the join does not share its shuffles with an upstream or downstream aggregation on the same
    key. The null-safe comparison ensures this, because it partitions on expressions of the keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `table`."""
    return skew_safe_join(rows, table.select(*keys), keys, "left_semi")


def maybe_having_key(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], words: int = 1 << 20
) -> DataFrame:
    """Return the rows whose key may exist in `table`, using a Bloom filter to avoid shuffling `rows`.

    Use this as a pre-filter for a highly selective exact join. The filter holds the keys of `table`
    in at most `words` 64-bit words, which bounds the broadcast size. There are no false negatives,
    but the false positive rate rises as the filter fills. Key types must match on both sides.
    """
    return _bloom_join(rows, table, keys, words, "left_semi")


def surely_lacking_key(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], words: int = 1 << 20
) -> DataFrame:
    """Return the rows that the Bloom filter rules out: the complement of `maybe_having_key`."""
    return _bloom_join(rows, table, keys, words, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `table` and the rest. Each result scans `rows` without shuffling it."""
    return maybe_having_key(rows, table, keys), surely_lacking_key(rows, table, keys)


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `table`."""
    return skew_safe_join(rows, table.select(*keys), keys, "left_anti")


def _bloom_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], words: int, how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash} >> 12, {words})")
    bitmask = expr(
        f"(1L << int({key_hash} & 63)) | (1L << int(({key_hash} >> 6) & 63))"
    )
    bloom_filter = table.groupBy(word_index.alias("_bloom_word")).agg(
        bit_or(bitmask).alias("_bloom_bits")
    )
    might_contain = (word_index == col("_bloom_word")) & (
        col("_bloom_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
