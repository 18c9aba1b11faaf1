"""Deduplication and top-N selection per key with an explicit ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from fundloom.operators.joins import maybe_having_key
from fundloom.runtime import materialize_with_stats


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `rank_col`.

    Spark applies a small row-number limit both before and after the shuffle, so each input task
    shuffles at most `n` rows even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order`; `dropDuplicates` would keep an arbitrary one."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with a duplicate key. Scans `rows` twice and shuffles only key hashes."""
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    duplicate_hashes = materialize_with_stats(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    return maybe_having_key(hashed, duplicate_hashes, ["_key_hash"]).drop("_key_hash")
