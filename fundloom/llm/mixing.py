"""Temperature sampling: weight each source by a power of its token share, then sample up to a token budget.

An exponent of 1 keeps the natural proportions and 0 weights all sources equally. Lower exponents
flatten the mixture at the cost of repeating small sources.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from fundloom.llm.frames import join_on_expressions, stored
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.ranks import add_exclusive_prefix_sum

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixtureTarget:
    """Target size and balance of a data mixture.

    `budget` is the number of tokens to sample, as a multiple of the corpus size. `entropy` is the target
    entropy of the weights, as a fraction of uniform entropy; None maximizes it subject to `max_epochs`.
    `max_epochs` caps the number of passes over any source and takes precedence over the other two.
    """

    budget: float = 1.0
    entropy: float | None = 0.95
    max_epochs: float = 4.0

    def __post_init__(self):
        if (
            self.budget <= 0
            or self.max_epochs <= 0
            or not 0 <= (self.entropy or 0) <= 1
        ):
            raise ValueError(
                "budget and max_epochs must be positive, and entropy between 0 and 1"
            )


def choose_exponent(
    token_counts: np.ndarray, source_counts: np.ndarray, target: MixtureTarget
) -> float:
    """Return the exponent in [0, 1] that meets `target`, given `source_counts[i]` sources of `token_counts[i]` tokens each."""
    if len(token_counts) < 2:
        return 1.0
    shares = token_counts / (token_counts @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy < target.entropy * np.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / shares).max()
            <= target.max_epochs
        )

    return max(
        (
            0.0
            if target.entropy is None
            else _bisect_lowest_exponent(is_below_target_entropy)
        ),
        _bisect_lowest_exponent(is_within_epoch_limit),
    )


def source_weights(counts: DataFrame, target: MixtureTarget) -> DataFrame:
    """Return `source_tokens`, `exponent`, `weight` and the token `quota` for each `source` that has tokens.

    `counts` needs `source` and `n_tokens`; null is treated as a separate source. The exponent is
    computed from the distinct source sizes, of which a corpus of n tokens has fewer than sqrt(2n).
    """
    source_sizes = (
        counts.filter("n_tokens > 0")
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"))
    )
    source_sizes = stored(source_sizes, "source-sizes")
    token_counts, source_counts = (
        np.array(sorted(source_sizes.groupBy("source_tokens").count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    exponent = choose_exponent(token_counts, source_counts, target)
    weight = try_divide(
        F.pow("source_tokens", exponent),
        lit(float(token_counts**exponent @ source_counts)),
    )
    target_tokens = F.round(
        weight * float(target.budget * (token_counts @ source_counts))
    ).cast("bigint")
    quota = least(target_tokens, floor(col("source_tokens") * target.max_epochs))
    return source_sizes.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def sample_mixture(
    counts: DataFrame, target: MixtureTarget, block_documents: int = 64, seed: int = 0
) -> DataFrame:
    """Return one row per document sample: `doc_id`, `source`, `n_tokens`, `weight`, `epoch`, `block` and `progress`.

    Each source is hashed into blocks of about `block_documents` documents. Every epoch reads the blocks in
    a new seeded permutation, and a document is sampled if its midpoint falls within the quota, so a source
    misses its quota by at most half a document. Only blocks are sorted, never a whole source.
    `progress` is the fraction of the quota used at that midpoint; sorting by it interleaves the sources.

    `counts` needs `doc_id`, `source` and `n_tokens`. Rows without tokens are never sampled. Rows with the
    same ID and source, including nulls, are sampled as one document with their token counts summed.
    Null is treated as a separate source, and sources of equal size get equal weights. Documents are never
    truncated, regardless of size. Other columns are ignored, and empty input produces no rows.
    """
    documents = (
        counts.filter("n_tokens > 0")
        .groupBy("doc_id", "source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    documents = stored(documents, "token-counts")
    block_counts = documents.groupBy("source").agg(
        ceil(count("*") / block_documents).alias("blocks")
    )
    block = pmod(xxhash64("doc_id", lit(seed)), "blocks")
    docs_with_block = stored(
        skew_safe_join(
            documents, stored(block_counts, "layout"), ["source"]
        ).withColumn("block", block),
        "blocks",
    )

    block_sizes = docs_with_block.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    last_epoch = expr("(quota - 1) div source_tokens")
    epoch_blocks = (
        skew_safe_join(
            block_sizes,
            source_weights(documents, target).filter("quota > 0"),
            ["source"],
            "inner",
        )
        .withColumn("epoch", explode(sequence(lit(0).cast("bigint"), last_epoch)))
        .withColumn("turn", xxhash64("source", "epoch", "block", lit(seed)))
    )
    epoch_blocks = add_exclusive_prefix_sum(
        epoch_blocks,
        ["source"],
        ["epoch", "turn", "block"],
        col("block_tokens"),
        "block_start",
    )
    sampled_blocks = epoch_blocks.filter("block_start < quota")

    block_window = Window.partitionBy("source", "block").orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    )
    docs_with_midpoint = docs_with_block.withColumn(
        "middle", F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    )
    progress = (col("block_start") + col("middle")) / col("quota")
    return (
        skew_safe_join(docs_with_midpoint, sampled_blocks, ["source", "block"], "inner")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "weight",
            "epoch",
            "block",
            progress.alias("progress"),
        )
        .filter("progress < 1")
    )


def apply_mixture(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Join `documents` to `samples`, returning one row per sample. Uses a shuffle hash join to avoid sorting the texts."""
    join_keys = {name: col(name) for name in ("doc_id", "source")}
    return join_on_expressions(
        documents, join_keys, samples.hint("shuffle_hash"), "inner"
    )


def _bisect_lowest_exponent(predicate: Callable[[float], bool]) -> float:
    """Binary search for the lowest exponent at which the monotonic `predicate` is true, or 1 if it never is."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
