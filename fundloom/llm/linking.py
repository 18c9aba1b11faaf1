"""Cluster near-duplicate texts that share a hash bucket into connected components.

The result is the same as verifying every pair in every bucket, but most pairs are never generated.
Exact duplicates are collapsed first. Buckets are then split into bounded tiles and compared on compact
sketches, and only each item's nearest candidates are verified against the full texts. Items already in
the same component are not compared, so a very large cluster of near duplicates is resolved in one linear
round. Buckets with deferred candidates go through further rounds, with a growing per-item candidate
limit (`allowance`), until none remain.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from operator import mul
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from fundloom.llm import arrays
from fundloom.llm.frames import limit_arrow_batch_size, stored, sanitized_text
from fundloom.llm.repeats import repeated_values
from fundloom.operators.components import connected_components
from fundloom.operators.dedup import keep_first, top_n_per_key
from fundloom.operators.joins import (
    semi_join,
    skew_safe_join,
    maybe_having_key,
    surely_lacking_key,
)

_PROBES_PER_TILE = 256
_MEMBERS_PER_TILE = 1024
_PAIRS_PER_BATCH = 1 << 14
_CANDIDATE_SCHEMA = "node bigint, partner bigint, distance bigint, held_back boolean"


class Similarity(Protocol):
    """A text similarity measure with an approximate prefilter and an exact check, both of which run on executors."""

    def screen(
        self, sketch_xor: np.ndarray, sizes: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return an approximate distance for each pair, given the XOR of its sketches and one row of `sizes` per side.

        The distance is -1 if the pair cannot match, or if it also shares a lower bucket and is compared there.
        """

    def confirm(self, texts: pa.Array, other_texts: pa.Array) -> list[bool]:
        """Return whether each pair of full texts is a match."""


def find_duplicate_occurrences(
    occurrences: DataFrame,
    texts: DataFrame,
    buckets: Callable[[DataFrame], DataFrame],
    likeness: Similarity,
    add_sketches: Callable[[DataFrame], DataFrame] = lambda items: items,
) -> DataFrame:
    """Return each duplicate's `place` and the lowest place in its component (`first`). Rows may repeat.

    `occurrences` is a materialised table with a unique `node` id, a sortable `place`, a `digest` shared by
    exact duplicates, a `size`, a `sketch` of 64-bit words and any columns that `buckets` needs. `buckets`
    receives one such row per digest and returns a (`bucket`, `node`) row per membership. `texts` holds the
    `text` at each `place`; it is scanned once, and only texts that share a bucket are shuffled.
    The `sketch` column may be omitted if `add_sketches` adds it to those rows.
    """
    limit_arrow_batch_size(occurrences.sparkSession)
    keyed = occurrences.withColumn("key", xxhash64("digest"))
    duplicate_keys = repeated_values(keyed, "key")
    possible_duplicates = maybe_having_key(keyed, duplicate_keys, ["key"])
    # Sort by node like the other items, so that `buckets` sees consecutive nodes together without a shuffle.
    representatives = stored(
        keep_first(possible_duplicates, ["digest"], ["place"]).orderBy("node"),
        "originals",
    )
    distinct_items = surely_lacking_key(keyed, duplicate_keys, ["key"]).union(
        representatives
    )
    members = stored(_deduplicate_buckets(buckets(distinct_items)), "buckets")

    bucketed_items = semi_join(
        maybe_having_key(distinct_items, members, ["node"]),
        members.select("node").distinct(),
        ["node"],
    )
    candidates = stored(
        add_sketches(bucketed_items).select(
            "node", "digest", "place", "size", "sketch"
        ),
        "candidates",
    )
    prefiltered_texts = maybe_having_key(texts, candidates, ["place"]).dropDuplicates(
        ["place"]
    )
    texts = stored(
        prefiltered_texts.join(candidates, "place").select(
            "node", sanitized_text().alias("text")
        ),
        "candidate-texts",
    )

    clustered = _with_component(
        candidates.select("node", "digest", "place"),
        _find_bucket_components(members, candidates, texts, likeness),
    )
    with_first = skew_safe_join(
        clustered,
        clustered.groupBy("component").agg(F.min("place").alias("first")),
        ["component"],
    )
    near_duplicates = stored(
        with_first.filter("place != first").select("digest", "place", "first"), "groups"
    )
    # Use a plain join: `skew_safe_join` would share its shuffle with the next join, which then could not split a skewed digest.
    first_by_digest = representatives.join(
        near_duplicates.drop("place"), "digest", "left"
    ).withColumn("first", coalesce("first", "place"))
    exact_duplicates = skew_safe_join(
        possible_duplicates, first_by_digest.select("digest", "first"), ["digest"]
    ).filter("place != first")
    return exact_duplicates.select("place", "first").union(
        near_duplicates.drop("digest")
    )


def filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose 64-bit `key` occurs more than once. Most other rows are dropped before full rows are shuffled."""
    duplicate_keys = repeated_values(df, key)
    return semi_join(maybe_having_key(df, duplicate_keys, [key]), duplicate_keys, [key])


def replicate_to_tiles(
    df: DataFrame, probe_block: Column, num_probe_blocks: Column, group_size: Column
) -> DataFrame:
    """Replicate a group's rows across (`probe_block`, `member_block`) tiles so each probe is paired with each row once.

    `probe_block` is a probe's block index out of the group's `num_probe_blocks`, and null for other rows.
    `group_size` is the number of rows in the group. A probe's extra copies are flagged `probing`.
    """
    num_member_blocks = ceil(group_size / _MEMBERS_PER_TILE)

    def build_tile_array(
        count: Column,
        tile_coordinates: Callable[[Column], tuple[Column, Column]],
        is_probe: bool,
    ) -> Column:
        indices = sequence(lit(0), count - 1)
        return transform(
            indices, lambda i: struct(*tile_coordinates(i), lit(is_probe))
        ).cast(
            "array<struct<probe_block: bigint, member_block: bigint, probing: boolean>>"
        )

    member_tiles = build_tile_array(
        num_probe_blocks,
        lambda i: (i, pmod(xxhash64("node"), num_member_blocks)),
        False,
    )
    probe_tiles = build_tile_array(num_member_blocks, lambda i: (probe_block, i), True)
    return df.select(
        "*",
        inline(
            when(probe_block.isNull(), member_tiles).otherwise(
                concat(member_tiles, probe_tiles)
            )
        ),
    )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and keep only the lowest bucket id among buckets with identical members."""
    signature_aggs = (
        F.count("*").alias("size"),
        F.min("node").alias("lowest"),
        bit_xor(xxhash64("node")).alias("check"),
    )
    signatures = members.groupBy("bucket").agg(*signature_aggs).filter("size > 1")
    distinct_buckets = signatures.groupBy("size", "lowest", "check").agg(
        F.min("bucket").alias("bucket")
    )
    return semi_join(members, distinct_buckets, ["bucket"])


def _find_bucket_components(
    members: DataFrame, candidates: DataFrame, texts: DataFrame, likeness: Similarity
) -> DataFrame:
    """Compute connected components of the matches within buckets, with a row for each node connected to a lower one."""
    components = members.select("node", col("node").alias("component")).limit(0)
    sketches = candidates.select("node", "size", "sketch")
    for allowance in _candidate_limits():
        tiles = _build_tiles(_with_component(members, components), sketches, allowance)
        pairs = tiles.mapInArrow(
            partial(_generate_candidates, likeness=likeness, allowance=allowance),
            _CANDIDATE_SCHEMA,
        )
        pairs = pairs.groupBy("node", "partner", "distance").agg(
            bool_or("held_back").alias("held_back")
        )
        ranked_pairs = stored(
            top_n_per_key(
                pairs, ["node"], ["distance", "partner"], allowance + 1, "rank"
            ),
            "proposals",
        )
        has_deferred = col("held_back") | (col("rank") > allowance)
        pair_count, deferred_count = ranked_pairs.agg(
            F.count("partner"), count_if(has_deferred)
        ).first()
        if pair_count:
            edges = _verify_pairs(
                ranked_pairs.filter(col("rank") <= allowance), texts, likeness
            )
            components = connected_components(edges.union(components))
        if not deferred_count:
            return components
        pending_buckets = (
            semi_join(members, ranked_pairs.filter(has_deferred), ["node"])
            .select("bucket")
            .distinct()
        )
        members = stored(semi_join(members, pending_buckets, ["bucket"]), "buckets")
    raise AssertionError("The last allowance exceeds the size of any bucket")


def _candidate_limits() -> Iterator[int]:
    """Return the per-node candidate limit for each round: 1, 4, 32, 512 and so on.

    A few candidates usually connect a cluster; only large groups near the similarity threshold need many.
    """
    return accumulate((2**exponent for exponent in range(2, 10)), mul, initial=1)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return skew_safe_join(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _build_tiles(members: DataFrame, sketches: DataFrame, allowance: int) -> DataFrame:
    """Return one row per tile for each bucket with members outside its largest component (flagged `stray`).

    Only those members need to probe. At most `allowance` blocks of them do so; if there are more, the
    bucket's tiles are flagged `partial`.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest_component = F.min(struct(-col("count"), "component"))["component"]
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("members"),
        ceil((F.sum("count") - F.max("count")) / _PROBES_PER_TILE).alias(
            "stray_blocks"
        ),
        largest_component.alias("largest"),
    )
    rows = skew_safe_join(
        skew_safe_join(
            members, bucket_stats.filter("stray_blocks > 0"), ["bucket"], "inner"
        ),
        sketches,
        ["node"],
        "inner",
    )
    outside_largest = col("component") != col("largest")
    probe_block = pmod(xxhash64("bucket", "node"), "stray_blocks")
    rows = rows.withColumns(
        {
            "stray": outside_largest,
            "probes": outside_largest & (probe_block < allowance),
        }
    )
    rows = replicate_to_tiles(
        rows,
        when(col("probes"), probe_block),
        least("stray_blocks", lit(allowance)),
        col("members"),
    )
    item = struct("node", "component", "size", "sketch", "stray", "probes", "probing")
    tiles = rows.groupBy(
        "bucket",
        "probe_block",
        "member_block",
        (col("stray_blocks") > allowance).alias("partial"),
    )
    return tiles.agg(collect_list(item).alias("items")).select(
        "bucket", "partial", "items"
    )


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], likeness: Similarity, allowance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each `stray` node's nearest candidates in other components, flagged `held_back` if it may have more."""
    for batch in batches:
        items = batch["items"].flatten()
        node, component, size, outside_largest, is_probe, is_probe_copy = (
            items.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "component", "size", "stray", "probes", "probing")
        )
        sketch = arrays.to_matrix(items.field("sketch")).view(np.uint64)
        offsets = batch["items"].offsets.to_numpy()
        tile = arrays.row_indices(offsets)
        probe_indices = np.flatnonzero(is_probe_copy)
        member_indices = np.flatnonzero(~is_probe_copy)
        probe_offsets = np.searchsorted(probe_indices, offsets)
        bucket = batch["bucket"].to_numpy()[tile]
        probe_starts = probe_offsets[tile[member_indices]]
        probe_counts = np.diff(probe_offsets)[tile[member_indices]]
        nearest = np.zeros((3, 0), np.int64)
        pruned_size = _PAIRS_PER_BATCH
        for chunk in arrays.chunk_slices(probe_counts, _PAIRS_PER_BATCH):
            member = np.repeat(member_indices[chunk], probe_counts[chunk])
            probe = probe_indices[
                arrays.concat_ranges(probe_starts[chunk], probe_counts[chunk])
            ]
            should_compare = (component[member] != component[probe]) & (
                ~is_probe[member] | (node[probe] < node[member])
            )
            member = member[should_compare]
            probe = probe[should_compare]
            pair_indices = np.where(
                outside_largest[member], [member, probe], [probe, member]
            )
            distance = likeness.screen(
                sketch[member] ^ sketch[probe], size[pair_indices], bucket[member]
            )
            nearest = np.hstack(
                [nearest, np.vstack([node[pair_indices], distance])[:, distance >= 0]]
            )
            if nearest.shape[1] > 2 * pruned_size:
                nearest, _ = _nearest_candidates(nearest, allowance + 1)
                pruned_size = max(pruned_size, nearest.shape[1])
        nearest, has_deferred = _nearest_candidates(nearest, allowance)
        yield _to_candidate_batch(*np.ascontiguousarray(nearest), has_deferred)
        yield _placeholder_candidates(
            node[offsets[:-1][batch["partial"].to_numpy(zero_copy_only=False)]]
        )


def _nearest_candidates(
    pairs: np.ndarray, allowance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `allowance` nearest (node, partner, distance) columns per node, and flag those whose node had more."""
    node, partner, distance = pairs
    counts = np.unique(node, return_counts=True)[1]
    within_limit = arrays.concat_ranges(0, counts) < allowance
    return (
        pairs[:, np.lexsort((partner, distance, node))[within_limit]],
        np.repeat(counts > allowance, counts)[within_limit],
    )


def _placeholder_candidates(node: np.ndarray) -> pa.RecordBatch:
    """Build candidates with a null partner that rank last and only carry the nodes' buckets into the next round."""
    count = len(node)
    return _to_candidate_batch(
        node,
        pa.nulls(count, pa.int64()),
        np.full(count, np.iinfo(np.int64).max),
        np.ones(count, bool),
    )


def _to_candidate_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["node", "partner", "distance", "held_back"])


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: Similarity
) -> DataFrame:
    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = likeness.confirm(batch["text"], batch["other"])
            yield batch.select(["node", "partner"]).filter(
                pa.array(is_match, pa.bool_())
            )

    texts = maybe_having_key(
        texts, pairs.select(explode(array("node", "partner")).alias("node")), ["node"]
    )
    pairs = skew_safe_join(
        pairs.select("node", "partner"),
        texts.toDF("partner", "other"),
        ["partner"],
        "inner",
    )
    return skew_safe_join(pairs, texts, ["node"], "inner").mapInArrow(
        filter_matches, "node bigint, partner bigint"
    )
