"""Near-duplicate embedding detection using sorted random projections (Charikar, 2002).

Each pass assigns every vector a key of random-hyperplane bits and sorts each label's vectors by it.
Similar vectors tend to share a long key prefix, and so land in the same window of neighbours, where all
pairwise cosine similarities are computed. The edges from all passes form connected components. A dense
component can be larger than any window, so the links within each component are then counted exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from fundloom.llm import arrays
from fundloom.llm.frames import limit_arrow_batch_size, materialize_and_clean_up, stored
from fundloom.llm.linking import replicate_to_tiles
from fundloom.operators.columns import union_by_name
from fundloom.operators.components import contract_to_stars, connected_components
from fundloom.operators.dedup import keep_first
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.ranks import add_exclusive_prefix_sum

_KEY_BITS = 64
_PASSES_PER_JOB = 4
_PROBES_PER_TILE = 1024
_GROUP_KEY = ["label", "dimensions"]


@dataclass(frozen=True)
class CosineSearch:
    """Search settings: link vectors with cosine similarity of at least `threshold`, comparing `window` at a time.

    Each label gets enough passes to keep the false negative rate for pairs exactly at the threshold near
    `miss_rate`, assuming uniformly distributed vectors. More similar pairs are missed far less often.
    """

    threshold: float = 0.93
    window: int = 1024
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.window > 1):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and window must be 2 or more"
            )

    def passes(self, num_vectors: Column) -> Column:
        """Return the pass count for a label with `num_vectors` distinct vectors. One pass is exact if they fit in a window."""
        # A pair almost always shares a window if its common prefix matches only a quarter of a window's worth of vectors.
        prefix_bits = log2(4 * num_vectors / self.window)
        collision_prob = F.pow(1 - math.acos(self.threshold) / math.pi, prefix_bits)
        return when(
            num_vectors > self.window,
            ceil(math.log(self.miss_rate) / log1p(-collision_prob)),
        ).otherwise(1)


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Rows are compared only if they have the same non-null `label` and the same `embedding` dimension,
    using double-precision cosine similarity. `n_links` counts the other directly linked rows.
    `component_id` is the smallest id in the connected component, and that row is kept. A row with a null id,
    or a vector that is null, empty, zero or has a null or non-finite element, has no links and is kept.
    Duplicate rows link to each other like any identical vectors, and the threshold is inclusive.
    Other columns are ignored, and empty input gives an empty result.
    """
    spark = embeddings.sparkSession
    limit_arrow_batch_size(spark)
    is_valid = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = struct(
        *(
            xxhash64(lit(salt), "label", "embedding").alias(salt)
            for salt in ("high", "low")
        )
    )
    rows = embeddings.select("vec_id", "label", "embedding").withColumn(
        "digest", when(expr(is_valid), digest)
    )
    distinct = rows.dropna(subset=["digest"]).groupBy("digest", "label", "embedding")
    distinct = distinct.agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    node_columns = {
        "node": monotonically_increasing_id(),
        "dimensions": size("embedding"),
    }
    vectors = stored(distinct.withColumns(node_columns), "vectors")

    components = materialize_and_clean_up(
        spark,
        lambda: connected_components(_find_window_edges(vectors, search)),
        "components",
    )
    link_counts = _count_links(vectors, components, search.threshold)
    digest_results = skew_safe_join(vectors, link_counts, ["node"]).selectExpr(
        "digest",
        "coalesce(alike, copies) - 1 AS n_links",
        "coalesce(component_id, first) AS component_id",
    )
    row_results = skew_safe_join(rows, digest_results, ["digest"]).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "bigint(coalesce(component_id, vec_id)) AS component_id",
    )
    return row_results.withColumn("kept", expr("vec_id <=> component_id"))


def _find_window_edges(vectors: DataFrame, search: CosineSearch) -> DataFrame:
    """Return edges that connect the vectors linked within any window of any pass; at most one per vector and pass."""
    groups = stored(
        vectors.groupBy(*_GROUP_KEY).agg(
            search.passes(count("*")).cast("int").alias("passes")
        ),
        "labels",
    )
    num_passes = groups.agg(F.max("passes")).first()[0] or 1

    @arrow_udf("array<bigint>")
    def compute_sort_keys(embeddings: pa.Array) -> pa.Array:
        keys = np.zeros((len(embeddings), num_passes), np.int64)
        for row_indices, unit_vectors in _group_by_dimension(embeddings):
            for pass_index in range(num_passes):
                hyperplanes = np.random.default_rng(
                    [search.seed, pass_index]
                ).standard_normal((unit_vectors.shape[1], _KEY_BITS))
                keys[row_indices, pass_index] = np.packbits(
                    unit_vectors @ hyperplanes > 0
                ).view(">i8")
        return arrays.lists(keys)

    def find_edges_in_window(window: pa.Table) -> pa.Table:
        unit_vectors = _l2_normalize(window["embedding"])
        endpoints = np.nonzero(
            np.triu(unit_vectors @ unit_vectors.T >= search.threshold, 1)
        )
        return pa.table(
            contract_to_stars(window["node"].to_numpy()[np.array(endpoints)])
        )

    # Sort only the keys, not the embeddings. Ties are broken by a different hash in every pass.
    keys = posexplode_outer(F.slice(compute_sort_keys("embedding"), 1, "passes")).alias(
        "pass", "key"
    )
    keyed = stored(
        skew_safe_join(vectors, groups, _GROUP_KEY).select(
            "node", *_GROUP_KEY, col("digest.low"), keys
        ),
        "sort-keys",
    )
    ranked = add_exclusive_prefix_sum(
        keyed, ["pass", *_GROUP_KEY], ["key", xxhash64("pass", "low")], lit(1), "rank"
    )
    window_id = struct("pass", expr(f"rank div {search.window}").alias("number"))
    node_windows = ranked.groupBy("node").agg(collect_list(window_id).alias("windows"))
    windowed_vectors = stored(
        vectors.join(node_windows, "node").select(
            "node", *_GROUP_KEY, "embedding", "windows"
        ),
        "windows",
    )

    def run_pass_batch(first_pass: int) -> DataFrame:
        batch_windows = F.filter(
            "windows",
            lambda w: w["pass"].between(first_pass, first_pass + _PASSES_PER_JOB - 1),
        )
        grouped = windowed_vectors.select(
            "node", *_GROUP_KEY, "embedding", inline(batch_windows)
        ).groupBy("pass", *_GROUP_KEY, "number")
        return stored(
            grouped.applyInArrow(find_edges_in_window, "high bigint, low bigint"),
            "links",
        )

    # Run the passes in small batches so that the shuffled copies of the vectors can be freed between jobs.
    return union_by_name(
        [
            run_pass_batch(first_pass)
            for first_pass in range(0, num_passes, _PASSES_PER_JOB)
        ]
    )


def _count_links(
    vectors: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return each component `node` with its `component_id` and `alike`, the count of similar rows there, itself included.

    Vectors within half the threshold angle of the component's pivot (its lowest id) are all linked to each other,
    by the triangle inequality. Only the rest, the fringe, need explicit comparison, in tiles of bounded size.
    """

    @arrow_udf("boolean")
    def is_fringe(embeddings: pa.Array, pivots: pa.Array) -> pa.Array:
        cosines = np.zeros(len(embeddings))
        for row_indices, unit_vectors in _group_by_dimension(embeddings):
            cosines[row_indices] = (
                unit_vectors * _l2_normalize(pivots.take(row_indices))
            ).sum(axis=1)
        return pa.array(cosines < math.sqrt((1 + threshold) / 2) + 1e-9)

    def count_tile_links(tile: pa.Table) -> pa.Table:
        nodes, copies, in_fringe, is_probe = (
            tile[name].to_numpy() for name in ("node", "copies", "fringe", "probing")
        )
        unit_vectors = _l2_normalize(tile["embedding"])
        match_counts = np.zeros(len(nodes), np.int64)
        adjacency = (
            unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= threshold
        ) | (nodes[is_probe, None] == nodes[~is_probe])
        match_counts[is_probe], match_counts[~is_probe] = (
            adjacency @ copies[~is_probe],
            copies[is_probe] @ adjacency,
        )
        return pa.table({"node": nodes, "alike": match_counts}).filter(
            (match_counts > 0) & (is_probe | ~in_fringe)
        )

    roots = (
        components.select("component")
        .distinct()
        .selectExpr("component AS node", "component")
    )
    members = vectors.select("node", "embedding", "copies", "first").join(
        components.union(roots), "node"
    )
    pivots = keep_first(members, ["component"], ["first", "node"])
    pivots = pivots.selectExpr(
        "component", "embedding AS pivot", "first AS component_id"
    )
    members = skew_safe_join(members, pivots, ["component"]).withColumn(
        "fringe", is_fringe("embedding", "pivot")
    )
    members = stored(members.drop("pivot", "first"), "members")

    component_stats = members.groupBy("component").agg(
        count("*").alias("members"),
        ceil(count_if("fringe") / _PROBES_PER_TILE).alias("fringe_blocks"),
        expr("sum(if(fringe, 0, copies)) AS core"),
    )
    members = skew_safe_join(members, stored(component_stats, "layout"), ["component"])
    probe_block = when(
        col("fringe"), pmod(xxhash64("component", "node"), "fringe_blocks")
    )
    tiles = replicate_to_tiles(
        members.filter("fringe_blocks > 0"),
        probe_block,
        col("fringe_blocks"),
        col("members"),
    )
    tiles = tiles.groupBy("component", "probe_block", "member_block")
    core_counts = members.selectExpr(
        "node", "if(fringe, 0, core) AS alike", "component_id"
    )
    partial_counts = union_by_name(
        [core_counts, tiles.applyInArrow(count_tile_links, "node bigint, alike bigint")]
    )
    return partial_counts.groupBy("node").agg(
        F.sum("alike").alias("alike"), F.max("component_id").alias("component_id")
    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, _l2_normalize(embeddings.take(row_indices))


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = arrays.to_matrix(embeddings).astype(np.float64)
    # Scaling by a power of two is exact, and avoids overflow and underflow when the elements are squared.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
