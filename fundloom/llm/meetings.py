"""Candidate pair generation and prefiltering for texts with hundreds of blocking keys each.

Few keys are shared, and texts that share one either collide by chance or share a hundred more.
Keys are therefore generated inside tasks and shuffled once, as packed 64-bit words. They are ten
times the size of the texts, so they are processed in shards, only one of which needs to be on disk.
Pairs from small buckets are shuffled as arrays and become rows only after deduplication and
prefiltering. A large bucket is prefiltered in the task that collects its members' sketches. If many
of its pairs pass, it is kept intact so that `linking` can resolve it without enumerating every pair.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    isnull,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from fundloom.llm import arrays, passages
from fundloom.llm.frames import (
    Columns,
    limit_arrow_batch_size,
    explode_texts,
    stored,
    stored_for_now,
)
from fundloom.operators.joins import semi_join, anti_join, maybe_having_key

# Maps a batch of forms (or their minima) and a shard to per-row offsets and that shard's 64-bit keys.
KeyKernel = Callable[[pa.Array, passages.KeyShard], tuple[np.ndarray, np.ndarray]]

# Packed word layout, from high to low bits: key hash, size bin (log of the text size), low bits of the node ID.
# A tagged node holds the full node ID followed by the size bin.
_SIZE_BITS, _NODE_BITS = 8, 13
_SIZE_BINS_PER_LOG = 24
_CROWD, _LARGEST_THINNED = 32, 1 << 15
_NODES_PER_BLOCK = 1 << 18
_MEMBERS_PER_CELL = 1 << 14
# Each cell (a shuffle partition) sorts this many keys per node in a run of node IDs.
_KEYS_PER_NODE = 256
# Sketches are shuffled in one round per block of nodes, up to this many rounds.
_MAX_ROUNDS = 4
# Each pruning round processes this many bucket memberships per item.
_MEMBERSHIPS_PER_ROUND = 2
_CHARACTERS_PER_STEP = 1 << 18
_PAIRS_PER_STEP = 1 << 18
_SCREENED_PER_STEP = 1 << 12
# Key generation uses at least this many characters' worth of memory, even for shorter texts.
_MIN_CHARACTERS = 32
_LOT_FACTOR = 950_706_376
_LOT_MODULUS = (1 << 31) - 1
_CANDIDATE_PAIRS_SCHEMA = (
    "cell bigint, crowded boolean, ones array<bigint>, others array<bigint>"
)
_PROBE_SCHEMA = (
    "block int, node bigint, size bigint, sketch array<bigint>, partners array<bigint>"
)


class SketchBatch(NamedTuple):
    """A columnar batch of items, with each sketch stored as a row of unsigned 64-bit words."""

    node: np.ndarray
    size: np.ndarray
    sketch: np.ndarray


class Prefilter(Protocol):
    """An approximate similarity check that runs inside tasks."""

    def passing(
        self,
        left: SketchBatch,
        left_rows: np.ndarray,
        right: SketchBatch,
        right_rows: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of possibly similar pairs, pairing `left_rows` of `left` with `right_rows` of `right`."""


class _Seating(NamedTuple):
    """Spreads items evenly over size-ordered slots, so an item's candidates fall in few blocks. Slots may be shared."""

    offsets: np.ndarray

    @classmethod
    def of(cls, items: DataFrame) -> "_Seating":
        counts = dict(items.groupBy(_size_bin_column()).count().collect())
        return cls(
            arrays.offsets_from_counts(
                [counts.get(size_bin, 0) for size_bin in range(1 << _SIZE_BITS)]
            )
        )

    def total(self) -> int:
        return int(self.offsets[-1])

    def cells(self) -> int:
        return (self.total() >> _NODE_BITS) + 1

    def seats(self, tagged_nodes: np.ndarray) -> np.ndarray:
        size_bin = tagged_nodes & (1 << _SIZE_BITS) - 1
        return (
            self.offsets[size_bin]
            + _node_hash(tagged_nodes >> _SIZE_BITS) % np.diff(self.offsets)[size_bin]
        )

    def seat(self) -> Column:
        offsets = expr(f"array({', '.join(map(str, self.offsets))})")
        bin_start = offsets[_size_bin_column()]
        bin_stop = offsets[_size_bin_column() + 1]
        return bin_start + _node_hash(col("node")) % (bin_stop - bin_start)

    def out_of_reach(self, stop: int, max_gap: int) -> int:
        """Return the first slot that is more than `max_gap` size bins above every slot before `stop`."""
        return int(
            self.offsets.take(
                np.searchsorted(self.offsets, stop) + max_gap, mode="clip"
            )
        )


def build_prefiltered_buckets(
    items: DataFrame,
    key_kernel: KeyKernel,
    likeness: Prefilter,
    percent: int,
    add_sketches: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return memberships (`bucket`, `node`) covering every pair of items that shares a key and passes the prefilter.

    `items` needs a unique `node` from `monotonically_increasing_id`, a positive `size` and a `form`, and
    packs best when sorted by `node`. `key_kernel` generates the passage keys; band keys come from
    `passages`. If `items` has no `sketch`, `add_sketches` adds it once the keys are no longer on disk. The
    prefilter must reject any pair whose smaller size is below `percent` of the larger. Bucket IDs are
    negative. Each bucket is either one prefiltered pair or all items that share a hot key.
    """
    limit_arrow_batch_size(items.sparkSession)
    slot_layout = _Seating.of(items)
    max_gap = _max_size_bin_gap(percent)
    shards = passages.plan_key_shards(slot_layout.total())

    def generate_candidates(
        df: DataFrame, kernel: KeyKernel, banded: bool
    ) -> DataFrame:
        selected_shards = (shard for shard in shards if shard.banded == banded)
        return _materialize_sequentially(
            (
                _generate_shard_candidates(df, kernel, shard, slot_layout, max_gap)
                for shard in selected_shards
            ),
            "meetings",
        )

    def compute_minima(forms: pa.Array) -> Columns:
        return {"row": np.arange(len(forms)), "form": passages.minima(forms, percent)}

    candidates = generate_candidates(items, key_kernel, banded=False)
    texts = items.withColumnRenamed("form", "text")
    with stored_for_now(
        explode_texts(texts, ["node", "size"], compute_minima, "form binary"), "minima"
    ) as minima_df:
        candidates = candidates.union(
            generate_candidates(minima_df, passages.band_keys, banded=True)
        )

    pairs = candidates.filter("NOT crowded")
    sketches = add_sketches(items).select("node", "size", "sketch")
    num_rounds = min(slot_layout.total() // _NODES_PER_BLOCK + 1, _MAX_ROUNDS)
    cell_bounds = pairwise(
        slot_layout.cells() * round_index // num_rounds
        for round_index in range(num_rounds + 1)
    )
    passed = _materialize_sequentially(
        (
            _prefilter_pairs(
                pairs, sketches, range(*bounds), slot_layout, max_gap, likeness
            )
            for bounds in cell_bounds
        ),
        "couples",
    )
    pair_buckets = passed.selectExpr(
        "xxhash64(node, partner) | (1L << 63)", "explode(array(node, partner))"
    )
    large_buckets = candidates.filter("crowded").select(
        inline(arrays_zip("others", "ones"))
    )
    return pair_buckets.union(
        large_buckets.select("others", shiftright("ones", _SIZE_BITS))
    ).toDF("bucket", "node")


def prune_large_buckets(
    members: DataFrame, items: DataFrame, likeness: Prefilter, percent: int
) -> DataFrame:
    """Replace each large bucket of chance collisions in the materialized `members` with its passing pairs.

    No pair that passes the prefilter is lost. Small buckets with negative IDs are assumed to be
    prefiltered already, and all others are treated as large. A large bucket stays intact if many of its
    pairs pass, and may then be merged with buckets that have mostly the same members. A bucket that is
    too large for one task is left unchanged.
    """
    bucket_sizes = (
        members.groupBy("bucket").count().filter(col("count") <= _LARGEST_THINNED)
    )
    large_buckets = stored(
        bucket_sizes.filter((col("count") > _CROWD) | (col("bucket") >= 0)), "crowds"
    )
    num_members = large_buckets.agg(zeroifnull(F.sum("count"))).first()[0]
    num_rounds = (
        num_members // max(_MEMBERSHIPS_PER_ROUND * items.count(), _NODES_PER_BLOCK) + 1
    )
    cell = pmod(xxhash64("bucket"), num_members // num_rounds // _MEMBERS_PER_CELL + 1)

    def prune_round(round_index: int) -> DataFrame:
        round_members = members.filter(pmod("bucket", num_rounds) == round_index)
        round_members = semi_join(
            maybe_having_key(round_members, large_buckets, ["bucket"]),
            large_buckets,
            ["bucket"],
        )
        sketches = maybe_having_key(
            items.select("node", "size", "sketch"), round_members, ["node"]
        )
        by_cell = (
            round_members.join(sketches, "node")
            .withColumn("cell", cell)
            .groupBy("cell")
        )
        return by_cell.applyInArrow(
            lambda table: _prune_buckets(table, likeness, percent),
            "bucket bigint, node bigint",
        )

    return anti_join(members, large_buckets, ["bucket"]).union(
        _materialize_sequentially(
            map(prune_round, range(num_rounds)), "thinned"
        ).distinct()
    )


def _materialize_sequentially(parts: Iterable[DataFrame], label: str) -> DataFrame:
    """Materialize and union `parts` one at a time, so that their shuffle files need not be on disk together."""
    return reduce(
        DataFrame.union, (stored(part, label, compact=True) for part in parts)
    )


def _max_size_bin_gap(percent: int) -> int:
    """Return the maximum difference between the size bins of two similar items."""
    return int(_SIZE_BINS_PER_LOG * math.log(100 / max(percent, 1))) + 1


def _size_bins(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(_SIZE_BINS_PER_LOG * np.log(sizes), (1 << _SIZE_BITS) - 1).astype(
        np.int64
    )


def _size_bin_column() -> Column:
    return expr(f"int(least({_SIZE_BINS_PER_LOG} * ln(size), {(1 << _SIZE_BITS) - 1}))")


def _node_hash(node: np.ndarray | Column) -> np.ndarray | Column:
    return node % _LOT_MODULUS * _LOT_FACTOR % _LOT_MODULUS


def _generate_shard_candidates(
    items: DataFrame,
    key_kernel: KeyKernel,
    shard: passages.KeyShard,
    slot_layout: _Seating,
    max_gap: int,
) -> DataFrame:
    """Return the distinct candidates for one key shard, grouped by the cell of each node's slot.

    `ones` holds tagged nodes. `others` holds each one's tagged partner or, if `crowded`, its bucket ID.
    """
    num_cells = (
        slot_layout.total() * shard.keys_per_line() // _KEYS_PER_NODE >> _NODE_BITS
    ) + 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, run_slices in groupby(_split_by_node_run(batches), itemgetter(0)):
            yield from _pack_keys(
                run,
                map(itemgetter(1), run_slices),
                lambda forms: key_kernel(forms, shard),
                num_cells,
            )

    def match_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if cell_batches := list(batches):
            yield from _generate_cell_candidates(
                pa.Table.from_batches(cell_batches), max_gap, slot_layout
            )
        pa.default_memory_pool().release_unused()

    packed_keys = items.select("node", "size", "form").mapInArrow(
        pack_partition, "cell bigint, run bigint, pack binary"
    )
    candidates = packed_keys.repartitionById(
        num_cells, col("cell").cast("int")
    ).mapInArrow(match_keys, _CANDIDATE_PAIRS_SCHEMA)
    return candidates.groupBy("cell", "crowded").applyInArrow(
        _deduplicate_candidates, _CANDIDATE_PAIRS_SCHEMA
    )


def _split_by_node_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (run ID, batch slice) for each run of consecutive nodes that differ only in their low bits."""
    for batch in batches:
        run_ids = batch["node"].to_numpy() >> _NODE_BITS
        for start, stop in pairwise(
            [*arrays.run_starts(run_ids, np.zeros(1, int)), len(run_ids)]
        ):
            yield run_ids[start], batch[start:stop]


def _pack_keys(
    run: int, batches: Iterator[pa.RecordBatch], compute_keys: Callable, num_cells: int
) -> Iterator[pa.RecordBatch]:
    """Pack the keys of one node run into 64-bit words and partition them into cells by key hash."""
    chunks = []
    for batch in batches:
        node = batch["node"].to_numpy()
        size = batch["size"].to_numpy()
        low_bits = (_size_bins(size) << _NODE_BITS | node % (1 << _NODE_BITS)).view(
            np.uint64
        )
        for rows in arrays.chunk_slices(
            np.maximum(size, _MIN_CHARACTERS), _CHARACTERS_PER_STEP
        ):
            offsets, keys = compute_keys(batch["form"][rows])
            high_bits = arrays.mix64(keys.view(np.uint64)) << _SIZE_BITS + _NODE_BITS
            chunks.append(high_bits | np.repeat(low_bits[rows], np.diff(offsets)))
    words = np.sort(np.concatenate(chunks))
    # Spread huge buckets across cells to avoid skew. Large buckets are detected by size alone, so overflow can go to any cell.
    starts, counts = _duplicate_key_runs(words)
    is_huge = counts > 2 * _CROWD + 1
    overflow = arrays.concat_ranges(
        starts[is_huge] + _CROWD + 1, counts[is_huge] - _CROWD - 1
    )
    for subset, salt in ((np.delete(words, overflow), 0), (words[overflow], run)):
        if len(subset):
            cell_ids = ((subset >> 32) * num_cells >> 32).view(np.int64)
            starts = arrays.run_starts(cell_ids, np.zeros(1, int))
            packed = arrays.to_binary_array(subset, np.r_[starts, len(subset)])
            columns = [
                (cell_ids[starts] + salt) % num_cells,
                np.full(len(starts), run),
                packed,
            ]
            yield pa.record_batch(columns, ["cell", "run", "pack"])


def _duplicate_key_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of two or more sorted words with the same key."""
    same_key = (words[1:] ^ words[:-1]) < 1 << _SIZE_BITS + _NODE_BITS
    starts, ends = (
        np.flatnonzero(np.diff(same_key, prepend=False, append=False)).reshape(-1, 2).T
    )
    return starts, ends - starts + 1


def _maybe_shared_positions(words: np.ndarray) -> np.ndarray:
    """Return the indices of words with a shared key, plus a few false positives. Sorting is faster than a full argsort."""
    sorted_words = np.sort(words)
    is_shared = np.zeros(1 << len(words).bit_length(), bool)
    is_shared[
        sorted_words[_duplicate_key_runs(sorted_words)[0]].view(np.int64)
        >> _SIZE_BITS + _NODE_BITS
        & len(is_shared) - 1
    ] = True
    return np.flatnonzero(
        is_shared[words.view(np.int64) >> _SIZE_BITS + _NODE_BITS & len(is_shared) - 1]
    )


def _generate_cell_candidates(
    packed_keys: pa.Table, max_gap: int, slot_layout: _Seating
) -> Iterator[pa.RecordBatch]:
    """Yield a cell's large buckets as (tagged node, bucket ID), then its other buckets' pairs within `max_gap` size bins."""
    words = np.frombuffer(b"".join(packed_keys["pack"].to_numpy()), np.uint64)
    run_ids = np.repeat(
        packed_keys["run"].to_numpy(),
        pc.binary_length(packed_keys["pack"]).to_numpy() // words.itemsize,
    )
    order = _maybe_shared_positions(words)
    order = order[np.argsort(words[order])]
    words = words[order]
    starts, counts = _duplicate_key_runs(words)

    def unpack_members(bucket_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = arrays.concat_ranges(starts[bucket_mask], counts[bucket_mask])
        sort_keys, node_bits = (
            part.view(np.int64) for part in np.divmod(words[indices], 1 << _NODE_BITS)
        )
        return (
            sort_keys,
            (run_ids[order[indices]] << _NODE_BITS | node_bits) << _SIZE_BITS
            | sort_keys & (1 << _SIZE_BITS) - 1,
        )

    sort_keys, tagged_nodes = unpack_members(counts > _CROWD)
    for start in range(0, len(tagged_nodes), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        yield _group_by_cell(
            slot_layout.seats(tagged_nodes[chunk]),
            tagged_nodes[chunk],
            ~(sort_keys[chunk] >> _SIZE_BITS),
            crowded=True,
        )
    sort_keys, tagged_nodes = unpack_members(counts <= _CROWD)
    slots = slot_layout.seats(tagged_nodes)
    for left, right in _pairs_within_gap(sort_keys, max_gap, _PAIRS_PER_STEP):
        # Orient each pair so that the node with the lower slot is on the probe side.
        is_ordered = np.where(
            slots[left] == slots[right],
            tagged_nodes[left] < tagged_nodes[right],
            slots[left] < slots[right],
        )
        left, right = np.where(is_ordered, [left, right], [right, left])[
            :, tagged_nodes[left] != tagged_nodes[right]
        ]
        yield _group_by_cell(
            slots[left], tagged_nodes[left], tagged_nodes[right], crowded=False
        )


def _pairs_within_gap(
    sort_keys: np.ndarray,
    max_gap: int,
    batch_size: int,
    row_filter: Callable[[slice], np.ndarray | bool] = lambda _: True,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of the sorted `sort_keys` that differ by at most `max_gap`, about `batch_size` at a time.

    Pairs whose first index is rejected by `row_filter` are skipped.
    """
    indices = np.arange(len(sort_keys))
    partner_counts = (
        np.searchsorted(sort_keys, sort_keys + max_gap, "right") - indices - 1
    )
    for chunk in arrays.chunk_slices(partner_counts, batch_size):
        counts = partner_counts[chunk] * row_filter(chunk)
        if counts.any():
            yield np.repeat(indices[chunk], counts), arrays.concat_ranges(
                indices[chunk] + 1, counts
            )


def _group_by_cell(
    slots: np.ndarray, left: np.ndarray, right: np.ndarray, crowded: bool
) -> pa.RecordBatch:
    counts = np.bincount(slots >> _NODE_BITS)
    order = np.argsort(
        (slots >> _NODE_BITS).astype(np.min_scalar_type(len(counts))), kind="stable"
    )
    nonempty_cells = np.flatnonzero(counts)
    return _to_candidate_batch(
        nonempty_cells,
        crowded,
        arrays.offsets_from_counts(counts[nonempty_cells]),
        left[order],
        right[order],
    )


def _to_candidate_batch(
    cell_ids: np.ndarray, crowded: bool, offsets: np.ndarray, *sides: np.ndarray
) -> pa.RecordBatch:
    list_columns = [
        pa.ListArray.from_arrays(offsets.astype(np.int32), side) for side in sides
    ]
    return pa.record_batch(
        [cell_ids, np.full(len(cell_ids), crowded), *list_columns],
        ["cell", "crowded", "ones", "others"],
    )


def _deduplicate_candidates(meetings: pa.Table) -> pa.Table:
    left, right = _distinct_pairs(meetings)
    starts = np.arange(0, len(left), _SCREENED_PER_STEP)
    cell_ids = np.full(len(starts), meetings["cell"][0].as_py())
    crowded = meetings["crowded"][0].as_py()
    return pa.table(
        _to_candidate_batch(cell_ids, crowded, np.r_[starts, len(left)], left, right)
    )


def _distinct_pairs(meetings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    left, right = (
        pc.list_flatten(meetings[side]).combine_chunks().dictionary_encode()
        for side in ("ones", "others")
    )
    codes = np.sort(
        left.indices.to_numpy().astype(np.int64) << 32 | right.indices.to_numpy()
    )
    codes = codes[arrays.run_starts(codes, np.zeros(1, int))]
    return (
        left.dictionary.to_numpy()[codes >> 32],
        right.dictionary.to_numpy()[codes & (1 << 32) - 1],
    )


def _prefilter_pairs(
    pairs: DataFrame,
    sketches: DataFrame,
    cells: range,
    slot_layout: _Seating,
    max_gap: int,
    likeness: Prefilter,
) -> DataFrame:
    """Return the distinct pairs in `cells` that pass the prefilter."""
    start = cells.start << _NODE_BITS
    stop = cells.stop << _NODE_BITS
    slot = slot_layout.seat()
    build_stop = max(slot_layout.out_of_reach(stop, max_gap), stop, start + 1)
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        (build_stop - start) // _NODES_PER_BLOCK + 1, min(parallelism, len(cells))
    )
    block_width = (build_stop - start) // num_blocks + 1
    pairs = pairs.filter(col("cell").between(cells.start, cells.stop - 1))
    probe_sketches = sketches.filter(slot.between(start, stop - 1)).withColumn(
        "cell", shiftright(slot, _NODE_BITS)
    )

    def build_cell_probes(cell_pairs: pa.Table, cell_sketches: pa.Table) -> pa.Table:
        left, right = _distinct_pairs(cell_pairs)
        return _build_probes(
            cell_sketches,
            left >> _SIZE_BITS,
            right >> _SIZE_BITS,
            (slot_layout.seats(right) - start) // block_width,
        )

    def prefilter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _prefilter_block_pairs(batches, likeness)
        # Python workers are reused across tasks and would otherwise retain a whole block's worth of memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    probe_side = (
        pairs.groupBy("cell")
        .cogroup(probe_sketches.groupBy("cell"))
        .applyInArrow(build_cell_probes, _PROBE_SCHEMA)
    )
    build_side = sketches.filter(slot.between(start, build_stop - 1)).withColumn(
        "block", ((slot - start) / block_width).cast("int")
    )
    partitioned = probe_side.unionByName(
        build_side, allowMissingColumns=True
    ).repartitionById(num_blocks, "block")
    build_side_first = partitioned.sortWithinPartitions(
        when(isnull("partners"), col("node")).asc_nulls_last()
    )
    return build_side_first.mapInArrow(
        prefilter_partition, "node bigint, partner bigint"
    )


def _build_probes(
    sketches: pa.Table,
    nodes: np.ndarray,
    partners: np.ndarray,
    partner_blocks: np.ndarray,
) -> pa.Table:
    """Return one probe row per node and partner block, holding the node's sketch and its partners in that block."""
    sketches = sketches.select(["node", "size", "sketch"]).sort_by("node")
    probe_keys = (
        np.searchsorted(sketches["node"].to_numpy(), nodes) << 32 | partner_blocks
    )
    order = np.argsort(probe_keys)
    starts = arrays.run_starts(probe_keys[order], np.zeros(1, int))
    row, block = np.divmod(probe_keys[order[starts]], 1 << 32)
    partner_lists = pa.ListArray.from_arrays(
        np.r_[starts, len(probe_keys)].astype(np.int32), partners[order]
    )
    return (
        sketches.take(row)
        .add_column(0, "block", pa.array(block, pa.int32()))
        .append_column("partners", partner_lists)
    )


def _prefilter_block_pairs(
    batches: Iterator[pa.RecordBatch], likeness: Prefilter
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that pass the prefilter. Build rows must come first, sorted by node; probe rows are then streamed."""
    build_batches = []
    for batch in batches:
        num_build_rows = batch["partners"].null_count
        if num_build_rows:
            build_batches.append(batch[:num_build_rows])
        if num_build_rows == len(batch):
            continue
        if build_batches:
            build_side = _to_sketch_batch(pa.Table.from_batches(build_batches))
            build_batches = []
        probe_side = _to_sketch_batch(batch[num_build_rows:])
        partners = batch["partners"][num_build_rows:]
        probe_rows = arrays.row_indices(partners.offsets.to_numpy())
        build_rows = np.searchsorted(build_side.node, partners.flatten().to_numpy())
        for start in range(0, len(probe_rows), _SCREENED_PER_STEP):
            left = probe_rows[start : start + _SCREENED_PER_STEP]
            right = build_rows[start : start + _SCREENED_PER_STEP]
            passed = likeness.passing(probe_side, left, build_side, right)
            yield pa.record_batch(
                {
                    "node": probe_side.node[left[passed]],
                    "partner": build_side.node[right[passed]],
                }
            )


def _prune_buckets(
    large_buckets: pa.Table, likeness: Prefilter, percent: int
) -> pa.Table:
    """Return pruned memberships for large buckets, each of which must be passed in full.

    A bucket is kept intact, and its prefiltering stops, once more pairs per member pass than a small bucket could have.
    """
    large_buckets = large_buckets.sort_by(
        [("bucket", "ascending"), ("size", "ascending")]
    )
    members = _to_sketch_batch(large_buckets)
    bucket_ids = large_buckets["bucket"].to_numpy()
    offsets = np.r_[arrays.run_starts(bucket_ids, np.zeros(1, int)), len(bucket_ids)]
    bucket_index = arrays.row_indices(offsets)
    pair_budget = np.diff(offsets) * (_CROWD // 2)
    sort_keys = bucket_index << 32 | _size_bins(members.size)
    passed_pairs = [np.zeros((2, 0), np.int64)]
    for left, right in _pairs_within_gap(
        sort_keys,
        _max_size_bin_gap(percent),
        _SCREENED_PER_STEP,
        lambda rows: pair_budget[bucket_index[rows]] >= 0,
    ):
        passed = likeness.passing(members, left, members, right)
        np.subtract.at(pair_budget, bucket_index[left[passed]], 1)
        passed_pairs.append(np.array([left[passed], right[passed]]))
    pairs = np.hstack(passed_pairs)
    keep_intact = pair_budget[bucket_index] < 0
    endpoints = np.sort(members.node[pairs[:, ~keep_intact[pairs[0]]]], axis=0).astype(
        np.uint64
    )
    pair_bucket_ids, distinct_indices = np.unique(
        arrays.mix64(arrays.mix64(endpoints[0]) ^ endpoints[1]) | 1 << 63,
        return_index=True,
    )
    pair_bucket_ids = np.tile(pair_bucket_ids.view(np.int64), 2)
    pair_nodes = endpoints[:, distinct_indices].ravel().view(np.int64)
    # Near-duplicates fill hundreds of buckets. Keying each by a MinHash of its members' sketches merges most of them.
    sketch_hashes = arrays.mix64(members.sketch.sum(axis=1)) | 1 << 63
    merged_bucket_ids = arrays.reduce_rows(np.minimum, sketch_hashes, offsets).view(
        np.int64
    )[bucket_index[keep_intact]]
    return pa.table(
        {
            "bucket": np.r_[merged_bucket_ids, pair_bucket_ids],
            "node": np.r_[members.node[keep_intact], pair_nodes],
        }
    )


def _to_sketch_batch(items: pa.RecordBatch | pa.Table) -> SketchBatch:
    sketches = arrays.to_matrix(items["sketch"]).view(np.uint64)
    return SketchBatch(items["node"].to_numpy(), items["size"].to_numpy(), sketches)
