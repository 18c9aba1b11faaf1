"""Character-level blocking keys and sketches, for lines with too many edits to share a SimHash block.

Both use one-permutation hashing (Li et al., 2012): every character n-gram is hashed into one of a
fixed number of bins, and each bin keeps its minimum hash. Each n-gram is salted with its zone (its
coarse position in the line), which reduces collisions between unrelated lines. This costs little recall:
scattered edits barely shift an n-gram, and contiguous edits leave many n-grams intact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundloom.llm import arrays

# Minimum line length -> passage (long n-gram) width, chosen so that one survives random edits to 15 percent of a line.
_NGRAM_WIDTHS = {1: 1, 6: 2, 12: 3, 20: 5, 32: 7, 56: 9, 96: 12, 192: 14}
_PASSAGE_BINS, _PASSAGE_ZONES = 64, 8
# Minimum line length -> (bins, zones) for the trigrams that are combined into LSH bands. Edits to 15 percent
# of a line leave over half of its trigrams intact, wherever they occur. The bin counts are distinct
# powers of two, so their sum is a bitmask of the length classes a line belongs to.
_BAND_LAYOUTS = {32: (16, 4), 56: (32, 4), 128: (64, 8), 320: (128, 16), 800: (256, 32)}
_BANDS, _BINS_PER_BAND = 256, 5
_GRAM, _OUTLINE_BINS, _OUTLINE_ZONES = 4, 256, 4
_MARKS, _MARK_BITS = 15, 4
# Longer lines in the same language have similar letter frequencies, so a count sketch cannot distinguish them.
_TALLY_CLASSES, _LONGEST_TALLIED = 32, 160
_COUNT_CODES = np.array([0xFF << count >> 8 & 0xFF for count in range(16)], np.uint8)
_COUNT_FILTER_NGRAM_LENGTH = 5
_HASHES_PER_BATCH = 1 << 17
_LINES_PER_WAVE, _MOST_BAND_WAVES = 1 << 15, 8
# Every bin count is a multiple of this, so a key's bin indices modulo this value are the same in every length class.
_REMAINDERS = 16

COUNT_SKETCH_WORDS = _TALLY_CLASSES // 8


class KeyShard(NamedTuple):
    """One of several equal shards of the band keys or the passage keys. Equal keys are in the same shard."""

    banded: bool
    part: int = 0
    parts: int = 1

    def keys_per_line(self) -> int:
        """Return the approximate number of keys per line in this shard."""
        return (_BANDS if self.banded else _PASSAGE_BINS) // self.parts

    def takes(self, bin_sums: np.ndarray) -> np.ndarray:
        """Return a mask of the keys in this shard, given the sum of each key's bin indices."""
        return bin_sums % _REMAINDERS % self.parts == self.part


def plan_key_shards(num_lines: int) -> list[KeyShard]:
    """Return shards that cover every key exactly once. For large inputs, each is about the size of the text."""
    num_band_shards = min(num_lines // _LINES_PER_WAVE + 1, _MOST_BAND_WAVES)
    shard_counts = {
        False: -(-num_band_shards * _PASSAGE_BINS // _BANDS),
        True: num_band_shards,
    }
    return [
        KeyShard(banded, index, num_shards)
        for banded, num_shards in shard_counts.items()
        for index in range(num_shards)
    ]


def compute_line_sketches(
    points: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Return each line's MinHash sketch followed by its count sketch. Chunking keeps the hashes and bins in CPU cache."""
    chunks = list(arrays.chunk_slices(sizes + _OUTLINE_BINS, _HASHES_PER_BATCH)) or [
        slice(0)
    ]
    blocks = [
        [
            sketch_fn(points, starts[chunk], sizes[chunk])
            for sketch_fn in (outlines, tallies)
        ]
        for chunk in chunks
    ]
    return arrays.lists(np.block(blocks))


def passage_keys(
    texts: pa.Array, percent: int, wave: KeyShard | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-line offsets and the blocking keys (negative hashes), limited to the shard `wave` if given.

    A key is the hash of either a passage, which survives unevenly distributed edits, or a band of
    trigrams from anywhere in the line, which also survives evenly spaced edits.
    """
    tables = []
    for shard in [wave] if wave else [KeyShard(banded=False), KeyShard(banded=True)]:
        tables += (
            _band_key_tables(minima(texts, percent), shard)
            if shard.banded
            else _passage_key_tables(texts, percent, shard)
        )
    return _keys_by_line(tables, len(texts))


def minima(texts: pa.Array, percent: int) -> pa.Array:
    """Return each line's signature: 16 bits of the minimum trigram hash per bin of its length classes, or 0 if empty.

    Band keys depend only on this signature, so band shards do not need to rehash the text.
    """
    sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
    length_classes = list(_length_classes(list(_BAND_LAYOUTS), sizes, percent))
    bin_counts = sum(
        np.bincount(line_indices, minlength=len(texts)) * _BAND_LAYOUTS[min_length][0]
        for min_length, line_indices in length_classes
    )
    offsets = arrays.offsets_from_counts(bin_counts)
    signatures = np.zeros(offsets[-1], np.uint16)
    for min_length, line_indices in length_classes:
        (num_bins, zones), (points, starts) = _BAND_LAYOUTS[
            min_length
        ], arrays.code_points(texts.take(line_indices))
        min_hashes = _min_hashes(
            *_runs(points, starts[:-1], sizes[line_indices], 3, zones),
            len(line_indices),
            num_bins
        )
        truncated = np.maximum((min_hashes >> 8).astype(np.uint16), min_hashes < 0)
        signatures.reshape(-1, _REMAINDERS)[
            _length_class_rows(offsets, line_indices, num_bins)
        ] = truncated.reshape(-1, _REMAINDERS)
    return arrays.to_binary_array(signatures, offsets)


def band_keys(lowest: pa.Array, wave: KeyShard) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as `passage_keys` for a band shard, using signatures precomputed by `minima`."""
    return _keys_by_line(list(_band_key_tables(lowest, wave)), len(lowest))


def outlines(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute MinHash sketches: a row of 64-bit words per line, with a 4-bit fingerprint per n-gram bin (0 if empty).

    The layout is bit-sliced: the first bits of all fingerprints come first, then the second bits, and so on.
    """
    line_indices, hashes = _runs(points, starts, sizes, _GRAM, _OUTLINE_ZONES)
    ngrams = line_indices.view(np.uint64) << 32 | hashes >> 32
    ngrams.sort()
    # Number the occurrences of each n-gram; otherwise a few edits would dominate the sketch of a repetitive line.
    numbered_ngrams = ngrams << 32
    duplicate_indices = np.flatnonzero(ngrams[1:] == ngrams[:-1]) + 1
    duplicate_counts = np.diff(
        arrays.run_starts(ngrams[duplicate_indices], np.zeros(1, int)),
        append=len(duplicate_indices),
    )
    numbered_ngrams[duplicate_indices] |= arrays.concat_ranges(
        1, duplicate_counts
    ).view(np.uint64)
    min_hashes = _min_hashes(
        (ngrams >> 32).view(np.int64),
        arrays.mix64(numbered_ngrams),
        len(sizes),
        _OUTLINE_BINS,
    )
    truncated = (min_hashes >> 8).astype(np.uint16)
    fingerprints = (truncated - truncated // _MARKS * _MARKS + 1).astype(np.uint8) * (
        min_hashes < 0
    )
    return np.hstack(
        [np.packbits(fingerprints & 1 << bit, axis=1) for bit in range(_MARK_BITS)]
    ).view(np.int64)


def tallies(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute count sketches: a row of 64-bit words per line, with a byte per character class. An increment flips one bit."""
    counted_sizes = np.where(sizes <= _LONGEST_TALLIED, sizes, 0)
    char_classes = points[arrays.concat_ranges(starts, counted_sizes)] % _TALLY_CLASSES
    slots = (
        arrays.row_indices(arrays.offsets_from_counts(counted_sizes)) * _TALLY_CLASSES
        + char_classes
    )
    counts = np.bincount(slots, minlength=len(sizes) * _TALLY_CLASSES)
    return (
        _COUNT_CODES[counts % len(_COUNT_CODES)]
        .view(np.int64)
        .reshape(-1, COUNT_SKETCH_WORDS)
    )


def edit_distance_lower_bound(
    sketch_xor: np.ndarray, shorter_sizes: np.ndarray, longer_sizes: np.ndarray
) -> np.ndarray:
    """Return a guaranteed lower bound on edit distance, given the XOR of the count sketches (one column per pair).

    A substitution flips at most two bits, and an insertion or deletion flips one.
    """
    flipped_bits = np.bitwise_count(sketch_xor).sum(axis=0, dtype=np.uint16) * (
        longer_sizes <= _LONGEST_TALLIED
    )
    return np.maximum(
        longer_sizes - shorter_sizes + flipped_bits + 1 >> 1,
        longer_sizes - shorter_sizes,
    )


def count_differing_bins(sketch_xor: np.ndarray) -> np.ndarray:
    """Count the bins in which two MinHash sketches differ, given their XOR (one column per pair)."""
    differing_bins = np.bitwise_or.reduce(
        sketch_xor.reshape(_MARK_BITS, _OUTLINE_BINS // 64, -1)
    )
    return np.bitwise_count(differing_bins).sum(axis=0, dtype=np.int64)


def max_differing_bins(sizes: np.ndarray, max_edits: np.ndarray) -> np.ndarray:
    """Return the expected number of differing bins under worst-case edits, plus three standard deviations."""
    num_ngrams = np.maximum(sizes - _GRAM + 1, 1)
    num_changed = np.minimum(_GRAM * max_edits + _OUTLINE_ZONES - 1, num_ngrams)
    occupied_bins = -_OUTLINE_BINS * np.expm1(
        -(num_ngrams + num_changed) / _OUTLINE_BINS
    )
    mismatch_prob = (
        2
        * num_changed
        / (num_ngrams + num_changed)
        * (1 - occupied_bins / _OUTLINE_BINS / _MARKS)
    )
    return occupied_bins * mismatch_prob + 3 * np.sqrt(
        occupied_bins * mismatch_prob * (1 - mismatch_prob)
    )


def passes_count_filter(
    left_texts: pa.Array, right_texts: pa.Array, max_edits: np.ndarray
) -> np.ndarray:
    """Apply the count filter of Gravano et al. (2001). False only for pairs whose edit distance exceeds `max_edits`.

    An edit changes at most n of the n-grams, and shifts the others by at most one position.
    """
    (left_ngrams, left_counts), (right_ngrams, right_counts) = _positional_ngrams(
        left_texts
    ), _positional_ngrams(right_texts)
    max_shifts = np.repeat(max_edits, left_counts)
    candidates = np.r_[right_ngrams, np.iinfo(np.int64).max][
        np.searchsorted(right_ngrams, left_ngrams - max_shifts)
    ]
    num_shared = arrays.reduce_rows(
        np.add,
        candidates <= left_ngrams + max_shifts,
        arrays.offsets_from_counts(left_counts),
        np.int64,
    )
    return (
        num_shared
        >= np.maximum(left_counts, right_counts)
        - _COUNT_FILTER_NGRAM_LENGTH * max_edits
    )


def _positional_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams, each packed into 64 bits as (line index, hash, position), and the count per line."""
    points, offsets = arrays.code_points(texts)
    counts = np.maximum(np.diff(offsets) - _COUNT_FILTER_NGRAM_LENGTH + 1, 0)
    hash_bits = 31 - len(texts).bit_length()
    line_indices, hashes = _runs(
        points, offsets[:-1], np.diff(offsets), _COUNT_FILTER_NGRAM_LENGTH, 1
    )
    ngrams = (line_indices << hash_bits | (hashes >> 64 - hash_bits).view(np.int64))[
        line_indices < len(texts)
    ]
    return np.sort(ngrams << 32 | arrays.concat_ranges(0, counts)), counts


def _keys_by_line(
    tables: list[tuple[np.ndarray, np.ndarray]], num_lines: int
) -> tuple[np.ndarray, np.ndarray]:
    line_indices = np.concatenate([indices for indices, _ in tables])
    key_counts = np.concatenate(
        [np.count_nonzero(table, axis=1) for _, table in tables]
    )
    keys = np.concatenate([table[table < 0] for _, table in tables])
    by_line = pa.LargeListArray.from_arrays(
        arrays.offsets_from_counts(key_counts), keys
    ).take(np.argsort(line_indices, kind="stable"))
    return (
        arrays.offsets_from_counts(np.bincount(line_indices, key_counts, num_lines)),
        by_line.values.to_numpy(),
    )


def _passage_key_tables(
    texts: pa.Array, percent: int, wave: KeyShard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each length class's line indices and a row of the shard's passage keys per line, with 0 for a missing key."""
    sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
    for min_length, line_indices in _length_classes(
        list(_NGRAM_WIDTHS), sizes, percent
    ):
        (points, starts), zones = arrays.code_points(texts.take(line_indices)), min(
            min_length // _PASSAGE_ZONES + 1, _PASSAGE_ZONES
        )
        min_hashes = _min_hashes(
            *_runs(
                points,
                starts[:-1],
                sizes[line_indices],
                _NGRAM_WIDTHS[min_length],
                zones,
            ),
            len(line_indices),
            _PASSAGE_BINS
        )
        yield line_indices, min_hashes.compress(
            wave.takes(np.arange(_PASSAGE_BINS)), axis=1
        )


def _band_key_tables(
    lowest: pa.Array, wave: KeyShard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each length class's line indices and a row of the shard's band keys per line, with 0 for a missing key."""
    packed, offsets = arrays.utf8_bytes(lowest)
    values = packed.view(np.uint16).reshape(-1, _REMAINDERS)
    offsets = offsets // 2
    for min_length, (num_bins, _) in _BAND_LAYOUTS.items():
        line_indices = np.flatnonzero(np.diff(offsets) & num_bins)
        bands = _BAND_BINS[min_length]
        signatures = values.take(
            _length_class_rows(offsets, line_indices, num_bins), axis=0
        ).reshape(-1, num_bins)
        yield line_indices, _hash_bands(
            signatures, bands[wave.takes(bands.sum(axis=1))]
        )


def _length_class_rows(
    offsets: np.ndarray, line_indices: np.ndarray, num_bins: int
) -> np.ndarray:
    """Locate the given lines' signatures for the length class with `num_bins` bins, in rows of `_REMAINDERS` values."""
    starts = offsets[line_indices] + (np.diff(offsets)[line_indices] & num_bins - 1)
    return (starts[:, None] // _REMAINDERS + np.arange(num_bins // _REMAINDERS)).ravel()


def _length_classes(
    min_lengths: list[int], sizes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each class's minimum length and line indices, including longer lines that could be `percent` similar to its own."""
    for min_length, next_min_length in zip(min_lengths, [*min_lengths[1:], np.inf]):
        yield min_length, np.flatnonzero(
            (sizes >= min_length) & (sizes * percent <= 100 * (next_min_length - 1))
        )


def _choose_band_bins(num_bins: int) -> np.ndarray:
    """Deterministically sample distinct sets of bins, one row per band."""
    random_keys = arrays.mix64(np.arange(_BANDS * num_bins, dtype=np.uint64)).reshape(
        _BANDS, -1
    )
    return np.unique(np.sort(np.argsort(random_keys)[:, :_BINS_PER_BAND]), axis=0)


_BAND_BINS = {
    min_length: _choose_band_bins(num_bins)
    for min_length, (num_bins, _) in _BAND_LAYOUTS.items()
}


def _hash_bands(lowest: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Return a negative hash per line and band, or 0 if any of the band's bins is empty."""
    by_bin = np.ascontiguousarray(lowest.T)
    remainders = np.arange(len(by_bin), dtype=np.uint64) % _REMAINDERS
    hashes = arrays.mix64(by_bin | remainders[:, None] << 16).view(np.int64)
    is_occupied = by_bin > 0
    band_hashes = sum(hashes[bin_indices] for bin_indices in bands.T)
    return ((band_hashes | np.iinfo(np.int64).min) * is_occupied[bands.T].all(axis=0)).T


def _runs(
    points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int, zones: int
) -> tuple[np.ndarray, ...]:
    """Return the line index and the zone-salted hash of each n-gram of `width` characters.

    The lines must be in order within `points`, and are hashed without being extracted. N-grams that cross
    the end of a line get the sentinel index `len(sizes)`, which is much cheaper than filtering them out.
    """
    if not len(sizes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ngram_counts = np.maximum(sizes - width + 1, 0)
    stop = starts[-1] + ngram_counts[-1]
    hashes = np.empty(stop - starts[0] + width - 1, np.uint64)
    hashed_width = 1
    characters = points[starts[0] : stop + width - 1]
    hashes[: len(characters)], hashes[len(characters) :] = characters, 0
    multipliers = arrays.mix64(np.arange(width, dtype=np.uint64)) | 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        prefix_hashes = hashes[:-step] * multipliers[hashed_width]
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
        hashed_width += step
    zone_bounds = np.column_stack(
        [
            ngram_counts[:, None] * np.arange(zones + 1) // zones,
            np.append(starts[1:], stop) - starts,
        ]
    )
    salts = np.arange(zones + 1, dtype=np.uint64) * multipliers[0]
    hashes += np.repeat(np.tile(salts, len(sizes)), np.diff(zone_bounds).ravel())
    line_indices = np.column_stack(
        [np.arange(len(sizes)), np.full(len(sizes), len(sizes))]
    )
    return np.repeat(
        line_indices, np.diff(zone_bounds[:, [0, -2, -1]]).ravel()
    ), arrays.mix64(hashes)


def _min_hashes(
    line: np.ndarray, hashes: np.ndarray, num_lines: int, num_bins: int
) -> np.ndarray:
    """Return the minimum hash (sign bit set) per non-sentinel line and bin, or 0 if empty. Overwrites both input arrays."""
    min_hashes = np.zeros((num_lines + 1) * num_bins, np.int64)
    hashes = hashes.view(np.int64)
    line <<= num_bins.bit_length() - 1
    line |= hashes & num_bins - 1
    hashes |= np.iinfo(np.int64).min
    np.minimum.at(min_hashes, line, hashes)
    return min_hashes.reshape(-1, num_bins)[:num_lines]
