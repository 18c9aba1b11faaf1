"""Executor-side helpers for ragged arrays, stored as flat values plus zero-based row offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = 0x9E3779B5
_POWERS_PER_ROW = 1024


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so that expensive work runs once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def only(self, vocabulary_mask: np.ndarray) -> "Words":
        """Keep only the words whose vocabulary entry is selected by `vocabulary_mask`."""
        indices = np.flatnonzero(vocabulary_mask[self.codes])
        return Words(
            self.vocabulary, self.codes[indices], np.searchsorted(indices, self.offsets)
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
    return words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened UTF-8 bytes of non-null texts and their row offsets."""
    contiguous = pa.concat_arrays([texts.cast(pa.large_binary())])
    offsets = offsets_from_counts(pc.binary_length(contiguous).to_numpy())
    return np.frombuffer(contiguous.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of non-null texts and their row offsets."""
    utf32_bytes = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), offsets_from_counts(
        pc.utf8_length(texts).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one row's values."""
    byte_offsets = (offsets.astype(np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of values that start a row or differ from the previous value."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each row's values with `ufunc`, returning 0 for empty rows."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    reduced[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=reduced.dtype
    )
    return reduced


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total at most `max_size`. An oversized row gets its own slice."""
    offsets, start = offsets_from_counts(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    hash_fn = xxhash.xxh3_64_intdigest
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([hash_fn(string, seed) for string in encoded], np.uint64)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 32-bit polynomial hash of each span of unsigned `values`."""
    prefix_sums = np.zeros(len(values) + 1, np.uint32)
    np.cumsum(
        _modular_powers(_HASH_BASE, len(values)) * values,
        dtype=np.uint32,
        out=prefix_sums[1:],
    )
    return mix32(
        (prefix_sums[ends] - prefix_sums[starts])
        * _modular_powers(pow(_HASH_BASE, -1, 1 << 32), len(values))[starts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer with the SplitMix64 constants to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def mix32(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective bit mixer with the MurmurHash3 constants to unsigned 32-bit values."""
    values = values + np.uint32(_HASH_BASE * (seed + 1) % (1 << 32))
    values ^= values >> 16
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 13
    values *= np.uint32(0xC2B2AE35)
    return values ^ (values >> 16)


def _modular_powers(base: int, count: int) -> np.ndarray:
    """Return successive powers modulo 2^32. An outer product is several times faster than one long `cumprod`."""
    row = np.cumprod(np.full(_POWERS_PER_ROW, base), dtype=np.uint32)
    return np.outer(
        np.cumprod(np.full(count // len(row) + 1, row[-1]), dtype=np.uint32), row
    ).ravel()[:count]
