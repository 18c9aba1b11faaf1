"""Vectorized byte-pair encoding (BPE) merges for batches of plain words.

The per-word overhead of calling the tokenizer far exceeds the cost of merging, and a corpus has a
long tail of rare words. Plain words (letters with at most one leading space) can skip the rest of
the tokenizer pipeline.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundloom.llm import arrays

# The Latin, Greek and Cyrillic letters.
_LETTERS = [
    chr(code_point)
    for code_point in (*range(0x180), *range(0x386, 0x460))
    if chr(code_point).lower().isalpha()
]
_PLAIN_WORD_PATTERN = f"^ ?[{''.join(_LETTERS)}]+$"
_MAX_WORD_BYTES = 32
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class WordMerges:
    """Array-backed lookup tables for each letter's initial symbols and the ranked BPE merges."""

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "WordMerges | None":
        """Build from `tokenizer`, or return None unless it is plain BPE and probe words for every letter encode identically."""
        model = json.loads(tokenizer.to_str())["model"]
        if (
            model["type"] != "BPE"
            or not tokenizer.pre_tokenizer
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
        ):
            return None
        merges = cls(tokenizer, model)
        probe_words = [
            word
            for letter in _LETTERS
            for word in (letter * 3, f" the{letter}ing", f"{letter}And{letter}")
        ]
        added_tokens = pa.array(
            [token.content for token in tokenizer.get_added_tokens_decoder().values()],
            pa.string(),
        )
        probe_words += added_tokens.filter(merges.accepts(added_tokens)).to_pylist()
        expected = [
            tokenizer.encode(word, add_special_tokens=False).ids for word in probe_words
        ]
        return (
            merges
            if merges.encode(pa.array(probe_words)).to_pylist() == expected
            else None
        )

    def __init__(self, tokenizer: Tokenizer, model: dict):
        def to_symbol_ids(text: str) -> list[int]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                vocab.get(char, 0)
                for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
                for char in part
            ]

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        symbols_by_char = {" ": to_symbol_ids(" a")[:-1]} | {
            letter: to_symbol_ids(letter) for letter in _LETTERS
        }
        symbols_by_code_point = [
            symbols_by_char.get(chr(code_point), [])
            for code_point in range(ord(_LETTERS[-1]) + 1)
        ]
        self._symbols = pa.array(symbols_by_code_point, pa.list_(pa.uint32()))
        self._closing = np.zeros(max(vocab.values(), default=0) + 1, np.uint32)
        self._closing[list(vocab.values())] = [
            vocab.get(token + suffix, 0) for token in vocab
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.uint32
        )
        self._no_merge = len(self._merged)
        # Open-addressing hash table of merge ranks. The extra trailing pair is the sentinel for an empty slot.
        self._pairs = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in model["merges"]), -1]
        )
        self._slots = np.full(16 * self._no_merge + 1, self._no_merge, np.int32)
        for rank, slot in enumerate(self._home(self._pairs[:-1]).tolist()):
            while self._slots[slot] != self._no_merge:
                slot -= 1
            self._slots[slot] = rank

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the plain words that `encode` supports."""
        is_short = pc.binary_length(words).to_numpy() <= _MAX_WORD_BYTES
        return is_short & pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of plain words.

        Words are batched by symbol count, longest first, and each step applies every word's best-ranked merge.
        """
        code_points, word_offsets = arrays.code_points(words)
        char_symbols = self._symbols.take(code_points)
        flat_symbols = char_symbols.values.to_numpy()
        offsets = char_symbols.offsets.to_numpy()[word_offsets]
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=0)
        rows = np.zeros(0, int)
        symbols = np.zeros((0, max_length), np.uint32)
        ranks = np.zeros((0, max_length), np.int32)
        ids = np.zeros_like(flat_symbols)
        counts = np.zeros_like(lengths)
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            new_symbols = flat_symbols[offsets[new_rows, None] + np.arange(length)]
            new_symbols[:, -1] = self._closing[new_symbols[:, -1]]
            rows = np.r_[rows, new_rows]
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack(
                [ranks, self._ranks(new_symbols, np.roll(new_symbols, -1, axis=1))]
            )
            ranks[:, -1] = self._no_merge
            merge_positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(rows)), merge_positions] == self._no_merge
            ids[offsets[rows[done], None] + np.arange(length)], counts[rows[done]] = (
                symbols[done],
                length,
            )
            rows, (symbols, ranks) = rows[~done], self._merge(
                symbols[~done], ranks[~done], merge_positions[~done]
            )
        return pa.ListArray.from_arrays(
            arrays.offsets_from_counts(counts),
            ids[arrays.concat_ranges(offsets[:-1], counts)],
        )

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's symbol at `positions` with the next one. Ranks in the last column are left undefined."""
        num_rows, length = symbols.shape
        rows = np.arange(num_rows)
        keep_mask = np.arange(length) != positions[:, None] + 1
        symbols[rows, positions] = self._merged[ranks[rows, positions]]
        symbols, ranks = (
            matrix[keep_mask].reshape(num_rows, length - 1)
            for matrix in (symbols, ranks)
        )
        changed = np.array([positions - 1, positions])
        ranks[rows, changed] = self._ranks(
            symbols[rows, changed], symbols[rows, np.minimum(changed + 1, length - 2)]
        )
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(pairs)
        ranks = self._slots[slots]
        collisions = np.flatnonzero(
            (self._pairs[ranks] != pairs) & (ranks != self._no_merge)
        )
        while len(collisions):
            slots[collisions] -= 1
            ranks[collisions] = probed_ranks = self._slots[slots[collisions]]
            collisions = collisions[
                (self._pairs[probed_ranks] != pairs[collisions])
                & (probed_ranks != self._no_merge)
            ]
        return ranks.reshape(left.shape)

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (
            (arrays.mix64(pairs.view(np.uint64)) >> 32) * len(self._slots) >> 32
        ).view(np.int64)
