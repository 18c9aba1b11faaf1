"""Tokenize full texts with a `tokenizers` definition, encoding each distinct word only once."""

import hashlib
import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fundloom.llm import arrays
from fundloom.llm.frames import Columns, with_text_columns
from fundloom.llm.word_merges import WordMerges

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 8 << 20

_PUNCTUATION = '.,;:!?#$%&*)"'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))

# Synthetic text covering every kind of boundary that `_split_at_word_boundaries` splits on.
_PROBE_TEXT = "".join(f"one{mark}two{mark}\n" for mark in _PUNCTUATION)
_PROBE_TEXT += "It's 3.14  e.g.\tÉté \n\n  x!\r\nΟΔΟΣ \u0301a 漢字 (z)  "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with each task, so executors do not need access to the file."""

    version: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable.

        The version is the file stem plus a content hash, so editing the file produces a new version.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        content = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}", content.decode()
        )


class Encoder:
    """Encodes texts to the same ids as running the tokenizer on each full text, without adding special tokens.

    Most tokenizers never merge across word boundaries. When a probe text confirms this, texts are
    split into words and each distinct word is encoded once: plain words by `WordMerges`, and the
    rest by the tokenizer, with results cached per task. Other tokenizers fall back to full texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = WordMerges.of(self._tokenizer)
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array([_PROBE_TEXT, " a ".join(added_tokens) + " b"])
        self._by_word = np.array_equal(
            self._encode_by_word(probe_texts)[0], self._id_lists(probe_texts).values
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the flattened uint32 token ids and each text's offsets."""
        if self._by_word:
            return self._encode_by_word(texts)
        ids = self._id_lists(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = _split_at_word_boundaries(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        if self._merges is None:
            return self._remembered(words)
        is_plain = self._merges.accepts(words)
        ids = pa.concat_arrays(
            [
                self._merges.encode(words.filter(is_plain)),
                self._remembered(words.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_misses = words.filter(pc.invert(pc.is_in(words, self._words)))
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._id_lists(cache_misses)])
        return self._ids.take(pc.index_in(words, self._words))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ],
            _TOKEN_IDS_TYPE,
        )


def with_token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the number of tokens in each row's full text, or 0 if the text is null or empty."""
    encoder = Encoder(vocabulary)

    def count_batch_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": np.diff(encoder(texts)[1])}

    return with_text_columns(documents, count_batch_tokens, "n_tokens bigint")


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at unambiguous word boundaries, returning the parts and each text's offsets into them."""
    data, text_offsets = arrays.utf8_bytes(texts)
    candidates = np.flatnonzero(data[2:] <= ord("?")) + 2
    current_byte = data[candidates]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    # No two-byte UTF-8 character from U+00C0 onward is whitespace.
    after_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_word_end = (_IS_SPACE[current_byte] & after_non_space) | (
        _IS_PUNCTUATION[current_byte] & after_letter
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_word_end]] = is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )
