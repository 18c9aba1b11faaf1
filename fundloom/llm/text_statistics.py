"""Document-level features that separate prose from low-quality text, transformed to be roughly Gaussian."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundloom.llm import arrays

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "letters",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "words_without_letters",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
)

# Sentence punctuation, quotes and dashes of Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION_CODE_POINTS = [
    ord(char) for char in ".,;:?'\"()-¿«»–—‘’“”…،؟।、。，：；？"
]


def compute_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURE_NAMES` per non-null text: log-transformed sizes and arcsine-square-root ratios.

    All values are finite. The ratios are 0 for a text with no words.
    """
    words = arrays.split_words(texts)
    word_counts = np.diff(words.offsets)
    text_indices = arrays.row_indices(words.offsets)
    characters, letters, capitals, digits, punctuation, non_alpha_words, short_words = (
        arrays.reduce_rows(np.add, feature[words.codes], words.offsets, np.int64)
        for feature in _word_features(words.vocabulary)
    )
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1

    vocab_size = max(len(words.vocabulary), 1)
    keys = text_indices * vocab_size + words.codes
    unique_keys, frequencies = np.unique(keys, return_counts=True)
    distinct_words = np.bincount(unique_keys // vocab_size, minlength=len(texts))
    top_word_repeats = arrays.reduce_rows(
        np.maximum, frequencies - 1, arrays.offsets_from_counts(distinct_words)
    )
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    consecutive_repeats = np.bincount(
        text_indices[bigram_starts[keys[bigram_starts] == keys[bigram_starts + 1]]],
        minlength=len(texts),
    )
    bigrams = np.sort(keys[bigram_starts] * vocab_size + words.codes[bigram_starts + 1])
    duplicate_bigrams = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2, minlength=len(texts)
    )

    size_features = [
        word_counts,
        characters / np.maximum(word_counts, 1),
        word_counts / line_counts,
    ]
    symbols = characters - letters - digits - punctuation
    char_ratios = [
        count / np.maximum(characters, 1)
        for count in (letters, capitals, digits, punctuation, symbols)
    ]
    word_ratios = [
        count / np.maximum(word_counts, 1)
        for count in (
            non_alpha_words,
            short_words,
            distinct_words,
            top_word_repeats,
            consecutive_repeats,
            duplicate_bigrams,
        )
    ]
    return np.vstack(
        [np.log1p(size_features), np.arcsin(np.sqrt([*char_ratios, *word_ratios]))]
    ).T


def _word_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return per-word character, letter, non-initial capital, digit and punctuation counts, then no-letter and short-word flags."""
    code_points, offsets = arrays.code_points(vocabulary)
    characters = code_points.view("U1")
    is_letter = np.strings.isalpha(characters)
    is_capital = is_letter & np.strings.isupper(characters)
    is_capital[offsets[:-1][np.diff(offsets) > 0]] = False
    char_masks = (
        is_letter,
        is_capital,
        np.strings.isdecimal(characters),
        np.isin(code_points, _PUNCTUATION_CODE_POINTS),
    )
    letter_counts, *other_counts = (
        arrays.reduce_rows(np.add, mask, offsets, np.int32) for mask in char_masks
    )
    return [
        np.diff(offsets),
        letter_counts,
        *other_counts,
        letter_counts == 0,
        (letter_counts > 0) & (letter_counts <= 3),
    ]
