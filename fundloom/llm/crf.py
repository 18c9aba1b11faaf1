"""Training and inference for a word-level linear-chain conditional random field (Lafferty et al., 2001).

A word's emission score for a language is the sum of its feature weights: hashed character n-grams,
prefixes and suffixes, plus lexicon membership. Each pair of adjacent labels adds a transition weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundloom.llm import arrays

_NGRAM_LENGTHS = np.arange(1, 4)
_AFFIX_LENGTHS = np.arange(1, 5)
_FEATURE_BITS = 18
_MAX_LEXICON_WORDS = 2000
_RUNS_PER_CHAIN = 4
_CHAINS_PER_BATCH = 64
_LEARNING_RATE = 0.1


class Features(NamedTuple):
    """Weight row indices (0 if absent): `grams` per character, grouped into words by `offsets`, and `whole` per word."""

    grams: np.ndarray
    offsets: np.ndarray
    whole: np.ndarray


class ForwardBackward:
    """The forward-backward algorithm, vectorized across chains at each time step."""

    def __init__(
        self, scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        """Run both passes. `scores` has one row per word, with a maximum near 0; `offsets` delimits the chains."""
        lengths = np.diff(offsets)
        # Sort chains by descending length so that those still active at any time step form a prefix.
        self._alive = np.bincount(lengths)[:0:-1].cumsum()[::-1]
        step_offsets = arrays.offsets_from_counts(self._alive)
        chain_starts = offsets[np.argsort(-lengths, kind="stable")]
        self._words = chain_starts[
            arrays.concat_ranges(0, self._alive)
        ] + arrays.row_indices(step_offsets)
        self._moves = np.exp(transitions)
        self._local = np.exp(scores.take(self._words, axis=0))
        self._forward, self._backward = self._local.copy(), np.ones_like(self._local)

        ones = np.ones_like(transitions)
        steps = list(
            zip(
                step_offsets.tolist(),
                step_offsets[1:].tolist(),
                self._alive[1:].tolist(),
            )
        )
        for prev, curr, num_active in steps:
            message = self._forward[curr : curr + num_active]
            message *= self._forward[prev : prev + num_active].dot(self._moves)
            message /= message.dot(ones)
        for prev, curr, num_active in reversed(steps):
            message = (
                self._backward[curr : curr + num_active]
                * self._local[curr : curr + num_active]
            ).dot(self._moves.T)
            np.divide(
                message, message.dot(ones), out=self._backward[prev : prev + num_active]
            )

    def marginals(self) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its entire chain."""
        joint = np.empty_like(self._forward)
        joint[self._words] = self._forward * self._backward
        return joint / joint.dot(np.ones_like(self._moves))

    def expected_moves(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        non_initial = np.arange(self._alive[0], len(self._words))
        forward = self._forward[
            non_initial - np.repeat(self._alive[:-1], self._alive[1:])
        ]
        backward = self._local[non_initial] * self._backward[non_initial]
        return self._moves * (
            forward.T
            @ (backward / (forward @ self._moves * backward).sum(axis=1, keepdims=True))
        )


@dataclass(frozen=True)
class Crf:
    """A trained CRF. `listed[i, label]` is true if word `i` of `lexicon` belongs to that label's lexicon."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: pa.Array
    listed: np.ndarray

    def marginals(self, words: arrays.Words) -> np.ndarray:
        """Return each word's marginal label probabilities, treating each row of `words` as one chain."""
        scores = self.scores(self.features(words.vocabulary))
        return ForwardBackward(
            scores.take(words.codes, axis=0), words.offsets, self.transitions
        ).marginals()

    def features(self, tokens: pa.Array) -> Features:
        """Extract the n-gram, affix and lexicon features of each token."""
        code_points, offsets = arrays.code_points(tokens)
        lengths = np.diff(offsets)
        num_labels = len(self.transitions)
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
        padded = np.r_[code_points, np.zeros(_AFFIX_LENGTHS[-1], np.uint32)]
        hashes = np.zeros(len(code_points) + 1, np.uint64)

        def to_feature_ids(
            hash_values: np.ndarray, is_present: np.ndarray
        ) -> np.ndarray:
            return (
                (hash_values >> (64 - _FEATURE_BITS)).astype(np.int32) + 1 + num_labels
            ) * is_present

        ngram_features, word_features = [], []
        for length in _AFFIX_LENGTHS:
            hashes = arrays.mix64(hashes + padded[length - 1 :][: len(hashes)])
            if length in _NGRAM_LENGTHS:
                ngram_features.append(
                    to_feature_ids(hashes[:-1], remaining_chars >= length)
                )
            word_features.append(
                to_feature_ids(hashes[offsets[:-1]] << _FEATURE_BITS, lengths >= length)
            )
            word_features.append(
                to_feature_ids(
                    hashes[np.maximum(offsets[1:] - length, 0)] << 2 * _FEATURE_BITS,
                    lengths >= length,
                )
            )
        lexicon_indices = pc.index_in(tokens, self.lexicon).fill_null(-1).to_numpy()
        in_lexicon = np.vstack([self.listed, np.zeros(num_labels, bool)])[
            lexicon_indices
        ]
        word_features.extend(
            (in_lexicon * np.arange(1, num_labels + 1, dtype=np.int32)).T
        )
        return Features(np.array(ngram_features), offsets, np.array(word_features))

    def scores(self, features: Features) -> np.ndarray:
        """Return each token's emission score per label, shifted so that its maximum is 0."""
        ngram_scores = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in features.grams
        )
        word_scores = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in features.whole
        )
        scores = (
            arrays.reduce_rows(np.add, ngram_scores, features.offsets) + word_scores
        )
        return scores - scores.max(axis=1, keepdims=True)


def normalize_words(words: arrays.Words) -> tuple[arrays.Words, np.ndarray]:
    """Return the words that contain a letter, reduced to their lowercase letters, and their original indices."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(normalized.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return arrays.Words(normalized.dictionary, codes, words.offsets).only(
        has_letter
    ), np.flatnonzero(has_letter[codes])


def train(runs: Sequence[str], labels: Sequence[int], num_steps: int, seed: int) -> Crf:
    """Train with AdaGrad on the conditional likelihood of code-switched chains built from monolingual runs.

    Labels are zero-based and sampled uniformly. Every run must contain a letter.
    """
    words = normalize_words(arrays.split_words(pa.array(runs, pa.string())))[0]
    labels = np.array(labels)
    num_labels = labels.max() + 1
    lengths = np.diff(words.offsets)
    weights = np.zeros((1 + num_labels + (1 << _FEATURE_BITS), num_labels), np.float32)
    crf = Crf(
        weights,
        np.zeros((num_labels, num_labels), np.float32),
        *_build_lexicons(words, np.repeat(labels, lengths), num_labels)
    )
    weight_accumulator = np.ones_like(crf.weights)
    transition_accumulator = np.ones_like(crf.transitions)
    runs_by_label = np.argsort(labels, kind="stable")
    label_counts = np.bincount(labels)
    rng = np.random.default_rng(seed)
    for _ in range(num_steps):
        batch_labels = rng.integers(
            num_labels, size=_CHAINS_PER_BATCH * _RUNS_PER_CHAIN
        )
        batch_runs = runs_by_label[
            arrays.offsets_from_counts(label_counts)[batch_labels]
            + rng.integers(label_counts[batch_labels])
        ]
        codes = words.codes[
            arrays.concat_ranges(words.offsets[batch_runs], lengths[batch_runs])
        ]
        offsets = arrays.offsets_from_counts(lengths[batch_runs])[::_RUNS_PER_CHAIN]
        targets = np.repeat(batch_labels, lengths[batch_runs])
        features = crf.features(words.vocabulary.take(codes))
        posterior = ForwardBackward(crf.scores(features), offsets, crf.transitions)

        observed = np.eye(num_labels)[targets]
        non_initial = np.setdiff1d(np.arange(len(targets)), offsets)
        transition_gradient = (
            observed[non_initial - 1].T @ observed[non_initial]
            - posterior.expected_moves()
        )
        # Use a higher learning rate: each transition weight must grow as large as the sum of a word's many weights.
        _adagrad_update(
            crf.transitions,
            transition_accumulator,
            slice(None),
            transition_gradient,
            5 * _LEARNING_RATE,
        )
        _adagrad_update(
            crf.weights,
            weight_accumulator,
            *_weight_gradient(features, observed - posterior.marginals()),
            _LEARNING_RATE
        )
    return crf


def _build_lexicons(
    words: arrays.Words, labels: np.ndarray, num_labels: int
) -> tuple[pa.Array, np.ndarray]:
    """Select each label's most common repeated words, excluding any over five times as frequent in another label."""
    is_repeated = np.bincount(words.codes)[words.codes] > 2
    vocabulary_ids, codes = np.unique(words.codes[is_repeated], return_inverse=True)
    counts = np.bincount(
        codes * num_labels + labels[is_repeated],
        minlength=len(vocabulary_ids) * num_labels,
    ).reshape(-1, num_labels)
    frequencies = counts / np.bincount(labels)
    is_common = (
        np.argsort(np.argsort(-counts, axis=0, kind="stable"), axis=0)
        < _MAX_LEXICON_WORDS
    )
    in_lexicon = (
        is_common
        & (counts > 2)
        & (5 * frequencies >= frequencies.max(axis=1, keepdims=True))
    )
    return (
        words.vocabulary.take(vocabulary_ids[in_lexicon.any(axis=1)]),
        in_lexicon[in_lexicon.any(axis=1)],
    )


def _weight_gradient(
    features: Features, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse gradient: the active feature ids and the sum of the word errors for each."""
    feature_ids = np.r_[features.grams.ravel(), features.whole.ravel()]
    char_to_word = arrays.row_indices(features.offsets)
    word_indices = np.arange(len(errors))
    feature_to_word = np.r_[
        np.tile(char_to_word, len(features.grams)),
        np.tile(word_indices, len(features.whole)),
    ][feature_ids > 0]
    active_ids, inverse = np.unique(feature_ids[feature_ids > 0], return_inverse=True)
    return (
        active_ids,
        np.array(
            [
                np.bincount(inverse, label_errors[feature_to_word])
                for label_errors in errors.T
            ]
        ).T,
    )


def _adagrad_update(
    params: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray | slice,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator[indices] += gradient**2
    params[indices] += learning_rate * gradient / np.sqrt(accumulator[indices])
