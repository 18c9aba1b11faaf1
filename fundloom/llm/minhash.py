"""Near-duplicate document detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding needs independent minhashes for every hash table. Here each document gets a few short
half keys, and every pair of them forms the key of one table: 18 half keys of 3 minhashes give 153 tables
of 6, using 54 minhashes instead of 918. Every match is then verified against the full shingle sets.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from fundloom.llm import arrays
from fundloom.llm.frames import (
    Columns,
    materialize_and_clean_up,
    stored,
    with_text_columns,
)
from fundloom.llm.linking import find_duplicate_occurrences, filter_shared_keys
from fundloom.operators.joins import skew_safe_join

_SIGNATURE_SCHEMA = (
    "size bigint, digest binary, halves array<bigint>, sketch array<bigint>"
)
_PARITY_WORDS = 16
_BIN_WORDS = 4
_LARGE_BUCKET_SIZE = 64


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose sets of `width`-word shingles have a Jaccard similarity of at least `percent` percent.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words is a single shingle. `miss_rate` gives the probability that a pair shares no LSH key.
    """

    width: int = 5
    percent: int = 80
    half_keys: int = 18
    hashes_per_half: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.half_keys not in range(2, 128, 2):
            raise ValueError("half_keys must be an even number from 2 to 126")

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that fewer than two half keys match: by default 5e-5 at 0.8, and 3e-9 at 0.9."""
        match_prob = similarity**self.hashes_per_half
        num_keys = self.half_keys
        return (1 - match_prob) ** num_keys + num_keys * match_prob * (
            1 - match_prob
        ) ** (num_keys - 1)

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a text."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.width, len(words)))))
        )

    def signatures(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle count, shingle set digest (null if the set is empty), half keys and sketch.

        Each half key stores its index in the top byte. The sketch ends with 32 bits of each half key.
        """
        hashes, offsets = self._hashed_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(text_hashes) if len(text_hashes) else None
            for text_hashes in np.split(hashes, offsets[1:-1])
        ]
        rng = np.random.default_rng(self.seed)
        coefficients = (
            rng.integers(
                1 << 32, size=(self.half_keys, self.hashes_per_half, 2), dtype=np.uint32
            )
            | 1
        )
        hashes32 = hashes.astype(np.uint32)
        half_keys = np.tile(np.arange(self.half_keys, dtype=np.uint64), (len(texts), 1))
        for half_key, permutations in zip(half_keys.T, coefficients):
            for multiplier, increment in permutations:
                half_key[:] = arrays.mix64(half_key) ^ arrays.reduce_rows(
                    np.minimum, hashes32 * multiplier + increment, offsets
                )
        sketches = np.hstack(
            [
                _compute_sketches(hashes, offsets),
                half_keys.astype(np.uint32).view(np.uint64),
            ]
        )
        indexed_keys = (
            np.arange(self.half_keys, dtype=np.uint64) << 56 | half_keys << 8 >> 8
        )
        return {
            "size": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "halves": arrays.lists(indexed_keys.view(np.int64)),
            "sketch": arrays.lists(sketches.view(np.int64)),
        }

    def screen(
        self, sketch_diffs: np.ndarray, sizes: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each pair's symmetric difference, or -1 if the pair is filtered out.

        The bound comes from set sizes and parity bits, so it causes no false negatives. Long texts saturate
        the parity bits and are filtered on their bin bits instead, with a margin of eight standard deviations.
        """
        parity_diffs, bin_diffs, half_key_diffs = np.split(
            sketch_diffs, [_PARITY_WORDS, _PARITY_WORDS + _BIN_WORDS], axis=1
        )
        earlier_matches = (half_key_diffs.view(np.uint32) == 0) & (
            np.arange(self.half_keys) < buckets[:, None] >> 56
        )
        lower_bound = np.maximum(
            np.bitwise_count(parity_diffs).sum(axis=1, dtype=np.int64),
            np.ptp(sizes, axis=0),
        )
        is_candidate = lower_bound * (100 + self.percent) <= sizes.sum(axis=0) * (
            100 - self.percent
        )
        expected_diffs = 64 * _BIN_WORDS * (100 - self.percent) / 200
        is_candidate &= (
            np.bitwise_count(bin_diffs).sum(axis=1)
            <= expected_diffs + 8 * expected_diffs**0.5
        )
        return np.where(
            is_candidate & (earlier_matches.sum(axis=1) < 2), lower_bound, -1
        )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> list[bool]:
        """Check each pair's exact Jaccard similarity against the threshold, using integer arithmetic."""
        pairs = zip(
            map(self.shingles, left_texts.to_pylist()),
            map(self.shingles, right_texts.to_pylist()),
        )
        sizes = ((len(left & right), len(left) + len(right)) for left, right in pairs)
        return [
            100 * intersection >= self.percent * (total - intersection)
            for intersection, total in sizes
        ]

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, along with their offsets."""
        words = arrays.split_words(pc.ascii_lower(texts))
        counts = np.diff(words.offsets)
        # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
        starts = arrays.offsets_from_counts(counts + self.width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[arrays.concat_ranges(starts[:-1], counts)] = arrays.hash_strings(
            words.vocabulary, self.seed
        )[words.codes]
        counts = np.maximum(counts - self.width + 1, counts > 0)
        shingle_starts = arrays.concat_ranges(starts[:-1], counts)
        offsets = arrays.offsets_from_counts(counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for word_index in range(self.width):
            hashes = arrays.mix64(hashes + padded[shingle_starts + word_index])
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_indices = arrays.run_starts(hashes, offsets)
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def near_duplicates(
    documents: DataFrame, likeness: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest ID in the connected component of similar texts, and that document is kept.
    A row with a null ID, a null text or no words matches nothing and is kept.
    Rows that share an ID are each evaluated on their own text, and identical rows get the same result.
    Texts are compared in full regardless of length, and the similarity threshold is inclusive. Other
    columns are ignored, and empty input produces no rows.
    """
    return materialize_and_clean_up(
        documents.sparkSession,
        partial(_assign_duplicate_groups, documents, likeness),
        "near-duplicates",
    )


def _assign_duplicate_groups(
    documents: DataFrame, likeness: ShingleSimilarity
) -> DataFrame:
    doc_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("version")
    )
    texts = documents.select(doc_key.alias("place"), "text")
    signatures = with_text_columns(texts, likeness.signatures, _SIGNATURE_SCHEMA).drop(
        "text"
    )
    signatures = stored(
        signatures.withColumn("node", monotonically_increasing_id()), "signatures"
    )
    linkable = signatures.filter("digest IS NOT NULL AND place.doc_id IS NOT NULL")
    return (
        signatures.join(
            find_duplicate_occurrences(
                linkable, texts, _build_lsh_keys, likeness
            ).distinct(),
            "place",
            "left",
        )
        .selectExpr(
            "place.doc_id",
            "size AS n_shingles",
            "coalesce(first.doc_id, place.doc_id) AS component_id",
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def _build_lsh_keys(items: DataFrame) -> DataFrame:
    """Build an LSH key from each pair of a document's half keys, skipping unshared half keys, which cannot collide.

    A large cluster of near-duplicates would fill every table with the same members. Its hot half keys are
    paired with themselves instead, which gives one bucket rather than one per lower half key.
    """
    half_keys = filter_shared_keys(
        items.select("node", explode("halves").alias("half")), "half"
    )
    shared_keys = half_keys.groupBy("node").agg(
        sort_array(collect_list("half")).alias("halves")
    )
    upper_keys = stored(shared_keys.filter("size(halves) > 1"), "half-keys").selectExpr(
        "*", "posexplode(halves) AS (at, one)"
    )
    upper_keys = upper_keys.filter("at > 0").select(
        "node", "one", F.slice("halves", 1, "at").alias("others")
    )
    upper_keys = skew_safe_join(
        upper_keys, stored(_find_hot_keys(upper_keys), "crowd-keys"), ["one"]
    )
    key_pairs = upper_keys.withColumn(
        "other", expr("explode(if(holders IS NULL, others, array(one)))")
    )
    table_id_expr = (
        "shiftleft(shiftright(one, 56), 56) | shiftleft(shiftright(other, 56), 48)"
    )
    return key_pairs.selectExpr(
        f"{table_id_expr} | shiftrightunsigned(xxhash64(one, other), 16) AS bucket",
        "node",
    )


def _find_hot_keys(upper_keys: DataFrame) -> DataFrame:
    """Return the frequent half keys that produce fewer pairs as one bucket than as one bucket per lower half key."""
    frequent_keys = (
        upper_keys.groupBy("one")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > _LARGE_BUCKET_SIZE)
    )
    members = skew_safe_join(
        upper_keys, stored(frequent_keys, "crowded-halves"), ["one"], "inner"
    )
    bucket_sizes = (
        members.withColumn("other", explode("others"))
        .groupBy("one", "holders", "other")
        .count()
    )
    pair_counts = bucket_sizes.groupBy("one", "holders").agg(
        expr("sum(count * (count - 1d)) AS pairs")
    )
    return pair_counts.filter("holders * (holders - 1d) < pairs").drop("pairs")


def _compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sketch each sorted hash set as the count parity of 1024 bins, then one bit of the minimum hash in each of 256 bins."""
    sketches = np.zeros((len(offsets) - 1, _PARITY_WORDS + _BIN_WORDS), np.uint64)
    base = arrays.row_indices(offsets).astype(np.uint64) * sketches.shape[1]
    np.bitwise_xor.at(
        sketches.ravel(), base + (hashes >> 60), np.uint64(1) << (hashes >> 54 & 63)
    )
    min_indices = arrays.run_starts(hashes >> 56, offsets)
    base = base[min_indices] + _PARITY_WORDS
    hashes = hashes[min_indices]
    np.bitwise_xor.at(
        sketches.ravel(), base + (hashes >> 62), (hashes & 1) << (hashes >> 56 & 63)
    )
    return sketches
