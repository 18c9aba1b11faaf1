"""Exact and fuzzy line-level deduplication across a corpus.

Lines are normalised and given a SimHash fingerprint (Charikar, 2002). By the pigeonhole principle,
fingerprints that differ in fewer bits than they have blocks match on at least one block, so lines are
joined on blocks (Manku et al., 2007) and then verified by edit distance. Lines near the similarity
threshold differ in far more bits than that and may share almost no words, so lines are also joined
on the blocking keys from `passages`.
"""

import unicodedata
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    concat,
    expr,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from fundloom.llm import arrays, passages
from fundloom.llm.edit_distance import batch_within_edits, within_edits
from fundloom.llm.frames import (
    Columns,
    join_on_expressions,
    materialize_and_clean_up,
    explode_texts,
    stored,
)
from fundloom.llm.linking import find_duplicate_occurrences, filter_shared_keys
from fundloom.llm.meetings import (
    SketchBatch,
    build_prefiltered_buckets,
    prune_large_buckets,
)
from fundloom.operators.columns import prevent_filter_pushdown
from fundloom.runtime import short_lived_shuffles

_SPACE, _NEWLINE, _ZERO = map(ord, " \n0")
# Scripts from this code point up are mostly written without spaces, so each character counts as a word.
_FIRST_IDEOGRAPH = 0x2E80
_FOLDING_TABLE_SIZE = 0x20000
# Each block samples a line's words at the smallest fraction that yields enough characters, falling back to the last.
_SIMHASH_SAMPLE_FRACTIONS = (0.3, 0.5, 0.7, 1)
_MIN_SIMHASH_CHARACTERS = 16
_SAMPLING_HASH_MULTIPLIER = 0x9E3779B1
_VERIFY_BATCH_SIZE = 1 << 19


def _build_folding_table() -> np.ndarray:
    """Build the code point lookup table: letters to lowercase, digits to "0", whitespace to a space.

    Line feeds and combining marks are preserved. All other characters map to 0 and are dropped later.
    """

    def fold_character(character: str) -> int:
        category = unicodedata.category(character)[0]
        if character.isspace():
            return _NEWLINE if character == "\n" else _SPACE
        return (
            ord(character.lower()[0])
            if category in "LM"
            else _ZERO if category == "N" else 0
        )

    return np.array(
        [fold_character(chr(code_point)) for code_point in range(_FOLDING_TABLE_SIZE)],
        np.uint32,
    )


@dataclass(frozen=True)
class LineSimilarity:
    """Edit similarity for lines: two lines match if at least `percent` of the longer normalised line is unedited.

    Normalisation lowercases the line, collapses whitespace, replaces each run of digits with 0, and strips
    punctuation and symbols. Two lines are a candidate pair if they share a passage key or one of the
    `blocks` 32-bit fingerprint blocks. A candidate pair is verified if the fraction of differing fingerprint
    bits is at most `max_differing`, or if the distance between their `outline` sketches is consistent with
    the allowed number of edits.

    The projection is sparse: a word contributes to only some of the blocks, so an edit leaves the others
    unchanged. The keys are tuned for a `percent` of 85 or more. Identical normalised lines are always
    candidates, and candidate recall is over 99% when 15% of words or characters are edited at random
    positions. In the worst case, with that many typos evenly spaced, recall is at least 50%.
    """

    percent: int = 85
    blocks: int = 8
    max_differing: float = 0.3
    _folded: np.ndarray = field(
        default_factory=_build_folding_table, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if self.blocks < 2 or self.blocks % 2:
            raise ValueError("blocks must be a positive even number")

    def normal_forms(self, lines: pa.Array) -> list[str]:
        """Return the normalised lines used for comparison."""
        return _decode_lines(self._normalised(lines))

    def fingerprints(self, texts: pa.Array) -> Columns:
        """Return the source `row`, `line` number, `size`, normalised `form` and hashes of each line with a non-empty form."""
        lines = self.lines(texts)
        return {**self.sketches(lines["form"]), **lines}

    def lines(self, texts: pa.Array) -> Columns:
        """Return the columns needed for exact deduplication: those of `fingerprints` except `sketch` and `outline`."""
        code_points = self._normalised(texts)
        ends = np.flatnonzero(code_points == _NEWLINE)
        starts = np.r_[0, ends[:-1] + 1]
        line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
        non_empty = ends > starts
        starts, ends = starts[non_empty], ends[non_empty]
        digests = [
            xxhash.xxh3_128_digest(code_points[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return {
            "row": arrays.row_indices(arrays.offsets_from_counts(line_counts))[
                non_empty
            ],
            "line": arrays.concat_ranges(0, line_counts)[non_empty],
            "size": ends - starts,
            "digest": pa.array(digests, pa.binary()),
            "form": pa.array(
                list(filter(None, _decode_lines(code_points))), pa.string()
            ),
        }

    def sketches(self, normalised_lines: pa.Array) -> Columns:
        """Return the `row`, SimHash fingerprint (`sketch`) and `outline` sketch of each non-empty normalised line."""
        code_points, offsets = arrays.code_points(
            pc.binary_join_element_wise(normalised_lines, "", "\n")
        )
        return {
            "row": np.arange(len(normalised_lines)),
            "sketch": arrays.lists(
                self._simhashes(*_distinct_words(code_points, offsets[:-1])).view(
                    np.int64
                )
            ),
            "outline": passages.compute_line_sketches(
                code_points, offsets[:-1], np.diff(offsets) - 1
            ),
        }

    def passage_keys(
        self, normalised_lines: pa.Array, shard: passages.KeyShard | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-line offsets and passage keys for non-empty normalised lines, optionally limited to one `shard`."""
        return passages.passage_keys(normalised_lines, self.percent, shard)

    def screen(
        self, sketch_xor: np.ndarray, sizes: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return the `outline` distance of each pair, or -1 if the pair is filtered out.

        A pair passes if its fingerprints or outlines are close, its lengths and count sketches do not rule out
        a match, and it is not already compared in the bucket of an earlier fingerprint block.
        """
        simhash_xor, bin_xor, count_xor = np.split(
            np.ascontiguousarray(sketch_xor.T),
            [self.blocks // 2, -passages.COUNT_SKETCH_WORDS],
        )
        distances = passages.count_differing_bins(bin_xor)
        max_sizes = sizes.max(axis=0)
        is_close = (
            np.bitwise_count(simhash_xor).sum(axis=0)
            <= self.max_differing * 32 * self.blocks
        )
        is_close |= distances <= passages.max_differing_bins(
            max_sizes, max_sizes * (100 - self.percent) // 100
        )
        later_block_pairs = np.flatnonzero(is_close & (buckets >> 32 > 0))
        block_matches = (
            sketch_xor[later_block_pairs, : self.blocks // 2].view(np.uint32) == 0
        )
        is_close[later_block_pairs] = ~(
            block_matches
            & (np.arange(self.blocks) < buckets[later_block_pairs, None] >> 32)
        ).any(axis=1)
        return np.where(is_close & self._feasible(count_xor, sizes), distances, -1)

    def passing(
        self,
        lines: SketchBatch,
        line_indices: np.ndarray,
        other_lines: SketchBatch,
        other_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the pairs that pass `screen`. Count sketches are checked first as they are cheap to fetch."""
        sizes = np.array([lines.size[line_indices], other_lines.size[other_indices]])
        count_xor = [
            lines.sketch[:, i][line_indices] ^ other_lines.sketch[:, i][other_indices]
            for i in range(-passages.COUNT_SKETCH_WORDS, 0)
        ]
        feasible = np.flatnonzero(self._feasible(np.array(count_xor), sizes))
        sketch_xor = lines.sketch.take(
            line_indices[feasible], axis=0
        ) ^ other_lines.sketch.take(other_indices[feasible], axis=0)
        return feasible[
            self.screen(
                sketch_xor, sizes.take(feasible, axis=1), np.full(len(feasible), -1)
            )
            >= 0
        ]

    def confirm(self, texts: pa.Array, other_texts: pa.Array) -> list[bool]:
        """Return whether each pair of full lines meets the edit similarity threshold."""
        matches = []
        for chunk in arrays.chunk_slices(
            pc.binary_length(texts).to_numpy(), _VERIFY_BATCH_SIZE
        ):
            normalised = [
                self.normal_forms(side[chunk]) for side in (texts, other_texts)
            ]
            max_edits = [
                max(len(left), len(right)) * (100 - self.percent) // 100
                for left, right in zip(*normalised)
            ]
            passes_filter = passages.passes_count_filter(
                *(pa.array(side, pa.string()) for side in normalised),
                np.array(max_edits),
            )
            pairs = {
                i: pair
                for i, pair in enumerate(zip(*normalised, max_edits))
                if passes_filter[i]
            }
            results = batch_within_edits(pairs)
            results |= {
                i: within_edits(*pair) for i, pair in pairs.items() if i not in results
            }
            matches += [results.get(i, False) for i in range(len(max_edits))]
        return matches

    def _feasible(self, count_xor: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return False only for pairs whose edit distance lower bound exceeds the threshold."""
        max_sizes = sizes.max(axis=0)
        return 100 * passages.edit_distance_lower_bound(
            count_xor, sizes.min(axis=0), max_sizes
        ) <= max_sizes * (100 - self.percent)

    def _normalised(self, texts: pa.Array) -> np.ndarray:
        """Return the code points of all normalised lines, with a line feed after each line."""
        raw_code_points, _ = arrays.code_points(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        code_points = self._folded.take(raw_code_points, mode="clip")
        np.copyto(
            code_points, raw_code_points, where=raw_code_points >= _FOLDING_TABLE_SIZE
        )
        code_points = code_points[code_points > 0]
        # Collapse runs of spaces and digits and strip trailing spaces, then strip leading spaces from each line.
        current = code_points[:-1]
        following = code_points[1:]
        keep_mask = np.ones(len(code_points), bool)
        keep_mask[:-1] = ~(
            (current == _SPACE) & (following <= _SPACE)
            | (current == _ZERO) & (following == _ZERO)
        )
        code_points = code_points[keep_mask]
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= code_points[:-1] != _NEWLINE
        return code_points[keep_mask]

    def _simhashes(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of 32-bit SimHash blocks per line. Each bit is a majority vote over the sampled words' hashes."""
        word_lengths = (words & 15).astype(np.uint8)
        fingerprints = np.zeros((len(offsets) - 1, self.blocks), np.uint32)
        for block_index, block in enumerate(fingerprints.T):
            hashes = arrays.mix32(words, block_index)
            sampled_indices = _sample_simhash_words(
                (hashes * np.uint32(_SAMPLING_HASH_MULTIPLIER) >> 24).astype(np.uint8),
                word_lengths,
                offsets,
            )
            sampled_hashes = hashes[sampled_indices]
            sample_offsets = np.searchsorted(sampled_indices, offsets)
            set_bit_counts = _column_sums(
                np.unpackbits(sampled_hashes.view(np.uint8)).reshape(-1, 32),
                sample_offsets,
            )
            margins = 2 * set_bit_counts - np.diff(sample_offsets)[:, None].astype(
                np.int32
            )
            # Break ties with a hash of all sampled words. A fixed rule would cause chance collisions between lines with few of them.
            tie_breakers = arrays.mix32(
                arrays.reduce_rows(np.add, sampled_hashes, sample_offsets)
            )
            block[:] = (
                np.packbits(margins > 0).view(np.uint32)
                | np.packbits(margins == 0).view(np.uint32) & tie_breakers
            )
        return fingerprints


def remove_duplicate_lines(
    documents: DataFrame, likeness: LineSimilarity | None = None
) -> DataFrame:
    """Remove duplicate lines from each row's `text` and add the counts `n_lines` and `n_removed`.

    Lines are split on line feeds. For each connected component of similar lines, the first occurrence in
    the document with the smallest id is kept unchanged. Lines without a letter or digit are always kept.
    A null text stays null and has no lines. Rows with a null id are not deduplicated. Rows with the same id
    but different text are separate documents; identical rows count as one document and get the same result.
    An empty text is one blank line, and lines are compared in full regardless of length. Other columns are
    passed through, except that existing `n_lines` and `n_removed` columns are overwritten. Empty input
    returns no rows.
    """

    def find_lines_to_remove() -> DataFrame:
        duplicate_positions = _find_duplicate_lines(
            documents, likeness or LineSimilarity()
        ).select("place.*")
        return duplicate_positions.groupBy(*_document_keys()).agg(
            collect_set("line").alias("n_removed")
        )

    with short_lived_shuffles(documents.sparkSession):
        lines_to_remove = materialize_and_clean_up(
            documents.sparkSession, find_lines_to_remove, "cuts"
        )
    # A shuffle hash join on the small line-number side avoids sorting the texts and gives the same plan at any scale.
    joined = join_on_expressions(
        documents, _document_keys(), lines_to_remove.hint("shuffle_hash")
    )
    # `n_lines` and `n_removed` temporarily hold the lines and the line numbers to remove, until replaced by their counts.
    joined = joined.withColumn("n_lines", split("text", "\n"))
    kept_lines_sql = "transform(array_except(sequence(0, size(n_lines) - 1), n_removed), line -> n_lines[line])"
    deduplicated_text = expr(
        f"if(n_removed IS NULL, text, array_join({kept_lines_sql}, chr(10)))"
    )
    counts = {
        name: zeroifnull(array_size(name)).cast("bigint")
        for name in ("n_lines", "n_removed")
    }
    # If pushed down, a downstream filter on `text` would re-split the text once per line.
    return prevent_filter_pushdown(
        joined.withColumns({"text": deduplicated_text, **counts}), ["text"]
    )


def _find_duplicate_lines(documents: DataFrame, likeness: LineSimilarity) -> DataFrame:
    """Return the position of each duplicate line (`place`) and of the line kept from its component (`first`).

    A position is a struct of `doc_id`, `version` (a hash of the text) and zero-based `line` number, in that order.
    """
    documents = documents.dropna(subset=["doc_id"]).select(
        *(key.alias(name) for name, key in _document_keys().items()), "text"
    )
    position = struct(*_document_keys(), "line").alias("place")
    lines = explode_texts(
        documents,
        list(_document_keys()),
        likeness.lines,
        "line int, size bigint, form string, digest binary",
    )
    node_id = monotonically_increasing_id().alias("node")
    lines = stored(
        lines.select(node_id, position, "size", "digest", "form"), "lines", compact=True
    )
    line_texts = documents.select(
        *_document_keys(), posexplode(split("text", "\n")).alias("line", "text")
    )
    build_buckets = partial(_build_candidate_buckets, likeness=likeness)
    add_sketches = partial(_with_sketches, likeness=likeness)
    return find_duplicate_occurrences(
        lines,
        line_texts.select(position, "text"),
        build_buckets,
        likeness,
        add_sketches,
    )


def _with_sketches(lines: DataFrame, likeness: LineSimilarity) -> DataFrame:
    """Replace `form` with a `sketch` column: the SimHash fingerprint concatenated with the `outline` sketch."""
    passthrough_columns = lines.drop("form").columns
    sketch_schema = "sketch array<bigint>, outline array<bigint>"
    lines = explode_texts(
        lines.withColumnRenamed("form", "text"),
        passthrough_columns,
        likeness.sketches,
        sketch_schema,
    )
    return lines.select(
        *passthrough_columns, concat("sketch", "outline").alias("sketch")
    )


def _document_keys() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("bigint"), "version": xxhash64("text")}


def _build_candidate_buckets(items: DataFrame, likeness: LineSimilarity) -> DataFrame:
    """Group distinct lines into buckets by shared blocking key.

    Fingerprint block buckets have the block index in the high 32 bits of their id. Other buckets have negative ids.
    """
    block_key_template = "shiftleft({0}L, 32) | (shiftright(sketch[{0} div 2], {0} % 2 * 32) & 4294967295)"
    block_keys_sql = ", ".join(map(block_key_template.format, range(likeness.blocks)))

    @cache
    def get_sketches() -> DataFrame:
        return stored(
            _with_sketches(items.select("node", "size", "form"), likeness),
            "sketches",
            compact=True,
        )

    def build_pruned_buckets() -> DataFrame:
        passage_buckets = build_prefiltered_buckets(
            items,
            likeness.passage_keys,
            likeness,
            likeness.percent,
            lambda _: get_sketches(),
        )
        block_buckets = filter_shared_keys(
            get_sketches().selectExpr(
                f"explode(array({block_keys_sql})) AS bucket", "node"
            ),
            "bucket",
        )
        return prune_large_buckets(
            stored(block_buckets.union(passage_buckets), "members"),
            get_sketches(),
            likeness,
            likeness.percent,
        )

    return materialize_and_clean_up(
        items.sparkSession, build_pruned_buckets, "shared-keys"
    )


def _decode_lines(code_points: np.ndarray) -> list[str]:
    return code_points.tobytes().decode("utf-32-le").split("\n")[:-1]


def _distinct_words(
    code_points: np.ndarray, line_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct words, packed as a 28-bit hash and a 4-bit length, and the per-line offsets."""
    is_word_char = np.r_[False, code_points > _SPACE, False]
    is_ideograph = np.r_[False, code_points >= _FIRST_IDEOGRAPH, False]
    is_boundary = (
        ~is_word_char[1:] | ~is_word_char[:-1] | is_ideograph[1:] | is_ideograph[:-1]
    )
    starts = np.flatnonzero(is_boundary & is_word_char[1:])
    ends = np.flatnonzero(is_boundary & is_word_char[:-1])
    words = arrays.hash_spans(code_points, starts, ends) << 4 | np.minimum(
        ends - starts, 15
    ).astype(np.uint32)
    offsets = np.r_[np.searchsorted(starts, line_starts), len(starts)]
    words = np.sort(arrays.row_indices(offsets) << 32 | words).astype(np.uint32)
    distinct_indices = arrays.run_starts(words, offsets)
    return words[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _sample_simhash_words(
    sampling_hashes: np.ndarray, word_lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the indices of the words with the lowest sampling hashes in each line.

    The sample fraction is raised for lines with too few sampled characters, as unrelated lines would otherwise collide.
    """
    is_sampled = sampling_hashes <= int(255 * _SIMHASH_SAMPLE_FRACTIONS[0])
    undersampled_lines = np.flatnonzero(
        arrays.reduce_rows(np.add, word_lengths * is_sampled, offsets, np.int32)
        < _MIN_SIMHASH_CHARACTERS
    )
    for fraction in _SIMHASH_SAMPLE_FRACTIONS[1:]:
        word_counts = offsets[undersampled_lines + 1] - offsets[undersampled_lines]
        word_indices = arrays.concat_ranges(offsets[undersampled_lines], word_counts)
        is_sampled[word_indices] = sampling_hashes[word_indices] <= int(255 * fraction)
        char_counts = arrays.reduce_rows(
            np.add,
            word_lengths[word_indices] * is_sampled[word_indices],
            arrays.offsets_from_counts(word_counts),
            np.int32,
        )
        undersampled_lines = undersampled_lines[char_counts < _MIN_SIMHASH_CHARACTERS]
    return np.flatnonzero(is_sampled)


def _column_sums(bits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each line's rows of 0/1 bytes by column, adding eight columns at a time unless a byte could overflow."""
    sums = (
        arrays.reduce_rows(np.add, bits.view(np.uint64), offsets)
        .view(np.uint8)
        .astype(np.int32)
    )
    for line in np.flatnonzero(np.diff(offsets) > 255):
        sums[line] = bits[offsets[line] : offsets[line + 1]].sum(axis=0)
    return sums
