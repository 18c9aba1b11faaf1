"""Tests for tokenization, token rollups, data mixing and sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from fundloom.llm import mixing, packing, queries
from fundloom.llm.packing_plan import plan_sequences, solve_repeats
from fundloom.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    inserted,
    revised,
)
from fundloom.llm.tokenizing import Encoder, Vocabulary
from fundloom.operators.columns import create_literal_df
from fundloom.sources import files
from tests.building import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint, n_bytes bigint"
SIZE_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
FRAGMENTS = [
    *" \t\n\r.,'!?-<|>_1aBséÉΣ漢́  \u0085\x1c",
    "'re",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE)


def reference_token_ids(vocabulary, texts):
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    vocabulary = Vocabulary.load(name)
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        assert encode_to_lists(encoder, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_encoder_falls_back_to_full_text_when_word_splitting_is_unsupported():
    tokenizer = Tokenizer.from_str(Vocabulary.load("byte_bpe_50k.json").definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    vocabulary = Vocabulary("spaced", tokenizer.to_str())
    texts = ["one, two.\nthree", ""]
    assert encode_to_lists(Encoder(vocabulary), texts) == reference_token_ids(
        vocabulary, texts
    )


def test_count_tokens_handles_edge_cases(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, make_text(300_000, 1), "twice", "twice"]
    rows = [(i if text != "twice" else None, text) for i, text in enumerate(texts)]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    token_counts = map(len, reference_token_ids(vocabulary, texts))
    expected = [
        (doc_id, n_tokens, len((text or "").encode()))
        for (doc_id, text), n_tokens in zip(rows, token_counts)
    ]
    assert Counter(
        sorted_tuples(counts_df, "doc_id", "n_tokens", "n_bytes")
    ) == Counter(expected)
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize("fold_after", [1, 32])
def test_rollup_applies_inserts_updates_and_deletes_exactly_once(
    spark, tmp_path, fold_after
):
    def make_counts_df(*rows):
        return with_conflicting_columns(
            create_literal_df(spark, rows, TOKEN_COUNT_SCHEMA)
        )

    def open_rollup():
        return TokenRollup(spark, str(tmp_path), fold_after)

    row1 = (1, "web", "aa", "v1", 10, 40)
    row2 = (2, "web", "aa", "v1", 5, 20)
    null_row = (3, None, None, "v1", None, 0)
    batches = {
        "nothing": inserted(make_counts_df()),
        "load": inserted(
            make_counts_df(
                row1,
                row2,
                row2,
                null_row,
                (4, "mirror", "aa", "v1", 7, 9),
                (1, "web", "aa", "v2", 8, 40),
            )
        ),
        "recount": revised(
            make_counts_df(row1), make_counts_df((1, "web", "bb", "v1", 12, 41))
        ),
        "takedown": deletion_deltas(make_counts_df((4, "mirror", "aa", "v1", 7, 9))),
    }
    assert open_rollup().totals().isEmpty()
    assert [open_rollup().commit(*batch) for batch in [*batches.items()] * 2] == [
        True
    ] * 4 + [False] * 4
    assert sorted_tuples(open_rollup().totals()) == [
        (None, None, "v1", 1, 0, 0),
        ("web", "aa", "v1", 2, 10, 40),
        ("web", "aa", "v2", 1, 8, 40),
        ("web", "bb", "v1", 1, 12, 41),
    ]


def test_failed_rollup_commit_can_be_retried_without_double_counting(
    spark, tmp_path, monkeypatch
):
    deltas_df = inserted(
        create_literal_df(spark, [(1, "web", "aa", "v1", 10, 40)], TOKEN_COUNT_SCHEMA)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        TokenRollup(spark, str(tmp_path)).commit("load", deltas_df)
    assert TokenRollup(spark, str(tmp_path)).commit("load", deltas_df)
    assert sorted_tuples(TokenRollup(spark, str(tmp_path)).totals()) == [
        ("web", "aa", "v1", 1, 10, 40)
    ]


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    token_counts = np.array([9000.0, 900, 100])
    ones = np.ones(3)

    def compute_weights(**target_kwargs):
        powers = token_counts ** mixing.choose_exponent(
            token_counts, ones, mixing.MixtureTarget(**target_kwargs)
        )
        return powers / powers.sum()

    uncapped_weights = compute_weights(entropy=0.9, max_epochs=100)
    assert -uncapped_weights @ np.log(uncapped_weights) == pytest.approx(
        0.9 * np.log(3)
    )
    assert compute_weights(entropy=0.9, max_epochs=4)[2] == pytest.approx(0.04)
    assert compute_weights(entropy=None, max_epochs=4, budget=2)[2] == pytest.approx(
        0.02
    )
    assert compute_weights(entropy=0.1) == pytest.approx([0.9, 0.09, 0.01])
    assert compute_weights(entropy=1, max_epochs=100) == pytest.approx(ones / 3)


def test_mixture_meets_quotas_with_full_epochs_and_permuted_blocks(spark):
    doc_counts = {"hot": 1500, "small": 120, None: 40}
    rows = [
        (n * 10 + k, source, 50 + n % 50)
        for k, (source, size) in enumerate(doc_counts.items())
        for n in range(size)
    ]
    counts_df = create_literal_df(
        spark, [*rows, (-1, "hot", 0), (-2, "void", None)], SIZE_SCHEMA
    )
    counts_df = with_conflicting_columns(counts_df)
    target = mixing.MixtureTarget(budget=0.9, entropy=0.9, max_epochs=3.5)
    quotas = dict(
        sorted_tuples(mixing.source_weights(counts_df, target), "source", "quota")
    )
    sampled_rows = mixing.sample_mixture(
        counts_df, target, block_documents=16
    ).collect()

    assert sum(quotas.values()) == pytest.approx(
        0.9 * sum(row[2] for row in rows), abs=3
    )
    for source, quota in quotas.items():
        source_rows = sorted(
            (row for row in sampled_rows if row.source == source),
            key=lambda row: row.progress,
        )
        assert abs(sum(row.n_tokens for row in source_rows) - quota) <= 50
        assert [row.epoch for row in source_rows] == [
            i // doc_counts[source] for i in range(len(source_rows))
        ]
        epoch_blocks = [(row.epoch, row.block) for row in source_rows]
        assert (
            sum(a != b for a, b in zip(epoch_blocks, epoch_blocks[1:]))
            == len(set(epoch_blocks)) - 1
        )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    assert max(row.epoch for row in sampled_rows) == 3 and {
        row.source for row in sampled_rows
    } == set(doc_counts)
    assert set(
        mixing.sample_mixture(
            counts_df.repartition(5), target, block_documents=16
        ).collect()
    ) == set(sampled_rows)


def test_mixing_handles_edge_cases(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 10), (2, "a", 10**12)]
    counts_df = create_literal_df(spark, rows, SIZE_SCHEMA)
    sampled_df = mixing.sample_mixture(
        counts_df, mixing.MixtureTarget(budget=2)
    ).select("doc_id", "source")
    assert Counter(
        sorted_tuples(mixing.apply_mixture(counts_df, sampled_df))
    ) == Counter(rows * 2)
    assert mixing.sample_mixture(counts_df.limit(0), mixing.MixtureTarget()).isEmpty()


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    rng = np.random.default_rng(0)
    combinations = rng.integers(0, 13, (60, 3))
    demand = np.r_[0, rng.integers(0, 100, 12) ** 3]
    packing_matrix = np.array(
        [np.bincount(row, minlength=13)[1:] for row in combinations]
    )
    repeats = solve_repeats(combinations, demand)
    gradient = packing_matrix @ (demand[1:] - repeats @ packing_matrix)
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-2
        and abs(gradient[repeats > 0]).max() < 1e-2
    )


def test_least_squares_packing_uses_fewer_sequences_than_greedy():
    # Greedy longest-first packing would pair the length-7 pieces and need 17 sequences.
    assert (
        sum(pattern.repeats for pattern in plan_sequences({7: 15, 5: 15, 4: 15}, 16))
        == 15
    )


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(0, 10**10)),
    st.integers(50, 70),
    st.integers(1, 64),
)
def test_packing_plan_uses_every_piece_once_within_max_length(
    histogram, max_length, num_classes
):
    packed_counts = Counter()
    for pattern in plan_sequences(histogram, max_length, num_classes):
        assert 0 < sum(length * count for length, count in pattern.runs) <= max_length
        for length, count in pattern.runs:
            packed_counts[length] += count * pattern.repeats
    assert packed_counts == Counter(histogram)


def test_packing_round_trips_every_document(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(make_text(i % 90, i) for i in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (8, texts[8])]
    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(documents(spark, rows)), vocabulary, 64, end_id=2
    )
    assigned_df = packing.assign_pieces_to_sequences(
        with_conflicting_columns(pieces_df), 64
    )
    sequences = packing.assemble_sequences(assigned_df, 64, pad_id=7).collect()

    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        actual.update(
            (piece.doc_id, piece.start, *ids[piece.offset :][: piece.length])
            for piece in sequence.pieces
        )
    tokenized_docs = [
        (doc_id, [*ids, 2])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(vocabulary, [text for _, text in rows])
        )
    ]
    assert actual == Counter(
        (doc_id, i, *ids[i : i + 64])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 64)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_padding_can_be_skipped_for_power_of_two_lengths(spark, vocabulary):
    assigned_df = packing.assign_pieces_to_sequences(
        packing.split_into_pieces(documents(spark, [(1, "a a a")]), vocabulary, 64, 2),
        64,
    )
    assert (
        len(
            packing.assemble_sequences(assigned_df, 64, 0, spare_powers_of_two=True)
            .first()
            .ids
        )
        == 4 * 4
    )
    with pytest.raises(ValueError):
        packing.assign_pieces_to_sequences(assigned_df, 3)


def test_packing_handles_empty_input(spark):
    assert queries.packing_manifest(documents(spark, [])).isEmpty()


def test_sample_documents_pack_contiguously_with_little_padding(
    spark, sample, vocabulary
):
    doc_ids, texts = zip(
        *sorted_tuples(queries.read_table(spark, sample, "documents"), "doc_id", "text")
    )
    token_ids = {
        doc_id: np.array([*ids, 2], "<u4")
        for doc_id, ids in zip(doc_ids, reference_token_ids(vocabulary, texts))
    }
    sequence_lengths = defaultdict(int)
    doc_lengths = Counter()
    for piece in queries.packed_pieces(spark, sample).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)
