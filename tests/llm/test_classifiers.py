"""Tests for language identification and the quality classifier."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, expr

from fundloom.llm import queries, text_statistics
from fundloom.llm.crf import ForwardBackward
from fundloom.llm.language import TrainingSampleConfig, fit_language_model
from fundloom.llm.quality import fit_quality_model
from fundloom.operators.columns import create_literal_df
from tests.building import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_text,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 3, 3, 4, 8, 10])
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for chain in filter(len, np.split(np.arange(10), offsets[1:-1])):
        paths = np.array(list(product(range(3), repeat=len(chain))))
        weights = np.exp(
            scores[chain, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[chain, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    forward_backward = ForwardBackward(scores, offsets, transitions)
    assert forward_backward.marginals() == pytest.approx(
        marginals
    ) and forward_backward.expected_moves() == pytest.approx(transition_counts)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (doc_id, make_text(80, doc_id, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [
        rows[0],
        (None, make_text(50, 1), "aa"),
        (100, make_text(50, 2), None),
        (101, None, "dd"),
        (102, "12 34", "ee"),
    ]
    return fit_language_model(with_conflicting_columns(documents(spark, rows)))


def test_crf_prefers_self_transitions_and_detects_language_switches(
    spark, language_model
):
    transitions = language_model.field.transitions
    assert language_model.languages == ("aa", "bb", "cc")
    assert transitions.diagonal().min() > transitions[~np.eye(3, dtype=bool)].max() + 1

    # The word "xyx" belongs to no language, so its label must be inferred from context.
    segments = [
        make_text(9, "x", "aa") + " xyx 42 " + make_text(9, "y", "aa"),
        "stror xyx schtz",
        make_text(12, "z", "cc"),
    ]
    multilingual_df = documents(
        spark, [(1, "\n".join(segments)), (2, None), (3, "123")]
    )
    expected = [
        (0, 20, "aa", segments[0]),
        (20, 3, "bb", segments[1]),
        (23, 12, "cc", segments[2]),
    ]
    assert (
        sorted_tuples(
            language_model.spans(multilingual_df),
            "first_word",
            "n_words",
            "lang",
            "text",
        )
        == expected
    )
    prediction = language_model.predict(multilingual_df).filter("doc_id = 1").first()
    assert (prediction.lang_pred, prediction.n_switches) == (
        "aa",
        2,
    ) and prediction.score == pytest.approx(19 / 34, abs=0.03)


def test_language_model_handles_edge_case_texts(spark, language_model):
    late_switch_text = make_text(20_000, 1, "aa") + " " + make_text(30_000, 2, "cc")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, late_switch_text),
        (None, late_switch_text),
    ]
    predictions_df = language_model.predict(
        with_conflicting_columns(documents(spark, rows))
    )
    actual = sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in actual[:6]] == [
        "cc",
        "cc",
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(lang in SYLLABLES for _, lang, _ in actual[6:])
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und") for _, lang, score in actual
    )


def test_language_model_handles_empty_input_and_rejects_too_many_languages(spark):
    model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "ka", "aa"), (2, "sch", "bb")])
    assert (
        sorted_tuples(model.predict(docs_df), "lang_pred", "score") == [("und", 0)] * 2
    )
    assert model.predict(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        fit_language_model(docs_df, TrainingSampleConfig(max_languages=1))


def test_language_accuracy_on_held_out_sample(spark, sample):
    predictions_df = queries.document_languages(spark, sample).join(
        queries.read_table(spark, sample, "documents"), "doc_id"
    )
    row_count, accuracy = (
        predictions_df.filter("held_out")
        .agg(count("*"), expr("avg(int(lang = lang_pred))"))
        .first()
    )
    assert row_count > 200 and accuracy > 0.97


def make_spam(seed):
    """Generate synthetic spam that is uppercase, repetitive or symbol-heavy, depending on the seed."""
    base_words = words(30 + seed, seed)
    variants = (
        [word.upper() + "!!" for word in base_words],
        base_words[:2] * 40,
        [f"{word} | ###" for word in base_words],
    )
    return " ".join(variants[seed % 3])


def test_quality_scores_match_reference_quadratic_discriminant(spark):
    texts = [
        *(make_spam(seed) for seed in range(30)),
        *(make_text(20 + 3 * seed, seed) + "." for seed in range(60)),
    ]
    labels = [(doc_id, int(doc_id >= 30)) for doc_id in range(90)]
    ignored_labels = [labels[0], (None, 1), (90, None), (91, 7), (999, 0)]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            list(
                enumerate(
                    [*texts, *EDGE_CASE_TEXTS, make_spam(31), make_text(99, 99) + "."]
                )
            ),
        )
    )
    model = fit_quality_model(
        docs_df,
        with_conflicting_columns(
            create_literal_df(spark, labels + ignored_labels, LABEL_SCHEMA)
        ),
        0.4,
        0.2,
    )
    _, scored_texts, scores = zip(
        *sorted_tuples(model.score(docs_df), "doc_id", "text", "score")
    )

    features = text_statistics.compute_features(
        pa.array([text or "" for text in scored_texts])
    )
    features_by_class = features[:30], features[30:90]
    covariances = [
        np.cov(class_features.T, bias=True) for class_features in features_by_class
    ]
    log_densities = []
    for class_features, covariance in zip(features_by_class, covariances):
        shrunk_covariance = 0.8 * (0.6 * covariance + 0.2 * sum(covariances)) + np.diag(
            0.2 * features[:90].var(axis=0) + 1e-4
        )
        centred = features - class_features.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(shrunk_covariance) * centred).sum(
            axis=1
        )
        log_densities.append(
            np.log(len(class_features) + 1)
            - (squared_distances + np.linalg.slogdet(shrunk_covariance)[1]) / 2
        )
    assert model.good.log_density(features) - model.poor.log_density(
        features
    ) == pytest.approx(log_densities[1] - log_densities[0])
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities))
    )
    assert scores[90] == scores[91] and scores[-2] < 0.01 and scores[-1] > 0.99
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        score >= 0.5 for score in scores
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1)], 0.75), ([(2, 0)], 1 / 3), ([(2, 0), (2, 1)], 0.5)],
)
def test_quality_model_handles_missing_or_tied_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "ka ki"), (1, "ka ki"), (2, None), (None, "tu")])
    model = fit_quality_model(docs_df, create_literal_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [score] * 4
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_text_statistics_match_hand_computed_values():
    features = dict(
        zip(
            text_statistics.FEATURE_NAMES,
            text_statistics.compute_features(pa.array(["x", "ab ab ab\nCDEF. 12 #"]))[
                1
            ],
        )
    )
    expected_ratios = {
        **{
            "letters": 10 / 14,
            "capitals": 3 / 14,
            "digits": 2 / 14,
            "sentence_marks": 1 / 14,
            "symbols": 1 / 14,
        },
        **{
            "words_without_letters": 2 / 6,
            "short_words": 3 / 6,
            "distinct_words": 4 / 6,
            "commonest_word": 2 / 6,
        },
        **{"doubled_words": 2 / 6, "repeated_word_pairs": 1 / 6},
    }
    assert {
        name: np.sin(features[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)
    assert np.expm1(
        [features["words"], features["word_length"], features["words_per_line"]]
    ) == pytest.approx([6, 14 / 6, 3])


def test_quality_recall_on_held_out_sample(spark, sample):
    predictions_df = queries.quality_scores(spark, sample).join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    recalls = sorted_tuples(
        predictions_df.filter("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(quality = predicted))"))
    )
    assert [quality for quality, recall in recalls if recall > 0.94] == [0, 1]
