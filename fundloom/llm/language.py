"""Word-level language identification for code-switched text, using a conditional random field (CRF).

Each document has only one language label, so training sequences are built by concatenating short runs of
words from different documents. Inference is a single pass with no shuffle and treats each text as one sequence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from fundloom.llm import arrays, crf
from fundloom.llm.frames import Columns, explode_texts, stored, with_text_columns
from fundloom.operators.dedup import top_n_per_key
from fundloom.operators.joins import semi_join

UNDETERMINED = "und"
_MAX_RUN_WORDS = 24
_MAX_RUN_CHARACTERS = 400
_STEPS_PER_LANGUAGE = 25
_CELLS_PER_CHUNK = 16 << 20


@dataclass(frozen=True)
class TrainingSampleConfig:
    """Limits on the training data collected to the driver: documents per language and word runs per document.

    Documents are sampled by a hash of their id, and runs start at random positions anywhere in the text.
    Fitting raises an error if there are more than `max_languages` languages.
    """

    documents_per_language: int = 900
    runs_per_document: int = 8
    max_languages: int = 200
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A CRF over the learned `languages`. Words are split on ASCII whitespace; words without a letter are skipped."""

    languages: tuple[str, ...]
    field: crf.Crf

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `n_switches`, computed independently for each row from its full text.

        `lang_pred` is the language with the highest expected fraction of words, and `score` is that fraction.
        Ties go to the first language in sort order. `n_switches` counts language changes between consecutive
        words. A text that is null or has no letters is labelled `und` with a score of 0. Every row is labelled,
        including very long texts and duplicates. Existing columns with these names are overwritten.
        """
        schema = "lang_pred string, score double, n_switches bigint"
        return with_text_columns(
            documents,
            self._summaries,
            schema,
            _CELLS_PER_CHUNK // max(len(self.languages), 4),
        )

    def spans(self, documents: DataFrame) -> DataFrame:
        """Return one row per single-language span: `doc_id`, `first_word`, `n_words`, `lang`, `score`, `text`.

        Word indices are zero-based, and `text` joins the words with single spaces. Texts without letters produce no rows.
        """
        schema = (
            "first_word bigint, n_words bigint, lang string, score double, text string"
        )
        return explode_texts(documents, ["doc_id"], self._spans, schema)

    def _summaries(self, texts: pa.Array) -> Columns:
        words, _ = crf.normalize_words(arrays.split_words(texts))
        marginals = self.field.marginals(words)
        word_counts = np.diff(words.offsets)
        mean_marginals = (
            arrays.reduce_rows(np.add, marginals, words.offsets, np.float64)
            / np.maximum(word_counts, 1)[:, None]
        )
        span_counts = np.diff(
            np.searchsorted(
                arrays.run_starts(marginals.argmax(axis=1), words.offsets),
                words.offsets,
            )
        )
        predictions = np.where(
            word_counts > 0,
            np.array(self.languages)[mean_marginals.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(
            predictions == UNDETERMINED, 0, mean_marginals.max(axis=1).clip(0, 1)
        )
        return {
            "lang_pred": predictions,
            "score": score,
            "n_switches": np.maximum(span_counts - 1, 0),
        }

    def _spans(self, texts: pa.Array) -> Columns:
        raw_words = arrays.split_words(texts)
        words, raw_indices = crf.normalize_words(raw_words)
        marginals = self.field.marginals(words)
        labels = marginals.argmax(axis=1)
        span_offsets = np.r_[arrays.run_starts(labels, words.offsets), len(labels)]
        span_starts = raw_indices[span_offsets[:-1]]
        row_indices = arrays.row_indices(words.offsets)[span_offsets[:-1]]
        word_counts = raw_indices[span_offsets[1:] - 1] + 1 - span_starts
        span_words = raw_words.vocabulary.take(
            raw_words.codes[arrays.concat_ranges(span_starts, word_counts)]
        )
        return {
            "row": row_indices,
            "first_word": span_starts - raw_words.offsets[row_indices],
            "n_words": word_counts,
            "lang": np.array(self.languages)[labels[span_offsets[:-1]]],
            "score": arrays.reduce_rows(
                np.add, marginals.max(axis=1), span_offsets, np.float64
            )
            / np.diff(span_offsets),
            "text": pc.binary_join(
                pa.ListArray.from_arrays(
                    arrays.offsets_from_counts(word_counts), span_words
                ),
                " ",
            ),
        }


def fit_language_model(
    documents: DataFrame, config: TrainingSampleConfig = TrainingSampleConfig()
) -> LanguageModel:
    """Fit a model on a sample of the rows with a non-null `lang`, bounded by `config`.

    A language is learned if at least one of its sampled texts contains a letter. Duplicate rows count once.
    If no language is learned, the model predicts `und` for every text.
    """
    labelled = documents.dropna(subset=["lang"]).select(
        "doc_id", col("lang").cast("string"), "text"
    )
    sort_keys = [xxhash64("doc_id", lit(config.seed)), "doc_id"]
    sampled_ids = top_n_per_key(
        labelled.drop("text"),
        ["lang"],
        sort_keys,
        config.documents_per_language,
        "rank",
    )
    sampled_ids = stored(sampled_ids, "language-sample")
    if (
        language_count := sampled_ids.filter("rank = 1").count()
    ) > config.max_languages:
        raise ValueError(
            f"There are {language_count} languages, and max_languages is {config.max_languages}"
        )

    def sample_runs(texts: pa.Array) -> Columns:
        words, _ = crf.normalize_words(arrays.split_words(texts))
        row_indices = np.repeat(
            np.flatnonzero(np.diff(words.offsets)), config.runs_per_document
        )
        run_indices = (
            np.arange(len(row_indices), dtype=np.uint64) % config.runs_per_document
        )
        run_hashes = (
            arrays.mix64(
                arrays.hash_strings(texts, config.seed)[row_indices] + run_indices
            )
            >> 1
        ).astype(np.int64)
        starts = (
            words.offsets[row_indices]
            + run_hashes % np.diff(words.offsets)[row_indices]
        )
        word_counts = np.minimum(
            (run_hashes >> 32) % _MAX_RUN_WORDS + 1,
            words.offsets[row_indices + 1] - starts,
        )
        run_words = words.vocabulary.take(
            words.codes[arrays.concat_ranges(starts, word_counts)]
        )
        runs = pc.binary_join(
            pa.ListArray.from_arrays(
                arrays.offsets_from_counts(word_counts), run_words
            ),
            " ",
        )
        return {
            "row": row_indices,
            "run": pc.utf8_slice_codeunits(runs, 0, _MAX_RUN_CHARACTERS),
        }

    sampled_documents = semi_join(labelled, broadcast(sampled_ids), ["doc_id", "lang"])
    runs = explode_texts(sampled_documents, ["lang"], sample_runs, "run string")
    # Many rows can share a sampled id, so cap the number of runs per language as well.
    max_runs = config.documents_per_language * config.runs_per_document
    runs = top_n_per_key(
        runs.filter(r"run RLIKE '\\p{L}'").distinct(),
        ["lang"],
        [xxhash64("run")],
        max_runs,
        "rank",
    )
    examples = sorted(runs.select("lang", "run").collect()) or [
        (UNDETERMINED, UNDETERMINED)
    ]
    languages, labels = np.unique([lang for lang, _ in examples], return_inverse=True)
    crf_model = crf.train(
        [run for _, run in examples],
        labels,
        _STEPS_PER_LANGUAGE * len(languages),
        config.seed,
    )
    return LanguageModel(tuple(languages.tolist()), crf_model)
