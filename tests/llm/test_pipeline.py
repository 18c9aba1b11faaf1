"""Per-stage and end-to-end tests for the corpus pipeline."""

import subprocess
import sys
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from fundloom import runtime
from fundloom.llm import crf, queries
from fundloom.llm.frames import stored
from fundloom.llm.fuzzy_lines import LineSimilarity
from fundloom.llm.language import LanguageModel
from fundloom.llm.minhash import ShingleSimilarity
from fundloom.llm.quality import model_from_moments
from fundloom.llm.sorted_projections import CosineSearch
from fundloom.llm.tokenizing import Encoder, Vocabulary
from fundloom.operators.columns import create_literal_df
from fundloom.operators.joins import maybe_having_key
from tests.building import sorted_tuples
from tests.llm.corpora import documents, replace_words, make_text

FOOTER = "Nakumi ta hanami kuti, 2024."


def clean(seed):
    return "\n".join(
        make_text(40 + seed % 30, f"{seed} {line_no}") + "."
        for line_no in range(1 + seed % 4)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus and its quality labels to Parquet and return the directory path.

    Documents 0 to 59 are clean, with two thirds from one source. They are followed by spam,
    an exact duplicate and a near duplicate with its line breaks removed.
    """
    rows = [
        (
            doc_id,
            f"{clean(doc_id)}\n{FOOTER}",
            "aa",
            ["hot", "hot", "small"][doc_id % 3],
        )
        for doc_id in range(60)
    ]
    rows += [
        (doc_id, " ".join([make_text(2, doc_id).upper() + "!!"] * doc_id), "aa", "hot")
        for doc_id in range(60, 75)
    ]
    rows += [
        (80, *rows[1][1:]),
        (81, replace_words(clean(3).replace("\n", " "), 1, 0), "aa", "small"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 75, 2)]
    create_literal_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_broadcasts_from_completed_steps_are_released_when_heap_exceeds_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "_SWOLLEN_HEAP", 0, raising=False)
    storage_memory_used = (
        spark.sparkContext._jsc.sc().env().memoryManager().storageMemoryUsed
    )
    memory_limit = storage_memory_used() + (1 << 20)
    for step in range(3):
        filtered_df = stored(
            maybe_having_key(spark.range(10), spark.range(100_000 + step), ["id"]),
            "kept",
        )
    assert stored(filtered_df, "last").count() == 10
    deadline = time.monotonic() + 20
    while storage_memory_used() > memory_limit and time.monotonic() < deadline:
        time.sleep(0.1)
    assert storage_memory_used() <= memory_limit


def test_executor_objects_unpickle_without_package_installed(tmp_path):
    quality_model = model_from_moments(np.zeros((2, 15, 15)), 0.5, 0.1)
    language_model = LanguageModel(("aa",), crf.train(["ka"], [0], 1, 0))
    encoder = Encoder(Vocabulary.load(queries.TOKENIZER_FILE))
    payload = cloudpickle.dumps(
        [
            quality_model,
            language_model,
            encoder,
            LineSimilarity(),
            ShingleSimilarity(),
            CosineSearch(),
        ]
    )
    script = "import pickle, sys; sys.modules['fundloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
