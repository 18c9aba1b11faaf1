"""Named corpus queries: each takes a SparkSession and a data directory, and applies one operator to a full table."""

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, lower, zeroifnull

from fundloom.llm import mixing, packing
from fundloom.llm.digest_index import DigestIndex, text_digests
from fundloom.llm.frames import stored
from fundloom.llm.fuzzy_lines import remove_duplicate_lines
from fundloom.llm.language import fit_language_model
from fundloom.llm.minhash import ShingleSimilarity, near_duplicates
from fundloom.llm.quality import fit_quality_model
from fundloom.llm.sorted_projections import CosineSearch, find_near_duplicate_vectors
from fundloom.llm.tokenizing import Vocabulary, with_token_counts
from fundloom.runtime import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
_TEXTS_PER_BUCKET = 5_000_000

# DuckDB SQL equivalent of `exact_duplicates`, used as an independent check.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = fit_language_model(documents.filter(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "n_switches"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component among same-label vectors with cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), CosineSearch(threshold=0.93)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = remove_duplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on word-bigram set similarity of at least 80 percent."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), ShingleSimilarity(width=2, percent=80)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the largest id with identical text and the size of that duplicate group.

    A new index is backfilled in two batches. The upper half of the id range is appended first, because
    the earlier batch takes precedence.
    """
    digests = stored(text_digests(read_table(spark, data_dir, "documents")), "digests")
    min_id, max_id, num_docs = digests.agg(
        zeroifnull(F.min("doc_id")), zeroifnull(F.max("doc_id")), count("*")
    ).first()
    is_newer = coalesce(col("doc_id") > (min_id + max_id) // 2, lit(False))
    num_buckets = max(
        num_docs // _TEXTS_PER_BUCKET, spark.sparkContext.defaultParallelism
    )
    with closing(
        DigestIndex(spark, scratch_folder(spark, "digest-index"), num_buckets)
    ) as index:
        index.append("newer", digests.filter(is_newer))
        index.append("older", digests.filter(~is_newer))
        results = stored(index.verdicts(digests), "exact-duplicates")
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture of 1.5 times the corpus's tokens, with sources rebalanced and capped at four epochs."""
    token_counts = with_token_counts(
        read_table(spark, data_dir, "documents"), Vocabulary.load(TOKENIZER_FILE)
    )
    return mixing.sample_mixture(
        token_counts, mixing.MixtureTarget(budget=1.5, entropy=0.98, max_epochs=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 4096-token sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Pack documents and return each piece's position, with its token ids replaced by their checksum."""
    pieces = packing.split_into_pieces(
        documents, Vocabulary.load(TOKENIZER_FILE), CONTEXT_LENGTH, EOS_TOKEN_ID
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(checksummed, CONTEXT_LENGTH)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a third of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
