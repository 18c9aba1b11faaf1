"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

An insert adds a document's counts, a delete subtracts them and an update does both. Totals are
additive, so each batch is stored as a few pre-aggregated rows: its cost is proportional to the
change, it reads no existing data, and batches may arrive in any order.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

from fundloom.llm.tokenizing import Vocabulary, with_token_counts
from fundloom.operators.columns import conform_to_schema, create_literal_df
from fundloom.sources.stored import CommitLog

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_bytes")
_ROLLUP_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer_version`, `n_tokens` and `n_bytes` for each input row.

    Null or empty text has 0 tokens and 0 bytes, long text is not truncated, and rows are not deduplicated.
    Null ids, sources and languages are preserved, other columns are dropped, and empty input gives empty output.
    """
    return with_token_counts(
        documents.select("doc_id", "source", "lang", "text"), vocabulary
    ).select(
        "doc_id",
        "source",
        "lang",
        lit(vocabulary.version).alias("tokenizer_version"),
        "n_tokens",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for documents inserted into the corpus with these counts."""
    return _to_signed_deltas(counts, 1)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for documents deleted from the corpus, given their previous counts."""
    return _to_signed_deltas(counts, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose counts, source or language were updated."""
    return deletion_deltas(before).union(inserted(after))


class TokenRollup:
    """Token totals persisted at a storage location. Supports only one writer at a time.

    A null source or language forms its own group, and a null count is treated as 0. Groups whose
    totals are all 0 are omitted. Totals can be negative when a delete arrives before its insert.
    An empty batch is committed like any other.
    """

    def __init__(
        self, spark: SparkSession, location: str, compaction_threshold: int = 32
    ):
        """Once `compaction_threshold` delta folders accumulate, the next commit compacts them into one."""
        self._spark = spark
        self._location = location
        self._fold_after = compaction_threshold
        self._commits = CommitLog(spark, location)

    @property
    def batches(self) -> list[str]:
        """The ids of the committed batches, oldest first."""
        return self._commits.current.get("batches", [])

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply `deltas` atomically. Idempotent: if `batch_id` is already committed, do nothing and return False."""
        if batch_id in self.batches:
            return False
        folders = self._folders()
        deltas = conform_to_schema(deltas, _ROLLUP_SCHEMA)
        if len(folders) >= self._fold_after:
            folders, deltas = [], deltas.union(self._deltas())
        folder = f"deltas-{uuid.uuid4().hex}"
        _sum_deltas(deltas).write.parquet(f"{self._location}/{folder}")
        self._commits.add(
            {"batches": [*self.batches, batch_id], "folders": [*folders, folder]}
        )
        return True

    def totals(self) -> DataFrame:
        """Return document, token and byte totals per source, language and tokenizer version."""
        return _sum_deltas(self._deltas())

    def _folders(self) -> list[str]:
        return self._commits.current.get("folders", [])

    def _deltas(self) -> DataFrame:
        if not self._folders():
            return create_literal_df(self._spark, [], _ROLLUP_SCHEMA)
        return self._spark.read.schema(_ROLLUP_SCHEMA).parquet(
            *(f"{self._location}/{name}" for name in self._folders())
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    signed_cols = [
        (zeroifnull(name) * sign).alias(name) for name in ("n_tokens", "n_bytes")
    ]
    return conform_to_schema(
        counts.select(*KEYS, lit(sign).alias("n_documents"), *signed_cols),
        _ROLLUP_SCHEMA,
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return totals.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
