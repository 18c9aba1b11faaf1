"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each delivery is shuffled into the same
buckets and sort-merge joined with it, so the index itself is never shuffled or rewritten, and the
texts are never shuffled at all.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex

from fundloom.llm.frames import stored
from fundloom.operators.joins import skew_safe_join
from fundloom.sources import files
from fundloom.sources.stored import CommitLog


def text_digests(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `digest`, the SHA-256 of its full unnormalized text. Null is hashed as empty."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("bigint"), unhex(sha2(text, 256)).alias("digest")
    )


class DigestIndex:
    """Map each text digest seen so far to its canonical document. Only one job may write at a time.

    The canonical document has the largest `doc_id` in the earliest delivery containing the text. Null ids
    rank last. Rows with the same id and text are counted separately and get the same `kept` flag.
    Null and empty texts are treated as equal, other columns are ignored, and an empty delivery adds no entries.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 32):
        """Open or create the index. Size `buckets` for about ten million texts each; it cannot be changed later."""
        self._spark = spark
        self._commits = CommitLog(spark, location)
        self._buckets = self._commits.current.get("buckets", buckets)
        self._folder = files.qualify_path(spark, f"{location}/digests")
        self._table = f"digest_index_{hashlib.sha256(self._folder.encode()).hexdigest()[:16]}_{self._buckets}"
        files.make_folder(spark, self._folder)
        # Spark reads bucketing metadata only from the catalog. The catalog entry holds no state of its own.
        escaped_path = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint, segment string) USING parquet "
            f"PARTITIONED BY (segment) CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        if partition_specs := " ".join(
            f"PARTITION (segment = '{name}')" for name in self._segments()
        ):
            spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partition_specs}")

    @property
    def deliveries(self) -> list[str]:
        """The names of the committed deliveries, oldest first."""
        return self._commits.current.get("deliveries", [])

    def entries(self) -> DataFrame:
        """Return every committed `digest` with its `keep_id`, ignoring uncommitted writes from interrupted jobs."""
        return (
            self._spark.table(self._table)
            .filter(col("segment").isin(self._segments()))
            .drop("segment")
        )

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the new index entries that appending this `text_digests` output would add."""
        distinct_digests = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id")
        )
        return self._merged(distinct_digests, "left_anti")

    def append(self, delivery: str, digests: DataFrame) -> bool:
        """Append a delivery's new digests. Return False without writing if its name is already committed."""
        if delivery in self.deliveries:
            return False
        self._commit(
            [*self.deliveries, delivery],
            [*self._segments(), self._write(self.unseen(digests))],
        )
        return True

    def compact(self) -> None:
        """Rewrite the index as one sorted file per bucket, which speeds up joins after many deliveries."""
        self._commit(self.deliveries, [self._write(self.entries())])

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Add `keep_id`, `group_size` (rows of `digests` with the same text) and `kept` to already appended digests.

        `digests` is scanned twice. Duplicates are counted with map-side aggregation, and the join back is skew-safe.
        """
        group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
        joined = skew_safe_join(
            digests.select("doc_id", "digest"),
            self._merged(group_sizes, "left"),
            ["digest"],
        )
        return joined.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))

    def close(self) -> None:
        """Drop the table from the session catalog. The data files remain, and reopening the index registers it again."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def _merged(self, df: DataFrame, how: str) -> DataFrame:
        # Materialize first, or Spark would reuse the aggregation's partitioning and shuffle the index to match it.
        return stored(df, "distinct-digests").join(
            self.entries().hint("merge"), "digest", how
        )

    def _segments(self) -> list[str]:
        return self._commits.current.get("segments", [])

    def _write(self, entries: DataFrame) -> str:
        segment = f"s{uuid.uuid4().hex}"
        bucketed = entries.repartition(self._buckets, "digest")
        bucketed.select("digest", "keep_id", lit(segment)).write.insertInto(self._table)
        return segment

    def _commit(self, deliveries: list[str], segments: list[str]) -> None:
        self._commits.add(
            {"buckets": self._buckets, "deliveries": deliveries, "segments": segments}
        )
