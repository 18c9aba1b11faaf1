"""Base class and helpers for streaming jobs that read an inbox folder and write micro-batches to stored tables.

Spark replays a batch if the job stopped before finishing it. Stored tables track their last
committed batch ID, which gives exactly-once semantics. No job uses a watermark, because
duplicate and late rows must be handled no matter how late they arrive.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import split_by_bloom_filter
from fundloom.runtime import disposable_scratch, scratch_folder
from fundloom.sources import files, raw
from fundloom.sources.changes import ChangeTable
from fundloom.sources.stored import StoredTable

DatePart = Callable[[str], Column]

# State grows with the number of distinct IDs, so keep it on disk in RocksDB. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily overrides the session's settings, so jobs must start one at a time.
_STARTING = threading.Lock()


class StreamingJob(ABC):
    """A job that streams files from an inbox folder and stores its tables and checkpoint under `output`.

    Each batch appends only changed rows. To find them, a job reads the partitions covering the batch's
    dates, filtered to the batch's funds or investors. Partitions are monthly by default; at high volume,
    pass `dates.date_key` as the partition function and do not change it for the lifetime of the job.
    """

    inputs: Sequence[raw.RawTable]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(
        self, inbox: str, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start or resume streaming the Parquet files that arrive anywhere under `<inbox>/<table name>`.

        If `every` is set to a trigger interval, such as "5 minutes", the query keeps running; otherwise
        it processes the available files and stops. `state_partitions` is fixed permanently on the first
        start and defaults to the session's shuffle partitions; allow one per hundred million order IDs.
        """
        stream_df = self._prepare(
            *(self._follow(f"{inbox}/{table.name}", table) for table in self.inputs)
        )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in _STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _STARTING, _temporary_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    @abstractmethod
    def _prepare(self, *stream_dfs: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one stream per input table."""

    @abstractmethod
    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of transformed rows to the stored tables."""

    def _table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> ChangeTable:
        return ChangeTable(self.spark, f"{self.output}/{name}", schema, keys, **options)

    def _side_output(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{name}")

    def _follow(self, folder: str, table: raw.RawTable) -> DataFrame:
        files.make_folder(self.spark, folder)
        # With the default maxFileAge, Spark would ignore files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        not_null_check = assert_true(
            isnotnull(table.order),
            f"A delivery in {folder} has rows without {table.order}",
        )
        return (
            reader.schema(table.schema).parquet(folder).filter(not_null_check.isNull())
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be read repeatedly without rerunning its stateful operators.
        with disposable_scratch(self.spark):
            staging_folder = scratch_folder(self.spark, "batch")
            batch_df.write.parquet(staging_folder, compression="zstd")
            self._take_in(
                self.spark.read.schema(batch_df.schema).parquet(staging_folder),
                batch_id,
            )


def with_duplicate_counts(
    stream_df: DataFrame, counted_df: DataFrame, key: str
) -> DataFrame:
    """Union `stream_df` with a running `times_seen` count row for each `key` duplicated in `counted_df`.

    A count row is emitted in each batch that updates it. The only state is one count per key.
    `dropDuplicates` would shuffle every duplicate row, whereas a count is partially aggregated first.
    """
    return union_by_name(
        [
            stream_df,
            counted_df.groupBy(key)
            .agg(count("*").alias("times_seen"))
            .filter("times_seen > 1"),
        ]
    )


def deduplicate_batch(
    batch_df: DataFrame, key: str, order: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the first counted row by `order` for each key not seen in an earlier batch.

    A key is new if all of its occurrences are in this batch. A key without a `times_seen` row has
    occurred only once, so its row needs no sort or shuffle.
    """
    candidates_df, unique_df = split_by_bloom_filter(
        batch_df, batch_df.filter(isnotnull("times_seen")), [key]
    )
    is_new = count(order) == coalesce(F.max("times_seen"), lit(1))
    first_per_key_df = candidates_df.groupBy(key).agg(
        min_by(struct(*value_columns), order).alias("first"), is_new.alias("is_new")
    )
    return unique_df.select(key, *value_columns).union(
        first_per_key_df.filter("is_new").select(key, "first.*")
    )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
