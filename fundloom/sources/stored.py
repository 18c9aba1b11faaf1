"""Mutable, crash-safe Parquet tables backed by a commit log.

Overwriting a Parquet folder is not atomic, and Spark cannot overwrite a folder it is reading. Each
write therefore goes to a new folder and then adds a small commit file listing the folders that now
make up the table. A write that fails before its commit is never visible to readers. Data is never
deleted, and each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundloom.operators.columns import conform_to_schema, create_literal_df
from fundloom.sources import files


class CommitLog:
    """A log of sequentially numbered commit files. `current` holds the content of the latest commit."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = f"{location}/_commits"
        commit_files = [
            name
            for name in files.list_names(spark, self._folder)
            if name.endswith(".json")
        ]
        self._number = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )
        self.current: dict = (
            files.read_json(spark, f"{self._folder}/{commit_files[-1]}")
            if commit_files
            else {}
        )

    def ends_with(self, batch: int) -> bool:
        """Return whether the latest commit records `batch`, as when a stream replays a batch after a restart."""
        last_batch = self.current.get("batch")
        if last_batch is not None and batch < last_batch:
            raise ValueError(
                f"{self._folder} is past batch {batch}; was the stream's checkpoint replaced?"
            )
        return batch == last_batch

    def add(self, content: dict) -> None:
        """Commit `content`. Raises FileExistsError if a concurrent writer committed first."""
        files.create_json(
            self._spark, f"{self._folder}/{self._number + 1:012d}.json", content
        )
        self._number += 1
        self.current = content


class StoredTable:
    """A table partitioned by an integer expression, such as a month key or a hash bucket.

    An update reads and rewrites only the affected partitions. Rows are conformed by column name to
    the `columns` schema; if none is declared, they are written as is.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: str | None = None,
        part: Column | None = None,
    ):
        self._spark = spark
        self._location = location
        self._columns = columns
        self._part = lit(0) if part is None else part
        self._commits = CommitLog(spark, location)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even if it has no rows."""
        return bool(self._commits.current)

    @property
    def parts(self) -> list[int]:
        """The sorted values of the stored partitions."""
        return sorted(self._folders())

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, if any."""
        return self._commits.current.get("batch")

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in `df`."""
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read all partitions, or only `parts`, from the snapshot this instance opened or last committed."""
        schema = self._commits.current.get("columns", self._columns)
        if schema is None:
            raise FileNotFoundError(f"No stored table at {self._location}")
        folders = [
            folder
            for partition, folder in self._folders().items()
            if parts is None or partition in parts
        ]
        if not folders:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._location}/{folder}" for folder in folders)
        )

    def replace(
        self,
        df: DataFrame,
        parts: Collection[int] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions in `parts`, with `df`."""
        df, folder = self._shaped(df), _new_folder_name()
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        partitioned_df = df.withColumn("part", self._part).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{self._location}/{folder}")
        written_folders = {
            int(name.removeprefix("part=")): f"{folder}/{name}"
            for name in files.list_names(self._spark, f"{self._location}/{folder}")
            if name.startswith("part=")
        }
        retained_folders = {
            partition: path
            for partition, path in self._folders().items()
            if parts is not None and partition not in parts
        }
        if conflicting_partitions := retained_folders.keys() & written_folders.keys():
            raise ValueError(
                f"Rows belong to parts {sorted(conflicting_partitions)}, which are not being replaced"
            )
        self._commit(df, retained_folders | written_folders, batch)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes_df` with `merge_fn(existing rows, changes_df)`.

        Idempotent when `batch` is given: an already committed batch is skipped, so retries are safe.
        `changes_df` is evaluated twice, first to find its partitions, so checkpoint it if it is expensive.
        """
        if batch is not None and self._commits.ends_with(batch):
            return
        affected_partitions = self.parts_of(changes_df) if self.parts else set()
        self.replace(
            merge_fn(self.read(affected_partitions), changes_df),
            affected_partitions,
            batch,
        )

    def append(self, df: DataFrame, batch: int) -> None:
        """Write `df` as partition `batch`, replacing any earlier attempt at the same batch."""
        df, folder = self._shaped(df), _new_folder_name()
        df.write.parquet(f"{self._location}/{folder}")
        self._commit(df, self._folders() | {batch: folder}, batch)

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders, which a retention policy may delete while no job is running."""
        active_folders = {folder.split("/")[0] for folder in self._folders().values()}
        names = files.list_names(self._spark, self._location)
        return [
            f"{self._location}/{name}"
            for name in names
            if name.startswith("change-") and name not in active_folders
        ]

    def _shaped(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self._columns) if self._columns else df

    def _folders(self) -> dict[int, str]:
        return {
            int(partition): folder
            for partition, folder in self._commits.current.get("parts", {}).items()
        }

    def _commit(
        self, df: DataFrame, partition_folders: dict[int, str], batch: int | None
    ) -> None:
        last_batch = self.last_batch if batch is None else batch
        self._commits.add(
            {
                "columns": self._columns or df.schema.toDDL(),
                "parts": partition_folders,
                "batch": last_batch,
            }
        )


def _new_folder_name() -> str:
    return f"change-{uuid.uuid4().hex}"
