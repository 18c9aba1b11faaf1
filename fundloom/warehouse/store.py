"""Warehouse storage, and builds that replace its tables atomically."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit

from fundloom.functions.dates import year_from_date_key
from fundloom.operators.columns import conform_to_schema, union_by_name
from fundloom.operators.joins import anti_join
from fundloom.operators.ranks import add_row_number
from fundloom.runtime import run_concurrently
from fundloom.sources import files
from fundloom.sources.stored import CommitLog
from fundloom.warehouse import star

_YEAR_PARTITION_COLUMN = "stored_year"


class ConstraintViolationError(ValueError):
    """Raised when rows violate the star schema's constraints and `stop_on_violation` is set."""


class Warehouse:
    """Named Parquet tables under one location. Only published builds are visible to readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._commits = CommitLog(spark, location)

    @property
    def names(self) -> list[str]:
        """The sorted names of the published tables."""
        return sorted(self._commits.current)

    def table(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Read a published table. For `fact_nav` and `fact_transactions`, `years` prunes partitions."""
        if name not in self._commits.current:
            raise FileNotFoundError(f"No table {name} in {self.location}")
        return self.read_folder(**self._commits.current[name], years=years)

    def create_views(self) -> None:
        """Register each published table as a temporary view of the same name."""
        if not self.names:
            raise FileNotFoundError(f"No warehouse at {self.location}")
        for name in self.names:
            self.table(name).createOrReplaceTempView(name)

    def superseded_folders(self) -> list[str]:
        """List unreferenced build folders, which a retention policy may delete while no job is running."""
        active_builds = {
            table["folder"].split("/")[0] for table in self._commits.current.values()
        }
        names = files.list_names(self.spark, self.location)
        return [
            f"{self.location}/{name}"
            for name in names
            if name.startswith("build-") and name not in active_builds
        ]

    def read_folder(
        self, folder: str, columns: str, years: Collection[int] | None = None
    ) -> DataFrame:
        """Read one table folder of a build, using the DDL schema in `columns`."""
        df = self.spark.read.schema(columns).parquet(f"{self.location}/{folder}")
        if years is not None and _YEAR_PARTITION_COLUMN in df.columns:
            df = df.filter(col(_YEAR_PARTITION_COLUMN).isin(*years))
        return df.drop(_YEAR_PARTITION_COLUMN)

    def publish(self, tables: Mapping[str, dict]) -> None:
        """Atomically commit the given table versions, leaving other tables unchanged."""
        self._commits.add({**self._commits.current, **tables})


class Build:
    """New table versions, staged alongside the published ones until `publish` is called."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = f"build-{uuid.uuid4().hex}"
        self._written: dict[str, dict] = {}

    def write(
        self, name: str, df: DataFrame, partition_key: str | None = None
    ) -> DataFrame:
        """Stage `df` as a table with the same schema, and return it read back from storage.

        A fact table with a `partition_key` is partitioned by year, with files sorted by fund and date.
        """
        folder = f"{self._folder}/{name}"
        writer = df.write
        if partition_key:
            with_year_df = df.withColumn(
                _YEAR_PARTITION_COLUMN, year_from_date_key(partition_key)
            )
            writer = with_year_df.sortWithinPartitions(
                _YEAR_PARTITION_COLUMN, "amfi_code", partition_key
            ).write.partitionBy(_YEAR_PARTITION_COLUMN)
        writer.parquet(f"{self._warehouse.location}/{folder}", compression="zstd")
        self._written[name] = {"folder": folder, "columns": df.schema.toDDL()}
        return self._warehouse.read_folder(**self._written[name])

    def check_star(
        self,
        candidates: Mapping[star.StarTable, DataFrame],
        tables: Sequence[star.StarTable],
        stop_on_violation: bool = False,
    ) -> dict[star.StarTable, DataFrame]:
        """Validate the candidate rows of `tables`, and return the invalid rows for each table.

        Invalid rows are written to `quarantine_<table>`, and fail the build if `stop_on_violation`
        is set. `candidates` also supplies the dimensions for foreign key checks. Its DataFrames
        are read several times.
        """
        check_tasks = (partial(self._quarantine, table, candidates) for table in tables)
        quarantined = dict(
            zip(tables, run_concurrently(self._warehouse.spark, check_tasks))
        )
        if stop_on_violation:
            invalid_counts = {
                table.name: count
                for table, df in quarantined.items()
                if (count := df.count())
            }
            if invalid_counts:
                raise ConstraintViolationError(
                    f"Offending rows {invalid_counts} are listed under {self._warehouse.location}/{self._folder}"
                )
        return quarantined

    def load_star(
        self,
        candidates: Mapping[star.StarTable, DataFrame],
        quarantined: Mapping[star.StarTable, DataFrame],
    ) -> None:
        """Rebuild each validated table with its declared schema, matching columns by name. Dimensions load first."""
        for group in (star.DIMENSIONS, star.FACTS):
            validated_tables = [table for table in group if table in quarantined]
            load_tasks = (
                partial(self._load, table, candidates[table], quarantined[table])
                for table in validated_tables
            )
            run_concurrently(self._warehouse.spark, load_tasks)

    def publish(self) -> None:
        """Commit all tables staged so far, making them visible to readers."""
        self._warehouse.publish(self._written)

    def _quarantine(
        self, table: star.StarTable, candidates: Mapping[star.StarTable, DataFrame]
    ) -> DataFrame:
        return self.write(f"quarantine_{table.name}", offenders(table, candidates))

    def _load(
        self, table: star.StarTable, candidate_df: DataFrame, quarantined_df: DataFrame
    ) -> None:
        valid_df = anti_join(candidate_df, quarantined_df, table.constraints.key)
        if table.surrogate_key:
            valid_df = add_row_number(
                valid_df, table.surrogate_order, table.surrogate_key
            )
        self.write(
            table.name, conform_to_schema(valid_df, table.columns), table.partition_key
        )


def offenders(
    table: star.StarTable, candidates: Mapping[star.StarTable, DataFrame]
) -> DataFrame:
    """Return the candidate rows of `table` that violate its constraints."""
    dimensions = {
        dimension.name: candidates[dimension]
        for dimension in star.DIMENSIONS
        if dimension in candidates
    }
    return table.constraints.offenders(candidates[table], dimensions)


def violations(candidates: Mapping[star.StarTable, DataFrame]) -> DataFrame:
    """Return one row per invalid candidate row and violated constraint, across all given tables."""

    def get_table_violations(table: star.StarTable) -> DataFrame:
        invalid_df = offenders(table, candidates)
        return invalid_df.select(
            lit(table.name).alias("table_name"),
            concat_ws("|", *table.constraints.key).alias("row_key"),
            explode("broken_rules").alias("rule_name"),
            (
                "amfi_code"
                if "amfi_code" in invalid_df.columns
                else lit(None).cast("bigint").alias("amfi_code")
            ),
        )

    spark = next(iter(candidates.values())).sparkSession
    return union_by_name(
        run_concurrently(
            spark, (partial(get_table_violations, table) for table in candidates)
        )
    )
