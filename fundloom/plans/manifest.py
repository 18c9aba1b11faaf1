"""Status checks for expected input tables that continue past missing or unreadable inputs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.columns import create_literal_df
from fundloom.quality.profiles import table_size
from fundloom.runtime import run_concurrently
from fundloom.sources import raw
from fundloom.sources.csv import MissingHeaderError

_STATUS_SCHEMA = """table_name string, status string, row_count bigint, column_count int, null_cells bigint,
    message string"""


@dataclass(frozen=True)
class LoadAttempt:
    """Result of loading one table, with a status of `loaded`, `missing` or `failed`."""

    table: raw.RawTable
    status: str
    message: str
    landed: DataFrame | None = None
    measures: dict = field(default_factory=dict)


def attempt_loads(
    spark: SparkSession,
    source: str,
    tables: Sequence[raw.RawTable],
    metrics_fn: Callable[[DataFrame], DataFrame],
) -> list[LoadAttempt]:
    """Force a full scan of each table by collecting the one-row `metrics_fn` result, since lazy reads hide errors."""

    def try_load(table: raw.RawTable) -> LoadAttempt:
        try:
            landed_df = raw.read_landed(spark, source, table)
            return LoadAttempt(
                table,
                "loaded",
                "Read in full",
                landed_df,
                metrics_fn(raw.source_cells(landed_df)).first().asDict(),
            )
        except FileNotFoundError as error:
            return LoadAttempt(table, "missing", str(error))
        except (MissingHeaderError, PySparkException) as error:
            return LoadAttempt(table, "failed", str(error).splitlines()[0])
        except Py4JJavaError as error:
            return LoadAttempt(
                table, "failed", error.java_exception.toString().splitlines()[0]
            )

    return run_concurrently(spark, [partial(try_load, table) for table in tables])


def load_manifest(
    spark: SparkSession, source: str, tables: Sequence[raw.RawTable] = raw.FILE_TABLES
) -> DataFrame:
    """Report each expected table as loaded, missing or failed, with size metrics for the loaded ones."""
    metric_names = ("row_count", "column_count", "null_cells")
    statuses = [
        (
            attempt.table.name,
            attempt.status,
            *map(attempt.measures.get, metric_names),
            attempt.message,
        )
        for attempt in attempt_loads(spark, source, tables, table_size)
    ]
    return create_literal_df(spark, statuses, _STATUS_SCHEMA)


def check_input_presence(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Report each of the ten raw tables as `found` if it exists in any of the folders, otherwise `missing`."""
    statuses = [
        (
            table.name,
            (
                "found"
                if any(raw.locate(spark, folder, table) for folder in folders)
                else "missing"
            ),
        )
        for table in raw.FILE_TABLES
    ]
    return create_literal_df(
        spark, statuses, "table_name string, status string"
    ).coalesce(1)
