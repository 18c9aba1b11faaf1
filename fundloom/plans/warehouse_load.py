"""Clean the raw tables and load the warehouse."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from fundloom import cleaning
from fundloom.dataset import FundData
from fundloom.operators.columns import create_literal_df
from fundloom.runtime import run_concurrently, materialize_all
from fundloom.sources import raw
from fundloom.sources.csv import write_csv
from fundloom.warehouse import star
from fundloom.warehouse.store import Build, Warehouse, violations

_COUNT_SCHEMA = (
    "table_name string, source_rows bigint, database_rows bigint, match_status string"
)


def staging_table_name(table: raw.RawTable) -> str:
    """Return the name of the staging table that holds a raw table's cleaned rows."""
    return f"clean_{table.file_stem}"


def write_cleaned(cleaned: DataFrame, table: raw.RawTable, output: str) -> None:
    """Write a cleaned table as CSV under `output`, overwriting the previous version. Large tables are gzipped."""
    path = f"{output}/{table.file_stem}_clean.csv"
    write_csv(
        cleaning.drop_landing_columns(cleaned),
        path,
        compressed=table in raw.LARGE_TABLES,
    )


def clean_tables(
    spark: SparkSession,
    source: str,
    output: str,
    date_formats: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Clean the ten raw tables and write them as CSV, without loading a warehouse.

    Returns the cleaned row count of each table.
    """
    data = FundData(spark, source, date_formats)

    def clean_and_write(table: raw.RawTable) -> tuple[str, int]:
        observation = Observation()
        write_cleaned(_observe_row_count(data.clean(table), observation), table, output)
        return table.name, observation.get["rows"]

    data.require(raw.FILE_TABLES)
    counts = run_concurrently(
        spark, [partial(clean_and_write, table) for table in raw.FILE_TABLES]
    )
    return create_literal_df(spark, counts, "table_name string, cleaned_rows bigint")


def build_warehouse(
    spark: SparkSession,
    source: str,
    output: str,
    stop_on_violation: bool = False,
    tables: Sequence[raw.RawTable] = raw.FILE_TABLES,
    date_formats: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Clean the raw tables, load the staging tables and the validated star schema, and reconcile row counts.

    Each raw table is cleaned once into a staging table, which all downstream steps read. All tables
    are published atomically, so a failed build leaves the previous one in place. Rows that violate a
    constraint are quarantined or, with `stop_on_violation`, fail the build before any cleaned CSV is
    overwritten. `tables` may omit any table except the fund master. Returns the row count report.
    """
    data = FundData(spark, source, date_formats)
    data.require(tables)
    warehouse = Warehouse(spark, output)
    build = Build(warehouse)
    observations = {table: Observation() for table in tables}

    def stage_table(table: raw.RawTable) -> DataFrame:
        is_orders = table is raw.FUND_TRANSACTIONS
        cleaned_df = (
            cleaning.ORDER_RULES.clean_in_bulk(data.read(table))
            if is_orders
            else data.clean(table)
        )
        return build.write(
            staging_table_name(table),
            _observe_row_count(cleaned_df, observations[table]),
        )

    staged_dfs = dict(
        zip(
            tables,
            run_concurrently(spark, [partial(stage_table, table) for table in tables]),
        )
    )
    candidate_dfs = _build_candidate_rows(staged_dfs)
    quarantined = build.check_star(
        candidate_dfs, list(candidate_dfs), stop_on_violation
    )
    export_jobs = [
        partial(write_cleaned, df, table, f"{output}/cleaned")
        for table, df in staged_dfs.items()
    ]
    run_concurrently(
        spark, [partial(build.load_star, candidate_dfs, quarantined), *export_jobs]
    )
    build.publish()

    expected_counts = {
        staging_table_name(table): observation.get["rows"]
        for table, observation in observations.items()
    }
    report_df = reconcile_counts(
        warehouse,
        expected_counts | dict.fromkeys(table.name for table in candidate_dfs),
    )
    write_csv(report_df.coalesce(1), f"{output}/row_counts.csv")
    return report_df


def reconcile_counts(
    warehouse: Warehouse, expected_counts: Mapping[str, int | None]
) -> DataFrame:
    """Compare expected and actual row counts. Tables with an expected count of `None` get the status `INFO`."""

    def reconcile_table(name: str) -> tuple:
        actual_count = warehouse.table(name).count()
        if expected_counts[name] is None:
            return name, None, actual_count, "INFO"
        return (
            name,
            expected_counts[name],
            actual_count,
            "MATCH" if actual_count == expected_counts[name] else "MISMATCH",
        )

    counts = run_concurrently(
        warehouse.spark, [partial(reconcile_table, name) for name in expected_counts]
    )
    return create_literal_df(warehouse.spark, counts, _COUNT_SCHEMA)


def find_violations(spark: SparkSession, source: str) -> DataFrame:
    """Check all constraints on the six star schema tables without loading them. Returns one row per violation."""
    data = FundData(spark, source)
    source_dfs = {table: data.star_source(table) for table in star.SOURCES}
    return violations(_build_candidate_rows(materialize_all(source_dfs)))


def reload_table(
    spark: SparkSession, source: str, output: str, table: star.StarTable
) -> DataFrame:
    """Rebuild one star schema table from the raw tables and return the stored result.

    A fact table's fund keys are validated against the cleaned master. Its date keys are not, since
    `dim_date` is derived from the same rows; reload that too if the fact table has new dates.
    """
    data = FundData(spark, source)
    required_tables = [table, star.DIM_FUND] if table in star.FACTS else [table]
    warehouse = Warehouse(spark, output)
    build = Build(warehouse)
    candidate_dfs = materialize_all(
        {star_table: data.star_candidates(star_table) for star_table in required_tables}
    )
    build.load_star(candidate_dfs, build.check_star(candidate_dfs, [table]))
    build.publish()
    return warehouse.table(table.name)


def _observe_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    return df.observe(observation, count("*").alias("rows"))


def _build_candidate_rows(
    cleaned: Mapping[raw.RawTable, DataFrame],
) -> dict[star.StarTable, DataFrame]:
    """Build candidate rows for each star schema table whose primary source is in `cleaned`. Dimensions are computed once."""
    buildable_tables = [table for table in star.TABLES if table.sources[0] in cleaned]
    candidate_dfs = {
        table: table.shape(*map(cleaned.get, table.sources))
        for table in buildable_tables
    }
    return candidate_dfs | materialize_all(
        {
            table: candidate_dfs[table]
            for table in star.DIMENSIONS
            if table in candidate_dfs
        }
    )
