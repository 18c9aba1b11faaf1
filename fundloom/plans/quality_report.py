"""Data quality report for the raw tables."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from fundloom.operators.columns import create_literal_df, union_by_name
from fundloom.plans.manifest import LoadAttempt, attempt_loads
from fundloom.quality import profiles
from fundloom.quality.keys import key_coverage
from fundloom.runtime import run_concurrently, materialize
from fundloom.sources import files, raw

# Fund master columns required by downstream jobs.
_MASTER_COLUMNS = ("scheme_code", "fund_house", "scheme_type", "scheme_category")

_FINDING_SCHEMA = "table_name string, check_name string, severity string, finding_value bigint, detail string"


class Finding(NamedTuple):
    """A single check result in the report summary."""

    table_name: str
    check_name: str
    severity: str
    finding_value: int | None
    detail: str


def report_quality(
    spark: SparkSession,
    source: str,
    output: str,
    tables: Sequence[raw.RawTable] = raw.FILE_TABLES,
) -> DataFrame:
    """Profile the expected raw tables, check key coverage between master and prices, and write a text report.

    A missing or unreadable table is reported as a finding instead of raising. The report also includes
    each table's column types and sample rows, and every unmatched scheme code. Returns the findings.
    """
    loads = attempt_loads(spark, source, tables, profiles.table_profile)
    loaded_dfs = {load.table: load.landed for load in loads if load.status == "loaded"}
    findings = [finding for load in loads for finding in _table_findings(load)]
    if raw.FUND_MASTER in loaded_dfs:
        findings += _master_findings(loaded_dfs[raw.FUND_MASTER])

    coverage_df = None
    coverage_inputs = [
        loaded_dfs.get(table) for table in (raw.FUND_MASTER, raw.NAV_HISTORY)
    ]
    if all(df is not None and "scheme_code" in df.columns for df in coverage_inputs):
        coverage_df = materialize(key_coverage(*coverage_inputs))
        findings += _coverage_findings(coverage_df)
    elif raw.FUND_MASTER in tables and raw.NAV_HISTORY in tables:
        detail = "Coverage needs a scheme_code column in both the master and the price history"
        findings.append(
            Finding(raw.FUND_MASTER.name, "codes_without_prices", "ERROR", None, detail)
        )

    summary = [
        f"{finding.severity:<8} {finding.table_name}: {finding.detail}"
        for finding in findings
    ]
    details = run_concurrently(
        spark,
        [partial(_describe_table, load) for load in loads if load.status == "loaded"],
    )
    header = "\n".join(["DATA QUALITY REPORT", "", *summary, *details])
    report_df = _build_report_lines(
        spark, header, _detail_sections(loaded_dfs.get(raw.FUND_MASTER), coverage_df)
    )
    path = f"{output}/quality_report.txt"
    files.require_replaceable(spark, path)
    report_df.write.mode("overwrite").text(path)
    return create_literal_df(spark, findings, _FINDING_SCHEMA)


def _table_findings(load: LoadAttempt) -> Iterator[Finding]:
    name = load.table.name
    if load.status != "loaded":
        check_name = "missing_table" if load.status == "missing" else "unreadable_table"
        yield Finding(name, check_name, "ERROR", None, load.message)
        return
    row_count = load.measures["row_count"]
    column_count = load.measures["column_count"]
    yield Finding(name, "rows", "INFO", row_count, f"{row_count} rows")
    yield Finding(name, "columns", "INFO", column_count, f"{column_count} columns")
    if not row_count:
        yield Finding(name, "no_rows", "ANOMALY", 0, "The table is empty")
    if duplicate_count := load.measures["duplicate_rows"]:
        yield Finding(
            name,
            "duplicate_rows",
            "ANOMALY",
            duplicate_count,
            f"{duplicate_count} rows repeat an earlier row",
        )
    if null_count := load.measures["null_cells"]:
        yield Finding(
            name,
            "missing_values",
            "NOTE",
            null_count,
            f"{null_count} cells have no value",
        )


def _master_findings(master_df: DataFrame) -> Iterator[Finding]:
    name = raw.FUND_MASTER.name
    if missing := [
        column for column in _MASTER_COLUMNS if column not in master_df.columns
    ]:
        yield Finding(
            name,
            "missing_columns",
            "ANOMALY",
            len(missing),
            f"Absent columns: {', '.join(missing)}",
        )
    if not profiles.risk_columns(master_df):
        yield Finding(
            name,
            "no_risk_column",
            "NOTE",
            0,
            "No risk column; cleaning derives a grade from the category",
        )


def _coverage_findings(coverage_df: DataFrame) -> Iterator[Finding]:
    status_counts = dict(coverage_df.groupBy("status").count().collect())
    missing_count = status_counts.get("missing_in_nav", 0)
    extra_count = status_counts.get("extra_in_nav", 0)
    detail = f"{missing_count} of {missing_count + status_counts.get('matched', 0)} master codes have no price"
    yield Finding(
        raw.FUND_MASTER.name,
        "codes_without_prices",
        "FAILED" if missing_count else "PASSED",
        missing_count,
        detail,
    )
    if extra_count:
        yield Finding(
            raw.NAV_HISTORY.name,
            "extra_codes",
            "NOTE",
            extra_count,
            f"{extra_count} codes are not in the master",
        )


def _describe_table(load: LoadAttempt) -> str:
    column_lines = [
        f"  {name}: {dtype}, {null_count} missing"
        for name, dtype, null_count in load.measures["columns"]
    ]
    return "\n".join(
        [
            "",
            load.table.name,
            *column_lines,
            *profiles.preview(load.landed.drop(*raw.LANDING_COLUMNS)),
        ]
    )


def _detail_sections(
    master_df: DataFrame | None, coverage_df: DataFrame | None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the heading and lines of each report section whose size depends on the data."""
    if master_df is not None:
        values_df = profiles.domain_profile(raw.source_cells(master_df))
        yield "Values in the master", values_df.select(
            format_string("%s: '%s' (%d)", *values_df.columns)
        )
    if coverage_df is not None:
        for status, heading in (
            ("missing_in_nav", "Codes without prices"),
            ("extra_in_nav", "Extra priced codes"),
        ):
            yield heading, coverage_df.filter(col("status") == status).select(
                col("scheme_code").cast("string")
            )


def _build_report_lines(
    spark: SparkSession, header: str, sections: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Return the report lines in order. Sections are sorted by Spark and never collected to the driver."""
    heading_rows, section_dfs = [(0, header)], []
    for index, (heading, lines_df) in enumerate(sections, 1):
        heading_rows.append((2 * index - 1, f"\n{heading}"))
        section_dfs.append(lines_df.toDF("line").withColumn("block", lit(2 * index)))
    return (
        union_by_name(
            [
                create_literal_df(spark, heading_rows, "block int, line string"),
                *section_dfs,
            ]
        )
        .orderBy("block", "line")
        .select("line")
    )
