"""Publishing the ten standard reports from the stored warehouse."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fundloom.functions import exact
from fundloom.operators.columns import create_literal_df
from fundloom.runtime import run_concurrently
from fundloom.sources.csv import read_csv, write_csv
from fundloom.warehouse.reports import MONTHLY_REPORTS, REPORTS
from fundloom.warehouse.store import Warehouse

_SUMMARY_SCHEMA = (
    "report_name string, report_month date, row_count bigint, control_total double"
)


def build_report(
    warehouse: Warehouse, name: str, month: date | None = None
) -> DataFrame:
    """One report on the stored tables. A `month` limits the two assets reports, and no other."""
    report = next(report for report in REPORTS if report.__name__ == name)
    options = {"month": month} if report in MONTHLY_REPORTS else {}
    return report(*map(warehouse.table, REPORTS[report]), **options)


def publish_reports(
    spark: SparkSession, warehouse: str, output: str, month: date | None = None
) -> DataFrame:
    """Write each standard report as CSV, in its own order, replacing an earlier pack.

    Nothing is written if a table is missing. Returns each report's rows and the total of its first
    decimal column, both taken from the written files, so that a recipient can check the delivery.
    """
    stored = Warehouse(spark, warehouse)
    results = {
        report: build_report(stored, report.__name__, month) for report in REPORTS
    }

    def publish(report: Callable[..., DataFrame]) -> tuple:
        location = f"{output}/{report.__name__}.csv"
        write_csv(results[report], location)
        measure = next(
            name for name, kind in results[report].dtypes if kind == "double"
        )
        totals = (
            read_csv(spark, location)
            .agg(count("*"), exact.total(col(measure).cast("double")))
            .first()
        )
        return (
            report.__name__,
            month.replace(day=1) if month and report in MONTHLY_REPORTS else None,
            *totals,
        )

    return create_literal_df(
        spark,
        run_concurrently(spark, [partial(publish, report) for report in results]),
        _SUMMARY_SCHEMA,
    )
