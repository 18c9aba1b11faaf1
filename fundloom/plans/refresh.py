"""End-to-end pipeline from raw price documents to the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from fundloom.functions.dates import key_date
from fundloom.plans.ingest import ingest_documents
from fundloom.plans.performance import derive_performance
from fundloom.plans.quality_report import report_quality
from fundloom.plans.warehouse_load import build_warehouse
from fundloom.sources import raw
from fundloom.sources.stored import CommitLog
from fundloom.warehouse.store import Warehouse

_TABLES = (raw.FUND_MASTER, raw.NAV_HISTORY, raw.SCHEME_PERFORMANCE)


def refresh_from_documents(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest price documents, derive returns, check quality and load the warehouse, in that order.

    Each stage reads the output of earlier stages, and progress is committed after each one. An
    interrupted run resumes at the first unfinished stage; after a complete run, the next starts over.
    Returns an overview of each fund in the warehouse.
    """
    raw_path = f"{output}/raw"
    warehouse_path = f"{output}/warehouse"
    stages = {
        "ingest": partial(ingest_documents, spark, source, raw_path),
        "performance": partial(derive_performance, spark, raw_path, raw_path),
        "quality": partial(
            report_quality, spark, raw_path, f"{output}/reports", _TABLES
        ),
        "warehouse": partial(
            build_warehouse, spark, raw_path, warehouse_path, tables=_TABLES
        ),
    }
    progress_log = CommitLog(spark, f"{output}/progress")
    pending = list(progress_log.current.get("pending") or stages)
    while pending:
        stages[pending[0]]()
        pending = pending[1:]
        progress_log.add({"pending": pending})
    return fund_overview(Warehouse(spark, warehouse_path))


def fund_overview(warehouse: Warehouse) -> DataFrame:
    """Return each fund in the warehouse with its price coverage, latest NAV and returns."""
    price_stats_df = (
        warehouse.table("fact_nav")
        .groupBy("amfi_code")
        .agg(
            count("*").alias("nav_days"),
            F.sum("nav_filled_flag").alias("filled_days"),
            F.max("date_key").alias("last_key"),
            max_by("nav", "date_key").alias("last_nav"),
        )
    )
    return (
        warehouse.table("dim_fund")
        .join(price_stats_df, "amfi_code", "left")
        .join(warehouse.table("fact_performance"), "amfi_code", "left")
        .fillna(0, ["nav_days", "filled_days"])
        .select(
            "amfi_code",
            "scheme_name",
            "risk_grade",
            "nav_days",
            "filled_days",
            key_date("last_key").alias("last_date"),
            "last_nav",
            "one_year_return_percent",
            "total_return_percent",
            "return_anomaly_flag",
        )
    )
