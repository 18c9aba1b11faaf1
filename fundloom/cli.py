"""The command line: one command per job, each taking its input and output locations."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from fundloom import queries
from fundloom.dataset import FundData
from fundloom.plans import (
    extracts,
    ingest,
    manifest,
    order_load,
    performance,
    quality_report,
    refresh,
    upserts,
)
from fundloom.plans.factsheets import publish_factsheets
from fundloom.plans.report_pack import publish_reports, build_report
from fundloom.plans.standard_dates import standardise_dates
from fundloom.plans.warehouse_load import build_warehouse, clean_tables, find_violations
from fundloom.plans.watch_list import ingest_watch_list
from fundloom.session import build_session
from fundloom.sources.csv import (
    SINGLE_LINE_SETTING,
    MissingHeaderError,
    read_csv,
    write_csv,
)
from fundloom.sources.raw import MissingColumnsError
from fundloom.streaming import orders, prices
from fundloom.warehouse.reports import REPORTS
from fundloom.warehouse.store import ConstraintViolationError, Warehouse

_INPUT_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    MissingHeaderError,
    MissingColumnsError,
    ConstraintViolationError,
)

_STREAMING_JOBS = {
    "document-prices": prices.DocumentPrices,
    "latest-prices": prices.LatestPrices,
    "jump-alerts": prices.JumpAlerts,
    "daily-flows": orders.DailyFlows,
    "redemption-pressure": orders.RedemptionPressure,
    "investor-sessions": orders.InvestorSessions,
    "order-pricing": orders.OrderPricing,
}

# Every argument that a command can take, under the name of the job's parameter.
_ARGUMENTS = {
    "source": {"help": "folder of landed tables"},
    "output": {"help": "folder that the job keeps its results in"},
    "warehouse": {"help": "the output folder of the warehouse command"},
    "inbox": {
        "help": "folder in which Parquet deliveries land, under their table's name"
    },
    "batch": {
        "type": int,
        "help": "a number that identifies the delivery, such as 20260331",
    },
    "statement": {"help": "Spark SQL over the warehouse's tables"},
    "--fail-on-malformed": {
        "action": "store_true",
        "help": "fail on a malformed response instead of skipping it",
    },
    "--stop-on-violation": {
        "action": "store_true",
        "help": "fail on rows that break a rule instead of quarantining",
    },
    "watch_list": {"help": "CSV file with the columns scheme_code and scheme_label"},
    "--watch-list": {
        "help": "take only the funds in this CSV file of scheme_code and scheme_label"
    },
    "--month": {
        "type": lambda text: date.fromisoformat(f"{text}-01"),
        "help": "yyyy-MM, for the two assets reports",
    },
    "--date-formats": {
        "type": json.loads,
        "help": 'lists by table, such as {"nav_history": ["yyyy/MM/dd"]}',
    },
    "--every": {
        "help": "keep running and look for deliveries at this interval, such as '5 minutes'"
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed by the first start; default: the shuffle partitions",
    },
    "--master-from": {
        "help": "folder that holds the fund master (redemption-pressure only; default: the inbox)"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show the start of its result or save all of it."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    shown = options.pop("show")
    saved = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fundloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.pop("single_line_csv"):
        spark.conf.set(SINGLE_LINE_SETTING, "true")
    try:
        if options.get("watch_list"):
            options["watch_list"] = read_csv(spark, options["watch_list"])
        result = job(spark, **options)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"fundloom: {error}") from error
    if saved:
        nested = {
            name: to_json(name)
            for name, kind in result.dtypes
            if kind.startswith(("array", "struct"))
        }
        write_csv(result.withColumns(nested), f"{saved}/result.csv")
    else:
        result.show(shown, truncate=60)


def _report(
    spark: SparkSession, name: str, warehouse: str, month: date | None
) -> DataFrame:
    """Run a standard report on the stored warehouse."""
    return build_report(Warehouse(spark, warehouse), name, month)


def _sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run your own SQL on the stored warehouse."""
    Warehouse(spark, warehouse).create_views()
    return spark.sql(statement)


def _query(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run a named query on a folder of landed tables."""
    return queries.discover_queries()[name](spark, source)


def _stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    output: str,
    master_from: str | None,
    **options,
) -> DataFrame:
    """Start or resume a streaming job."""
    job_class = _STREAMING_JOBS[name]
    static = (
        [FundData(spark, master_from or inbox).funds]
        if job_class is orders.RedemptionPressure
        else []
    )
    job = job_class(spark, output, *static)
    job.start(inbox, **options).awaitTermination()
    return job.read()


def build_parser() -> argparse.ArgumentParser:
    """The commands, each of which sets `job` to the function that its arguments go to."""
    root = argparse.ArgumentParser(
        prog="fundloom", description="Spark jobs for investment-fund data."
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def add(
        command: str,
        job: Callable[..., DataFrame],
        *arguments: str,
        names: Sequence[str] = (),
    ) -> None:
        summary = job.__doc__.splitlines()[0]
        subparser = commands.add_parser(command, help=summary, description=summary)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--show", type=int, default=50, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to FOLDER/result.csv instead",
        )
        subparser.add_argument(
            "--single-line-csv",
            action="store_true",
            help="split CSV files at any line break",
        )
        subparser.set_defaults(job=job)

    add(
        "ingest",
        ingest.ingest_documents,
        "source",
        "output",
        "--fail-on-malformed",
        "--watch-list",
    )
    add(
        "extracts",
        extracts.publish_extracts,
        "source",
        "output",
        "--fail-on-malformed",
        "--watch-list",
    )
    add("watch", ingest_watch_list, "source", "output", "watch_list")
    add("dates", standardise_dates, "source", "output", "--date-formats")
    add("factsheets", publish_factsheets, "source", "output")
    add("performance", performance.derive_performance, "source", "output")
    add("manifest", manifest.load_manifest, "source")
    add("quality", quality_report.report_quality, "source", "output")
    add("clean", clean_tables, "source", "output", "--date-formats")
    add("check", find_violations, "source")
    add(
        "warehouse",
        build_warehouse,
        "source",
        "output",
        "--stop-on-violation",
        "--date-formats",
    )
    add("refresh", refresh.refresh_from_documents, "source", "output")
    add("load-orders", order_load.load_delivery, "source", "output", "batch")
    add("backfill-orders", order_load.load_orders_by_year, "source", "output")
    add("merge-feed", upserts.merge_feed, "source", "output")
    add("update-funds", upserts.update_funds, "source", "output")
    add("refresh-series", upserts.refresh_series, "source", "output")
    add(
        "report",
        _report,
        "warehouse",
        "--month",
        names=[report.__name__ for report in REPORTS],
    )
    add("report-pack", publish_reports, "warehouse", "output", "--month")
    add("sql", _sql, "warehouse", "statement")
    add(
        "stream",
        _stream,
        "inbox",
        "output",
        "--every",
        "--state-partitions",
        "--master-from",
        names=list(_STREAMING_JOBS),
    )
    add("query", _query, "source", names=sorted(queries.discover_queries()))
    return root
