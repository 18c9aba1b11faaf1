"""Tests for the command-line interface."""

import inspect

import pyarrow.parquet as pq
import pytest

from fundloom import cli
from fundloom.sources import raw
from fundloom.sources.csv import read_csv
from tests.building import arrow_table, fund, write_raw_tables, order, sorted_tuples

COMMANDS = [
    "ingest in out --fail-on-malformed",
    "extracts in out --watch-list funds.csv",
    "watch in out funds.csv",
    'dates in out --date-formats {"nav_history":["yyyy/MM/dd"]}',
    "factsheets in out --single-line-csv",
    "performance in out",
    "manifest in",
    "quality in out",
    "clean in out",
    "check in",
    "warehouse in out --stop-on-violation",
    "refresh in out",
    "load-orders in out 7",
    "backfill-orders in out",
    "merge-feed in out",
    "update-funds in out",
    "refresh-series in out",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_arguments_match_job_signature(command):
    options = vars(cli.build_parser().parse_args(command.split()))
    job_kwargs = {
        name: options[name]
        for name in options.keys() - {"job", "show", "save", "single_line_csv"}
    }
    assert (
        inspect.signature(options["job"])
        .bind("session", **job_kwargs)
        .arguments["source"]
        == "in"
    )


def test_query_command_prints_result(spark, tmp_path, capsys):
    cli.main(
        ["query", "key_coverage", write_raw_tables(tmp_path, fund_master=[fund(1)])]
    )
    assert "missing_in_nav" in capsys.readouterr().out


def test_stream_command_processes_available_files_and_exits(spark, tmp_path):
    master_dir = write_raw_tables(tmp_path / "static", fund_master=[fund(1)])
    landing_dir = tmp_path / "inbox" / raw.FUND_TRANSACTIONS.name
    landing_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table(raw.FUND_TRANSACTIONS, [order("a")]), landing_dir / "1.parquet"
    )
    path_args = [
        f"{tmp_path}/inbox",
        f"{tmp_path}/out",
        "--master-from",
        master_dir,
        "--save",
        str(tmp_path),
    ]
    cli.main(["stream", "redemption-pressure", *path_args])
    assert (
        sorted_tuples(read_csv(spark, f"{tmp_path}/result.csv"), "fund_house")
        == [("Alder",)] * 4
    )
