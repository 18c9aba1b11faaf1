"""Tests for batch job outputs, idempotency and crash recovery."""

import csv
from pathlib import Path

import pytest

from fundloom import cleaning
from fundloom.plans import refresh, upserts
from fundloom.plans.extracts import publish_extracts
from fundloom.plans.ingest import ingest_documents
from fundloom.plans.manifest import load_manifest
from fundloom.plans.order_load import OrderLedger, load_delivery
from fundloom.plans.performance import derive_performance
from fundloom.plans.quality_report import report_quality
from fundloom.plans.warehouse_load import clean_tables
from fundloom.sources import raw
from fundloom.sources.csv import read_csv
from fundloom.warehouse.store import Warehouse
from tests.building import (
    day,
    document,
    fund,
    write_raw_tables,
    order,
    price_row,
    make_raw_df,
    response_row,
    sorted_tuples,
)

RESPONSES = [
    response_row(
        1,
        7,
        document(
            ("1-1-2024", "10"),
            ("?", "1"),
            ("4-1-2024", "-"),
            ("3-1-2024", "12"),
            scheme_category="",
        ),
    ),
    response_row(
        2, 8, document(("?", "5"), scheme_name=" Eight ", scheme_category="Debt")
    ),
    response_row(3, 9, None, status=None),
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def read_output_text(output_dir):
    return "".join(part.read_text() for part in sorted(Path(output_dir).glob("part-*")))


def test_ingest_writes_every_output_once(spark, tmp_path):
    source_dir = write_raw_tables(tmp_path / "in", api_responses=RESPONSES)
    output_dir = f"{tmp_path}/out"
    ingest_documents(
        spark,
        write_raw_tables(
            tmp_path / "old", api_responses=[response_row(1, 6, RESPONSES[0]["body"])]
        ),
        output_dir,
    )
    columns = "records_fetched", "latest_date", "latest_nav", "output_file"
    summary = sorted_tuples(ingest_documents(spark, source_dir, output_dir), *columns)

    assert [row[:3] for row in summary] == [(1, None, 5.0), (4, day(4), None)]
    output_rows = csv.DictReader(read_output_text(summary[1][3]).splitlines())
    assert [row["date"] for row in output_rows] == [
        "2024-01-04",
        "2024-01-03",
        "2024-01-01",
        "",
    ]
    assert not Path(f"{output_dir}/nav_by_fund/fund=6").exists()
    assert sorted_tuples(
        raw.read_raw(spark, output_dir, raw.FUND_MASTER), "scheme_code"
    ) == [(7,), (8,)]
    assert raw.read_raw(spark, output_dir, raw.NAV_HISTORY).count() == 5
    assert sorted_tuples(
        read_csv(spark, f"{output_dir}/skipped_responses.csv"), "response_id", "problem"
    ) == [("3", "failed")]


def test_extracts_count_empty_files_and_empty_values(spark, tmp_path):
    counts = dict(
        sorted_tuples(
            publish_extracts(
                spark,
                write_raw_tables(tmp_path / "in", api_responses=RESPONSES),
                f"{tmp_path}/out",
            )
        )
    )
    assert len(counts) == 10
    assert (
        counts.items()
        >= {
            "fund_categories": 2,
            "nav_history": 5,
            "fund_houses": 0,
            "amfi_latest_nav": 0,
        }.items()
    )


def test_performance_job_lists_inputs_and_fails_when_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        derive_performance(spark, str(tmp_path), str(tmp_path))
    (tmp_path / "01_fund_master.csv").write_text(
        ",".join(raw.FUND_MASTER.columns) + "\n1,,,,,,,\n"
    )
    (tmp_path / "02_nav_history.csv").write_text(
        "nav,date,scheme_code\n8,2024-01-01,1\n10,2024-01-02,1\n"
    )
    derive_performance(spark, str(tmp_path), str(tmp_path))
    assert sorted_tuples(
        raw.read_raw(spark, str(tmp_path), raw.SCHEME_PERFORMANCE),
        "total_return_percent",
    ) == [("25.0",)]
    found_inputs_df = read_csv(spark, f"{tmp_path}/expected_inputs.csv").filter(
        "status = 'found'"
    )
    assert sorted_tuples(found_inputs_df, "table_name") == [
        ("fund_master",),
        ("nav_history",),
        ("scheme_performance",),
    ]


def test_clean_tables_writes_ten_files(spark, tmp_path):
    source_dir = write_raw_tables(
        tmp_path / "in", nav_history=[price_row(1, 1, 1), price_row(1, 3, 1)]
    )
    assert (
        dict(sorted_tuples(clean_tables(spark, source_dir, f"{tmp_path}/out")))[
            "nav_history"
        ]
        == 3
    )
    assert len(list((tmp_path / "out").glob("*_clean.csv"))) == 10


@pytest.fixture
def faulty_source(tmp_path):
    """Return a directory of bad input files: one lacks columns, one has no rows, two are unreadable, five are missing."""
    (tmp_path / "01_fund_master.csv").write_text(
        "scheme_code,Risk Level\n1,High\n1,High\n424242,NA\n,Low\n"
    )
    (tmp_path / "02_nav_history.csv").write_text(
        "scheme_code,date,nav\n1.0,x,1\n535353,x,1\n"
    )
    (tmp_path / "house_aum.csv").write_text("fund_house,aum_crore,month\n")
    (tmp_path / "monthly_sip.csv").touch()
    (tmp_path / "folio_counts.parquet").write_text("not Parquet")
    return str(tmp_path)


def test_manifest_continues_after_bad_inputs(spark, faulty_source):
    load_results = {
        row[0]: row[1:5] for row in sorted_tuples(load_manifest(spark, faulty_source))
    }
    assert (load_results["fund_master"], load_results["house_aum"]) == (
        ("loaded", 4, 2, 2),
        ("loaded", 0, 3, 0),
    )
    assert (
        load_results["monthly_sip"]
        == load_results["folio_counts"]
        == ("failed", None, None, None)
    )
    assert load_results["fund_holdings"] == ("missing", None, None, None)


def test_quality_report_records_all_issues(spark, faulty_source, tmp_path):
    findings = {
        row[:2]: row[2:4]
        for row in sorted_tuples(
            report_quality(spark, faulty_source, f"{tmp_path}/out")
        )
    }
    expected = {
        ("fund_master", "duplicate_rows"): ("ANOMALY", 1),
        ("fund_master", "missing_values"): ("NOTE", 2),
        ("fund_master", "missing_columns"): ("ANOMALY", 3),
        ("fund_master", "codes_without_prices"): ("FAILED", 1),
        ("nav_history", "extra_codes"): ("NOTE", 1),
        ("house_aum", "no_rows"): ("ANOMALY", 0),
        ("monthly_sip", "unreadable_table"): ("ERROR", None),
        ("fund_holdings", "missing_table"): ("ERROR", None),
    }
    assert (
        expected.items() <= findings.items()
        and ("fund_master", "no_risk_column") not in findings
    )
    report = read_output_text(f"{tmp_path}/out/quality_report.txt")
    assert report.startswith("DATA QUALITY REPORT")
    assert "  scheme_code: number, 1 missing\n  Risk Level: text, 1 missing\n" in report
    for snippet in (
        "Codes without prices\n424242",
        "Extra priced codes\n535353",
        "Risk Level: 'High' (2)",
        '"nav":"1"',
    ):
        assert snippet in report


def test_refresh_pipeline_resumes_at_first_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    source_dir = write_raw_tables(tmp_path / "in", api_responses=RESPONSES)
    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "report_quality", stop)
        refresh.refresh_from_documents(spark, source_dir, output_dir)

    monkeypatch.setattr(refresh, "ingest_documents", stop)
    assert sorted_tuples(
        refresh.refresh_from_documents(spark, source_dir, output_dir)
    ) == [
        (7, None, "Not Available", 3, 1, day(3), 12.0, None, None, 0),
        (8, "Eight", "Low to Moderate", 0, 0, None, None, None, None, None),
    ]
    table_names = Warehouse(spark, f"{output_dir}/warehouse").names
    assert {"dim_fund", "dim_date", "fact_nav", "fact_performance"} <= set(table_names)
    assert "PASSED" in read_output_text(f"{output_dir}/reports/quality_report.txt")
    with pytest.raises(SimulatedCrash):
        refresh.refresh_from_documents(spark, source_dir, output_dir)


def test_merge_feed_is_idempotent(spark, tmp_path):
    feed_lines = [
        "1;;;;10.0;1-Jan-2024",
        "1;;;;7;2-Jan-2024",
        "1;;;;8;2-Jan-2024",
        "1;;;;0;2-Jan-2024",
        "2;;;;5;1-Mar-2024",
    ]
    history_rows = [price_row(1, 0, 9), price_row(1, 1, 10), price_row(1, 2, 11)]
    source_dir = write_raw_tables(
        tmp_path / "in",
        nav_history=history_rows,
        nav_feed_lines=[{"line_text": line} for line in feed_lines],
    )
    for _ in range(2):
        assert sorted_tuples(
            upserts.merge_feed(spark, source_dir, f"{tmp_path}/out")
        ) == [
            (1, day(0), 9.0, 9.0, "unchanged"),
            (1, day(1), 10.0, 10.0, "unchanged"),
            (1, day(2), 8.0, 11.0, "updated"),
            (2, day(61), 5.0, None, "inserted"),
        ]
    assert sorted_tuples(
        read_csv(spark, f"{tmp_path}/out/rejected_records.csv"), "row_no"
    ) == [("4",)]


def test_fund_upsert_preserves_fields_missing_from_update(spark, tmp_path):
    source_dir = write_raw_tables(
        tmp_path / "in",
        fund_master=[fund(8, scheme_category="Equity"), fund(9)],
        api_responses=RESPONSES,
    )
    first_run_df = upserts.update_funds(spark, source_dir, f"{tmp_path}/out")
    assert sorted_tuples(
        first_run_df,
        "amfi_code",
        "scheme_name",
        "fund_house",
        "risk_grade",
        "change_type",
    ) == [
        (7, None, None, "Not Available", "inserted"),
        (8, "Eight", "Alder", "Low to Moderate", "updated"),
        (9, "Fund 9", "Alder", "Not Available", "unchanged"),
    ]
    second_run_df = upserts.update_funds(spark, source_dir, f"{tmp_path}/out")
    assert sorted_tuples(second_run_df) == [
        (*row[:-1], "unchanged") for row in sorted_tuples(first_run_df)
    ]


def test_incremental_series_refresh_matches_full_rebuild(spark, tmp_path):
    initial_rows = [
        price_row(1, 30, 10, row_no=10),
        price_row(1, 34, 14, row_no=11),
        price_row(2, 1, 5, row_no=12),
        price_row(3, 9, 1, row_no=13),
    ]
    late_rows = [
        price_row(1, 32, 12, row_no=20),
        price_row(1, 34, 99, row_no=21),
        price_row(2, 3, 6, row_no=22),
        price_row(3, 9, 2, row_no=1),
        price_row(3, 8, 3, row_no=23),
    ]
    series = upserts.DailySeries(spark, str(tmp_path))
    series.start_from(make_raw_df(spark, raw.NAV_HISTORY, initial_rows))
    assert sorted_tuples(
        series.apply(make_raw_df(spark, raw.NAV_HISTORY, late_rows))
    ) == [
        (1, day(32), 12.0, False, 10.0, "revised"),
        (1, day(33), 12.0, True, 10.0, "revised"),
        (2, day(2), 5.0, True, None, "added"),
        (2, day(3), 6.0, False, None, "added"),
        (3, day(8), 3.0, False, None, "added"),
        (3, day(9), 2.0, False, 1.0, "revised"),
    ]
    assert series.apply(make_raw_df(spark, raw.NAV_HISTORY, late_rows)).isEmpty()
    rebuilt_df = cleaning.clean_price_history(
        make_raw_df(spark, raw.NAV_HISTORY, initial_rows + late_rows)
    )
    assert sorted_tuples(series.read()) == sorted_tuples(
        rebuilt_df, *series.read().columns
    )


def test_small_batch_is_deduplicated_against_large_ledger(spark, tmp_path):
    history_dir = write_raw_tables(
        tmp_path / "history", fund_transactions=[order(f"T{i}") for i in range(10)]
    )
    batch_dir = write_raw_tables(
        tmp_path / "today", fund_transactions=[order(" T3 "), order("new")]
    )
    load_delivery(spark, history_dir, f"{tmp_path}/out", 20240101)
    assert sorted_tuples(load_delivery(spark, batch_dir, f"{tmp_path}/out", 20240102))[
        1
    ] == (20240102, 2, 0, 1, 1, 100.0, 11)


def test_order_load_recovers_from_crash_before_log_append(spark, tmp_path, monkeypatch):
    first_batch_df = make_raw_df(
        spark,
        raw.FUND_TRANSACTIONS,
        [order("a", amount=0.1), order("b", amount=0.2), order("c", amount=0)],
    )
    second_batch_df = make_raw_df(
        spark,
        raw.FUND_TRANSACTIONS,
        [order("a", amount=9), order("c", amount=3), order("c", amount=4)],
    )
    failing_ledger = OrderLedger(spark, str(tmp_path))
    failing_ledger.load(first_batch_df, 1)
    monkeypatch.setattr(failing_ledger.log, "append", stop)
    with pytest.raises(SimulatedCrash):
        failing_ledger.load(second_batch_df, 2)

    ledger = OrderLedger(spark, str(tmp_path))
    for batch_df, batch_id in (
        (first_batch_df, 1),
        (second_batch_df, 2),
        (second_batch_df, 2),
    ):
        ledger.load(batch_df, batch_id)
    assert sorted_tuples(ledger.log.read()) == [
        (1, 3, 1, 0, 2, 0.3, 2),
        (2, 3, 0, 2, 1, 3.0, 3),
    ]
    assert sorted_tuples(ledger.orders.read(), "transaction_id", "amount") == [
        ("a", 0.1),
        ("b", 0.2),
        ("c", 3.0),
    ]
    assert sorted_tuples(ledger.quarantine.read(), "transaction_id", "reasons") == [
        ("c", "bad_amount")
    ]
