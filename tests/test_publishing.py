"""Tests for jobs parameterised by month, watch list or date formats."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fundloom import cleaning, cli
from fundloom.dataset import FundData
from fundloom.functions import cells
from fundloom.operators.columns import create_literal_df
from fundloom.plans.extracts import publish_extracts
from fundloom.plans.factsheets import publish_factsheets
from fundloom.plans.report_pack import publish_reports
from fundloom.plans.standard_dates import standardise_dates
from fundloom.plans.warehouse_load import build_warehouse
from fundloom.plans.watch_list import ingest_watch_list
from fundloom.sources import feed, raw
from fundloom.sources.csv import read_csv
from fundloom.warehouse.store import ConstraintViolationError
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


def test_report_pack_covers_one_month_or_all_months(spark, tmp_path):
    monthly_aum = [("2024-01", "5"), ("2024-02", "7"), ("2024-02", "8")]
    aum_rows = [
        {"fund_house": "Alder", "month": month, "aum_crore": crore}
        for month, crore in monthly_aum
    ]
    source = write_raw_tables(
        tmp_path / "in", fund_master=[fund(1)], house_aum=aum_rows
    )
    warehouse = f"{tmp_path}/warehouse"
    with pytest.raises(FileNotFoundError):
        publish_reports(spark, warehouse, f"{tmp_path}/out")
    build_warehouse(spark, source, warehouse)
    for month, expected in (
        (None, (None, 3, 20)),
        (date(2024, 2, 9), (date(2024, 2, 1), 2, 15)),
    ):
        reports = {
            row[0]: row[1:]
            for row in sorted_tuples(
                publish_reports(spark, warehouse, f"{tmp_path}/out", month)
            )
        }
        assert len(reports) == 10 and reports["latest_nav"] == (None, 0, 0)
        assert reports["top_funds_by_aum"] == expected and reports[
            "aum_by_fund_house"
        ] == (expected[0], 1, expected[2])
    assert [
        row[2]
        for row in read_csv(spark, f"{tmp_path}/out/top_funds_by_aum.csv").collect()
    ] == ["8.0", "7.0"]

    invalid_source = write_raw_tables(
        tmp_path / "broken",
        fund_master=[fund(2)],
        fund_transactions=[order("a", code=9)],
    )
    with pytest.raises(ConstraintViolationError):
        build_warehouse(spark, invalid_source, warehouse, stop_on_violation=True)
    assert sorted_tuples(
        read_csv(spark, f"{warehouse}/cleaned/01_fund_master_clean.csv"), "amfi_code"
    ) == [("1",)]


def test_new_watch_list_overwrites_all_previous_output(spark, tmp_path):
    body = document(("1-1-2024", "10"), ("?", "1"))
    source = write_raw_tables(
        tmp_path / "in",
        api_responses=[
            response_row(1, 7, body),
            response_row(2, 8, body),
            response_row(3, 9, ""),
        ],
    )
    (tmp_path / "list.csv").write_text("scheme_code,scheme_label\n8,eight\n")
    cli.main(["watch", source, f"{tmp_path}/out", f"{tmp_path}/list.csv"])
    entries = [(7, "seven"), (7, "twice"), (9, None), (10, "ten"), (None, "none")]
    watch_list_df = create_literal_df(
        spark, entries, "scheme_code int, scheme_label string"
    )
    assert sorted_tuples(
        ingest_watch_list(spark, source, f"{tmp_path}/out", watch_list_df)
    ) == [
        (7, "seven", "ingested", 1, 2, day(1), 10),
        (9, None, "failed", 1, 0, None, None),
        (10, "ten", "not_fetched", 0, 0, None, None),
    ]
    publish_extracts(spark, source, f"{tmp_path}/market", watch_list=watch_list_df)
    for name in (
        "out/01_fund_master",
        "out/fetch_summary",
        "out/extracts/latest_nav",
        "market/latest_nav",
    ):
        assert sorted_tuples(
            read_csv(spark, f"{tmp_path}/{name}.csv"), "scheme_code", "scheme_label"
        ) == [("7", "seven")]
    assert [folder.name for folder in tmp_path.glob("out/nav_by_fund/fund=*")] == [
        "fund=7"
    ]
    assert read_csv(spark, f"{tmp_path}/out/funds_without_data.csv").count() == 2


def test_dates_are_standardised_flagged_or_quarantined(spark, tmp_path):
    formats = ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "MM/dd/yyyy", "d-MMM-yyyy"]
    expected_parses = {
        "02/01/2024": (day(2), "dd/MM/yyyy", True),
        " 01/01/2024\t": (day(1), "dd/MM/yyyy", False),
        "01/13/2024": (day(13), "MM/dd/yyyy", False),
        "5-jAN-2024": (day(5), "d-MMM-yyyy", False),
        "2024-01-06 23:59:59": (day(6), "yyyy-MM-dd HH:mm:ss", False),
    }
    unparseable = [
        "2024-01-06 24:00:00",
        "1/2/2024",
        "30/02/2024",
        "01/01/1677",
        "2024-01-06",
    ]
    history = [
        price_row(1, raw_date, " 10 ") for raw_date in [*expected_parses, *unparseable]
    ]
    lines = [
        {"line_text": text}
        for text in ("1;a;b;One ;9; 03/03/2024", "Scheme Code;;;;;Date", "notice")
    ]
    source = write_raw_tables(
        tmp_path / "in",
        nav_history=history,
        nav_feed_lines=lines,
        fund_transactions=[order("a")],
    )
    result_df = standardise_dates(
        spark,
        source,
        f"{tmp_path}/out",
        {"nav_history": formats, "nav_feed_lines": formats},
    )
    assert [row[2:] for row in sorted_tuples(result_df)] == [
        *[(day(1), "yyyy-MM-dd", False), (day(63), "dd/MM/yyyy", False)],
        *expected_parses.values(),
        *[(None, None, False)] * 5,
    ]
    output_data = FundData(spark, f"{tmp_path}/out")
    assert sorted_tuples(output_data.read(raw.NAV_HISTORY), "date", "nav")[0] == (
        "2024-01-01",
        " 10 ",
    )
    assert sorted_tuples(output_data.prices) == sorted_tuples(
        FundData(spark, source, {"nav_history": formats}).prices
    )
    assert sorted_tuples(
        feed.parse_feed_records(output_data.read(raw.NAV_FEED_LINES), ["yyyy-MM-dd"]),
        "date",
    ) == [(day(63),)]
    assert sorted_tuples(
        read_csv(spark, f"{tmp_path}/out/quarantine_nav_history.csv"), "date"
    ) == sorted(zip(unparseable))
    assert (
        read_csv(spark, f"{tmp_path}/out/date_formats.csv")
        .agg(F.sum("row_count"))
        .first()[0]
        == 12
    )


def test_cleaning_accepts_custom_date_formats(spark):
    history_df = make_raw_df(spark, raw.NAV_HISTORY, [price_row(1, "2024/01/05", 10)])
    orders_df = make_raw_df(spark, raw.FUND_TRANSACTIONS, [order("a", "2024/01/05")])
    assert (
        cleaning.clean_price_history(history_df).isEmpty()
        and cleaning.clean_orders(orders_df).isEmpty()
    )
    assert cleaning.clean_price_history(history_df, ["yyyy/MM/dd"]).first().date == day(
        5
    )
    assert cleaning.clean_orders(
        orders_df, ["yyyy/MM/dd"]
    ).first().transaction_date == day(5)
    with pytest.raises(ValueError):
        cells.formatted_date("date", ["yy/MM/dd"])


def test_rerun_overwrites_factsheets(spark, tmp_path):
    for code in (1, 2):
        source = write_raw_tables(
            tmp_path / str(code), fund_master=[fund(code, scheme_name='Two\n"lines"')]
        )
        factsheets_df = publish_factsheets(spark, source, f"{tmp_path}/out")
        assert sorted_tuples(
            factsheets_df, "amfi_code", "scheme_name", "benchmarks"
        ) == [(code, 'Two\n"lines"', [])]
