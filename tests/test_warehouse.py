"""Tests for warehouse builds, table reads and reports."""

import pytest

from fundloom import cli
from fundloom.operators.columns import create_literal_df
from fundloom.plans.warehouse_load import (
    build_warehouse,
    reconcile_counts,
    reload_table,
)
from fundloom.sources.csv import read_csv
from fundloom.warehouse import reports, star
from fundloom.warehouse.store import ConstraintViolationError, Warehouse, violations
from tests.building import day, fund, write_raw_tables, order, price_row, sorted_tuples


def performance_row(scheme_code, one_year_return, total_return="5", ratio="0.5"):
    return {
        "scheme_code": scheme_code,
        "one_year_return_percent": one_year_return,
        "total_return_percent": total_return,
        "expense_ratio": ratio,
    }


def sip(month, contribution_crore):
    return {
        "month": month,
        "sip_contribution_crore": contribution_crore,
        "sip_accounts_lakh": "1",
    }


TABLES = {
    "fund_master": [
        fund(1, scheme_name="Twin"),
        fund(2, scheme_name="Twin"),
        fund(3, scheme_name=None, fund_house=None),
    ],
    "nav_history": [
        price_row(1, 0, 9),
        price_row(1, 2, "0.01"),
        price_row(2, 1, "0.005"),
        price_row(3, 1, 2),
        price_row(99, 5, 1),
    ],
    "house_aum": [
        {"fund_house": house, "aum_crore": "100", "month": "2024-03"}
        for house in ("Alder", "Nobody")
    ],
    "monthly_sip": [
        sip("2021-01", "40"),
        sip("2021-02", "60"),
        sip("2023-01", "150.005"),
    ],
    "scheme_performance": [
        performance_row(3, None, "1000.5", None),
        performance_row(2, "9", ratio="2.6"),
        performance_row(1, "4"),
        performance_row(99, "8"),
    ],
    "fund_transactions": [
        order("a", 1, "0.005"),
        order("b", 2, 1, "SELL"),
        order("c", code=99),
        order("c", code=1),
    ],
}

EXPECTED_REPORTS = {
    reports.top_funds_by_aum: [("Twin", "Alder", 100.0)] * 2,
    reports.monthly_avg_nav: [
        (None, 2024, 1, 2.0),
        ("Twin", 2023, 12, 9.0),
        ("Twin", 2024, 1, 3.01),
    ],
    reports.sip_yoy_growth: [
        ("2021", 100.0, None, None),
        ("2023", 150.005, 100.0, 50.01),
    ],
    reports.transactions_by_state: [(None, 2, 1.01)],
    reports.low_expense_funds: [("Twin", "Alder", 0.5)],
    reports.top_funds_by_return: [("Twin", 4.0), (None, None)],
    reports.monthly_transactions: [
        (2024, 1, "Lumpsum", 1, 0.01),
        (2024, 1, "Redemption", 1, 1.0),
    ],
    reports.latest_nav: [
        (None, 2.0, day(1)),
        ("Twin", 0.01, day(2)),
        ("Twin", 0.005, day(1)),
    ],
    reports.aum_by_fund_house: [("Alder", 200.0)],
    reports.return_anomalies: [(None, 1000.5, 1)],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("warehouse")
    source = write_raw_tables(base_dir / "raw", **TABLES)
    output = f"{base_dir}/out"
    return source, output, sorted_tuples(build_warehouse(spark, source, output))


@pytest.fixture
def warehouse(spark, built):
    return Warehouse(spark, built[1])


def test_counts_are_reconciled_and_written(spark, built, warehouse):
    _, output, counts = built
    assert len(counts) == read_csv(spark, f"{output}/row_counts.csv").count() == 16
    assert ("clean_02_nav_history", 6, 6, "MATCH") in counts and (
        "fact_nav",
        None,
        5,
        "INFO",
    ) in counts
    assert ("clean_09_holdings", 0, 0, "MATCH") in counts
    assert read_csv(spark, f"{output}/cleaned/08_transactions_clean.csv").columns[
        -2:
    ] == ["kyc_status", "state"]
    assert sorted_tuples(reconcile_counts(warehouse, {"dim_fund": 4})) == [
        ("dim_fund", 4, 3, "MISMATCH")
    ]


def test_invalid_rows_are_quarantined_and_valid_rows_get_surrogate_keys(warehouse):
    assert sorted_tuples(
        warehouse.table("quarantine_fact_performance"), "amfi_code", "broken_rules"
    ) == [
        (2, ["expense_ratio_range"]),
        (99, ["unknown_fund"]),
    ]
    assert sorted_tuples(
        warehouse.table("fact_performance"), "performance_id", "amfi_code"
    ) == [(1, 3), (2, 1)]
    assert sorted_tuples(warehouse.table("fact_nav"), "nav_id", "amfi_code") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 3),
    ]
    assert sorted_tuples(warehouse.table("fact_transactions"), "transaction_id") == [
        ("a",),
        ("b",),
    ]
    assert sorted_tuples(warehouse.table("dim_date"), "full_date") == [
        (day(n),) for n in (0, 1, 2, 5, 61)
    ]


def test_fact_table_can_be_filtered_by_year(warehouse):
    assert sorted_tuples(warehouse.table("fact_nav", years=[2023])) == [
        (1, 1, 20231231, 9.0, 0)
    ]


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(warehouse, report):
    rows = report(*map(warehouse.table, reports.REPORTS[report])).collect()
    assert list(map(tuple, rows)) == EXPECTED_REPORTS[report]


def test_build_is_atomic_and_idempotent(spark, built, tmp_path):
    source, output, counts = built
    files_before = Warehouse(spark, output).table("clean_01_fund_master").inputFiles()
    with pytest.raises(ConstraintViolationError, match="fact_performance"):
        build_warehouse(spark, source, output, stop_on_violation=True)
    with pytest.raises(FileNotFoundError, match="fund_master"):
        build_warehouse(spark, str(tmp_path), output)
    assert (
        Warehouse(spark, output).table("clean_01_fund_master").inputFiles()
        == files_before
    )
    assert sorted_tuples(build_warehouse(spark, source, output)) == counts
    assert len(Warehouse(spark, output).superseded_folders()) >= 2


def test_reloading_one_table_preserves_other_tables(spark, built, warehouse):
    source, output, _ = built
    assert sorted_tuples(
        reload_table(spark, source, output, star.FACT_NAV)
    ) == sorted_tuples(warehouse.table("fact_nav"))
    assert Warehouse(spark, output).names == warehouse.names


def test_detects_constraint_violations_normally_prevented_by_cleaning(spark):
    orders = [
        ("a", None, None, "Swap", 20240102, 0.0, "Pending", None),
        ("a", None, 1, "SIP", None, 1.0, None, None),
    ]
    candidate_dfs = {
        star.DIM_FUND: create_literal_df(spark, [(1,)], "amfi_code bigint"),
        star.DIM_DATE: create_literal_df(
            spark, [(20240101, None)], "date_key int, full_date date"
        ),
        star.FACT_TRANSACTIONS: create_literal_df(
            spark, orders, star.FACT_TRANSACTIONS.columns
        ),
    }
    violated_rules = [
        "allowed_value",
        "duplicate_key",
        "duplicate_key",
        "not_null",
        "positive",
        "unknown_date",
    ]
    expected = [("20240101", "not_null")] + [("a", rule) for rule in violated_rules]
    assert sorted_tuples(violations(candidate_dfs), "row_key", "rule_name") == expected


def test_cli_runs_sql_and_reports(spark, built, tmp_path, capsys):
    output = built[1]
    statement = """SELECT month_name, count(*) AS filled FROM fact_nav JOIN dim_date USING (date_key)
                   WHERE nav_filled_flag = 1 GROUP BY month_name"""
    cli.main(["sql", output, statement])
    assert "January" in capsys.readouterr().out
    cli.main(["report", "aum_by_fund_house", output, "--save", str(tmp_path)])
    assert sorted_tuples(read_csv(spark, f"{tmp_path}/result.csv")) == [
        ("Alder", "200.0")
    ]
    with pytest.raises(SystemExit, match="No table fact_nav"):
        cli.main(["report", "latest_nav", str(tmp_path)])
