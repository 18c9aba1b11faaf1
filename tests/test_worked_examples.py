"""Tests for named queries on a small synthetic market dataset, with hand-calculated expected results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from fundloom import queries
from tests.building import (
    day,
    document,
    fund,
    write_raw_tables,
    order,
    price_row,
    response_row,
    sorted_tuples,
)

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
HIGH, LOW = "Very High", "Low to Moderate"
STOCKS = ["Elm", "Oak", "Tin"]


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


EQUITY = {"scheme_type": "Open", "scheme_category": "Equity"}
CATALOGUE = [
    {"schemeName": name} for name in ("Alder One", "Birch Two", "Birch Three", None)
]
MARKET_TABLES = {
    "fund_master": [
        fund(1, **EQUITY),
        fund(2, scheme_category="Debt"),
        fund(3, fund_house="Birch", **EQUITY),
    ],
    "nav_history": [
        price_row(1, 1, 10, scheme_name="One", **EQUITY),
        price_row(1, 1, 99, scheme_name="One", **EQUITY),
        price_row(1, 32, 20, scheme_name="Uno", **EQUITY),
        price_row(1, 61, 25, **EQUITY),
        price_row(2, 32, 5, scheme_type="Open", scheme_category="Debt"),
        price_row(2, 40, 4, scheme_category="Debt"),
        price_row(2, 41, "?", scheme_category="Equity"),
    ],
    "fund_transactions": [
        order("a", 1, 100, "SIP", state="Goa", kyc_status="Verified"),
        order("b", 32, 100, "SIP", state="Goa"),
        order("c", 61, 50, "SELL", state="Goa", kyc_status="Verified"),
        order("d", 61, 80, "SIP", code=3),
        order("e", 31, 40, investor="bob", code=2),
    ],
    "house_aum": make_rows(
        "fund_house month aum_crore",
        ("Alder", "2024-02", "6"),
        ("Alder", "2024-02", "8"),
    ),
    "folio_counts": make_rows(
        "scheme_code month folio_count", (1, "2024-01", "80"), (1, "2024-02", "100")
    ),
    "category_inflows": make_rows(
        "scheme_category month gross_inflow_crore gross_outflow_crore net_inflow_crore",
        ("Debt", "2024-01", "0.3", "0.1", "0.5"),
        ("Debt", "2024-01", "0.2", "0.9", "0"),
        ("Debt", "2024-03", "1", "2", None),
    ),
    "scheme_performance": make_rows(
        "scheme_code one_year_return_percent expense_ratio",
        (1, "0.3", "1.46"),
        (2, "5", "9"),
    ),
    "fund_benchmarks": make_rows(
        "scheme_code benchmark benchmark_return_1y_percent",
        (1, "Wide", "0.1"),
        (1, "Big", "0.3"),
        (3, "Big", "1"),
    ),
    "fund_holdings": make_rows(
        "scheme_code stock_name sector holding_percent",
        *[
            (1, "Oak", "Wood", "10"),
            (1, "Oak", "Wood", "20"),
            (1, "Elm", "Wood", "30"),
            (1, "Tin", "Ore", "20"),
        ],
    ),
    "api_responses": [
        response_row(
            1,
            1,
            document(("1-1-2024", "10.00"), ("1-2-2024", "20.1"), ("2-2-2024", "21")),
        ),
        response_row(2, 2, None, status=500),
        response_row(3, None, json.dumps(CATALOGUE), endpoint="scheme_list"),
    ],
}

# Ann holds 10 units of fund 1 at NAV 10 for 31 days, 15 at 20 for 29 days and 13 at 25 for one day.
# The daily position values sum to 12,125.
EXPECTED_RESULTS = {
    "benchmark_excess_returns": [
        (1, "Big", "Equity", 0, None, False),
        (1, "Wide", "Equity", 0.2, None, True),
        (3, "Big", "Equity", None, None, None),
    ],
    "sector_exposure": [(1, "Ore", 20, 25, 1, "Tin"), (1, "Wood", 60, 75, 2, "Elm")],
    "category_net_flows": [("Debt", JAN, 0.2, 0.2, 0.3), ("Debt", MAR, -1, -0.8, None)],
    "allocated_aum_per_folio": [
        (1, FEB, "Alder", 4, 100, 400_000, 25),
        (2, FEB, "Alder", 4, None, None, None),
    ],
    "fund_monthly_flows": [
        *[
            (1, JAN, 100, 0, 100, 100, 1),
            (1, FEB, 100, 0, 100, 200, 1),
            (1, MAR, 0, 50, -50, 150, 1),
        ],
        *[(2, JAN, 40, 0, 40, 40, 1), (3, MAR, 80, 0, 80, 80, 1)],
    ],
    "fund_attribute_history": [
        (1, 1, "One", None, "Open", "Equity", day(1), day(31), False),
        (1, 2, "Uno", None, "Open", "Equity", day(32), None, True),
        (2, 1, None, None, "Open", "Debt", day(32), None, True),
    ],
    "investor_positions": [
        ("ann", 1, 200, 50, 13, day(61), 325),
        ("bob", 2, 40, 0, 8, day(40), 32),
    ],
    "investor_sector_exposure": [
        ("ann", "Ore", 81.25, 25, 1),
        ("ann", "Wood", 243.75, 75, 1),
        ("bob", None, 32, 100, 1),
    ],
    "fund_asset_bridge": [
        (1, JAN, 0, 100, 0, 0, 100, 10),
        (1, FEB, 100, 100, 0, 100, 300, 15),
        (1, MAR, 300, 0, 50, 75, 325, 13),
        (2, FEB, 0, 40, 0, -8, 32, 8),
    ],
    "capital_gains_statement": [("ann", 2023, "short", 50, 20, 30)],
    "investor_fee_statement": [
        ("ann", 1, 2024, 61, 12_125 / 61, 1.46, 0.485),
        ("bob", 2, 2024, 9, 352 / 9, None, None),
    ],
    "house_switch_flows": [(MAR, "Alder", "Birch", 50, 1)],
    "sip_streaks": [
        ("ann", 1, JAN, FEB, 2, 2, 200, False),
        ("ann", 3, MAR, MAR, 1, 1, 80, True),
    ],
    "investor_cohort_retention": [
        (JAN, 0, 2, 2, 100, 140),
        (JAN, 1, 2, 1, 50, 100),
        (JAN, 2, 2, 1, 50, 80),
    ],
    "kyc_exposure_rollup": [
        ("all", None, None, 5, 370, 3, 220, 2),
        *[
            ("risk", None, LOW, 1, 40, 1, 40, 1),
            ("risk", None, HIGH, 4, 330, 2, 180, 1),
        ],
        *[
            ("state", None, None, 2, 120, 2, 120, 2),
            ("state", "Goa", None, 3, 250, 1, 100, 1),
        ],
        *[
            ("state_and_risk", None, LOW, 1, 40, 1, 40, 1),
            ("state_and_risk", None, HIGH, 1, 80, 1, 80, 1),
        ],
        ("state_and_risk", "Goa", HIGH, 3, 250, 1, 100, 1),
    ],
    "audit_sample": [
        *[
            ("a", "Goa", "Verified", 100, 2, 1),
            ("b", "Goa", "Pending", 100, 1, 1),
            ("c", "Goa", "Verified", 50, 2, 1),
        ],
        *[("d", None, "Pending", 80, 2, 1), ("e", None, "Pending", 40, 2, 1)],
    ],
    "nav_gaps": [(1, day(2), day(31), 30, 10, 20), (1, day(33), day(60), 28, 20, 25)],
    "nav_source_reconciliation": [(1, 1, 1, 1, 1, day(32), 0.1)],
    "duplicate_keys": [("nav_history", "1|2024-01-01", 2, 2, 1, 2)],
    "watchlist_latest_nav": [
        (1, "label 1", day(61), 25, None, None, "Open", "Equity"),
        (2, "label 2", day(41), None, None, None, None, "Equity"),
    ],
    "scheme_type_summary": [("Open", 2, 5, 31.8)],
    "nav_quality_report": [
        (1, "One", 4, 0, 0, day(1), day(61)),
        (2, None, 2, 1, 0, day(32), day(41)),
    ],
    "latest_nav_snapshot": [(1, 2, "label 1", None, None, None, None, day(33), 21)],
    "ingest_watchlist": [
        (1, None, "ingested", 1, 3, day(33), 21),
        (3, None, "not_fetched", 0, 0, None, None),
    ],
    "publish_fund_factsheets": [
        (
            1,
            "Fund 1",
            "Alder",
            "Equity",
            HIGH,
            day(61),
            25,
            150,
            150,
            1.46,
            100,
            STOCKS,
            ["Big", "Wide"],
        ),
        (2, "Fund 2", "Alder", "Debt", LOW, day(40), 4, None, None, None, None, [], []),
        (
            3,
            "Fund 3",
            "Birch",
            "Equity",
            HIGH,
            None,
            None,
            None,
            None,
            None,
            None,
            [],
            ["Big"],
        ),
    ],
}
EXPECTED_ORDERED_RESULTS = {
    "fund_house_counts": [("Birch", 2), ("Alder", 1)],
    "scheme_category_summary": [
        ("Equity", 2, 4, 10, 99, 38.5),
        ("Debt", 1, 2, 4, 5, 4.5),
    ],
    "category_list": [("Debt",), ("Equity",)],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("market"), **MARKET_TABLES)


@pytest.fixture(scope="module")
def results(spark, market):
    """Yield futures keyed by query name. Queries run concurrently because planning dominates their runtime."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query_name: sorted_tuples(
                    queries.discover_queries()[query_name](spark, market)
                ),
                name,
            )
            for name in EXPECTED_RESULTS
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED_RESULTS[name]


@pytest.mark.parametrize("name", EXPECTED_ORDERED_RESULTS)
def test_query_returns_expected_rows_in_order(spark, market, sample, name):
    assert (
        list(map(tuple, queries.discover_queries()[name](spark, market).collect()))
        == EXPECTED_ORDERED_RESULTS[name]
    )
    sort_keys = [
        -row[1] if len(row) > 1 else row[0]
        for row in queries.discover_queries()[name](spark, sample).collect()
    ]
    assert len(set(sort_keys)) > 5 and sort_keys == sorted(sort_keys)


def test_column_profile(spark, market):
    profile = {
        row[:2]: row[2:]
        for row in sorted_tuples(
            queries.discover_queries()["column_profile"](spark, market)
        )
    }
    assert profile["nav_history", "nav"] == ("text", 7, 0, 7, 6)
    assert profile["nav_history", "fund_house"] == ("empty", 7, 7, 0, 0)
    assert profile["category_inflows", "net_inflow_crore"] == ("number", 3, 1, 2, 2)
