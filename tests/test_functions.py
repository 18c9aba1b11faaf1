"""Tests for column expressions."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fundloom.functions import cells, dates, exact, funds, names
from fundloom.operators.columns import create_literal_df
from tests.building import sorted_tuples


def named_month_date(name):
    return cells.formatted_date(name, ["d-MMM-yyyy"])


# Synthetic inputs, many deliberately malformed, mapped to each parser's expected output.
PARSER_CASES = {
    cells.as_read: {
        "NA": None,
        "": None,
        "#N/A N/A": None,
        " NA ": " NA ",
        "na": "na",
        "  ": "  ",
        None: None,
    },
    cells.stripped: {
        "\t x \xa0": "x",
        "a  b": "a  b",
        " é": "é",
        "é": "é",
        "~x ": "~x",
        "NA": "NA",
        "": "",
    },
    cells.tidied: {
        "NA": None,
        " NA ": "NA",
        " nan ": None,
        "None\n": None,
        "   ": "",
        "": None,
        "\tx\xa0": "x",
    },
    cells.number: {
        "12": 12.0,
        " +1.5e2\xa0": 150.0,
        ".5": 0.5,
        "5.": 5.0,
        "-0.25": -0.25,
        "1e-999": 0.0,
        "1,250": None,
        "N.A.": None,
        "12d": None,
        "4%": None,
        "NaN": None,
        "inf": None,
        "1e999": None,
        ".": None,
        "0x10": None,
        "١٢": None,
        "1 2": None,
        "": None,
        None: None,
    },
    cells.whole_number: {
        "12": 12,
        "12.0": 12,
        " 12.7": 12,
        "-12.7": -12,
        "0.9": 0,
        "1e3": 1000,
        "1e-999999999": 0,
        "abc": None,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e30": None,
        "12\n": 12,
    },
    cells.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        " 2024-06-03 23:59:59 ": date(2024, 6, 3),
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
        "1677-12-31": None,
        "2262-01-01": None,
        "2023-02-29": None,
        "2024-6-3": None,
        "2024-06": None,
        "2024-06-03T00:00:00": None,
        "2024-06-03 24:00:00": None,
    },
    cells.iso_month: {
        "2024-06": date(2024, 6, 1),
        "2024-13": None,
        "2024-06-01": None,
        "2024-6": None,
    },
    cells.day_first_date: {
        "3-6-2024": date(2024, 6, 3),
        " 03-06-2024": date(2024, 6, 3),
        "31-02-2024": None,
        "2024-06-03": None,
        "3-6-24": None,
    },
    named_month_date: {
        "3-jUN-2024": date(2024, 6, 3),
        "30-Sep-2024": date(2024, 9, 30),
        "31-Sep-2024": None,
        "3-June-2024": None,
        "3-Xyz-2024": None,
    },
    funds.order_type: {
        "buy": "Lumpsum",
        " Lump Sum ": "Lumpsum",
        "sip": "SIP",
        "redeem": "Redemption",
        "SWITCH": None,
        None: None,
    },
    funds.kyc_status: {
        "Verified": "Verified",
        " Rejected": "Rejected",
        "verified": "Pending",
        None: "Pending",
    },
    funds.risk_grade: {
        "Debt and Equity": "Very High",
        "DEBT": "Low to Moderate",
        "Gold": "Not Available",
        None: "Not Available",
    },
    names.income_option: {
        "Alder Growth Fund - Direct - IDCW": "payout",
        "Alder Dividend Yield Fund (Regular) GROWTH": "growth",
        "Alder Growth Fund": None,
    },
    names.plan_kind: {
        "Alder Fund-DIRECT-Growth": "direct",
        "Alder Regular Savings Fund - Growth": None,
    },
    names.fund_key: {
        "Aldér Growth Fund - Direct Plan - Growth": "aldergrowth",
        "ALDER-GROWTH-PORTFOLIO-(Regular)-Payout (once called Birch Fund)": "aldergrowth",
        "Alder\xa0Term Fund Series 4 - Payout\nSide pocket": "aldertermseries4sidepocket",
        "Alder Large Cap Fund - Direct Plan Growth Plan - Growth Option": "alderlargecap",
        "Alder Large Cap Direct Growth": "alderlargecap",
        "Alder Term Fund - Direct Plan - Series 2 - Half-Yearly IDCW": "aldertermseries2",
        "Alder - Growth": None,
        '"Alder Gilt Fund - Direct Plan - Payout" ("closed to new money", see notice)': "aldergilt",
        "Direct Plan": None,
    },
}


def apply(spark, column_fn, values, data_type="string"):
    rows = (
        create_literal_df(spark, [(value,) for value in values], f"cell {data_type}")
        .select(column_fn("cell"))
        .collect()
    )
    return [value for (value,) in rows]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parser_returns_expected_values(spark, configure, reader, ansi):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Asia/Kolkata"}
    )
    assert (
        dict(zip(PARSER_CASES[reader], apply(spark, reader, PARSER_CASES[reader])))
        == PARSER_CASES[reader]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(" \t\n\xa0 　a~é😀!", max_size=6), min_size=30, max_size=60))
def test_stripped_matches_python_strip(spark, texts):
    assert apply(spark, cells.stripped, texts) == [text.strip() for text in texts]


def test_anomaly_flags_handle_boundaries_and_nulls(spark):
    returns = [-100.0, 1000.0, -100.01, 1000.01, None]
    expense_ratios = [0.1, 2.5, 0.09, 2.51, None]
    assert apply(spark, funds.is_return_anomaly, returns, "double") == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert apply(spark, funds.is_expense_anomaly, expense_ratios, "double") == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_date_keys_round_trip(spark):
    input_dates = [date(2024, 2, 29), date(1678, 1, 1), date(2261, 12, 31), None]
    date_keys = apply(spark, dates.date_key, input_dates, "date")
    assert date_keys == [20240229, 16780101, 22611231, None]
    assert apply(spark, dates.key_date, date_keys, "int") == input_dates


@pytest.mark.parametrize(
    ("values", "decimals", "expected"),
    [
        ([0.1, 0.2], None, 0.3),
        ([0.1, 0.2, -0.3], None, 0.0),
        ([123456789012.34, -123456789012.33], None, 0.01),
        ([1.0, 0.005], 2, 1.01),
        ([-1.0, -0.005], 2, -1.01),
        ([500000000.0, 0.00499999], 2, 500000000.0),
        ([-500000000.0, -0.00499999], 2, -500000000.0),
        ([500000000.0, -0.005], 2, 500000000.0),
        ([None], None, 0.0),
        ([1e300, 1e300, 1.0], None, 2e300),
        ([1e-12, 1e-12], None, 2e-12),
    ],
)
def test_total(spark, values, decimals, expected):
    assert apply(
        spark, lambda column: exact.total(column, decimals=decimals), values, "double"
    ) == [expected]


def test_totals_near_ties_avoid_double_rounding(spark):
    integers = (0, 1, -1, 7 * 10**8, -(10**12))
    offsets = ("0.005", "0.00499999", "0.00500001", "0.495", "0.50499999")
    cases = [
        (integer, sign * Decimal(offset))
        for integer in integers
        for offset in offsets
        for sign in (1, -1)
    ]
    rows = [
        (case_id, float(value))
        for case_id, values in enumerate(cases)
        for value in values
    ]
    totals_df = (
        create_literal_df(spark, rows, "id int, value double")
        .groupBy("id")
        .agg(exact.total("value", decimals=2))
    )
    expected = [
        float(sum(values).quantize(Decimal("0.01"), ROUND_HALF_UP)) for values in cases
    ]
    assert [total for _, total in sorted_tuples(totals_df)] == expected


def test_totals_match_decimal_sums_across_magnitudes(spark):
    rng = random.Random(0)
    groups = {}
    for group in range(3000):
        decimals, digits = rng.randrange(9), rng.randrange(1, 15)
        groups[group] = [
            Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-decimals)
            for _ in range(8)
        ]
    df = create_literal_df(
        spark,
        [(group, float(value)) for group in groups for value in groups[group]],
        "g int, v double",
    )
    totals = dict(df.repartition(5).groupBy("g").agg(exact.total("v")).collect())
    assert totals == {group: float(sum(values)) for group, values in groups.items()}


def test_divide_and_round_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(500):
        divisor = Decimal(rng.randrange(1, 10**6)) / 10**4
        tie_numerator = (
            divisor * (rng.randrange(-(10**6), 10**6) + Decimal("0.5")) / 1000
        )
        pairs += [
            (tie_numerator + offset, divisor)
            for offset in (0, Decimal("1e-8"), Decimal("-1e-8"), Decimal("0.37"))
        ]
    df = create_literal_df(
        spark, [(float(a), float(b)) for a, b in pairs], "a double, b double"
    )
    actual = [
        value for (value,) in df.select(exact.divide_and_round("a", "b", 3)).collect()
    ]
    assert actual == [
        float((a / b).quantize(Decimal("0.001"), ROUND_HALF_UP)) for a, b in pairs
    ]


def test_values_outside_decimal_range_fall_back_to_doubles(spark):
    huge = lit(1e200)
    tiny = lit(1e-20)
    zero = lit(0.0)
    row = (
        spark.range(1)
        .select(
            exact.divide_and_round(huge, tiny, 3),
            exact.divide_and_round(huge, zero, 3),
            exact.difference(tiny, zero),
            exact.market_value(huge, tiny),
        )
        .first()
    )
    assert (
        math.isclose(row[0], 1e220)
        and row[1:3] == (None, 1e-20)
        and math.isclose(row[3], 1e180)
    )


def test_returns_use_half_even_rounding(spark):
    assert apply(
        spark,
        lambda column: exact.round_half_even(col(column), 2),
        [0.125, 0.375],
        "double",
    ) == [0.12, 0.38]
