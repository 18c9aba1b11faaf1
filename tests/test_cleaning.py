"""Tests for the cleaning rules, using deliberately invalid and duplicate rows."""

from datetime import date

from pyspark.sql.functions import lit

from fundloom import cleaning
from fundloom.quality.rejects import rejected_orders
from fundloom.sources import raw
from tests.building import day, fund, order, price_row, make_raw_df, sorted_tuples


def clean(spark, table, rows):
    rows = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return cleaning.drop_landing_columns(
        cleaning.CLEANERS[table](make_raw_df(spark, table, rows))
    )


def test_fund_deduplication_keeps_lowest_row_no_without_coalescing(spark):
    rows = [
        fund(1, scheme_category="Debt", row_no=9),
        fund(1, scheme_name=" A\t", row_no=2),
        fund(None),
    ]
    funds_df = clean(spark, raw.FUND_MASTER, rows)
    assert sorted_tuples(
        funds_df, "amfi_code", "scheme_name", "scheme_category", "risk_grade"
    ) == [(1, "A", None, "Not Available")]


def test_clean_funds_preserves_existing_risk_grade(spark):
    master_df = make_raw_df(
        spark, raw.FUND_MASTER, [fund(1, scheme_category="Equity")]
    ).withColumn("risk_grade", lit("Low "))
    assert sorted_tuples(cleaning.clean_funds(master_df), "risk_grade") == [("Low",)]


def test_prices_are_forward_filled_only_between_valid_rows(spark):
    rows = [
        price_row(1, 4, 0),
        price_row(1, 5, 10),
        price_row(1, 5, 11, fund_house="Loser"),
        price_row(1, 7, 0, fund_house="Invalid"),
        price_row(1, 8, 12, scheme_name="Late name"),
        price_row(1, 9, "N.A."),
        price_row(2, 1, 5),
        price_row(None, 1, 5),
    ]
    columns = "amfi_code", "date", "nav", "nav_filled_flag", "scheme_name", "fund_house"
    assert sorted_tuples(clean(spark, raw.NAV_HISTORY, rows), *columns) == [
        (1, day(5), 10.0, False, "Late name", None),
        (1, day(6), 10.0, True, "Late name", None),
        (1, day(7), 10.0, True, "Late name", None),
        (1, day(8), 12.0, False, "Late name", None),
        (2, day(1), 5.0, False, None, None),
    ]


def test_unknown_price_columns_are_not_forward_filled(spark):
    history_df = make_raw_df(
        spark, raw.NAV_HISTORY, [price_row(1, 1, 1), price_row(1, 3, 1)]
    ).withColumn("note", lit("seen"))
    assert [
        note
        for _, note in sorted_tuples(
            cleaning.clean_price_history(history_df), "date", "note"
        )
    ] == ["seen", None, "seen"]


def test_keeps_first_valid_order_per_id_and_reports_reject_reasons(spark):
    rows = [
        order("T", amount=-5),
        order(" T ", amount=20),
        order("T", amount=30),
        order("t", amount=40),
        order(" ", amount=50, investor=" "),
        order(
            "NA", when="soon", amount="1,250", kind="SWITCH", investor=None, code=None
        ),
    ]
    valid_rows = sorted_tuples(
        clean(spark, raw.FUND_TRANSACTIONS, rows), "transaction_id", "amount"
    )
    assert valid_rows == [("", 50.0), ("T", 20.0), ("t", 40.0)]
    rejected_df = rejected_orders(make_raw_df(spark, raw.FUND_TRANSACTIONS, rows))
    assert sorted_tuples(
        rejected_df, "row_no", "reasons", "kept_row_no", "raw_cells.amount"
    ) == [
        (1, "bad_amount", None, "-5"),
        (3, "duplicate", 2, "30"),
        (
            6,
            "missing_id,missing_investor,missing_code,bad_type,bad_date,bad_amount",
            None,
            "1,250",
        ),
    ]


def test_unkeyed_tables_deduplicate_on_all_columns(spark):
    rows = [
        ("A", "12.5", "2024-06"),
        (" A", "12.50", "2024-06"),
        ("A", "13", "2024-06"),
        ("A", "0", "2024-07"),
    ]
    assert sorted_tuples(clean(spark, raw.HOUSE_AUM, rows * 2)) == [
        ("A", 12.5, date(2024, 6, 1)),
        ("A", 13.0, date(2024, 6, 1)),
    ]


def test_folio_counts_are_truncated_before_validation(spark):
    rows = [
        (1, None, None, count, "2024-06") for count in ("12.0", "12.7", "0.9", "1e30")
    ]
    assert sorted_tuples(clean(spark, raw.FOLIO_COUNTS, rows), "folio_count") == [(12,)]


def test_flows_may_be_missing_or_negative(spark):
    rows = [("Gold", "2024-06", "-1", "n.a.", "7"), (None, "2024-06", "1", "1", "0")]
    assert sorted_tuples(clean(spark, raw.CATEGORY_INFLOWS, rows)) == [
        ("Gold", date(2024, 6, 1), -1.0, None, 7.0)
    ]


def test_performance_without_expense_column_is_flagged(spark, tmp_path):
    header = ",".join(
        name for name in raw.SCHEME_PERFORMANCE.columns if name != "expense_ratio"
    )
    (tmp_path / "07_scheme_performance.csv").write_text(f"{header}\n1,2,1,,,1000.5\n")
    cleaned_df = cleaning.clean_performance(
        raw.read_raw(spark, str(tmp_path), raw.SCHEME_PERFORMANCE)
    )
    assert sorted_tuples(
        cleaned_df, "expense_ratio", "expense_ratio_anomaly_flag", "return_anomaly_flag"
    ) == [(None, True, True)]
