"""Tests for how partition size, shuffle volume and output size scale with job input."""

import re

import pyarrow.parquet as pq
import pytest

from fundloom import cleaning
from fundloom.analytics import adjustments, identity, summaries
from fundloom.dataset import FundData
from fundloom.models import recommendations
from fundloom.operators import partitions, timeseries
from fundloom.operators.columns import conform_to_schema, create_literal_df
from fundloom.operators.ranks import add_row_number
from fundloom.plans import order_load
from fundloom.plans.standard_dates import standardise_dates
from fundloom.plans.warehouse_load import write_cleaned
from fundloom.quality import keys, rejects
from fundloom.sources import raw
from fundloom.sources.csv import read_csv, write_csv
from fundloom.streaming.job import deduplicate_batch, with_duplicate_counts
from fundloom.warehouse.store import Build, Warehouse
from tests.building import (
    day,
    write_raw_tables,
    order,
    price_row,
    make_raw_df,
    sorted_tuples,
)


@pytest.fixture
def data(spark, tmp_path, monkeypatch):
    """Return a few synthetic prices and orders, with bytes per task lowered so that partitions outnumber cores."""
    prices = [
        price_row(1, day_offset, 10 + day_offset / 100)
        for day_offset in range(1, 500, 7)
    ]
    orders = [
        order(f"T{i}", 1 + 40 * i, investor=f"I{i % 2}", code=i % 3) for i in range(9)
    ]
    source_dir = write_raw_tables(
        tmp_path / "landed 100%", nav_history=prices, fund_transactions=orders
    )
    file_size = (tmp_path / "landed 100%" / "fund_transactions.parquet").stat().st_size
    monkeypatch.setattr(
        partitions,
        "_FILE_BYTES_PER_TASK",
        file_size // (spark.sparkContext.defaultParallelism + 9),
    )
    return FundData(spark, source_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_partition_count_scales_with_input_file_size(spark, data):
    assert (
        partitions.num_partitions_for(data.orders)
        > spark.sparkContext.defaultParallelism + 8
    )
    assert partitions.num_partitions_for(spark.range(1)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_recommendation_partition_count_scales_with_input(data, plan_of, monkeypatch):
    monkeypatch.setattr(recommendations, "materialize", lambda df: df)
    plan = plan_of(recommendations.recommend_funds(data.orders).answers)
    assert re.search(
        rf"investor_id#\d+, amfi_code#\d+L, {partitions.num_partitions_for(data.orders)}\), REPARTITION",
        plan,
    )


def test_cleaned_prices_and_warehouse_tables_are_compressed(spark, data, tmp_path):
    cleaned_df = Build(Warehouse(spark, str(tmp_path / "out"))).write(
        "prices", data.clean(raw.NAV_HISTORY)
    )
    write_cleaned(cleaned_df, raw.NAV_HISTORY, str(tmp_path / "out"))
    export_dir = tmp_path / "out" / "02_nav_history_clean.csv"
    assert sorted_tuples(
        conform_to_schema(read_csv(spark, str(export_dir)), cleaned_df.schema.toDDL())
    ) == sorted_tuples(cleaned_df)
    assert (
        sum(part.stat().st_size for part in export_dir.glob("part-*"))
        < 8 * cleaned_df.count()
    )
    largest_file = max(
        (tmp_path / "out").glob("build-*/prices/part-*"),
        key=lambda part: part.stat().st_size,
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"


def test_ledger_duplicate_prefilter_uses_few_bytes_per_row(
    spark, tmp_path, monkeypatch
):
    filter_sizes = []
    prefilter = order_load.maybe_having_key
    monkeypatch.setattr(
        order_load,
        "maybe_having_key",
        lambda *args: filter_sizes.append(args[-1]) or prefilter(*args),
    )
    ledger = order_load.OrderLedger(spark, str(tmp_path))
    for batch_id, order_ids in enumerate([range(10_000), range(9_000, 19_000)]):
        ledger.load(
            make_raw_df(
                spark,
                raw.FUND_TRANSACTIONS,
                [order(f"T{order_id}") for order_id in order_ids],
            ),
            batch_id,
        )
    assert sorted_tuples(ledger.log.read(), "duplicate_rows", "table_rows") == [
        (0, 10_000),
        (1_000, 19_000),
    ]
    assert 8 * max(filter_sizes) <= 2 * 10_000


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark, plan_of):
    orders_df = make_raw_df(
        spark,
        raw.FUND_TRANSACTIONS,
        [order("A"), order("B"), order("A"), order(" A", amount=5)],
    )
    duplicates_df = keys.duplicate_keys({raw.FUND_TRANSACTIONS: orders_df})
    assert re.search(
        r"(?s)Exchange hashpartitioning\(_key_transaction_id#\d+, .*LeftSemi",
        plan_of(duplicates_df),
    )
    assert sorted_tuples(duplicates_df) == [("fund_transactions", "A", 3, 2, 1, 4)]


def test_date_standardised_prices_and_orders_are_gzipped_and_round_trip(
    spark, data, tmp_path
):
    standardise_dates(spark, data.folder, str(tmp_path / "out"))
    assert {part.parent.stem for part in tmp_path.glob("out/*/part-*.csv.gz")} == {
        "02_nav_history",
        "08_transactions",
    }
    assert sorted_tuples(
        FundData(spark, str(tmp_path / "out")).prices
    ) == sorted_tuples(data.prices)


def test_add_row_number_partition_count_scales_with_input(spark, plan_of, monkeypatch):
    monkeypatch.setattr(partitions, "_ROWS_PER_TASK", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    numbered_df = add_row_number(
        spark.range(10 * num_partitions - 1).selectExpr("id div 3 AS fund", "id"),
        ["fund", "id"],
        "number",
    )
    assert f", {num_partitions}), REPARTITION_BY_NUM" in plan_of(numbered_df)
    assert sorted_tuples(numbered_df) == [
        (i // 3, i, i + 1) for i in range(10 * num_partitions - 1)
    ]


def test_price_adjustment_partitions_are_not_coalesced(data, plan_of):
    last_shuffle = re.search(
        "Exchange.*", plan_of(adjustments.adjusted_prices(data.prices, data.funds))
    )[0]
    assert re.search(r"\(amfi_code#\d+L, \d+\), REPARTITION_BY_NUM", last_shuffle)


def test_watchlist_prices_sort_only_latest_date_rows(spark, plan_of):
    rows = [
        price_row(1, 1, 10),
        price_row(1, 2, 11),
        price_row(1, 2, 12),
        price_row(1, "soon", 13),
        price_row(2, "soon", 14),
    ]
    history_df = summaries.parse_history(
        make_raw_df(spark, raw.NAV_HISTORY, [*rows, price_row(3, 1, 15)])
    )
    watchlist_df = create_literal_df(
        spark,
        [(1, "one"), (2, "two"), (4, "four")],
        "scheme_code int, scheme_key string",
    )
    latest_df = summaries.get_watchlist_prices(history_df, watchlist_df)
    assert "LeftSemi" in plan_of(latest_df).split("WindowGroupLimit")[-1]
    assert sorted_tuples(latest_df, "scheme_key", "date", "nav") == [
        ("one", day(2), 11.0),
        ("two", None, 14.0),
    ]


def test_rejects_are_listed_without_joining_every_raw_order(spark, tmp_path, plan_of):
    rows = [
        order("A", amount=0),
        order("A"),
        order("B"),
        order("A"),
        order("A", kind="?"),
    ]
    source_dir = write_raw_tables(tmp_path, fund_transactions=rows)
    rejected_df = rejects.rejected_orders(
        raw.read_raw(spark, source_dir, raw.FUND_TRANSACTIONS)
    )
    plan = plan_of(rejected_df)
    assert 0 <= plan.find("Union") < plan.find("Join")
    expected = [(1, "bad_amount", None), (4, "duplicate", 2), (5, "bad_type", None)]
    assert sorted_tuples(rejected_df, "row_no", "reasons", "kept_row_no") == expected


def test_orders_with_unique_ids_are_cleaned_without_shuffle(spark, tmp_path, plan_of):
    rows = [
        order("A", amount=0),
        order(" A", amount=5),
        order("B"),
        order("A"),
        order("C", kind="?"),
        order(None),
    ]
    fund_data = FundData(spark, write_raw_tables(tmp_path, fund_transactions=rows))
    cleaned_df = cleaning.ORDER_RULES.clean_in_bulk(
        fund_data.read(raw.FUND_TRANSACTIONS)
    )
    unique_ids_plan = plan_of(cleaned_df).split("FileScan")[0]
    assert (
        "LeftAnti" in unique_ids_plan
        and "Exchange" not in unique_ids_plan
        and "Sort" not in unique_ids_plan
    )
    assert cleaned_df.dtypes == fund_data.orders.dtypes and sorted_tuples(
        cleaned_df
    ) == sorted_tuples(fund_data.orders)
    assert sorted_tuples(cleaned_df, "transaction_id", "amount") == [
        ("A", 5.0),
        ("B", 100.0),
    ]


@pytest.mark.parametrize("within", [0, 7, 70])
def test_forward_asof_join_matches_within_tolerance_in_one_shuffle(
    spark, plan_of, monkeypatch, within
):
    monkeypatch.setattr(timeseries, "_ROWS_PER_LANE", 10)
    left_rows = [
        (code, day(day_offset))
        for code in (1, 2, 3)
        for day_offset in range(-40, 130, code**2)
    ]
    price_rows = [
        (code, day(day_offset + code), float(day_offset))
        for code in (1, 2)
        for day_offset in (0, 30, 31, 37, 120)
    ]
    left_df = create_literal_df(spark, left_rows, "code int, asked date")
    prices_df = create_literal_df(
        spark, price_rows, "code int, priced date, nav double"
    )
    joined_df = timeseries.asof_join_forward(
        left_df, prices_df, ["code"], "asked", "priced", within
    )
    assert plan_of(joined_df).count(
        "Exchange rangepartitioning"
    ) == 1 and "SortMergeJoin" not in plan_of(joined_df)

    def find_next_price(code, as_of_date):
        return next(
            (
                row[1:]
                for row in price_rows
                if row[0] == code and 0 <= (row[1] - as_of_date).days <= within
            ),
            (None, None),
        )

    assert sorted_tuples(joined_df) == [
        (*row, *find_next_price(*row)) for row in left_rows
    ]


def test_batch_deduplication_counts_and_sorts_only_duplicate_ids(
    spark, tmp_path, plan_of
):
    rows = [("resent", 1), ("once", 2), ("twice", 4), ("twice", 3), ("resent", 5)]
    input_df = create_literal_df(spark, rows, "id string, row_no bigint")
    with_duplicate_counts(input_df.filter("row_no > 1"), input_df, "id").write.parquet(
        str(tmp_path / "batch")
    )
    batch_df = spark.read.parquet(str(tmp_path / "batch"))
    assert sorted_tuples(batch_df.filter("row_no IS NULL"), "id", "times_seen") == [
        ("resent", 2),
        ("twice", 2),
    ]
    deduplicated_df = deduplicate_batch(batch_df, "id", "row_no", ["row_no"])
    assert "Sort" not in plan_of(deduplicated_df).split("FileScan")[0]
    assert sorted_tuples(deduplicated_df) == [("once", 2), ("twice", 3)]


def test_price_shuffle_excludes_descriptive_columns(spark, tmp_path, plan_of):
    attributes = [(" a ", None), (None, " a "), ("b", " "), (None, None)]
    rows = [
        price_row(1, day_offset, 10, scheme_name=name, fund_house=house)
        for day_offset, (name, house) in enumerate(attributes)
    ]
    rows += [
        price_row(1, 1, 11, scheme_name="resent"),
        price_row(1, 4, 0, scheme_name="invalid"),
        price_row(2, 0, 10),
    ]
    cleaned_df = FundData(spark, write_raw_tables(tmp_path, nav_history=rows)).clean(
        raw.NAV_HISTORY
    )
    sort_projection = re.search(
        r"(?s)WindowGroupLimit[^\n]*Partial.*?(Project [^\n]*)", plan_of(cleaned_df)
    )[1]
    assert "scheme_name" not in sort_projection
    assert sorted_tuples(
        cleaned_df, "amfi_code", "date", "scheme_name", "fund_house"
    ) == [
        *[
            (1, day(0), "a", "a"),
            (1, day(1), "a", "a"),
            (1, day(2), "b", ""),
            (1, day(3), "b", ""),
        ],
        (2, day(0), None, None),
    ]


def test_partitioned_csv_writes_one_file_per_fund(spark, tmp_path):
    for num_funds in (5, 3):
        write_csv(
            spark.range(num_funds).selectExpr("id AS fund", "id AS nav"),
            str(tmp_path / "out"),
            folder_per="fund",
        )
    assert [
        len(list(partition_dir.iterdir()))
        for partition_dir in tmp_path.glob("out/fund=*")
    ] == [1, 1, 1]
    assert sorted_tuples(read_csv(spark, str(tmp_path / "out" / "fund=2"))) == [("2",)]


def test_attribute_history_partition_count_scales_with_input(data, plan_of):
    history_df = data.read(raw.NAV_HISTORY)
    last_shuffle = re.search(
        "Exchange.*",
        plan_of(
            identity.build_attribute_history(
                cleaning.get_prices_with_attributes(history_df)
            )
        ),
    )[0]
    assert (
        f", {partitions.num_partitions_for(history_df)}), REPARTITION_BY_NUM"
        in last_shuffle
    )
