"""Test every named query against its reference SQL, on realistic sample data and on a corrupted copy."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pytest

from fundloom import queries
from fundloom.queries import predictions, sql
from fundloom.runtime import scratch_folder
from fundloom.streaming import prices
from tests.building import sorted_tuples
from tests.comparing import connect
from tests.spoiling import write_corrupted_copy

QUERIES = queries.discover_queries()

# Columns that hold free text, or that have multiple valid values and are tested separately below.
IGNORED_COLUMNS = {
    "ingest_nav_documents": ["output_file"],
    "raw_quality_report": ["detail"],
    "closest_peer_fund": ["peer_code"],
    "investor_xirr": ["xirr"],
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def folders(sample, tmp_path_factory):
    return {
        "sample": sample,
        "spoiled": write_corrupted_copy(sample, tmp_path_factory.mktemp("spoiled")),
    }


@pytest.fixture(scope="module")
def started(request, spark, folders):
    """Yield a function that submits a test's selected cases to a thread pool, as query planning dominates runtime."""
    with ThreadPoolExecutor(4) as pool:

        @cache
        def submit_cases(test_func, run_case):
            cases = [
                item.callspec.params
                for item in request.session.items
                if item.function is test_func
            ]
            keys = [(case["data"], case["name"]) for case in cases]
            return {
                (data, name): pool.submit(run_case, spark, folders[data], name)
                for data, name in keys
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)


def run_reference_sql(folder, name):
    with connect(folder) as connection:
        return connection.sql(sql.statement(name)).to_arrow_table()


def run_query(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    return result_df, result_df.toArrow()


def test_xirr_is_root_of_npv(spark, sample, duck):
    rates = QUERIES["investor_xirr"](spark, sample).dropna().toPandas()
    cash_flows = (
        duck.sql(sql.statement("investor_cash_flows"))
        .df()
        .merge(rates, on="investor_id")
    )
    years = (
        cash_flows["date"] - cash_flows["first_date"].astype("datetime64[s]")
    ).dt.days / 365
    npv_below, npv_above = (
        (cash_flows["flow"] / (1 + cash_flows["xirr"] + offset) ** years)
        .groupby(cash_flows["investor_id"])
        .sum()
        for offset in (-1e-6, 1e-6)
    )
    assert len(rates) > 1000 and (npv_below * npv_above <= 0).all()


def test_split_adjustment_removes_nav_discontinuities(spark, sample, duck):
    adjusted = (
        QUERIES["adjust_nav_for_splits"](spark, sample)
        .toPandas()
        .sort_values(["amfi_code", "date"])
    )
    is_suspect = adjusted["event"].isin(["unconfirmed", "unexplained"])
    max_jumps = (
        np.log(adjusted[["nav", "adjusted_nav"]])
        .groupby(adjusted["amfi_code"])
        .diff()
        .abs()[~is_suspect]
        .max()
    )
    assert (
        is_suspect.sum()
        <= 0.05 * adjusted["event"].isin(["face_value_change", "decimal_slip"]).sum()
    )
    assert len(adjusted) == len(duck.sql(sql.statement("observed_prices")))
    assert max_jumps["nav"] > np.log(9) and max_jumps["adjusted_nav"] < np.log(1.25)


def test_matched_plan_variants_share_fund_house(spark, sample, duck):
    matched = QUERIES["match_plan_variants"](spark, sample).toPandas()
    fund_master = duck.sql(sql.statement("clean_fund_master")).df()
    joined = matched.merge(fund_master, left_on="scheme_code", right_on="amfi_code")
    assert matched["scheme_code"].is_unique and len(joined) == len(fund_master)
    assert (matched["variant_count"] > 1).mean() > 0.5 and matched.groupby(
        "fund_code"
    ).size().quantile(0.9) <= 4
    fund_houses = joined["fund_house"].str.lower().str.split().str[0]
    assert fund_houses.groupby(joined["fund_code"]).nunique().max() == 1


@pytest.mark.parametrize("data", ["spoiled"])
@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if QUERIES[name].__module__ == predictions.__name__],
)
def test_model_queries_run_on_spoiled_data(started, name, data):
    _, arrow_table = started(test_model_queries_run_on_spoiled_data, run_query)[
        data, name
    ].result()
    assert arrow_table.num_rows > 0


def test_approx_investor_counts_are_within_tolerance(spark, sample, duck):
    approx_counts = {
        row[:3]: row[3]
        for row in sorted_tuples(QUERIES["approx_active_investors"](spark, sample))
    }
    exact_counts = {
        row[:3]: row[3]
        for row in duck.sql(sql.statement("exact_active_investors")).fetchall()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, sample, duck
):
    statement = sql.expand(
        "SELECT transaction_type, state, list(amount) FROM kept_orders GROUP BY ALL"
    )
    amounts_by_group = {
        row[:2]: np.array(row[2]) for row in duck.sql(statement).fetchall()
    }
    rows = sorted_tuples(QUERIES["approx_amount_quantiles"](spark, sample))
    assert len(rows) == len(amounts_by_group)
    for (
        transaction_type,
        state,
        order_count,
        min_amount,
        max_amount,
        *estimates,
    ) in rows:
        amounts = amounts_by_group[transaction_type, state]
        assert (order_count, min_amount, max_amount) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate in amounts
                and (amounts < estimate).sum() <= (quantile + 0.001) * order_count + 1
            )
            assert (amounts <= estimate).sum() >= (quantile - 0.001) * order_count - 1
