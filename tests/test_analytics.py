"""Tests for analytics, using hand-written edge cases and brute-force references for non-trivial algorithms."""

import math
import random
import statistics
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import isnotnull

from fundloom import cleaning
from fundloom.analytics import adjustments, baskets, identity, peers, variants
from fundloom.operators.columns import create_literal_df
from fundloom.sources import raw
from tests.building import (
    day,
    fund,
    make_funds_df,
    order,
    make_orders_df,
    make_prices_df,
    make_raw_df,
    sorted_tuples,
)


def make_monthly_returns_df(spark, series):
    rows = [
        (code, date(2020 + m // 12, m % 12 + 1, 1), value)
        for code in series
        for m, value in series[code].items()
    ]
    return create_literal_df(
        spark, rows, "amfi_code bigint, month date, return_percent double"
    )


@pytest.mark.parametrize("block_size", [2, 4096])
def test_closest_peers_match_brute_force(spark, block_size):
    rng = random.Random(5)
    series = {
        code: {m: rng.gauss(0, 1) for m in rng.sample(range(24), rng.randrange(11, 24))}
        for code in range(20)
    }
    series[20] = dict.fromkeys(range(24), 0.1)
    series[21] = dict.fromkeys(range(24), 0.1) | {m: 9900.0 + m for m in range(30, 60)}
    series[22] = {m: 0.5 + rng.random() / 10**4 for m in range(24)} | {
        m: 9900.0 + m for m in range(60, 90)
    }
    series[23] = {m: rng.random() for m in range(100, 112)}
    funds_df = make_funds_df(
        spark,
        [
            fund(code, fund_house=f"House {code % 3}", scheme_category="Gold")
            for code in series
        ],
    )

    actual = sorted_tuples(
        peers.closest_peers(
            make_monthly_returns_df(spark, series), funds_df, block_size=block_size
        )
    )
    assert [row[0] for row in actual] == [
        code for code in series if len(series[code]) >= 12
    ]
    for code, candidate_count, correlation, peer in actual:
        correlations = {}
        for candidate in series:
            common_months = sorted(series[code].keys() & series[candidate].keys())
            x, y = (
                [series[fund_code][m] for m in common_months]
                for fund_code in (code, candidate)
            )
            if (
                code % 3 != candidate % 3
                and len(x) >= 12
                and len(set(x)) > 1
                and len(set(y)) > 1
            ):
                correlations[candidate] = statistics.correlation(x, y)
        max_correlation = pytest.approx(
            max(correlations.values(), default=None), abs=1e-10
        )
        assert (candidate_count, correlation, correlations.get(peer, peer)) == (
            len(correlations),
            max_correlation,
            max_correlation,
        )


def test_tied_returns_share_rank_including_negative_zero(spark):
    rows = list(enumerate([-0.0, 0.0, 5.0, -1.0, None, 9.0]))
    trailing_returns_df = create_literal_df(
        spark, rows, "scheme_code bigint, one_year_return_percent double"
    )
    funds_df = make_funds_df(
        spark,
        [fund(code, scheme_category="Gold" if code < 5 else None) for code, _ in rows],
    )
    assert [
        row[3:]
        for row in sorted_tuples(peers.category_ranks(trailing_returns_df, funds_df))
    ] == [
        (4, 2, 2, 0.0),
        (4, 2, 2, 0.0),
        (4, 1, 1, 0.0),
        (4, 4, 4, 0.0),
    ]


def test_beta_is_null_for_constant_series(spark):
    series = {
        code: {m: slope * m + 1.0 for m in range(12)}
        for code, slope in ((1, 0), (2, 1), (3, 3), (4, 0))
    }
    funds_df = make_funds_df(
        spark,
        [fund(code, scheme_category="Gold" if code < 4 else "Cash") for code in series],
    )
    regression_stats = [
        row[3:]
        for row in sorted_tuples(
            peers.category_beta(make_monthly_returns_df(spark, series), funds_df)
        )
    ]
    assert regression_stats == [
        (None, None, None),
        (1.0, 0.0, 1.0),
        (3.0, -2.0, 1.0),
        (None, None, None),
    ]


def test_co_purchase_counts_are_exact_with_pooled_accounts(spark):
    rng = random.Random(7)
    purchases = {
        f"pool {n}": rng.sample(range(30), rng.randrange(8, 30)) for n in range(7)
    }
    purchases |= {
        f"person {n}": rng.sample(range(12), rng.randrange(1, 4)) for n in range(60)
    }
    rows = [
        order(f"{investor} {code} {n}", investor=investor, code=code)
        for investor in purchases
        for code in purchases[investor]
        for n in (1, 2)
    ]
    buyer_counts = Counter(code for codes in purchases.values() for code in codes)
    pair_counts = Counter(
        pair for codes in purchases.values() for pair in combinations(sorted(codes), 2)
    )
    orders_df = make_orders_df(
        spark, [*rows, order("sale", kind="SELL", investor="only sells")]
    )
    assert sorted_tuples(baskets.find_co_purchased_funds(orders_df, wide_basket=4)) == [
        (
            a,
            b,
            n,
            buyer_counts[a],
            buyer_counts[b],
            n * len(purchases) / (buyer_counts[a] * buyer_counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= 5
    ]


def test_lineages_link_on_either_isin_column_and_ignore_placeholders(spark):
    # Synthetic ISINs.
    isin_a, isin_b = "ZZ0000000001", "ZZ0000000002"
    isin_rows = [
        (5, isin_a, None),
        (3, isin_b, f" {isin_a}"),
        (4, "-", None),
        (4, None, isin_b),
        (8, "-", isin_a.lower()),
        (None, isin_a, None),
    ]
    master_rows = [
        fund(code, isin_growth=growth, isin_div_reinvestment=reinvestment)
        for code, growth, reinvestment in isin_rows
    ]
    lineages_df = identity.build_lineages(
        make_raw_df(spark, raw.FUND_MASTER, master_rows)
    )
    assert sorted_tuples(lineages_df) == [(3, 3, 3), (4, 3, 3), (5, 3, 3), (8, 8, 1)]


def test_plans_and_renamed_schemes_resolve_to_one_fund(spark):
    master_rows = [
        (1, "Alder Giants Fund - Direct Plan - Growth"),
        (2, "ALDER GIANTS FUND (Regular) Payout"),
        (6, "NA"),
        (7, ""),
    ]
    feed_rows = [
        (2, "Alder Titans Fund-Regular-Payout"),
        (3, "Alder Titans Portfolio - Direct - Payout"),
        (None, "Alder Giants"),
    ]
    feed_rows += [
        (4, "Alder Term Fund Series 1 - Growth"),
        (5, "Alder Term Fund Series 2 - Growth"),
    ]
    schema = "scheme_code bigint, scheme_name string"
    matched_df = variants.match_variants(
        {
            "master": create_literal_df(spark, master_rows, schema),
            "feed": create_literal_df(spark, feed_rows, schema),
        }
    )
    assert sorted_tuples(matched_df.drop("scheme_name")) == [
        (1, 1, "Alder Giants Fund", "direct", "growth", 3, "master"),
        (2, 1, "Alder Giants Fund", "regular", "payout", 3, "feed,master"),
        (3, 1, "Alder Giants Fund", "direct", "payout", 3, "feed"),
        (4, 4, "Alder Term Fund Series 1", None, "growth", 1, "feed"),
        (5, 5, "Alder Term Fund Series 2", None, "growth", 1, "feed"),
        (6, 6, None, None, None, 1, "master"),
        (7, 7, None, None, None, 1, "master"),
    ]


def test_detects_quarterly_payouts_individually_masked_by_noise(spark):
    rng = random.Random(9)
    navs = {1: 10.0, 2: 10.0}
    prices = []
    for n in range(1100):
        market_return = rng.gauss(0, 0.01)
        navs[1] *= math.exp(market_return)
        navs[2] *= math.exp(market_return + rng.gauss(0, 0.004)) * (
            0.988 if n % 91 == 30 else 1
        )
        prices += [(code, day(n), nav) for code, nav in navs.items()]
    names = {1: "Alder Fund - Growth", 2: "Birch Fund - Payout"}
    funds_df = make_funds_df(
        spark,
        [
            fund(code, scheme_name=name, scheme_category="Equity")
            for code, name in names.items()
        ],
    )
    events_df = adjustments.adjusted_prices(
        make_prices_df(spark, prices), funds_df
    ).filter(isnotnull("event"))
    assert sorted_tuples(events_df, "amfi_code", "date", "event") == [
        (2, day(n), "payout") for n in range(30, 1100, 91)
    ]


def test_adjusted_prices_recover_undistorted_series(spark):
    rng, true_navs = random.Random(8), [10.0]
    for n in range(1, 120):
        true_navs.append(
            true_navs[-1] * (0.85 if n == 100 else math.exp(rng.gauss(0, 0.01)))
        )
    distortions = {
        1: lambda n: 1,
        2: lambda n: 0.988 ** (n // 40),
        3: lambda n: (100 if n >= 50 else 1) * (10 if n == 20 else 1),
        4: lambda n: 0.1 if n in (0, 119) else 1,
    }
    prices = [
        (code, day(n), nav * distort(n))
        for code, distort in distortions.items()
        for n, nav in enumerate(true_navs)
    ]
    funds_df = make_funds_df(
        spark,
        [
            fund(1, scheme_name="Alder Fund - Growth"),
            fund(2, scheme_name="Alder Fund - Payout"),
        ],
    )
    adjusted_df = adjustments.adjusted_prices(
        make_prices_df(spark, [*prices, (5, day(0), 3.0)]), funds_df
    )

    assert sorted_tuples(
        adjusted_df.filter(isnotnull("event")), "amfi_code", "date", "event"
    ) == [
        (2, day(40), "payout"),
        (2, day(80), "payout"),
        (3, day(20), "decimal_slip"),
        (3, day(50), "face_value_change"),
        (4, day(0), "decimal_slip"),
        (4, day(119), "unconfirmed"),
    ]
    expected = [
        nav * distort(118) for distort in distortions.values() for nav in true_navs
    ] + [3.0]
    expected[-2] *= 0.1
    assert [
        row[2]
        for row in sorted_tuples(adjusted_df, "amfi_code", "date", "adjusted_nav")
    ] == pytest.approx(expected)


def test_adjusts_splits_of_any_ratio_but_not_price_crashes(spark):
    true_navs = [100 * math.exp(0.006 * (n % 2)) for n in range(40)]
    price_ratios = {
        1: 1 / 3,
        2: 1 / 4,
        3: 1 / 20,
        4: 0.52,
        5: 0.9 / 3,
        6: 0.9,
        7: 0.8,
        8: 0.95,
    }
    prices = [
        (code, day(2 * n), nav * ratio ** (n >= 20))
        for code, ratio in price_ratios.items()
        for n, nav in enumerate(true_navs)
    ]
    funds_df = make_funds_df(
        spark, [fund(code, scheme_name="Alder Giants Fund - Growth") for code in (5, 6)]
    )
    action_rows = [
        {
            "scheme_code": 7,
            "action_type": " face value",
            "old_face_value": "0",
            "new_face_value": "1",
        },
        {
            "scheme_code": 7,
            "action_type": "FACE VALUE",
            "old_face_value": "10",
            "new_face_value": "8",
        },
        {
            "scheme_code": 7,
            "action_type": "FACE VALUE",
            "old_face_value": "10",
            "new_face_value": "9",
        },
        {"scheme_code": 8, "action_type": "Payout", "payout_per_unit": "5"},
    ]
    actions_df = make_raw_df(
        spark,
        raw.FUND_ACTIONS,
        [{**action, "ex_date": str(day(39))} for action in action_rows],
    )
    adjusted_df = adjustments.adjusted_prices(
        make_prices_df(spark, prices),
        funds_df,
        cleaning.clean_corporate_actions(actions_df),
    )
    rows = sorted_tuples(
        adjusted_df, "amfi_code", "date", "event", "is_declared", "adjustment_factor"
    )
    assert [
        (code, *rest[:2])
        for code, price_date, *rest in rows
        if rest[0] and price_date == day(40)
    ] == [
        *[(code, "face_value_change", False) for code in (1, 2, 3)],
        *[(4, "unexplained", False), (5, "face_value_change", False)],
        *[(7, "face_value_change", True), (8, "payout", True)],
    ]
    factors = [row[-1] for row in rows if row[1] == day(0)]
    assert factors == pytest.approx([1 / 3, 1 / 4, 1 / 20, 1, 1 / 3, 1, 0.8, 0.95])


def test_variant_matching_has_no_false_positives_or_negatives_on_labelled_names(spark):
    name_groups = [
        [
            "Alpha Dividend Yield - Direct Plan - Growth",
            "Alpha Dividend Yield Fund (Regular) Payout",
        ],
        [
            "Alpha Growth Opportunities - Regular Plan - IDCW",
            "ALPHA-GROWTH-OPPORTUNITIES-FUND-Direct-Growth (revised)",
        ],
        ["Alpha Opportunities Fund - Growth Option - Direct Plan"],
        [
            "Alpha Regular Savings Plan - Growth",
            "Alpha Regular Savings Plan - Direct - Quarterly IDCW",
        ],
        [
            "Alpha Savings Fund - Growth",
            "Alpha Savings Fund - Monthly IDCW",
            "Alpha Savings Fund - Daily Dividend",
        ],
        [
            "Alpha Fixed Term Fund (Series 1) - Growth",
            "Alpha Fixed Term Fund Series 1 Regular Plan Payout",
        ],
        ["Alpha Fixed Term Fund (Series 2) - Growth"],
        *(
            ["Beta\nLiquid Fund", "Beta Liquid Fund  - DIRECT - IDCW"],
            ["Beta\nGilt Fund"],
        ),
        *(
            ["Alpha - Growth"],
            ["Alpha - Dividend"],
            ["Gamma Union - Growth"],
            ["Gamma Union - Dividend"],
        ),
    ]
    labelled_names = [
        (label, name, None) for label, names in enumerate(name_groups) for name in names
    ]
    labelled_names += [
        (20, "Beta Old Fund - Growth", "ZZF000000001"),
        (20, "Beta New Fund - Growth", "ZZF000000001"),
    ]
    labelled_names += [(21, "Delta Heir Fund - Growth", "ZZF000000001")]
    labelled_names += [(22, "Beta One Fund", "-"), (23, "Beta Two Fund", "-")]
    rows = [
        (code, name, isin, "Gamma Union Mutual Fund")
        for code, (_, name, isin) in enumerate(labelled_names)
    ]
    master_df = create_literal_df(
        spark,
        rows,
        "scheme_code bigint, scheme_name string, isin_growth string, fund_house string",
    )
    labels = [label for label, *_ in labelled_names]
    matches = sorted_tuples(
        variants.match_variants({"master": master_df}), "scheme_code", "fund_code"
    )
    assert matches == [(code, labels.index(label)) for code, label in enumerate(labels)]
