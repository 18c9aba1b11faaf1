"""Tests that compare generic operators with brute-force results on skewed inputs."""

import random
import statistics
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, struct

from fundloom.operators import joins, ranks, timeseries
from fundloom.operators.columns import create_literal_df, union_by_name
from fundloom.operators.components import connected_components, components_by_shared_key
from fundloom.operators.constraints import Constraints, ForeignKey
from fundloom.operators.dedup import keep_first
from fundloom.operators.tiles import group_by_tile, generate_tile_pairs
from tests.building import day, sorted_tuples


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs span several tasks, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed():
    rng = random.Random(2)
    return [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), index, rng.randrange(20) / 2)
        for index in range(400)
    ]


def test_keep_first_returns_entire_first_row(spark):
    df = create_literal_df(
        spark,
        [(1, 3, "c"), (1, 1, None), (None, 9, "y"), (None, 8, "x")],
        "k int, n int, v string",
    )
    assert sorted_tuples(keep_first(df, ["k"], ["n"])) == [(None, 8, "x"), (1, 1, None)]


def test_joins_are_null_safe(spark):
    df = create_literal_df(spark, [(1,), (2,), (None,)], "k int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "k int, v string"
    )
    assert sorted_tuples(joins.skew_safe_join(df, lookup_df, ["k"])) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]
    assert sorted_tuples(joins.semi_join(df, lookup_df, ["k"])) == [(None,), (1,)]
    assert sorted_tuples(joins.anti_join(df, lookup_df, ["k"])) == [(2,)]


def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 40)
    assert 500 <= joins.maybe_having_key(df, keys_df, ["id"]).count() < 510
    assert (
        joins.maybe_having_key(df, keys_df, ["id"], words=3)
        .filter("id % 40 = 0")
        .count()
        == 500
    )
    subsets = (
        prefilter(df, keys_df, ["id"], words=30)
        for prefilter in (joins.maybe_having_key, joins.surely_lacking_key)
    )
    assert sorted(
        row for subset in subsets for row in sorted_tuples(subset)
    ) == sorted_tuples(df)


def test_connected_components_when_edges_exceed_task_limit(spark):
    edges_df = (
        spark.range(300)
        .filter("id % 100 != 99")
        .selectExpr("id * 7 % 300", "(id + 1) * 7 % 300")
    )
    actual = dict(sorted_tuples(connected_components(edges_df, edges_per_task=40)))
    roots = {
        step * 7 % 300: min(n * 7 % 300 for n in range(300) if n // 100 == step // 100)
        for step in range(300)
    }
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_union_matches_columns_by_name(spark):
    dfs = [
        create_literal_df(spark, [(1, 2)], schema)
        for schema in ("a int, b int", "b int, a int", "a int, c int")
    ]
    assert sorted_tuples(union_by_name(dfs)) == [
        (1, None, 2),
        (1, 2, None),
        (2, 1, None),
    ]


def test_exclusive_prefix_sum_accumulates_across_partitions(spark, skewed):
    expected, running_totals = {}, defaultdict(float)
    for key, index, value in reversed(skewed):
        expected[index] = running_totals[key]
        running_totals[key] += value
    df = create_literal_df(spark, skewed, "k string, n int, v double")
    assert (
        dict(
            sorted_tuples(
                ranks.add_exclusive_prefix_sum(df, ["k"], [desc("n")], col("v"), "sum"),
                "n",
                "sum",
            )
        )
        == expected
    )


def test_row_numbers_are_consecutive_and_ordered(spark, skewed):
    numbered_df = ranks.add_row_number(
        create_literal_df(spark, skewed, "k string, n int, v double"), ["v", "n"], "id"
    )
    assert [row[2] for row in sorted_tuples(numbered_df, "v", "n", "id")] == list(
        range(1, len(skewed) + 1)
    )


def test_ranks_and_medians_are_exact(spark, skewed):
    skewed += [
        ("pair", 0, 0.1),
        ("pair", 0, 0.4),
        ("single", 0, 7.0),
        ("single", 0, None),
    ]
    groups = defaultdict(list)
    for key, _, value in skewed:
        groups[key] += [] if value is None else [value]
    ranked_df = ranks.rank_values(
        create_literal_df(spark, skewed, "k string, n int, v double"), ["k"], "v"
    )
    for key, value, num_greater, group_size in sorted_tuples(
        ranked_df, "k", "v", "above", "peers"
    ):
        assert (num_greater, group_size) == (
            sum(other > value for other in groups[key]),
            len(groups[key]),
        )
    medians = dict(
        sorted_tuples(ranks.median_of_ranked(ranked_df, ["k"], "v", "median"))
    )
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_nulls_fill_forward_then_backward(spark):
    rows = [
        (1, day(n), value) for n, value in enumerate([None, "a", None, "", None], 1)
    ] + [(2, day(1), None)]
    filled_df = timeseries.fill_nulls(
        create_literal_df(spark, rows, "k int, d date, v string"), ["k"], "d", ["v"]
    )
    assert [row[2] for row in sorted_tuples(filled_df)] == ["a", "a", "a", "", "", None]


def test_fills_missing_days_and_months_within_each_series(spark):
    df = create_literal_df(
        spark,
        [(1, day(1), 5), (1, day(61), 7), (2, day(32), 9)],
        "k int, d date, v int",
    )
    expected = [(1, day(n), 5, n > 1) for n in range(1, 61)] + [
        (1, day(61), 7, False),
        (2, day(32), 9, False),
    ]
    assert (
        sorted_tuples(timeseries.forward_fill_days(df, ["k"], "d", "filled"))
        == expected
    )
    assert sorted_tuples(
        timeseries.fill_missing_months(df, ["k"], "d", ["v"]), "k", "v"
    ) == [(1, 0), (1, 5), (1, 7), (2, 9)]


def test_forward_asof_join_matches_linear_search(spark):
    series = [(1, day(n), n) for n in (5, 6, 20, 400)] + [(2, day(10), 10)]
    lookups = [
        (key, day(n))
        for key in (1, 2, 3)
        for n in (-900, 4, 5, 6, 7, 7, 10, 11, 20, 21, 400, 401)
    ]
    left_df = create_literal_df(spark, lookups, "k int, d date")
    right_df = create_literal_df(spark, series, "k int, at date, v int")
    for key, lookup_date, *actual in (
        joined := sorted_tuples(
            timeseries.asof_join_forward(left_df, right_df, ["k"], "d", "at")
        )
    ):
        assert actual == next(
            ([at, v] for k, at, v in series if k == key and at >= lookup_date),
            [None, None],
        )
    assert len(joined) == len(lookups)


def test_sessionize_groups_overlapping_nested_and_identical_spans(spark):
    spans_df = create_literal_df(
        spark,
        [(0, *span) for span in [(1, 9), (2, 3), (12, 12), (16, 16), (16, 16)]],
        "k int, a int, b int",
    )
    sessions_df = timeseries.sessionize_spans(
        spans_df, ["k"], col("a"), col("b"), max_gap=3
    )
    assert sorted_tuples(sessions_df, "a", "run_no") == [
        (1, 1),
        (2, 1),
        (12, 1),
        (16, 2),
        (16, 2),
    ]


def test_tiles_are_bounded_and_pair_members_exactly_once(spark):
    groups = {"big": range(60), "small": range(100, 103), "single": [200]}
    rows = [
        (name, member, len(members))
        for name, members in groups.items()
        for member in members
    ]
    tiles = group_by_tile(
        create_literal_df(spark, rows, "g string, m int, size int"),
        "g",
        "m",
        "size",
        block_size=5,
    )
    assert max(row["count"] for row in tiles.count().collect()) <= 20
    pairs = [
        tuple(sorted(pair))
        for pair in sorted_tuples(
            generate_tile_pairs(tiles, "m", struct("m")), "one.m", "other.m"
        )
    ]
    assert sorted(pairs) == sorted(
        pair for members in groups.values() for pair in combinations(members, 2)
    )


def test_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(3).sample(range(-150, 150), 300)
    links = [
        (node, f"chain {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "hub") for node in range(1000, 1200)]
    links += [(2000, "alone"), (2001, None), (2002, None), (None, "hub")]
    components_df = components_by_shared_key(
        create_literal_df(spark, links * 2, "node bigint, link string"),
        "node",
        "link",
        "root",
    )
    expected = {node: -150 for node in range(-149, 150)} | {
        node: 1000 for node in range(1001, 1200)
    }
    assert sorted_tuples(components_df) == sorted(expected.items())


def test_constraints_report_all_violations(spark):
    constraints = Constraints(
        ["id"], {"positive": "v > 0"}, {"unknown": ForeignKey("ref", "parents", "key")}
    )
    rows = [(1, 1, 7), (2, None, None), (3, -1, 8), (4, 1, 7), (4, 0, 7)]
    child_df = create_literal_df(spark, rows, "id int, v int, ref int")
    parent_df = create_literal_df(spark, [(7,), (7,)], "key int")
    assert sorted_tuples(
        constraints.offenders(child_df, {"parents": parent_df}), "id", "broken_rules"
    ) == [
        (3, ["positive", "unknown"]),
        (4, ["duplicate_key"]),
        (4, ["duplicate_key", "positive"]),
    ]
