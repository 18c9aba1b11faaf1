"""Tests for effective-dated URL blocklists and allowlists. All URLs are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

from fundloom.llm.url_lists import apply_url_lists, build_validity_intervals
from fundloom.operators.columns import create_literal_df
from tests.building import sorted_tuples
from tests.llm.corpora import with_conflicting_columns

ENTRY_SCHEMA = """list_name string, verdict string, pattern string, action string,
    effective_at timestamp, expires_at timestamp"""


def hour(number):
    return (
        None
        if number is None
        else datetime(1969, 12, 30, tzinfo=UTC) + timedelta(hours=number)
    )


def evaluate_captures(spark, captures, entries):
    """Apply the list entries to (url, hour) captures and return a Counter of (url, hour, kept, list_name)."""
    capture_rows = [(url, fetch_hour, hour(fetch_hour)) for url, fetch_hour in captures]
    captures = create_literal_df(
        spark, capture_rows, "url string, hour int, fetched_at timestamp"
    )
    entries = create_literal_df(
        spark, [(*entry[:4], *map(hour, entry[4:])) for entry in entries], ENTRY_SCHEMA
    )
    verdicts_df = apply_url_lists(
        with_conflicting_columns(captures),
        build_validity_intervals(with_conflicting_columns(entries)),
    )
    return Counter(sorted_tuples(verdicts_df, "url", "hour", "kept", "list_name"))


def test_applies_entries_active_at_fetch_time(spark):
    entries = [
        *[("spam", "block", "Bad.example", "add", 10, None)] * 2,
        ("spam", "block", "https://bad.example./", "remove", 100, None),
        ("spam", "block", "bad.example", "add", 200, 210),
        ("appeals", "allow", "bad.example/docs", "add", 20, None),
        ("spam", "block", "tie.example", "add", 0, None),
        ("spam", "block", "tie.example", "remove", 0, None),
        (None, "block", "both.example", "add", 0, None),
        ("appeals", "allow", "both.example", "add", 0, None),
        *[
            ("odd", "block", None, "add", 0, None),
            ("odd", "block", "/x", "add", 0, None),
        ],
        *[
            ("odd", "block", "example", "add", None, None),
            ("odd", None, "example", "add", 0, None),
        ],
        ("odd", "block", "example", None, 0, None),
    ]
    cases = [
        *[
            ("http://bad.example/", fetch_hour, True, None)
            for fetch_hour in (9, 100, 199, 210, None)
        ],
        *[
            ("http://bad.example/", fetch_hour, False, "spam")
            for fetch_hour in (10, 10, 99, 200, 209)
        ],
        ("HTTPS://guest@a.b.BAD.example.:8080?x=/docs#/docs", 50, False, "spam"),
        ("bad.example/" + "deep/" * 50_000, 50, False, "spam"),
        ("http://bad.example/docs/a", 15, False, "spam"),
        ("http://bad.example/docsy", 50, False, "spam"),
        ("http://www.bad.example//%64ocs/a", 50, True, "appeals"),
        ("http://bad.example/docs/%2e%2e/a", 50, False, "spam"),
        ("http://bad.example/../a/../docs/./b", 50, True, "appeals"),
        ("http://bad.example/%zz", 50, False, "spam"),
        ("http://both.example", 50, False, None),
        *[
            (url, 50, True, None)
            for url in (
                "http://notbad.example",
                "http://bad.example@ok.example",
                "tie.example",
            )
        ],
        *[
            (url, 50, True, None)
            for url in (None, "", "http:///x", "http://[::1]/", "?")
        ],
    ]
    assert evaluate_captures(spark, [case[:2] for case in cases], entries) == Counter(
        cases
    )


def test_handles_empty_captures_or_entries(spark):
    assert evaluate_captures(spark, [("a.example", 1)], []) == {
        ("a.example", 1, True, None): 1
    }
    assert (
        evaluate_captures(spark, [], [("spam", "block", "a.example", "add", 0, None)])
        == {}
    )


def test_verdicts_match_point_in_time_replay(spark):
    rng = random.Random(0)
    hosts = ["example", "a.example", "b.a.example", "c.example"]
    paths = ["/", "/x/", "/x/y/", "/z/"]
    lists = [("spam", "block"), ("malware", "block"), ("appeals", "allow")]
    entries = []
    for effective_hour in sorted(rng.sample(range(400), 90)):
        pattern, expiry = rng.choice(hosts) + rng.choice(paths), rng.choice(
            [None, effective_hour + rng.randrange(60)]
        )
        entries.append(
            (
                *rng.choice(lists),
                pattern,
                rng.choice(["add", "remove"]),
                effective_hour,
                expiry,
            )
        )
    captures = [
        (rng.choice(hosts) + rng.choice(paths), rng.randrange(400)) for _ in range(500)
    ]

    def replay_entries(url, fetch_hour):
        host, path = url.split("/", 1)
        latest_entries = {
            entry[:3]: entry for entry in entries if entry[4] <= fetch_hour
        }
        active_matches = [
            (-pattern.count("."), -pattern.count("/"), verdict != "block", list_name)
            for list_name, verdict, pattern, action, _, expiry in latest_entries.values()
            if action == "add" and (expiry is None or fetch_hour < expiry)
            if f".{host}".endswith("." + pattern.split("/")[0])
            and path.startswith(pattern.split("/", 1)[1])
        ]
        return min(active_matches)[2:] if active_matches else (True, None)

    assert evaluate_captures(spark, captures, entries) == Counter(
        (*capture, *replay_entries(*capture)) for capture in captures
    )
