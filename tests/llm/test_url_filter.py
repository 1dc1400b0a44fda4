"""Tests for point-in-time URL filtering. All sites and lists are synthetic."""

from datetime import datetime, timedelta
from random import Random

import pytest

from tests.llm.corpora import sort_rows, with_conflicting_columns
from tieout.llm.url_filter import ACTIONS, filter_urls, validity_intervals


def timestamp_at_hour(hour):
    return None if hour is None else datetime(2025, 1, 1) + timedelta(hours=hour)


def make_entries(spark, rows):
    entry_rows = [
        (name, target, action, timestamp_at_hour(start), timestamp_at_hour(end))
        for name, target, action, start, end in rows
    ]
    schema = "list_name string, target string, action string, effective_at timestamp, expires_at timestamp"
    return with_conflicting_columns(
        spark.createDataFrame(entry_rows, schema).coalesce(2)
    )


def make_captures(spark, rows):
    capture_rows = [
        (i, url, timestamp_at_hour(fetch_hour))
        for i, (url, fetch_hour) in enumerate(rows)
    ]
    schema = "n long, url string, fetched_at timestamp"
    return with_conflicting_columns(
        spark.createDataFrame(capture_rows, schema).coalesce(2)
    )


def test_entries_are_valid_until_replaced_removed_or_expired(spark):
    history = [
        *[("spam", "Example.com.", "block", 0, None)] * 2,
        ("spam", "example.com", "allow", 0, None),
        ("spam", "example.com", "remove", 5, None),
        ("spam", "http://example.com/", "block", 100, 110),
        ("spam", "example.com", "allow", 900, None),
        (None, "example.com", "block", 3, None),
        *[
            ("spam", "example.com", "block", None, None),
            ("spam", None, "block", 1, None),
        ],
        *[
            ("spam", "example.com", None, 1, None),
            ("spam", "example.org", "block", 9, 8),
        ],
    ]
    expected = [
        ("spam", "block", 0, 5),
        ("spam", "block", 100, 110),
        ("spam", "allow", 900, None),
    ]
    expected += [(None, "block", 3, None)]
    assert sort_rows(
        validity_intervals(make_entries(spark, history)).collect()
    ) == sort_rows(
        (name, "example.com", action, timestamp_at_hour(start), timestamp_at_hour(end))
        for name, action, start, end in expected
    )


def test_applies_most_specific_entry_active_at_fetch_time(spark):
    entries = [
        ("spam", "example.com", "block", 10, 5000),
        ("good", "example.com/wiki", "allow", 20, None),
    ]
    cases = [
        ("http://example.com", 9, False),
        *[("http://example.com", 10, True)] * 2,
        ("HTTPS://user:pw@WWW.Example.COM.:8080/a?b#c", 4999, True),
        ("example.com/a", 5000, False),
        ("http://example.com/wiki/page", 19, True),
        ("http://example.com/wiki/page", 20, False),
        ("http://example.com/wikis", 20, True),
        ("http://notexample.com", 20, False),
        ("http://example.org/?to=a@example.com", 20, False),
        ("http://" + "a." * 20_000 + "example.com" + "/b" * 20_000, 20, True),
        *[
            (None, 20, False),
            ("", 20, False),
            ("://", 20, False),
            ("http://example.com", None, False),
        ],
    ]
    captures_df = make_captures(spark, [case[:2] for case in cases])
    result_df = filter_urls(captures_df, make_entries(spark, entries))
    assert result_df.columns == [*captures_df.columns, "blocked"]
    assert [row.blocked for row in result_df.orderBy("n").collect()] == [
        case[2] for case in cases
    ]
    assert "EvalPython" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("as_if_large")
def test_point_in_time_join_matches_reference(spark):
    rng = Random(1)
    targets = ["a.example.com/x", "a.example.com", "example.com/x", "example.com"]
    start_hours = rng.sample(range(500), 90)
    entries = [
        (
            rng.choice("pq"),
            rng.choice(targets),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 30]),
        )
        for start in start_hours
    ]
    captures = [
        (f"http://{rng.choice(targets)}/y", rng.randrange(560)) for _ in range(300)
    ]

    def reference_lookup(url, hour):
        latest = {
            entry[:2]: entry
            for entry in sorted(entries, key=lambda entry: entry[3])
            if entry[3] <= hour
        }
        active = [
            e
            for e in latest.values()
            if e[1] in url and e[2] != "remove" and (e[4] is None or hour < e[4])
        ]
        best_match = max(
            active,
            key=lambda entry: (-targets.index(entry[1]), entry[2], entry[0]),
            default=None,
        )
        return best_match and best_match[:3]

    result_df = filter_urls(
        make_captures(spark, captures),
        make_entries(spark, entries),
        period_seconds=7 * 3600,
    ).orderBy("n")
    assert [row.listing and row.listing[:3] for row in result_df.collect()] == [
        reference_lookup(*capture) for capture in captures
    ]


def test_empty_tables(spark):
    assert (
        filter_urls(
            make_captures(spark, []),
            make_entries(spark, [("spam", "example.com", "block", 0, None)]),
        ).count()
        == 0
    )
    assert (
        not filter_urls(
            make_captures(spark, [("http://example.com", 1)]), make_entries(spark, [])
        )
        .first()
        .blocked
    )
