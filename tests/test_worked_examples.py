"""Tests against hand-computed results, to catch logic errors shared by a query and its reference SQL."""

import logging
import time
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.frames import (
    SCHEMAS,
    assert_same_rows,
    entry,
    line,
    run_sql,
    table,
    write_tables,
)
from tieout.cli import named_queries
from tieout.operators.vendors import cluster_vendor_names
from tieout.plans.controls_sql import ORPHAN_REFERENCES
from tieout.storage.outputs import CSV

DAY = date(2026, 3, 10)
KEYED = datetime(2026, 3, 31, 23, 59)
MASTER = [(1, "V1", "Acme", "IT")]
# A duplicate payment pair, an orphan entry with a null date, and a valid entry.
FINDINGS = [
    {"invoice_number": "I1", "gl_account": "6000-1"},
    {"invoice_number": "I1", "gl_account": "6000-1"},
    {"vendor_id": "V9", "txn_date": None, "amount": -30},
    {"amount": 7},
]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a named query on ledger entries (given as field overrides) and any other tables."""

    def run_query(name, entries, *args, **tables):
        ledger = [
            entry(entry_id, **overrides)
            for entry_id, overrides in enumerate(entries, 1)
        ]
        input_tables = {
            **dict.fromkeys(SCHEMAS, []),
            "vendor_master": MASTER,
            "ledger_entries": ledger,
            **tables,
        }
        return named_queries()[name](
            spark, write_tables(tmp_path_factory.mktemp("example"), input_tables), *args
        )

    return run_query


def test_running_total_sorts_null_account_first(run):
    entries = [
        {"gl_account": "7000", "amount": -5},
        {},
        {"amount": 20},
        {"gl_account": None, "amount": 1},
    ]
    expected = [(None, 1, 1), ("6000", 120, 121), ("7000", -5, 116)]
    assert list(map(tuple, run("account_running_total", entries).collect())) == expected


def test_top_duplicate_groups_include_null_vendors_and_exclude_null_amounts(run):
    null_vendor = {"vendor_id": None, "invoice_number": None}
    null_amount = {"invoice_number": "I2", "amount": None}
    entries = [*FINDINGS, *[null_vendor] * 3, *[null_amount] * 4]
    assert_same_rows(
        run("top_duplicate_groups", entries),
        [(None, None, 100, 3), ("V1", "I1", 100, 2)],
    )


def test_benford_drilldown_selects_digit_by_excess_not_frequency(run):
    amounts = [1, 10, 15, 9, -0.09, 0, None]
    entries = [{"amount": amount} for amount in amounts]
    assert_same_rows(run("benford_drilldown", entries).select("entry_id"), [(4,), (5,)])


def test_variances_are_classified_by_first_matching_cause(run):
    entries = [
        {"gl_account": "A"},
        {"gl_account": "B", "amount": 7},
        {"gl_account": "D", "amount": 9},
    ]
    expected_totals = [("A", "2026-04", 100), ("C", "2026-03", 7), ("E", "2026-03", 5)]
    periods = [
        (account, month, Decimal(total)) for account, month, total in expected_totals
    ]
    causes_df = run("classify_variances", entries, period_controls=periods).drop(
        "posting_month"
    )
    offsetting = [
        ("A", 100, "timing"),
        ("A", -100, "timing"),
        ("B", 7, "mapping"),
        ("C", -7, "mapping"),
    ]
    assert_same_rows(
        causes_df, [*offsetting, ("D", 9, "posting"), ("E", -5, "completeness")]
    )


def test_resent_entry_is_not_flagged_as_its_own_duplicate(run):
    lines = [
        line(1, invoice_number="I1"),
        line(4, amount="7"),
        *[line(9, invoice_number="I1", amount="£100")] * 2,
    ]
    duplicates_df = run("screen_new_payments", FINDINGS, export_rows=lines)
    assert_same_rows(
        duplicates_df.select("line_no", "n_prior", "first_entry_id"),
        [(1, 1, 2), (9, 2, 1)],
    )


def test_exception_slices_count_entry_with_multiple_failures_once(run):
    slices_df = run("exception_slices", FINDINGS).filter("slice in ('all', 'account')")
    expected = [(None, 6, 3, 170), ("6000-1", 3, 2, 200), ("6000", 3, 1, -30)]
    assert_same_rows(
        slices_df.select("gl_account", "n_exceptions", "n_entries", "entry_amount"),
        expected,
    )


def test_exception_trend_reports_flagged_rate_per_month(run):
    undated = [
        (None, check, 1, 1, 1.0) for check in ("completeness", "referential_integrity")
    ]
    expected = [("2026-03", "duplicate_payments", 3, 2, 2 / 3), *undated]
    assert_same_rows(run("exception_trend", FINDINGS).filter("n_flagged > 0"), expected)


def test_vendors_are_ranked_by_absolute_flagged_amount(run):
    columns = ["vendor_id", "in_master", "flagged_rows", "flagged_amount", "risk_rank"]
    ranked_df = run("vendor_risk_profile", FINDINGS).select(*columns)
    assert_same_rows(ranked_df, [("V1", True, 2, 200, 1), ("V9", False, 1, 30, 2)])


def test_correction_resolves_duplicate_pair_and_onboarding_resolves_orphan(run):
    lines = [line(2, invoice_number="I2"), line(5, invoice_number="INV-4", amount="7")]
    changes_df = run(
        "exception_changes",
        FINDINGS,
        export_rows=lines,
        vendor_updates=[(1, " V9", "New", None, KEYED)],
    )
    expected = [
        ("completeness", 1, 1, 1, 0, 0),
        ("uniqueness", 0, 0, 0, 0, 0),
        ("referential_integrity", 1, 0, 0, 1, 0),
        ("duplicate_payments", 2, 2, 0, 2, 2),
    ]
    assert_same_rows(changes_df, expected)


def test_orphan_sample_returns_ten_orphan_rows(spark, awkward_dir):
    sample = Counter(
        map(tuple, named_queries()["orphan_sample"](spark, awkward_dir).collect())
    )
    orphans = run_sql(
        awkward_dir,
        f"SELECT transaction_id, vendor_id, amount FROM ({ORPHAN_REFERENCES})",
    )
    assert sample.total() == 10 and sample <= Counter(
        tuple(row.values()) for row in orphans.to_pylist()
    )


def test_split_payment_screen_ignores_parts_of_same_invoice(run):
    invoices_by_vendor = {
        "V1": ("I1", "I1"),
        "V2": (None, None),
        "V3": ("I1", "I2"),
        "V4": ("I1", None),
    }
    entries = [
        {"vendor_id": vendor, "invoice_number": invoice, "amount": amount}
        for vendor, invoices in invoices_by_vendor.items()
        for invoice, amount in zip(invoices * 2, (3000, 2500) * 2)
    ]
    expected = [(vendor, "6000", DAY, 5000, 2, 3000, 5500) for vendor in ("V3", "V4")]
    assert_same_rows(run("split_payment_screen", entries), expected)


def test_approvals_use_limit_effective_on_transaction_date(run, caplog):
    limits = [
        (1, "1", DAY, Decimal(900)),
        (2, "1", DAY, Decimal(100)),
        (3, "1", DAY, None),
    ]
    limits += [(4, "1", date(2026, 3, 11), Decimal(1))]
    entries = [{"gl_account": "6000-1", "amount": -100}] * 3 + [
        {"gl_account": "6000-1", "txn_date": date(2026, 3, 9)}
    ]
    users_per_entry = [("ann", " ANN", "bob"), ("ann", "bob", "Bob "), ("", " ", "cy")]
    approvals = [
        (entry_id, *users, False, KEYED)
        for entry_id, users in enumerate(users_per_entry, 1)
    ]
    with caplog.at_level(logging.INFO, "tieout"):
        exceptions_df = run(
            "approval_exceptions",
            entries,
            entry_approvals=approvals,
            approval_limits=limits,
        )
    expected = [
        (1, "self_approved", 100),
        (2, "over_limit", 100),
        (3, "unapproved", 100),
        (4, "unapproved", 5000),
    ]
    assert_same_rows(
        exceptions_df.select("entry_id", "issue", "approval_limit"), expected
    )
    assert {"INFO unapproved: 2 flagged", "FAIL approvals: 4 flagged"} <= set(
        caplog.messages
    )


def test_manual_journal_screen_counts_risk_indicators(run):
    entries = [
        {"amount": -900, "txn_date": date(2026, 2, 28)},
        {"amount": 0},
        *[{}] * 49,
    ]
    approvals = [
        (1, "ann", "cy", None, True, KEYED),
        *((i, "Ann", "bob", None, i == 2, KEYED) for i in range(2, 52)),
    ]
    journals_df = run("manual_journal_screen", entries, entry_approvals=approvals)
    assert_same_rows(
        journals_df.select("entry_id", "approver", "n_signs"),
        [(1, "CY", 4), (2, "BOB", 0)],
    )


def test_vendor_history_includes_postings_before_onboarding(run):
    updates = [
        *[(1, "V2", "birch", "IT", datetime(2026, 3, 11, 9))] * 2,
        (2, "V2", "BIRCH ", "IT", datetime(2026, 3, 11, 10)),
        (3, "V2", "Birch Ltd", None, datetime(2026, 3, 11, 10)),
        (4, "V2", "Birch Ltd", "HR", datetime(2026, 3, 20)),
        (5, "V1", "ACME", "IT", datetime(2026, 3, 1)),
    ]
    lines = [
        line(1, vendor_id="V2"),
        line(2, vendor_id="V2", txn_date="2026-03-11", amount="5"),
        line(3, txn_date=""),
    ]
    expected = [
        ("V1", 0, "listed", "Acme", "IT", None, None, 0, 0),
        ("V2", 0, "unlisted", None, None, None, date(2026, 3, 11), 1, 100),
        (
            "V2",
            1,
            "onboarded",
            "Birch",
            "IT",
            date(2026, 3, 11),
            date(2026, 3, 11),
            0,
            0,
        ),
        (
            "V2",
            2,
            "renamed",
            "Birch Ltd",
            None,
            date(2026, 3, 11),
            date(2026, 3, 20),
            1,
            5,
        ),
        ("V2", 3, "recategorised", "Birch Ltd", "HR", date(2026, 3, 20), None, 0, 0),
    ]
    assert_same_rows(
        run("vendor_change_history", [], vendor_updates=updates, export_rows=lines),
        expected,
    )


def test_escalation_reports_open_exposure_per_unit_and_overwrites_previous_run(
    spark, run, tmp_path
):
    run("escalation_report", [{"gl_account": "6000-old"}], str(tmp_path))
    reviews = [(1, True), (2, False), (3, False)]
    updates = [(1, "V9 ", "New", None, KEYED)]
    follow_up = {"duplicate_reviews": reviews, "vendor_updates": updates}
    summary_df = run(
        "escalation_report",
        FINDINGS,
        str(tmp_path),
        control_totals=[("6000-1", Decimal(200))],
        **follow_up,
    )
    expected = [
        ("1", "duplicate_payments", 2, 1, 1, 0, 0, 100),
        (None, "completeness", 1, 0, 0, 0, 1, 30),
        (None, "referential_integrity", 1, 0, 0, 1, 0, 0),
        (None, "reconciliation", 1, 0, 0, 0, 1, 23),
    ]
    assert_same_rows(summary_df, expected)
    extract_counts = {
        path.name: CSV.read(spark, str(path)).count()
        for path in Path(tmp_path, "extracts").glob("owner=*")
    }
    assert extract_counts == {"owner=unit-1": 1, "owner=unassigned": 2}


def test_long_names_are_compared_untruncated_in_roughly_linear_time(spark):
    def time_clustering(length):
        name = "".join(chr(0x4E00 + i * i % 9973) for i in range(length))
        records = [
            (1, "V1", name + "a", None),
            (2, "V2", name + "b", None),
            (3, "V3", name + "cd" * 2, None),
        ]
        start_time = time.perf_counter()
        assert_same_rows(
            cluster_vendor_names(table(spark, "vendor_master", records)),
            [("V1", "V1", 2), ("V2", "V1", 2)],
        )
        return time.perf_counter() - start_time

    assert 8 * time_clustering(8000) > time_clustering(64_000)
