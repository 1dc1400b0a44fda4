import logging
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support.frames import assert_same_rows, column, ledger, master, table
from tieout.operators import controls, findings, reconciliation
from tieout.plans.reconciliation import control_totals_snapshot
from tieout.plans.reporting import exception_detail, exception_register
from tieout.sources.tables import load_ledger


def make_control_totals(spark, **by_account):
    return table(
        spark,
        "control_totals",
        [(account, Decimal(total)) for account, total in by_account.items()],
    )


def test_valid_ledger_passes_all_controls(spark):
    entries = ledger(spark, {"gl_account": "A"}, {"gl_account": "A"})
    checks = findings.build_all_checks(
        entries, master(spark, "V1"), make_control_totals(spark, A="200")
    )
    assert {check.name: check.passed for check in checks} == {
        **dict.fromkeys(controls.CONTROLS, True),
        "duplicate_payments": None,
    }


def test_row_missing_several_fields_is_flagged_once(spark):
    entries = ledger(
        spark,
        {},
        {"vendor_id": None, "amount": None},
        {"transaction_id": "", "description": None},
    )
    check = controls.check_completeness(entries)
    assert (check.passed, check.n_flagged, column(check.rows, "entry_id")) == (
        False,
        1,
        [2],
    )
    assert column(
        controls.check_completeness(entries, critical=["description"]).rows, "entry_id"
    ) == [3]


def test_checks_accept_pandas_style_floats_and_timestamps(spark):
    rows = [
        ("T1", "V1", datetime(2026, 1, 1), amount, "A")
        for amount in (0.1, 0.2, float("nan"))
    ]
    entries = spark.createDataFrame(
        rows, ["transaction_id", "vendor_id", "txn_date", "amount", "gl_account"]
    )
    assert controls.check_completeness(entries).n_flagged == 1
    assert controls.check_reconciliation(
        entries, make_control_totals(spark, A="0.30"), tolerance=0
    ).passed


def test_completeness_threshold_is_exclusive(spark):
    entries = ledger(
        spark, *[{"amount": None}] * 5, *[{"txn_date": None}] * 4, *[{}] * 91
    )
    profile = controls.completeness_profile(entries, ["amount", "txn_date"])
    assert_same_rows(
        profile, [("amount", 100, 95, 95.0, False), ("txn_date", 100, 96, 96.0, True)]
    )


def test_completeness_percentage_rounds_half_to_even(spark):
    entries = spark.range(20_000).selectExpr(
        "if(id < 201, id, null) as down", "if(id < 203, id, null) as up"
    )
    assert column(
        controls.completeness_profile(entries, ["down", "up"]), "completeness_pct"
    ) == [1.0, 1.02]


def test_uniqueness_flags_all_duplicates_and_ignores_nulls(spark):
    entries = ledger(
        spark, *({"transaction_id": id_} for id_ in ["T", "T", "t", None, None])
    )
    assert_same_rows(
        controls.check_uniqueness(entries).rows.select("entry_id", "occurrences"),
        [(1, 2), (2, 2)],
    )
    assert controls.check_uniqueness(entries, key="vendor_id").n_flagged == 5


def test_referential_integrity_flags_unknown_vendors_and_ignores_nulls(spark):
    entries = ledger(
        spark, *({"vendor_id": id_} for id_ in ["V1", "V9", "v1", "", None])
    )
    check = controls.check_referential_integrity(
        entries, master(spark, " V1", "V1\t", None)
    )
    assert column(check.rows, "vendor_id") == ["", "V9", "v1"]


def test_check_result_is_logged(spark, caplog):
    with caplog.at_level(logging.INFO, "tieout"):
        controls.check_uniqueness(
            ledger(spark, {"transaction_id": "T"}, {"transaction_id": "T"})
        ).report()
    assert "FAIL uniqueness: 2 flagged" in caplog.messages


def test_reconciliation_flags_variances_above_tolerance(spark):
    entries = ledger(
        spark,
        {"gl_account": "A"},
        {"gl_account": "B"},
        {"gl_account": "C"},
        {"gl_account": None},
    )
    expected_totals = make_control_totals(spark, A="100.01", B="100.02", D="5")
    breaks = controls.check_reconciliation(entries, expected_totals).rows.select(
        "gl_account", "variance", "found_in"
    )
    assert_same_rows(
        breaks,
        [
            ("B", Decimal("-0.02"), "both"),
            ("C", 100, "ledger_only"),
            ("D", -5, "control_only"),
        ],
    )
    assert (
        controls.check_reconciliation(entries, expected_totals, tolerance=5).n_flagged
        == 1
    )


def test_reconciliation_reports_variance_for_each_mismatched_account(spark):
    # Control total, posted total and variance of each account.
    accounts = {
        "6000": ("1165902.41", "2070919.53", "905017.12"),
        "6100": ("1262797.31", "1925855.04", "663057.73"),
        "6200": ("1150131.03", "1673087.40", "522956.37"),
        "6300": ("1291179.77", "2263506.45", "972326.68"),
        "6400": ("1317874.30", "2460542.70", "1142668.40"),
        "6500": ("1226179.50", "2565140.57", "1338961.07"),
    }
    entries = ledger(
        spark,
        *(
            {"gl_account": account, "amount": amounts[1]}
            for account, amounts in accounts.items()
        ),
    )
    expected_totals = make_control_totals(
        spark, **{account: amounts[0] for account, amounts in accounts.items()}
    )
    expected_rows = [
        (account, *map(Decimal, amounts), False)
        for account, amounts in accounts.items()
    ]
    assert_same_rows(reconciliation.reconcile(entries, expected_totals), expected_rows)


def test_reconciliation_raises_on_duplicate_control_total_account(spark):
    duplicate_totals = make_control_totals(spark, A="1").union(
        make_control_totals(spark, A="1")
    )
    with pytest.raises(PySparkException, match="A is listed more than once"):
        reconciliation.reconcile(ledger(spark, {}), duplicate_totals).count()


def test_totals_can_be_reconciled_per_currency(spark):
    entries = ledger(spark, {}, {"currency": "EUR"})
    keys = ["gl_account", "currency"]
    snapshot = reconciliation.snapshot_control_totals(
        entries.where("currency = 'GBP'"), keys
    )
    assert column(reconciliation.find_breaks(entries, snapshot, keys), "currency") == [
        "EUR"
    ]


def test_ledger_reconciles_with_latest_snapshot(
    spark, small_dir, awkward_dir, tmp_path
):
    control_totals_snapshot(spark, small_dir, str(tmp_path))
    snapshot = control_totals_snapshot(spark, awkward_dir, str(tmp_path))
    assert controls.check_reconciliation(
        load_ledger(spark, awkward_dir), snapshot, tolerance=0
    ).passed


@pytest.mark.parametrize(
    "slicers",
    [
        {"check_name": ["reconciliation"]},
        {
            "issue": ["duplicate_transaction_id"],
            "gl_account": ["7000", ""],
            "source_file": ["a.csv"],
        },
        {"source_file": []},
    ],
)
def test_slicers_filter_exception_register(spark, awkward_dir, slicers):
    filter_args = map(slicers.get, ["check_name", "issue", "gl_account", "source_file"])
    detail = exception_detail(spark, awkward_dir, *filter_args)
    register = exception_register(spark, awkward_dir).collect()
    matching_rows = [
        row
        for row in register
        if all(row[name] in allowed for name, allowed in slicers.items())
    ]
    assert_same_rows(
        detail, [[row[name] for name in detail.columns] for row in matching_rows]
    )
