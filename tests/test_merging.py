from datetime import datetime

import pytest

from tests.support.frames import assert_same_rows, ledger, line, master, table
from tieout.jobs import publishing
from tieout.operators.breakdowns import exception_changes
from tieout.plans import merging
from tieout.primitives.keyed import ROWS_PER_SALT_BUCKET
from tieout.session import temporary_settings
from tieout.storage import store

EARLIER = datetime(2026, 5, 1)
LATER = datetime(2026, 6, 1)


@pytest.mark.parametrize("merge", [merging.merge_exports, merging.merge_vendor_updates])
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, merge):
    first_result = merge(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(merge(spark, awkward_dir, str(tmp_path)), first_result)


def test_upsert_ignores_late_arriving_stale_correction(spark, tmp_path):
    target = publishing.get_or_create_ledger(ledger(spark, {}, {}, {}), str(tmp_path))
    batches = [
        [
            line(1, amount="7", received_at=LATER),
            line(2, amount="1", received_at=EARLIER),
        ],
        [
            line(1, amount="1", received_at=EARLIER),
            line(2, amount="8", received_at=LATER),
            line(4, amount="9"),
        ],
    ]
    for batch in batches:
        publishing.upsert_exports(target, table(spark, "export_rows", batch))
    expected = [
        (1, 7, "updated"),
        (2, 8, "updated"),
        (3, 100, "kept"),
        (None, 9, "inserted"),
    ]
    assert_same_rows(target.read().select("entry_id", "amount", "action"), expected)


def test_merge_interrupted_before_commit_leaves_ledger_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    target = publishing.get_or_create_ledger(ledger(spark, {}), str(tmp_path))
    updates = table(spark, "export_rows", [line(1, amount="7"), line(2)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "create_marker", raise_interrupt)
        publishing.upsert_exports(target, updates)
    assert_same_rows(target.read().select("amount", "action"), [(100, "kept")])

    publishing.upsert_exports(target, updates)
    assert_same_rows(
        target.read().select("amount", "action"), [(7, "updated"), (100, "inserted")]
    )


def test_vendor_upsert_keeps_latest_update_across_batches(spark, tmp_path):
    target = publishing.get_or_create_vendor_master(master(spark, "V1"), str(tmp_path))
    batches = [
        [(1, "V1", "newest", None, LATER), (2, "V2", "first", "IT", EARLIER)],
        [(3, " V1", "stale", "IT", EARLIER), (4, "V2", "second", "IT", EARLIER)],
    ]
    for batch in batches:
        publishing.upsert_vendor_updates(target, table(spark, "vendor_updates", batch))
    expected = [
        ("V1", "Newest", None, 1, "updated"),
        ("V2", "Second", "IT", 4, "inserted"),
    ]
    assert_same_rows(target.read().drop("changed_at"), expected)


@pytest.mark.parametrize("slice_rows", [2, 50_000])
def test_exception_changes_with_null_keys_duplicate_entries_and_recurring_fee(
    spark, slice_rows
):
    fee = {"transaction_id": "FEE", "invoice_number": None}
    null_entry = dict.fromkeys(
        ["transaction_id", "vendor_id", "invoice_number", "txn_date", "amount"]
    )
    entries = ledger(
        spark,
        *[fee] * 5,
        null_entry,
        null_entry,
        {"vendor_id": "V9"},
        {"transaction_id": ""},
    )
    entries = entries.union(entries.filter("entry_id = 8"))
    inserts = ledger(spark, fee, fee, null_entry, {"transaction_id": ""}).drop(
        "entry_id"
    )
    changes = ledger(spark, {}).unionByName(inserts, allowMissingColumns=True)
    expected = [
        ("completeness", 2, 3, 2, 0, 1),
        ("uniqueness", 7, 10, 6, 1, 4),
        ("referential_integrity", 2, 0, 0, 2, 0),
        ("duplicate_payments", 7, 8, 6, 1, 2),
    ]
    with temporary_settings(spark, {ROWS_PER_SALT_BUCKET: str(slice_rows)}):
        assert_same_rows(
            exception_changes(
                entries, changes, master(spark, "V1"), master(spark, "V1", "V9")
            ),
            expected,
        )
