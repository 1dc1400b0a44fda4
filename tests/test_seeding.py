import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support.frames import assert_same_rows, column, ledger, master, read_rows
from tieout.jobs import drills
from tieout.operators import seeding
from tieout.operators.cleaning import standardize
from tieout.operators.vendors import clean_vendors
from tieout.plans import seeding as queries
from tieout.schema import InputError
from tieout.sources.landing import find_exports, read_vendor_master
from tieout.sources.tables import load_ledger, load_table


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def originals(data_dir):
    return {row["entry_id"]: row for row in read_rows(data_dir, "ledger_entries")}


def assert_count_near_expected(count, n, rate):
    assert abs(count - n * rate) <= 5 * math.sqrt(n * rate * (1 - rate))


def changes(row, original):
    return {
        name: value
        for name, value in row.asDict().items()
        if original.get(name, value) != value
    }


def test_injects_duplicates(spark, data_dir, originals):
    rows = queries.seed_duplicates(spark, data_dir).collect()
    existing, injected = (
        [row for row in rows if row.planted is is_injected]
        for is_injected in (False, True)
    )
    assert sorted(
        row.entry_id for row in existing if not changes(row, originals[row.entry_id])
    ) == sorted(originals)
    assert_count_near_expected(len(injected), len(originals), 0.015)
    assert len(
        {row.transaction_id for row in injected}
        - {row.transaction_id for row in existing}
        - {None}
    ) == len(injected)

    delay_counts = Counter()
    for duplicate in injected:
        assert set(changes(duplicate, originals[duplicate.entry_id])) <= {
            "transaction_id",
            "txn_date",
        }
        delay_counts[
            duplicate.txn_date
            and duplicate.txn_date - originals[duplicate.entry_id]["txn_date"]
        ] += 1
    n_dated = len(injected) - delay_counts.pop(None, 0)
    for days in range(4):
        assert_count_near_expected(delay_counts.pop(timedelta(days), 0), n_dated, 0.25)
    assert not delay_counts


def test_injects_value_defects(spark, data_dir, originals):
    rows = queries.seed_value_defects(spark, data_dir).collect()
    assert sorted(row.entry_id for row in rows) == sorted(originals)
    for defect, rate in seeding.DEFECT_RATES.items():
        assert_count_near_expected(
            sum(defect in row.defects for row in rows), len(rows), rate
        )

    for row in rows:
        overwrites = {
            "orphan_vendor": (
                "vendor_id",
                row.vendor_id if "UNLISTED" in str(row.vendor_id) else "an unlisted ID",
            ),
            "null_amount": ("amount", None),
            "null_vendor": ("vendor_id", None),
            "null_date": ("txn_date", None),
            "leading_nine": (
                "amount",
                (
                    row.amount
                    if row.amount in (9000, 9500, 9999, 90000, 95000)
                    else "a nine"
                ),
            ),
        }
        applied_defects = [defect for defect in overwrites if defect in row.defects]
        assert row.defects == ",".join(applied_defects)
        assert not changes(
            row, originals[row.entry_id] | dict(map(overwrites.get, applied_defects))
        )


def test_later_defects_overwrite_earlier_ones(spark):
    max_rates = dict.fromkeys(seeding.DEFECT_RATES, 1)
    row = seeding.seed_value_defects(
        ledger(spark, {}), master(spark), rates=max_rates
    ).first()
    assert (row.vendor_id, row.txn_date, str(row.amount)[0], row.defects) == (
        None,
        None,
        "9",
        ",".join(max_rates),
    )


def test_injected_ids_do_not_collide_with_previously_injected_ids(spark):
    injected = (
        seeding.seed_duplicates(ledger(spark, {}, {}), rate=1)
        .filter("planted")
        .drop("planted")
    )
    assert (
        len(set(column(seeding.seed_duplicates(injected, rate=1), "transaction_id")))
        == 4
    )

    def get_orphan_id(*known_ids):
        return (
            seeding.seed_value_defects(
                injected, master(spark, *known_ids), rates={"orphan_vendor": 1}
            )
            .first()
            .vendor_id
        )

    assert get_orphan_id(f" {get_orphan_id()}") != get_orphan_id()


def test_injection_depends_on_seed_but_not_partitioning(spark, small_dir):
    entries = load_ledger(spark, small_dir)
    vendors = load_table(spark, small_dir, "vendor_master")

    def inject(df, seed):
        return set(
            seeding.with_format_noise(
                drills.inject_defects(df, vendors, seed), seed
            ).collect()
        )

    assert (
        inject(entries, 42)
        == inject(entries.repartition(7, col("amount")), 42)
        != inject(entries, 43)
    )


def test_format_noise(spark, data_dir, originals):
    rows = queries.seed_format_noise(spark, data_dir).collect()
    assert sorted(row.entry_id for row in rows) == sorted(originals)
    style_counts = Counter((row.amount_style, row.date_style) for row in rows)
    assert len(style_counts) == 16
    for count in style_counts.values():
        assert_count_near_expected(count, len(rows), 1 / 16)

    for row in rows:
        amount = originals[row.entry_id]["amount"]
        txn_date = originals[row.entry_id]["txn_date"]
        amount_formats = [
            "£{:,.2f}",
            "{:,.2f}",
            "{:.2f}",
            "{:.2f}" if amount and amount * 10 % 1 else "{:.1f}",
        ]
        date_formats = ["{:%Y-%m-%d}", "{:%d/%m/%Y}", "{:%d %b %Y}", "{:%m/%d/%Y}"]
        assert row.amount_text == (
            ""
            if amount is None
            else amount_formats[row.amount_style - 1].format(amount)
        )
        assert row.date_text == (
            ""
            if txn_date is None
            else date_formats[row.date_style - 1].format(txn_date)
        )


def test_cleaning_removes_format_noise_from_written_exports(spark, small_dir, tmp_path):
    queries.seed_format_noise(spark, small_dir, folder=str(tmp_path))
    compared_columns = ["invoice_number", "amount", "gl_account", "description"]
    cleaned = standardize(find_exports(spark, str(tmp_path)).rows())
    assert_same_rows(
        cleaned.select(*compared_columns),
        load_ledger(spark, small_dir).select(*compared_columns).collect(),
    )

    original = load_table(spark, small_dir, "vendor_master")
    noisy = read_vendor_master(spark, str(tmp_path))
    assert_same_rows(
        clean_vendors(noisy, ["source_file", "line_no"]),
        clean_vendors(original).collect(),
    )
    assert column(noisy, "vendor_name") != column(original, "vendor_name")

    with pytest.raises(InputError, match="already holds files"):
        queries.seed_format_noise(spark, small_dir, folder=str(tmp_path))


def test_checks_detect_injected_defects(spark, sample_dir, tmp_path):
    recall = {
        row.defect: row
        for row in queries.seeded_defect_recall(
            spark, sample_dir, 42, str(tmp_path)
        ).collect()
    }
    assert {
        defect: row.check_name for defect, row in recall.items()
    } == seeding.CHECK_BY_DEFECT

    n_rows = load_ledger(spark, sample_dir).count() + recall["duplicate"].n_planted
    missed_counts = Counter(
        column(spark.read.parquet(str(tmp_path / "missed")), "defect")
    )
    assert missed_counts["null_vendor"] == missed_counts["null_date"] == 0
    for defect, row in recall.items():
        assert (
            row.n_planted - missed_counts[defect]
            == row.n_caught
            >= 0.85 * row.n_planted
        )
        assert_count_near_expected(
            row.n_planted,
            n_rows,
            seeding.DEFECT_RATES.get(defect, seeding.DUPLICATE_RATE),
        )


def test_recall_lists_all_defect_types_when_none_are_injected(spark, empty_dir):
    expected = [
        (*defect_and_check, 0, 0)
        for defect_and_check in seeding.CHECK_BY_DEFECT.items()
    ]
    assert_same_rows(queries.seeded_defect_recall(spark, empty_dir), expected)
