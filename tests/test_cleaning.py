from decimal import Decimal

import pytest

from tests.support.frames import assert_same_rows, line, read_rows, table
from tieout.operators.cleaning import clean_transactions
from tieout.operators.vendors import clean_vendors
from tieout.plans.cleaning import parse_rejects
from tieout.schema import InputError
from tieout.sources.tables import load_table


def test_deduplicates_within_each_file_after_parsing(spark):
    rows = [
        line(1, amount="£1,200.00"),
        {
            **line(1, amount="1200.0", txn_date="10/03/2026", vendor_id="\tV1"),
            "line_no": 2,
        },
        line(1, amount="1200", source_file="b.csv"),
    ]
    cleaned_df = clean_transactions(table(spark, "export_rows", rows))
    assert_same_rows(
        cleaned_df.select("source_file", "amount"),
        [("a.csv", Decimal(1200)), ("b.csv", Decimal(1200))],
    )


def test_unparseable_values_become_null_without_dropping_row(spark):
    raw_df = table(
        spark,
        "export_rows",
        [line(1, amount="tbc", txn_date="soon", vendor_id="NA", transaction_id=" ")],
    )
    cleaned_df = clean_transactions(raw_df).select(
        "amount", "txn_date", "vendor_id", "transaction_id"
    )
    assert_same_rows(cleaned_df, [(None, None, None, "")])


def test_headers_are_normalised_and_extra_columns_preserved(spark):
    header = [" Transaction_ID", "VENDOR_ID", "txn_date ", "Amount", "Cost.Centre"]
    cleaned_df = clean_transactions(
        spark.createDataFrame([("T1", "V1", "", "1", "007")], header)
    )
    assert cleaned_df.first().asDict() == {
        "transaction_id": "T1",
        "vendor_id": "V1",
        "txn_date": None,
        "amount": 1,
        "cost.centre": "007",
    }


def test_missing_required_columns_fail_fast(spark):
    with pytest.raises(InputError, match="amount, vendor_id"):
        clean_transactions(table(spark, "export_rows", []).drop("vendor_id", "amount"))


def test_load_table_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "control_totals.parquet"))
    with pytest.raises(InputError, match="control_totals: control_total, gl_account"):
        load_table(spark, str(tmp_path), "control_totals")


def test_clean_vendors_is_order_independent_and_idempotent(spark, awkward_dir):
    records = read_rows(awkward_dir, "vendor_master")
    cleaned_rows = clean_vendors(table(spark, "vendor_master", records)).collect()
    assert_same_rows(
        clean_vendors(table(spark, "vendor_master", records[::-1]).repartition(7)),
        cleaned_rows,
    )
    renumbered_rows = [
        (line_no, *vendor) for line_no, vendor in enumerate(cleaned_rows)
    ]
    assert_same_rows(
        clean_vendors(table(spark, "vendor_master", renumbered_rows)), cleaned_rows
    )


def test_rejects_are_quarantined(spark, awkward_dir, tmp_path):
    rejects = parse_rejects(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(spark.read.parquet(str(tmp_path / "rejects")), rejects)
