"""Test queries on the archived landing folder against a pure-Python reference implementation."""

from decimal import Decimal

import pytest

from tests.support import plain
from tests.support.frames import assert_same_rows, read_rows, table
from tieout.plans import streams
from tieout.sources.archive import restore_folder


@pytest.fixture(scope="module")
def files(sample_dir):
    return read_rows(sample_dir, "raw_files")


@pytest.fixture(scope="module")
def headers(files):
    return {
        file["file_name"]: plain.read_text_rows(file)[0]
        for file in files
        if file["file_name"].startswith("transactions_")
    }


@pytest.fixture(scope="module")
def lines(files):
    return plain.records(files, "transactions_")


@pytest.fixture(scope="module")
def vendors(files):
    vendors_by_id = {}
    for record in plain.records(files, "vendors_"):
        vendor_id = record.get("vendor_id") and record["vendor_id"].strip()
        vendors_by_id.setdefault(
            vendor_id,
            (vendor_id, plain.name(record.get("vendor_name")), record.get("category")),
        )
    return list(vendors_by_id.values())


@pytest.fixture(scope="module")
def control_totals(files):
    records = plain.records(files, "control_totals_")
    return [
        (record["gl_account"], plain.amount(record.get("control_total")))
        for record in records
    ]


def values(rows, columns):
    return [tuple(map(row.get, columns)) for row in rows]


def test_stream_ingest_files(spark, sample_dir, headers, lines):
    def build_expected_log_row(file_name):
        raw_rows = [line for line in lines if line["source_file"] == file_name]
        cleaned_rows = plain.clean_export_rows(raw_rows)
        return (
            file_name,
            len(raw_rows),
            len(cleaned_rows),
            sum((row["amount"] or 0 for row in cleaned_rows), Decimal(0)),
        )

    assert_same_rows(
        streams.stream_ingest_files(spark, sample_dir),
        map(build_expected_log_row, headers),
    )


def test_restore_folder_rejects_path_traversal(spark, tmp_path):
    # Synthetic malicious file name that points outside the target directory.
    archive = table(spark, "raw_files", [("../outside.csv", b"")])
    with pytest.raises(Exception, match="must have a plain name"):
        restore_folder(archive, str(tmp_path / "landing"))
    assert not (tmp_path / "outside.csv").exists()
