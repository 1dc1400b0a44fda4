"""End-to-end tests for the audit job and its CLI, using a synthetic landing directory."""

import logging
from decimal import Decimal

import pytest

from tests.support.frames import assert_same_rows
from tests.support.workbooks import BUILT_IN_DATE, number, text, workbook
from tieout.cli import main, named_queries
from tieout.jobs.audit import run_audit
from tieout.jobs.reports import report_totals
from tieout.schema import InputError
from tieout.sources.tables import load_ledger
from tieout.storage import outputs
from tieout.storage.outputs import CSV
from tieout.storage.store import StoredTable

EXPORT = """Transaction_ID,vendor_id,invoice_number,txn_date,amount,gl_account,issue
T1,V1,I1,05/03/2026,"£1,000.00",6000,first
T1, V1,I1,2026-03-05,1000,6000,first
T2,V1,I1,06/03/2026,1000,6000,paid again
T3,V9,I2,junk,(20),0410,
"""


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "transactions_1.csv").write_text(EXPORT, encoding="utf-8")
    header = map(text, ["amount", "txn_date", "transaction_id", "vendor_id"])
    row = [number(30), number(46100, BUILT_IN_DATE), text("T3"), text("V2")]
    (landing_dir / "transactions_2.xlsx").write_bytes(workbook([header, row]))
    (landing_dir / "vendors.csv").write_text(
        "vendor_id,vendor_name\nV1,ACME  ltd\nV2,Birch\n V1,Other\n"
    )
    (landing_dir / "control_totals.csv").write_text(
        "gl_account,control_total\n6000,1000\n0410,-20.01\n"
    )
    return landing_dir


def test_audit_reports_every_finding(spark, landing, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tieout"):
        audit = run_audit(spark, str(landing), str(tmp_path / "out"))

    assert audit.reports.kpis.first()[:8] == (4, Decimal(2010), 3, 1, 2, 1, 1, 2)
    assert_same_rows(
        audit.reports.exceptions_report.select(
            "check_name", "transaction_id", "export_issue", "variance"
        ),
        [
            ("completeness", "T3", None, None),
            ("uniqueness", "T3", None, None),
            ("uniqueness", "T3", None, None),
            ("referential_integrity", "T3", None, None),
            ("reconciliation", None, None, 1000),
            ("duplicate_payments", "T1", "first", None),
            ("duplicate_payments", "T2", "paid again", None),
        ],
    )
    assert_same_rows(
        audit.load_log,
        [("transactions_1.csv", 4, 3, 1980), ("transactions_2.xlsx", 1, 1, 30)],
    )
    assert_same_rows(audit.cleaning_summary, [(5, 1, 4, 0, 1, 0)])
    assert {"FAIL reconciliation: 1 flagged", "INFO exceptions: 7 flagged"} <= set(
        caplog.messages
    )
    assert (
        "chi-square 2.74" in caplog.text and "copies" not in audit.transactions.columns
    )

    spend_df = spark.sql(
        "select vendor_name, sum(amount) from transactions join vendors using (vendor_id) group by 1"
    )
    assert_same_rows(spend_df, [("Acme Ltd", 2000), ("Birch", 30)])


def test_rerun_overwrites_all_outputs(spark, landing, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    assert main(["audit", str(landing), output_dir]) == 0
    (landing / "transactions_1.csv").write_text(
        "".join(EXPORT.splitlines(keepends=True)[:2]), encoding="utf-8"
    )
    assert main(["audit", str(landing), output_dir, "--tolerance", "25"]) == 0

    spark.sql("drop view transactions")
    assert (
        main(
            [
                "sql",
                output_dir,
                "select sort_array(collect_list(transaction_id)) from transactions",
            ]
        )
        == 0
    )
    assert "[T1, T3]" in capsys.readouterr().out
    sizes_df = report_totals(spark, f"{output_dir}/reports").select(
        "report", "n_rows", "n_columns"
    )
    expected = [
        ("exceptions_report", 0, 16),
        ("kpis", 1, 10),
        ("benford", 9, 4),
        ("reconciliation", 2, 5),
    ]
    assert_same_rows(sizes_df, expected)


def test_rerun_recovers_from_partial_failure(spark, landing, tmp_path, monkeypatch):
    original_create_marker = outputs.create_marker
    output_dir = str(tmp_path / "out")

    def fail_on_kpis_commit(session, path):
        if "/kpis-" in path:
            raise OSError("stopped for the test")
        original_create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(outputs, "create_marker", fail_on_kpis_commit)
        run_audit(spark, str(landing), output_dir)
    audit = run_audit(spark, str(landing), output_dir)
    assert [
        df.count() for df in (audit.transactions, audit.reports.exceptions_report)
    ] == [4, 7]
    assert (
        spark.read.csv(
            f"{output_dir}/reports/kpis", header=True, recursiveFileLookup=True
        ).count()
        == 1
    )


def test_column_missing_from_all_exports_fails_before_writing(spark, landing, tmp_path):
    (landing / "transactions_1.csv").write_text("transaction_id,gl_account\n")
    with pytest.raises(InputError, match="invoice_number"):
        run_audit(spark, str(landing), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_audit_detects_injected_errors_in_practice_data(spark, small_dir, tmp_path):
    assert main(["practice", small_dir, str(tmp_path / "landing")]) == 0
    kpis = run_audit(
        spark, str(tmp_path / "landing"), str(tmp_path / "out")
    ).reports.kpis.first()
    baseline_kpis = named_queries()["audit_kpis"](spark, small_dir).first()
    for metric in (
        "total_transactions",
        "missing_field_rows",
        "orphan_vendor_rows",
        "duplicate_payment_candidates",
    ):
        assert kpis[metric] > baseline_kpis[metric]


def test_named_queries_run_on_load_command_output(spark, landing, tmp_path):
    data_dir = str(tmp_path / "data")
    assert main(["load", str(landing), data_dir]) == 0
    entries_df = load_ledger(spark, data_dir).select(
        "entry_id", "transaction_id", "vendor_id"
    )
    assert_same_rows(
        entries_df, [(1, "T1", "V1"), (2, "T2", "V1"), (3, "T3", "V9"), (4, "T3", "V2")]
    )
    assert_same_rows(
        named_queries()["top_vendor_spend"](spark, data_dir),
        [("Acme Ltd", 2000, 2), ("Birch", 30, 1)],
    )


def test_query_command_writes_its_result(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "benford_distribution",
                small_dir,
                "--output",
                str(tmp_path / "out"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert (
        spark.read.options(**CSV.read_options).csv(str(tmp_path / "out")).count() == 9
    )


def test_watch_command_ingests_existing_files(spark, landing, tmp_path):
    assert main(["watch", str(landing), str(tmp_path / "out")]) == 0
    assert (
        StoredTable(spark, str(tmp_path / "out" / "transactions")).read().count() == 4
    )


@pytest.mark.usefixtures("spark")
def test_invalid_input_logs_error_and_exits_nonzero(tmp_path, caplog):
    assert main(["audit", str(tmp_path), str(tmp_path / "out")]) == 1
    assert main(["query", "nonesuch", str(tmp_path)]) == 1
    assert (
        "starting with transactions_" in caplog.text
        and "no query nonesuch" in caplog.text
    )


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == len(named_queries()) and all(
        line.endswith(".") for line in output_lines
    )
