"""Dashboard queries for the audit findings on ``ledger_entries``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import escalation, reports
from tieout.operators import breakdowns, findings
from tieout.operators.controls import (
    COMPLETENESS,
    DUPLICATE_PAYMENTS,
    ISSUES,
    RECONCILIATION,
    REFERENTIAL_INTEGRITY,
    UNIQUENESS,
)
from tieout.sources.tables import load_ledger, load_table
from tieout.storage.scratch import new_scratch_path

# Default slicer selections for the dashboard's exception table.
PRESET_CHECKS = (
    COMPLETENESS,
    REFERENTIAL_INTEGRITY,
    RECONCILIATION,
    DUPLICATE_PAYMENTS,
)
PRESET_ISSUES = (
    ISSUES[REFERENTIAL_INTEGRITY],
    ISSUES[DUPLICATE_PAYMENTS],
    ISSUES[UNIQUENESS],
)


def exception_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exceptions from the four controls and the duplicate screen, tagged by check and issue."""
    return findings.exception_register(
        findings.build_all_checks(*_load_audit_tables(spark, data_dir))
    )


def exception_detail(
    spark: SparkSession,
    data_dir: str,
    check_names: Collection[str] | None = PRESET_CHECKS,
    issues: Collection[str] | None = PRESET_ISSUES,
    accounts: Collection[str] | None = None,
    files: Collection[str] | None = None,
) -> DataFrame:
    """Return the exceptions matching the given filters. Pass None to disable a filter."""
    checks = findings.build_all_checks(*_load_audit_tables(spark, data_dir))
    display_columns = [
        "entry_id",
        "transaction_id",
        "vendor_id",
        "invoice_number",
        "txn_date",
        "amount",
        "source_file",
    ]
    return findings.filter_exception_register(
        checks, check_names, issues, accounts, files
    ).select(*display_columns, "check_name", "issue")


def exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exceptions per check and per issue."""
    return findings.exception_counts(audit_kpis(spark, data_dir))


def exception_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate exception counts and amounts into a cube over check, account and source file."""
    *entry_checks, account_check = findings.build_all_checks(
        *_load_audit_tables(spark, data_dir)
    )
    return breakdowns.exception_slices(entry_checks, account_check)


def exception_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each check's monthly exception rate, to show when a control began to fail."""
    master = load_table(spark, data_dir, "vendor_master")
    return breakdowns.exception_trend(
        findings.build_entry_checks(load_ledger(spark, data_dir), master)
    )


def audit_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with ledger totals and the result of every check."""
    ledger, master, control_totals = _load_audit_tables(spark, data_dir)
    return findings.kpis(
        findings.build_all_checks(ledger, master, control_totals),
        findings.aggregate_vendor_metrics(ledger, master),
    )


def control_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each control's pass/fail status and issue count, the screening results and the total exception count."""
    return findings.scorecard(audit_kpis(spark, data_dir))


def vendor_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by the value of their flagged entries, to prioritize audit work."""
    return breakdowns.vendor_risk_profile(
        load_ledger(spark, data_dir), load_table(spark, data_dir, "vendor_master")
    )


def write_audit_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the four CSV reports, then read them back and return each report's size and check total."""
    folder = folder or new_scratch_path(spark, "reports")
    reports.write_reports(*_load_audit_tables(spark, data_dir), folder)
    return reports.report_totals(spark, folder)


def escalation_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each business unit's outstanding exceptions, and return status counts and residual value per check."""
    reviews, updates = (
        load_table(spark, data_dir, name)
        for name in ("duplicate_reviews", "vendor_updates")
    )
    register = exception_register(spark, data_dir)
    return escalation.escalate(
        register, reviews, updates, folder or new_scratch_path(spark, "escalation")
    )


def _load_audit_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    master, control_totals = (
        load_table(spark, data_dir, name)
        for name in ("vendor_master", "control_totals")
    )
    return load_ledger(spark, data_dir), master, control_totals
