"""Queries that reconcile ``ledger_entries`` against independent control totals and explain the variances."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.money import PENNY
from tieout.operators import controls, reconciliation, variances
from tieout.sources.tables import load_ledger, load_table
from tieout.storage.outputs import CSV, publish
from tieout.storage.scratch import new_scratch_path


def control_totals_snapshot(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write account totals to CSV for later runs to reconcile against, and return the saved snapshot."""
    snapshot = reconciliation.snapshot_control_totals(load_ledger(spark, data_dir))
    return publish(
        snapshot, folder or new_scratch_path(spark, "snapshot"), "control_totals", CSV
    )


def reconcile_totals(
    spark: SparkSession, data_dir: str, tolerance: Decimal = PENNY
) -> DataFrame:
    """Compare each account's posted and control totals, and report whether they agree within ``tolerance``."""
    control_totals = load_table(spark, data_dir, "control_totals")
    return reconciliation.reconcile(
        load_ledger(spark, data_dir), control_totals, tolerance=tolerance
    )


def reconciliation_breaks(
    spark: SparkSession, data_dir: str, tolerance: Decimal = PENNY
) -> DataFrame:
    """Return unreconciled accounts and log the result. The control passes only if all accounts reconcile."""
    control_totals = load_table(spark, data_dir, "control_totals")
    check = controls.check_reconciliation(
        load_ledger(spark, data_dir), control_totals, tolerance
    )
    return check.report().select(
        "gl_account", "control_total", "actual_total", "variance", "found_in"
    )


def reconcile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's monthly movement against its month-end control total."""
    period_controls = load_table(spark, data_dir, "period_controls")
    return reconciliation.reconcile_periods(
        load_ledger(spark, data_dir), period_controls
    )


def reconcile_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each export's row count and total amount against the source system's manifest."""
    manifest = load_table(spark, data_dir, "export_manifest")
    return reconciliation.reconcile_record_counts(
        load_ledger(spark, data_dir), manifest
    )


def cutoff_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries dated outside their export's posting month."""
    manifest = load_table(spark, data_dir, "export_manifest")
    entries = load_ledger(spark, data_dir).select(
        "entry_id", "transaction_id", "txn_date", "amount", "source_file"
    )
    return reconciliation.cutoff_exceptions(entries, manifest)


def variance_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each unreconciled account's variance into duplicate payments and an unexplained residual."""
    control_totals = load_table(spark, data_dir, "control_totals")
    return variances.attribute_to_duplicates(
        load_ledger(spark, data_dir), control_totals
    )


def classify_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each monthly break by likely cause: timing, mapping, completeness or posting."""
    return variances.classify_breaks(
        load_ledger(spark, data_dir), load_table(spark, data_dir, "period_controls")
    )


def reconciling_item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly break with the one or two entries, if any, that sum exactly to its variance."""
    period_controls = load_table(spark, data_dir, "period_controls")
    return variances.find_reconciling_items(
        load_ledger(spark, data_dir), period_controls
    )
