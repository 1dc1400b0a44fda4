"""Queries that upsert ``export_rows`` into the ledger and ``vendor_updates`` into the vendor master."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import publishing
from tieout.operators import breakdowns, merging
from tieout.schema import ARRIVAL_COLUMNS
from tieout.sources.tables import load_ledger, load_table
from tieout.storage.scratch import new_scratch_path


def merge_exports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the staged export rows into the ledger stored in ``folder`` and return the updated ledger."""
    ledger_table = publishing.get_or_create_ledger(
        load_ledger(spark, data_dir), folder or new_scratch_path(spark, "ledger")
    )
    publishing.upsert_exports(ledger_table, load_table(spark, data_dir, "export_rows"))
    return ledger_table.read().drop(*ARRIVAL_COLUMNS)


def merge_vendor_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert vendor updates into the vendor master stored in ``folder`` and return the updated master."""
    master = load_table(spark, data_dir, "vendor_master")
    vendor_table = publishing.get_or_create_vendor_master(
        master, folder or new_scratch_path(spark, "master")
    )
    publishing.upsert_vendor_updates(
        vendor_table, load_table(spark, data_dir, "vendor_updates")
    )
    return vendor_table.read().drop("changed_at")


def exception_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resolved, persisting and new exceptions per check that would result from both merges."""
    ledger = load_ledger(spark, data_dir)
    master = load_table(spark, data_dir, "vendor_master")
    upserts = merging.build_ledger_upserts(
        merging.build_initial_ledger(ledger), load_table(spark, data_dir, "export_rows")
    )
    # Updates never delete a vendor, so the merged master's IDs are the union of both tables' IDs.
    merged_vendor_ids = master.select("vendor_id").union(
        load_table(spark, data_dir, "vendor_updates").select("vendor_id")
    )
    return breakdowns.exception_changes(ledger, upserts, master, merged_vendor_ids)
