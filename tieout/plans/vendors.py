"""Cleaning and data quality queries for ``vendor_master``."""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.text import normalize_name
from tieout.operators import cleaning, export_quality, vendor_history, vendors
from tieout.sources.tables import load_table


def clean_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first record per vendor, with the ID trimmed and the name normalized."""
    return vendors.clean_vendors(load_table(spark, data_dir, "vendor_master"))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw vendor name with its normalized form and row count."""
    master = load_table(spark, data_dir, "vendor_master")
    return export_quality.profile_raw_values(
        master, "vendor_name", "raw_name", normalize_name
    )


def vendor_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records dropped by deduplication that conflict with the retained record."""
    return vendors.find_master_conflicts(load_table(spark, data_dir, "vendor_master"))


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate vendors whose names match or are transitively linked by single-character edits."""
    return vendors.cluster_vendor_names(load_table(spark, data_dir, "vendor_master"))


def orphan_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendor IDs missing from the master, classified as later onboarded, likely miskeyed or still open."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("ledger_entries", "vendor_master", "vendor_updates")
    )
    return vendors.orphan_remediation(*tables)


def vendor_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 vendor history with staged posting totals per version, including pre-onboarding periods."""
    master, updates = (
        load_table(spark, data_dir, name)
        for name in ("vendor_master", "vendor_updates")
    )
    postings = cleaning.clean_transactions(load_table(spark, data_dir, "export_rows"))
    return vendor_history.build_change_history(master, updates, postings)
