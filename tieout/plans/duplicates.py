"""Queries for detecting and investigating potential duplicate payments in ``ledger_entries``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tieout.operators import controls, duplicates, lookalikes, sampling
from tieout.operators.cleaning import standardize
from tieout.operators.vendors import clean_vendors
from tieout.schema import PAYMENT_KEY
from tieout.sources.tables import load_ledger, load_table
from tieout.storage.scratch import materialize


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries that share a vendor, invoice and amount with another, sorted so duplicates are adjacent."""
    candidates = controls.screen_duplicate_payments(load_ledger(spark, data_dir)).rows
    # A global sort reads its input twice, so materialize first to avoid screening the whole ledger twice.
    return materialize(candidates).orderBy(
        *map(asc_nulls_last, PAYMENT_KEY), "entry_id"
    )


def top_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently duplicated combinations of vendor, invoice and amount."""
    return duplicates.top_duplicate_groups(load_ledger(spark, data_dir))


def duplicate_payment_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's potential overpayment from duplicates, the amount credited and the balance to recover."""
    return duplicates.exposure(load_ledger(spark, data_dir))


def duplicate_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest duplicate payments per account for review."""
    return sampling.sample_largest_duplicates(load_ledger(spark, data_dir)).select(
        "entry_id", "gl_account", "sample_rank", *PAYMENT_KEY, "original_entry_id"
    )


def credit_note_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit note to the payment it fully reverses. Each payment is matched at most once."""
    return duplicates.match_credit_notes(load_ledger(spark, data_dir))


def cross_vendor_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices paid under multiple vendor IDs belonging to the same supplier."""
    vendors = clean_vendors(load_table(spark, data_dir, "vendor_master"))
    return duplicates.cross_vendor_duplicates(load_ledger(spark, data_dir), vendors)


def screen_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows in ``export_rows`` that would pay an invoice already paid in the ledger."""
    staged_rows = standardize(load_table(spark, data_dir, "export_rows"))
    return duplicates.screen_new_payments(staged_rows, load_ledger(spark, data_dir))


def near_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments reposted within three days with a slightly different invoice number."""
    return lookalikes.near_duplicates(load_ledger(spark, data_dir))


def duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entries into cases using all duplicate signals, so that no entry is investigated twice."""
    return lookalikes.duplicate_cases(load_ledger(spark, data_dir))


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of exports with overlapping postings. Cleaning keeps both copies, so the ledger double-counts them."""
    return lookalikes.file_overlap(load_ledger(spark, data_dir))
