"""Publish the ledger and vendor master as tables and update them incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tieout.functions.dates import DATE_FORMATS, DateFormat
from tieout.operators import merging
from tieout.operators.cleaning import (
    deduplicate_with_counts,
    drop_exact_duplicates,
    parse_values,
)
from tieout.operators.vendors import clean_vendors
from tieout.schema import CRITICAL_COLUMNS
from tieout.sources.landing import FileSet
from tieout.storage.outputs import publish_table
from tieout.storage.store import StoredTable


def clean_exports(
    exports: FileSet, date_formats: Sequence[DateFormat] = DATE_FORMATS
) -> DataFrame:
    """Parse and deduplicate the rows of each export, keeping extra columns and counting occurrences in ``copies``."""
    return deduplicate_with_counts(parse_values(exports.rows(), date_formats))


def publish_transactions(
    exports: FileSet, folder: str, date_formats: Sequence[DateFormat] = DATE_FORMATS
) -> DataFrame:
    """Overwrite the ``transactions`` table under ``folder`` with the cleaned exports and register it for SQL."""
    parsed_df = parse_values(exports.requiring(CRITICAL_COLUMNS).rows(), date_formats)
    return publish_table(drop_exact_duplicates(parsed_df), folder, "transactions")


def publish_vendors(raw_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``vendors`` table under ``folder`` with the cleaned vendor records and register it for SQL."""
    vendors_df = clean_vendors(raw_df, order=["source_file", "line_no"])
    return publish_table(vendors_df, folder, "vendors")


def get_or_create_ledger(ledger: DataFrame, folder: str) -> StoredTable:
    """Return the ledger table in ``folder``, initializing it from ``ledger`` if it does not exist."""
    return _open(merging.build_initial_ledger(ledger), folder, "entry_id")


def upsert_exports(ledger_table: StoredTable, raw_df: DataFrame) -> None:
    """Atomically upsert raw export rows into the ledger table, writing only the changes."""
    ledger_table.upsert(merging.build_ledger_upserts(ledger_table.read(), raw_df))


def get_or_create_vendor_master(master: DataFrame, folder: str) -> StoredTable:
    """Return the vendor table in ``folder``, initializing it from the cleaned ``master`` if it does not exist."""
    return _open(merging.build_initial_master(master), folder, "vendor_id")


def upsert_vendor_updates(vendor_table: StoredTable, updates: DataFrame) -> None:
    """Atomically upsert raw vendor updates into the vendor table, writing only the changes."""
    vendor_table.upsert(merging.build_master_upserts(vendor_table.read(), updates))


def _open(initial_df: DataFrame, folder: str, key_column: str) -> StoredTable:
    table = StoredTable(
        initial_df.sparkSession, folder, initial_df.schema, [key_column]
    )
    if not table.exists():
        table.replace(initial_df)
    return table
