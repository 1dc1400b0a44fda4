"""Queries that clean the staged rows in ``export_rows`` and provide an audit trail of the changes."""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.dates import parse_date
from tieout.functions.money import parse_amount
from tieout.functions.text import null_if_missing, strip
from tieout.operators import cleaning, export_quality
from tieout.schema import BUSINESS_COLUMNS
from tieout.sources.tables import load_table
from tieout.storage.outputs import publish
from tieout.storage.scratch import new_scratch_path


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged rows into a typed ledger and drop exact duplicates. Unparseable values become null; their rows are kept."""
    return cleaning.clean_transactions(load_table(spark, data_dir, "export_rows"))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of input rows, duplicates removed and remaining nulls."""
    staged_rows = load_table(spark, data_dir, "export_rows")
    return cleaning.cleaning_summary(
        cleaning.deduplicate_with_counts(cleaning.standardize(staged_rows))
    )


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned posting with its source file and line numbers, for tracing it back to its sender."""
    return cleaning.deduplicate_with_lineage(
        cleaning.standardize(load_table(spark, data_dir, "export_rows"))
    )


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose null tokens are replaced with null during cleaning, by file and line."""
    return export_quality.find_changed_cells(
        load_table(spark, data_dir, "export_rows"), BUSINESS_COLUMNS, null_if_missing
    )


def trim_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction and vendor IDs that have whitespace trimmed during cleaning, by file and line."""
    return export_quality.find_changed_cells(
        load_table(spark, data_dir, "export_rows"), cleaning.ID_COLUMNS, strip
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw amount with its parsed value and row count."""
    return export_quality.profile_raw_values(
        load_table(spark, data_dir, "export_rows"), "amount", "raw_amount", parse_amount
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date with its parsed value and row count."""
    return export_quality.profile_raw_values(
        load_table(spark, data_dir, "export_rows"), "txn_date", "raw_date", parse_date
    )


def null_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null tokens in each column, to validate the null rules before relying on completeness metrics."""
    return export_quality.null_token_profile(load_table(spark, data_dir, "export_rows"))


def parse_rejects(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine and return unparseable amounts and dates so that their senders can correct them."""
    rejects = export_quality.parse_rejects(load_table(spark, data_dir, "export_rows"))
    return publish(
        rejects, quarantine_dir or new_scratch_path(spark, "quarantine"), "rejects"
    )


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each file is day-first or month-first. Ambiguous dates in month-first files get day and month swapped."""
    return export_quality.date_order_audit(load_table(spark, data_dir, "export_rows"))
