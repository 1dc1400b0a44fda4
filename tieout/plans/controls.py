"""Row-level controls on ``ledger_entries``: completeness, uniqueness and referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import controls
from tieout.schema import CRITICAL_COLUMNS
from tieout.sources.tables import load_ledger, load_table


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each critical column's non-null percentage and whether it exceeds the 95% threshold."""
    return controls.completeness_profile(load_ledger(spark, data_dir))


def completeness_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the completeness threshold per source file, to catch faulty exports that the overall metric hides."""
    return controls.completeness_by(load_ledger(spark, data_dir), "source_file")


def missing_critical_fields(
    spark: SparkSession,
    data_dir: str,
    critical_columns: Sequence[str] = CRITICAL_COLUMNS,
) -> DataFrame:
    """Return entries with a null in a critical column and log the result. The control fails if any are found."""
    return controls.check_completeness(
        load_ledger(spark, data_dir), critical_columns
    ).report()


def duplicate_transaction_ids(
    spark: SparkSession, data_dir: str, key: str = "transaction_id"
) -> DataFrame:
    """Return entries with a duplicate ID and log the result. The control fails if any are found."""
    return controls.check_uniqueness(load_ledger(spark, data_dir), key).report()


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose vendor is missing from the master and log the result. The control fails if any are found."""
    master = load_table(spark, data_dir, "vendor_master")
    return (
        controls.check_referential_integrity(load_ledger(spark, data_dir), master)
        .report()
        .drop("occurrences")
    )


def orphan_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 10
) -> DataFrame:
    """Return an arbitrary sample of up to ``sample_size`` orphan entries for a quick review."""
    ledger = load_ledger(spark, data_dir)
    master = load_table(spark, data_dir, "vendor_master")
    return controls.sample_orphans(ledger, master, sample_size).select(
        "transaction_id", "vendor_id", "amount"
    )
