"""Backfills that replay a stored table through a streaming job until it catches up, then return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.ingest import landing_folder
from tieout.schema import CRITICAL_COLUMNS, PAYMENT_KEY, POSTING_COLUMNS
from tieout.sources.landing import EXPORT_PREFIX
from tieout.sources.tables import load_table
from tieout.storage.files import list_files
from tieout.storage.scratch import new_scratch_path
from tieout.streaming import feeds, monitors
from tieout.streaming.replay import (
    BYTES_PER_DENSE_STATE_PARTITION,
    backfill,
    files_per_batch,
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each export in the landing folder once, and return the log of rows read, rows kept and totals."""
    source = landing_folder(spark, data_dir, EXPORT_PREFIX)
    batch_size = files_per_batch(list_files(spark, source, EXPORT_PREFIX).count())
    return feeds.ingest_files(
        spark, source, new_scratch_path(spark, "stream"), max_files=batch_size
    ).result()


def stream_clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean staged export rows as they arrive, deduplicating across micro-batches."""
    return backfill(feeds.clean_lines, spark, data_dir, "export_rows", POSTING_COLUMNS)


def stream_row_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's completeness and orphan vendor exceptions. Valid entries are passed downstream."""
    job = partial(
        feeds.raise_exceptions, master=load_table(spark, data_dir, "vendor_master")
    )
    exceptions = backfill(job, spark, data_dir, "ledger_entries")
    return exceptions.select(
        "entry_id", "check_name", "issue", *CRITICAL_COLUMNS, "source_file"
    )


def stream_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate payments incrementally, with no limit on the time between occurrences."""
    job = monitors.watch_duplicate_payments
    return backfill(
        job,
        spark,
        data_dir,
        "ledger_entries",
        ["entry_id", *PAYMENT_KEY],
        BYTES_PER_DENSE_STATE_PARTITION,
    )


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account against its control total as entries arrive."""
    job = partial(
        monitors.watch_reconciliation,
        control_totals=load_table(spark, data_dir, "control_totals"),
    )
    return backfill(job, spark, data_dir, "ledger_entries", ["gl_account", "amount"])


def stream_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed quality by checking the entries received each day against the completeness threshold."""
    columns = ["received_at", *CRITICAL_COLUMNS]
    return backfill(
        monitors.watch_daily_completeness, spark, data_dir, "ledger_entries", columns
    )


def stream_benford_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each posting month's Benford conformity as its entries arrive."""
    return backfill(
        monitors.watch_benford_by_month,
        spark,
        data_dir,
        "ledger_entries",
        ["txn_date", "amount"],
    )
