"""Streaming jobs that maintain tables of running aggregates.

Spark keeps the aggregates in state and partially aggregates each micro-batch before the shuffle. Only the rows
updated by a micro-batch are written.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, to_date

from tieout.functions.dates import month_label
from tieout.functions.money import PENNY, total
from tieout.functions.nulls import all_not_null
from tieout.operators import benford
from tieout.operators.controls import (
    COMPLETENESS_THRESHOLD_PCT,
    exceeds_completeness_threshold,
)
from tieout.operators.duplicates import filter_payments
from tieout.operators.reconciliation import ACCOUNT_KEY, reconcile, with_variance
from tieout.schema import PAYMENT_KEY
from tieout.storage.store import StoredTable
from tieout.streaming.runner import (
    CALENDAR_STATE_SETTINGS,
    LARGE_STATE_SETTINGS,
    RunningJob,
    start,
)

_NULL_COUNTS = {
    "transaction_id": "null_transaction_id",
    "vendor_id": "null_vendor_id",
    "txn_date": "null_date",
    "amount": "null_amount",
}


def watch_duplicate_payments(
    entries_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain ``duplicate_groups``: the count and the first and last entry ID of each duplicated payment."""
    groups_df = (
        filter_payments(entries_df)
        .groupBy(*PAYMENT_KEY)
        .agg(
            count("*").alias("occurrences"),
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
        )
    )
    return _start_upsert_stream(
        groups_df.filter("occurrences > 1"),
        PAYMENT_KEY,
        folder,
        "duplicate_groups",
        every,
        LARGE_STATE_SETTINGS,
    )


def watch_daily_completeness(
    entries_df: DataFrame,
    folder: str,
    every: str | None = None,
    threshold_pct: float = COMPLETENESS_THRESHOLD_PCT,
) -> RunningJob:
    """Maintain ``days``: null counts for each critical column and the completeness result, per arrival date."""
    null_counts = [
        count_if(isnull(column)).alias(name) for column, name in _NULL_COUNTS.items()
    ]
    daily_df = entries_df.groupBy(to_date("received_at").alias("received_on")).agg(
        count("*").alias("n_rows"), *null_counts
    )
    n_rows = col("n_rows")
    passed = exceeds_completeness_threshold(
        n_rows - greatest(*_NULL_COUNTS.values()), n_rows, threshold_pct
    )
    return _start_upsert_stream(
        daily_df.withColumn("passed", passed),
        ["received_on"],
        folder,
        "days",
        every,
        CALENDAR_STATE_SETTINGS,
    )


def watch_benford_by_month(
    entries_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain ``months``: the Benford first-digit test per posting month, updated as late entries arrive."""
    amounts_df = entries_df.filter("txn_date is not null and amount != 0")
    digit_counts_df = benford.count_first_digits(
        amounts_df, [month_label("txn_date").alias("month")]
    )
    monthly_df = benford.with_statistics(digit_counts_df).drop("counts")
    return _start_upsert_stream(
        monthly_df, ["month"], folder, "months", every, CALENDAR_STATE_SETTINGS
    )


def watch_reconciliation(
    entries_df: DataFrame,
    control_totals: DataFrame,
    folder: str,
    every: str | None = None,
    tolerance: Decimal | float = PENNY,
) -> RunningJob:
    """Maintain ``reconciliation``: account totals against static control totals, including accounts with no entries."""
    spark = entries_df.sparkSession
    initial_df = reconcile(
        spark.createDataFrame([], entries_df.schema).limit(0),
        control_totals,
        tolerance=tolerance,
    )
    table = StoredTable(
        spark, f"{folder}/reconciliation", initial_df.schema, ACCOUNT_KEY
    )
    if not table.exists():
        table.replace(initial_df)
    controls_df = table.read().select(*ACCOUNT_KEY, "control_total")

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            with_variance(
                updates_df.join(controls_df, list(ACCOUNT_KEY), "left"), tolerance
            )
        )

    totals_df = (
        entries_df.filter(all_not_null(ACCOUNT_KEY))
        .groupBy(*ACCOUNT_KEY)
        .agg(total("amount").alias("actual_total"))
    )
    return RunningJob(start(totals_df, upsert_batch, folder, every), table)


def _start_upsert_stream(
    agg_df: DataFrame,
    key: Sequence[str],
    folder: str,
    table_name: str,
    every: str | None,
    settings: Mapping[str, str],
) -> RunningJob:
    """Upsert streaming aggregates into a table. Retries are idempotent because a batch yields the same aggregates."""
    table = StoredTable(
        agg_df.sparkSession, f"{folder}/{table_name}", agg_df.schema, key
    )
    return RunningJob(
        start(
            agg_df,
            lambda updates_df, _batch_id: table.upsert(updates_df),
            folder,
            every,
            settings,
        ),
        table,
    )
