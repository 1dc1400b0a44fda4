"""Reconcile the ledger against independent sources: account totals, month-end totals and the export manifest."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)

from tieout.functions.dates import month_label, month_index, month_start
from tieout.functions.frames import union_by_name
from tieout.functions.money import PENNY, amount_or_zero, total, is_within_tolerance
from tieout.functions.nulls import all_not_null, nan_as_null
from tieout.primitives.keyed import join_lookup
from tieout.schema import MONEY, TOTAL, require_columns

ACCOUNT_KEY = ("gl_account",)
ACCOUNT_MONTH_KEY = ("gl_account", "posting_month")


def snapshot_control_totals(
    ledger: DataFrame, keys: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute the ledger's total per account, for a later run to reconcile against."""
    return (
        ledger.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(total("amount").alias("control_total"))
    )


def tie_out(
    ledger: DataFrame,
    controls: DataFrame,
    keys: Sequence[str] = ACCOUNT_KEY,
    tolerance: Decimal | float = PENNY,
) -> DataFrame:
    """Return the ``reconcile`` columns, plus the side each key was ``found_in`` and its ``null_amount_rows``.

    Both sides are unioned and aggregated, which replaces a full outer join and needs only one shuffle.
    """
    require_columns(ledger.columns, [*keys, "amount"], "the ledger")
    require_columns(controls.columns, [*keys, "control_total"], "the control totals")
    is_ledger_row = col("posted")
    combined = union_by_name(
        [
            ledger.select(*keys, "amount", lit(True).alias("posted")),
            controls.select(*keys, "control_total", lit(False).alias("posted")),
        ]
    )
    n_ledger_rows = count_if(is_ledger_row)
    n_control_rows = count_if(~is_ledger_row)
    totals = (
        nan_as_null(combined)
        .filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.max("control_total").alias("control_total"),
            total("amount").alias("actual_total"),
            when(n_control_rows == 0, "ledger_only")
            .when(n_ledger_rows == 0, "control_only")
            .otherwise("both")
            .alias("found_in"),
            count_if(is_ledger_row & isnull("amount")).alias("null_amount_rows"),
            n_control_rows.alias("listings"),
        )
    )
    duplicate_key_message = format_string(
        "Control account %s is listed more than once", concat_ws(" ", *keys)
    )
    validated = totals.filter(
        when(col("listings") > 1, raise_error(duplicate_key_message)).otherwise(True)
    )
    return with_variance(validated.drop("listings"), tolerance)


def with_variance(totals: DataFrame, tolerance: Decimal | float = PENNY) -> DataFrame:
    """Add ``variance`` and ``reconciled`` by comparing ``actual_total`` with ``control_total`` (zero if null)."""
    control_total = amount_or_zero(
        "control_total",
        TOTAL if totals.schema["control_total"].dataType == TOTAL else MONEY,
    )
    variance = (col("actual_total") - control_total).cast(TOTAL)
    is_reconciled = is_within_tolerance(variance, tolerance)
    return totals.withColumns(
        {
            "control_total": control_total,
            "variance": variance,
            "reconciled": is_reconciled,
        }
    )


def reconcile(
    ledger: DataFrame,
    controls: DataFrame,
    keys: Sequence[str] = ACCOUNT_KEY,
    tolerance: Decimal | float = PENNY,
) -> DataFrame:
    """Return the control total, actual total, variance and reconciliation status for each key on either side.

    A missing side counts as zero, rows with a null key are ignored, and a duplicate key in the control totals
    fails the job.
    """
    return tie_out(ledger, controls, keys, tolerance).drop(
        "found_in", "null_amount_rows"
    )


def find_breaks(
    ledger: DataFrame,
    controls: DataFrame,
    keys: Sequence[str] = ACCOUNT_KEY,
    tolerance: Decimal | float = PENNY,
) -> DataFrame:
    """Return the ``tie_out`` rows whose variance exceeds the tolerance."""
    return tie_out(ledger, controls, keys, tolerance).filter("not reconciled")


def with_posting_month(ledger: DataFrame) -> DataFrame:
    """Add ``posting_month`` from each entry's transaction date, regardless of when it arrived."""
    return ledger.withColumn("posting_month", month_label("txn_date"))


def reconcile_periods(
    ledger: DataFrame, period_controls: DataFrame, tolerance: Decimal | float = PENNY
) -> DataFrame:
    """Reconcile each account's net movement per month."""
    return reconcile(
        with_posting_month(ledger), period_controls, ACCOUNT_MONTH_KEY, tolerance
    )


def reconcile_record_counts(
    ledger: DataFrame, manifest: DataFrame, tolerance: Decimal | float = PENNY
) -> DataFrame:
    """Reconcile each export's row count and total against the manifest. A null declared value causes no break."""
    received = ledger.groupBy("source_file").agg(
        count("*").alias("n"), total("amount").alias("amount")
    )
    joined = received.join(
        manifest.withColumn("listed", lit(True)), "source_file", "full"
    )
    declared_rows = col("declared_rows")
    actual_rows = coalesce("n", lit(0))
    actual_total = amount_or_zero("amount")
    status = (
        when(isnull("listed"), "unlisted")
        .when((actual_rows == 0) & ~declared_rows.eqNullSafe(0), "not_received")
        .when(actual_rows != declared_rows, "count_break")
        .when(
            ~is_within_tolerance(actual_total - col("declared_total"), tolerance),
            "total_break",
        )
        .otherwise("agreed")
    )
    return joined.select(
        "source_file",
        declared_rows,
        actual_rows.alias("actual_rows"),
        "declared_total",
        actual_total.alias("actual_total"),
        status.alias("status"),
    )


def cutoff_exceptions(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return entries dated outside their export's posting month, with ``months_late`` and an ``issue``."""
    export_month = month_index(month_start(col("posting_month")))
    exports = manifest.select(
        "source_file", "posting_month", export_month.alias("_covered")
    )
    months_late = col("_covered") - month_index(col("txn_date"))
    issue = when(months_late > 0, "late_posting").otherwise("future_dated")
    out_of_period = join_lookup(
        ledger.filter(all_not_null(["txn_date"])), exports, ["source_file"]
    ).filter(months_late != 0)
    return out_of_period.withColumns({"months_late": months_late, "issue": issue}).drop(
        "_covered"
    )
