"""The four controls and the duplicate-payment screen.

A check flags rows and counts them; it never removes any, and failing one doesn't stop a job.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bround,
    col,
    count,
    count_if,
    element_at,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tieout.functions.money import PENNY
from tieout.functions.nulls import all_not_null, nan_as_null, sum_of_counts
from tieout.operators.reconciliation import ACCOUNT_KEY, tie_out
from tieout.operators.vendors import get_known_vendor_ids
from tieout.primitives.keyed import GROUP_SIZE, Lookup, repeated, aggregate_by_key
from tieout.schema import CRITICAL_COLUMNS, PAYMENT_KEY, named, require_columns
from tieout.storage.scratch import materialize

log = logging.getLogger(__name__)

COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"
REFERENTIAL_INTEGRITY = "referential_integrity"
RECONCILIATION = "reconciliation"
DUPLICATE_PAYMENTS = "duplicate_payments"

# Controls pass or fail. Any other check is a screen, which only points to rows worth a look.
CONTROLS = (COMPLETENESS, UNIQUENESS, REFERENTIAL_INTEGRITY, RECONCILIATION)

# The label that each check puts on the transactions it flags.
ISSUES = {
    COMPLETENESS: "missing_critical_field",
    UNIQUENESS: "duplicate_transaction_id",
    REFERENTIAL_INTEGRITY: "orphan_vendor_id",
    DUPLICATE_PAYMENTS: "duplicate_payment_candidate",
}

COMPLETENESS_THRESHOLD_PCT = 95


@dataclass(frozen=True, eq=False)
class Check:
    """One check on a ``table``. Nothing is computed until it is asked for.

    A row is flagged if it meets the ``condition`` and, where the check has ``groups``, belongs to one of them. The
    condition may then use only the groups' keys.
    """

    name: str
    table: DataFrame
    condition: Column
    groups: Lookup | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The flagged rows with their ``issue``, null for accounts, and the ``occurrences`` in any group."""
        rows = self.table.filter(self.condition)
        if self.groups:
            rows = self.groups.join(rows).withColumnRenamed(GROUP_SIZE, "occurrences")
        return rows.withColumn("issue", lit(ISSUES.get(self.name)).cast("string"))

    def mark(self, rows: DataFrame, column: str) -> DataFrame:
        """Note in a new ``column`` whether each row is flagged. ``rows`` is the table, perhaps with other marks."""
        if not self.groups:
            return rows.withColumn(column, self.condition)
        grouped = self.groups.join(rows, "left", like=self.table)
        return grouped.withColumn(column, self.condition & isnotnull(GROUP_SIZE)).drop(
            GROUP_SIZE
        )

    def tally(self) -> DataFrame:
        """One row with the number of flagged rows. It comes from the sizes of the groups, without fetching them."""
        if self.groups:
            return self.groups.table.agg(sum_of_counts(GROUP_SIZE))
        return self.table.filter(self.condition).agg(count("*"))

    @cached_property
    def n_flagged(self) -> int:
        """The number of flagged rows; runs a job."""
        return self.tally().first()[0]

    @property
    def passed(self) -> bool | None:
        """Whether nothing was flagged; None for a screen."""
        return self.n_flagged == 0 if self.name in CONTROLS else None

    def report(self) -> DataFrame:
        """Log the verdict with the number of flagged rows, and return those rows. The check is worked out once."""
        done = (
            self
            if self.groups
            else replace(self, table=materialize(self.table.filter(self.condition)))
        )
        rows = done.rows
        log.info(format_check_result(self.name, done.passed, done.n_flagged))
        return rows


def format_check_result(check_name: str, passed: bool | None, n_issues: int) -> str:
    """A check's outcome as one line of a log."""
    outcome = {True: "PASS", False: "FAIL", None: "INFO"}[passed]
    return f"{outcome} {check_name}: {n_issues:,} flagged"


def check_completeness(
    ledger: DataFrame, critical: Sequence[str] = CRITICAL_COLUMNS
) -> Check:
    """Flag each row in which a critical column is missing."""
    require_columns(ledger.columns, critical, "the ledger")
    return Check(COMPLETENESS, nan_as_null(ledger), ~all_not_null(critical))


def check_uniqueness(ledger: DataFrame, key: str = "transaction_id") -> Check:
    """Flag every row, the first included, whose non-null key is used again; adds ``occurrences``."""
    return _check_duplicates(UNIQUENESS, ledger, [key], needed=[key])


def screen_duplicate_payments(
    ledger: DataFrame, key: Sequence[str] = PAYMENT_KEY
) -> Check:
    """Flag every row that shares vendor, invoice and amount with another; adds ``occurrences``.

    Vendor and amount must be known. Missing invoice numbers match each other, and dates play no part.
    """
    return _check_duplicates(
        DUPLICATE_PAYMENTS, ledger, key, needed=["vendor_id", "amount"]
    )


def check_referential_integrity(ledger: DataFrame, master: DataFrame) -> Check:
    """Flag each row whose vendor is filled in but isn't in the master."""
    key = ["vendor_id"]
    require_columns(ledger.columns, key, "the ledger")
    vendors = aggregate_by_key(ledger.filter(all_not_null(key)), key)
    return check_orphans(
        ledger, vendors.join(get_known_vendor_ids(master), key, "left_anti")
    )


def check_orphans(ledger: DataFrame, orphans: DataFrame) -> Check:
    """As ``check_referential_integrity``, from each unknown ``vendor_id`` with its ``GROUP_SIZE`` of rows."""
    key = ["vendor_id"]
    return Check(
        REFERENTIAL_INTEGRITY,
        nan_as_null(ledger),
        all_not_null(key),
        Lookup(orphans, key),
    )


def sample_orphans(ledger: DataFrame, master: DataFrame, size: int) -> DataFrame:
    """Any ``size`` of the rows that ``check_referential_integrity`` flags, without counting or sorting them all."""
    return (
        ledger.filter(all_not_null(["vendor_id"]))
        .join(get_known_vendor_ids(master), "vendor_id", "left_anti")
        .limit(size)
    )


def check_reconciliation(
    ledger: DataFrame,
    control_totals: DataFrame,
    tolerance: Decimal | float = PENNY,
    keys: Sequence[str] = ACCOUNT_KEY,
) -> Check:
    """Flag each account whose total is further than the tolerance from its control total."""
    return check_tie_out(tie_out(ledger, control_totals, keys, tolerance))


def check_tie_out(accounts: DataFrame) -> Check:
    """As ``check_reconciliation``, from accounts that have been tied out already."""
    return Check(RECONCILIATION, accounts.drop("null_amount_rows"), ~col("reconciled"))


def completeness_profile(
    ledger: DataFrame,
    critical: Sequence[str] = CRITICAL_COLUMNS,
    threshold_pct: float = COMPLETENESS_THRESHOLD_PCT,
) -> DataFrame:
    """How fully each critical column is filled, and whether that is above the threshold."""
    filled = [
        struct(lit(name).alias("column_name"), count(named(name)).alias("n_filled"))
        for name in critical
    ]
    counts = nan_as_null(ledger).agg(
        count("*").alias("n_rows"), array(*filled).alias("columns")
    )
    n_rows = col("n_rows")
    n_filled = col("n_filled")
    return counts.select(n_rows, inline("columns")).select(
        "column_name",
        n_rows,
        n_filled,
        bround(try_divide(n_filled * 100, n_rows), 2).alias("completeness_pct"),
        exceeds_completeness_threshold(n_filled, n_rows, threshold_pct).alias("passed"),
    )


def completeness_by(
    ledger: DataFrame,
    group: str = "source_file",
    critical: Sequence[str] = CRITICAL_COLUMNS,
    threshold_pct: float = COMPLETENESS_THRESHOLD_PCT,
) -> DataFrame:
    """Each group's incomplete rows and least filled critical column, ties going to the earlier column."""
    counts = (
        nan_as_null(ledger)
        .groupBy(group)
        .agg(
            count("*").alias("n_rows"),
            count_if(~all_not_null(critical)).alias("incomplete_rows"),
            array(*(count(named(column)) for column in critical)).alias("filled"),
        )
    )
    n_rows = col("n_rows")
    least_filled = array_min("filled")
    worst = element_at(
        lit(list(critical)), array_position("filled", least_filled).cast("int")
    )
    return counts.select(
        group,
        n_rows,
        "incomplete_rows",
        when(least_filled < n_rows, worst).alias("worst_column"),
        (least_filled * 100 / n_rows).alias("worst_pct"),
        exceeds_completeness_threshold(least_filled, n_rows, threshold_pct).alias(
            "passed"
        ),
    )


def exceeds_completeness_threshold(
    n_filled: Column, n_rows: Column, threshold_pct: float = COMPLETENESS_THRESHOLD_PCT
) -> Column:
    """Whether strictly more than the threshold is filled, decided without rounding. No rows at all pass."""
    return (n_rows == 0) | (n_filled * 100 > n_rows * lit(Decimal(str(threshold_pct))))


def _check_duplicates(
    name: str, ledger: DataFrame, key: Sequence[str], needed: Sequence[str]
) -> Check:
    require_columns(ledger.columns, [*key, *needed], "the ledger")
    ledger = nan_as_null(ledger)
    comparable = all_not_null(needed)
    return Check(
        name, ledger, comparable, Lookup(repeated(ledger.filter(comparable), key), key)
    )
