"""Combine the results of all checks into the exception register, KPIs and the scorecard."""

import operator
from collections.abc import Collection, Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tieout.functions.frames import union_by_name
from tieout.functions.money import PENNY, total
from tieout.functions.nulls import sum_of_counts
from tieout.operators import benford, controls
from tieout.operators.controls import (
    COMPLETENESS,
    DUPLICATE_PAYMENTS,
    ISSUES,
    RECONCILIATION,
    REFERENTIAL_INTEGRITY,
    UNIQUENESS,
    Check,
)
from tieout.operators.vendors import with_in_master
from tieout.primitives.keyed import GROUP_SIZE, ROW_ID, join_lookup
from tieout.schema import DETAIL_COLUMNS, named
from tieout.session import run_concurrently

# The KPI under which each check's count is reported, in report order.
KPI_BY_CHECK = {
    COMPLETENESS: "missing_field_rows",
    UNIQUENESS: "duplicate_ids",
    REFERENTIAL_INTEGRITY: "orphan_vendor_rows",
    RECONCILIATION: "reconciliation_breaks",
    DUPLICATE_PAYMENTS: "duplicate_payment_candidates",
}
KPIS = (
    "total_transactions",
    "total_spend",
    "distinct_vendors",
    *KPI_BY_CHECK.values(),
    "benford_mad",
    "benford_conformity",
)

_FLAG_PREFIX = "_fails_"
# Narrow columns used to salt skewed keys, so that their rows can be spread across partitions.
_SALT_COLUMNS = (ROW_ID, "source_file", "txn_date")


def build_entry_checks(ledger: DataFrame, master: DataFrame) -> list[Check]:
    """Build the transaction-level checks."""
    return [
        controls.check_completeness(ledger),
        controls.check_uniqueness(ledger),
        controls.check_referential_integrity(ledger, master),
        controls.screen_duplicate_payments(ledger),
    ]


def build_all_checks(
    ledger: DataFrame,
    master: DataFrame,
    control_totals: DataFrame,
    tolerance: Decimal | float = PENNY,
) -> list[Check]:
    """Build the four controls and the duplicate-payment screen."""
    return [
        *build_entry_checks(ledger, master),
        controls.check_reconciliation(ledger, control_totals, tolerance),
    ]


def flag(check_name: str) -> Column:
    """Return the ``with_flags`` column that is true when an entry fails the given check."""
    return col(_FLAG_PREFIX + check_name)


def fails_any_check(check_names: Iterable[str]) -> Column:
    """Return a predicate on ``with_flags`` output that is true when an entry fails any of the given checks."""
    return reduce(operator.or_, map(flag, check_names))


def prepare(checks: Sequence[Check]) -> None:
    """Precompute the flagged groups of all checks concurrently, rather than sequentially on first use."""
    run_concurrently(
        checks[0].table.sparkSession,
        *(check.groups.prepare for check in checks if check.groups),
    )


def with_flags(checks: Sequence[Check]) -> DataFrame:
    """Add one ``flag`` column per check to the ledger that the checks share.

    Full-width rows are scanned once and shuffled at most once.
    """
    prepare(checks)
    df = checks[0].table
    shuffle_checks = [
        check for check in checks if check.groups and not check.groups.is_broadcast
    ]
    if len(shuffle_checks) > 1:
        df, checks = _with_combined_flags(shuffle_checks), [
            check for check in checks if check not in shuffle_checks
        ]
    return reduce(
        lambda acc, check: check.mark(acc, _FLAG_PREFIX + check.name), checks, df
    )


def flags_to_exceptions(df: DataFrame) -> DataFrame:
    """Explode ``with_flags`` output into one row per entry and failed check, with ``issue`` and ``check_name``."""
    names = [name for name in ISSUES if _FLAG_PREFIX + name in df.columns]
    labels = [struct(when(flag(name), ISSUES[name]), lit(name)) for name in names]
    exploded_df = df.filter(fails_any_check(names)).select(
        "*", inline(array(*labels)).alias("issue", "check_name")
    )
    return exploded_df.filter("issue is not null").drop(
        *(_FLAG_PREFIX + name for name in names)
    )


def exception_register(checks: Sequence[Check]) -> DataFrame:
    """Return one row per flagged transaction or account and failed check, tagged with ``check_name``.

    The output schema depends only on which checks ran, never on their results.
    """
    dfs = [
        check.rows.withColumn("check_name", lit(check.name))
        for check in checks
        if check.name not in ISSUES
    ]
    if entry_checks := [check for check in checks if check.name in ISSUES]:
        dfs.insert(0, flags_to_exceptions(with_flags(entry_checks)))
    return union_by_name(dfs).drop(*DETAIL_COLUMNS)


def aggregate_vendor_metrics(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Compute all per-vendor metrics that need no cross-row comparison in a single pass."""
    completeness = controls.check_completeness(ledger)
    vendor_metrics = benford.count_first_digits(
        completeness.table,
        ["vendor_id"],
        count("*").alias("n_rows"),
        F.sum("amount").alias("spend"),
        count_if(completeness.condition).alias("incomplete"),
    )
    return with_in_master(vendor_metrics, master)


def get_orphan_vendors(vendor_metrics: DataFrame) -> DataFrame:
    """Filter ``aggregate_vendor_metrics`` output to vendors missing from the master, as input for ``check_orphans``."""
    return vendor_metrics.filter("not in_master").select(
        "vendor_id", col("n_rows").alias(GROUP_SIZE)
    )


def kpis(checks: Sequence[Check], vendor_metrics: DataFrame) -> DataFrame:
    """Compute the dashboard's KPI row without building the exception register.

    Takes the results of ``build_all_checks`` and ``aggregate_vendor_metrics``.
    """
    checks_by_name = {check.name: check for check in checks}
    totals = benford.merge_digit_counts(
        vendor_metrics,
        sum_of_counts("n_rows").alias("total_transactions"),
        total("spend").alias("total_spend"),
        count("vendor_id").alias("distinct_vendors"),
        sum_of_counts("incomplete").alias(KPI_BY_CHECK[COMPLETENESS]),
        sum_of_counts(when(~col("in_master"), col("n_rows"))).alias(
            KPI_BY_CHECK[REFERENTIAL_INTEGRITY]
        ),
    )
    totals = benford.conformity(totals).withColumnsRenamed(
        {"mad": "benford_mad", "conformity": "benford_conformity"}
    )
    cross_row_checks = (UNIQUENESS, RECONCILIATION, DUPLICATE_PAYMENTS)
    dfs = [
        totals,
        *(
            checks_by_name[name].tally().toDF(KPI_BY_CHECK[name])
            for name in cross_row_checks
        ),
    ]
    return union_by_name(dfs).agg(*(F.max(kpi).alias(kpi) for kpi in KPIS))


def scorecard(kpi_row: DataFrame) -> DataFrame:
    """Summarize ``kpis`` as each check's result and issue count, total ``exceptions`` and the ``benford`` band."""
    check_name = col("check_name")
    n_issues = col("n_issues")
    extra_counts = {
        "exceptions": sum(map(col, KPI_BY_CHECK.values())),
        "benford": lit(None),
    }
    return _unpivot_issue_counts(kpi_row, **extra_counts).select(
        check_name,
        when(check_name.isin(*controls.CONTROLS), n_issues == 0).alias("passed"),
        n_issues,
        when(check_name == "benford", col("benford_conformity")).alias("conformity"),
    )


def exception_counts(kpi_row: DataFrame) -> DataFrame:
    """Return exception counts per ``check`` and ``issue`` from ``kpis``. Reconciliation breaks have a null issue."""
    check_name = col("check_name")
    issue = coalesce(
        *(when(check_name == name, label) for name, label in ISSUES.items())
    )
    labels = explode(create_map(lit("check"), check_name, lit("issue"), issue)).alias(
        "dimension", "label"
    )
    return (
        _unpivot_issue_counts(kpi_row)
        .filter("n_issues > 0")
        .select(labels, col("n_issues").alias("n_exceptions"))
    )


def filter_exception_register(
    checks: Sequence[Check],
    check_names: Collection[str] | None = None,
    issues: Collection[str] | None = None,
    accounts: Collection[str] | None = None,
    files: Collection[str] | None = None,
) -> DataFrame:
    """Return the exceptions that match every filter. An unset filter matches all values, including nulls.

    Checks excluded by the filters are skipped.
    """

    def is_selected(name: str) -> bool:
        return (check_names is None or name in check_names) and (
            issues is None or ISSUES.get(name) in issues
        )

    # Always include completeness: it is cheap and keeps the transaction columns in the register's schema.
    register = exception_register(
        [
            check
            for check in checks
            if check.name == COMPLETENESS or is_selected(check.name)
        ]
    )
    filters = {
        "check_name": check_names,
        "issue": issues,
        "gl_account": accounts,
        "source_file": files,
    }
    for column, allowed_values in filters.items():
        if allowed_values is not None:
            register = register.filter(col(column).isin(list(allowed_values)))
    return register


def _with_combined_flags(checks: Sequence[Check]) -> DataFrame:
    """Compute the flags on a projection of the key and salt columns, then join them back to the full rows once."""
    df = checks[0].table
    flags = [_FLAG_PREFIX + check.name for check in checks]
    keys = list(dict.fromkeys(key for check in checks for key in check.groups.keys))
    keys_df = df.select(
        *(named(column) for column in df.columns if column in (*keys, *_SALT_COLUMNS))
    )
    flags_df = reduce(
        lambda acc, check: check.mark(acc, _FLAG_PREFIX + check.name), checks, keys_df
    )
    flagged = (
        flags_df.filter(fails_any_check(check.name for check in checks))
        .select(*map(named, keys), *flags)
        .distinct()
    )
    return join_lookup(df, flagged, keys, "left").withColumns(
        {name: coalesce(name, lit(False)) for name in flags}
    )


def _unpivot_issue_counts(kpi_row: DataFrame, **extra_counts: Column) -> DataFrame:
    """Unpivot the KPI row into one row per ``check_name`` with its ``n_issues``, keeping the original columns."""
    counts = {**KPI_BY_CHECK, **extra_counts}
    counts_map = map_from_arrays(lit(list(counts)), array(*counts.values()))
    return kpi_row.select("*", explode(counts_map).alias("check_name", "n_issues"))
