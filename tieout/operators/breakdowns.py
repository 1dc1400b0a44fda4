"""Exception breakdowns by dashboard slice, month and vendor, and changes between runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tieout.functions.dates import month_label
from tieout.functions.frames import union_by_name
from tieout.functions.money import total
from tieout.functions.nulls import all_not_null, sum_of_counts
from tieout.operators.controls import (
    COMPLETENESS,
    DUPLICATE_PAYMENTS,
    ISSUES,
    REFERENTIAL_INTEGRITY,
    UNIQUENESS,
    Check,
)
from tieout.operators.findings import (
    fails_any_check,
    flags_to_exceptions,
    build_entry_checks,
    flag,
    with_flags,
)
from tieout.operators.vendors import with_in_master
from tieout.primitives.keyed import Lookup, join_lookup, filter_duplicate_keys
from tieout.primitives.running import with_rank
from tieout.schema import CRITICAL_COLUMNS, PAYMENT_KEY
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize

_VENDOR_COUNT_COLUMNS = {
    COMPLETENESS: "missing_field_rows",
    UNIQUENESS: "duplicate_id_rows",
    DUPLICATE_PAYMENTS: "duplicate_payment_rows",
}
_SLICER_LABELS = {"check_name": "check", "gl_account": "account", "source_file": "file"}
_GROUP_KEY = ("check_name", "transaction_id", *PAYMENT_KEY)
# The checks that flag a group for having more than one entry.
_GROUP_SIZE_CHECKS = (UNIQUENESS, DUPLICATE_PAYMENTS)


def exception_slices(entry_checks: Sequence[Check], account_check: Check) -> DataFrame:
    """Aggregate exception count, distinct entry count and amount for every combination of check, account and file.

    An entry has one account and one file, so it can only be double-counted across checks. Tagging its first failed
    check lets plain sums replace distinct counts.
    """
    first_check = coalesce(
        *(when(flag(check.name), check.name) for check in entry_checks)
    )
    entries = flags_to_exceptions(
        with_flags(entry_checks).withColumn("first_check", first_check)
    )
    accounts = account_check.rows.select(
        "gl_account", lit(account_check.name).alias("check_name")
    )

    slice_name = concat_ws(
        "+",
        *(
            when(grouping(column) == 0, label)
            for column, label in _SLICER_LABELS.items()
        ),
    )
    by_check = grouping("check_name") == 0
    is_first = col("is_first")
    register = union_by_name([entries, accounts]).withColumn(
        "is_first", col("check_name") == col("first_check")
    )
    slices = register.cube(*_SLICER_LABELS).agg(
        when(slice_name == "", "all").otherwise(slice_name).alias("slice"),
        count("*").alias("n_exceptions"),
        when(by_check, count(is_first))
        .otherwise(count_if(is_first))
        .alias("n_entries"),
        when(by_check, total("amount"))
        .otherwise(total(when(is_first, col("amount"))))
        .alias("entry_amount"),
    )
    return slices.select(
        "slice", *_SLICER_LABELS, "n_exceptions", "n_entries", "entry_amount"
    )


def exception_trend(checks: Sequence[Check]) -> DataFrame:
    """Return entry count, flagged count and flagged share per posting month and check.

    Undated entries have a null month.
    """
    check_names = [check.name for check in checks]
    flagged_counts = map_from_arrays(
        lit(check_names), array(*(count_if(flag(name)) for name in check_names))
    )
    by_month = with_flags(checks).groupBy(month_label("txn_date").alias("month"))
    return (
        by_month.agg(count("*").alias("n_rows"), flagged_counts.alias("flagged"))
        .select("*", explode("flagged").alias("check_name", "n_flagged"))
        .selectExpr(
            "month",
            "check_name",
            "n_rows",
            "n_flagged",
            "n_flagged / n_rows as flagged_share",
        )
    )


def vendor_risk_profile(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Rank vendors by total absolute flagged amount. All entries of an orphan vendor count as flagged."""
    entries = with_flags(
        [
            check
            for check in build_entry_checks(ledger, master)
            if check.name in _VENDOR_COUNT_COLUMNS
        ]
    )
    is_flagged = fails_any_check(_VENDOR_COUNT_COLUMNS)
    abs_amount = F.abs("amount")
    in_master = col("in_master")
    vendor_metrics = entries.groupBy("vendor_id").agg(
        count("*").alias("n_rows"),
        total("amount").alias("total_spend"),
        *(
            count_if(flag(check_name)).alias(column)
            for check_name, column in _VENDOR_COUNT_COLUMNS.items()
        ),
        count_if(is_flagged).alias("n_flagged"),
        total(when(is_flagged, abs_amount)).alias("flagged_size"),
        total(abs_amount).alias("size"),
    )
    profile = with_in_master(
        vendor_metrics.filter(all_not_null(["vendor_id"])), master
    ).select(
        "vendor_id",
        in_master,
        "n_rows",
        "total_spend",
        *_VENDOR_COUNT_COLUMNS.values(),
        when(in_master, col("n_flagged"))
        .otherwise(col("n_rows"))
        .alias("flagged_rows"),
        when(in_master, col("flagged_size"))
        .otherwise(col("size"))
        .alias("flagged_amount"),
    )
    return with_rank(profile, "risk_rank", [desc("flagged_amount"), "vendor_id"])


def exception_changes(
    ledger: DataFrame, changes: DataFrame, master: DataFrame, new_master: DataFrame
) -> DataFrame:
    """Count persisting, resolved and new exceptions per check after the ledger and vendor master change.

    ``changes`` is treated as an upsert: a row replaces the entry with its ``entry_id``, or is inserted if that is
    null. Every check flags whole groups of entries, so the ledger is only counted by group. Only changed entries
    are tracked at row level.
    """
    columns = ["entry_id", *CRITICAL_COLUMNS, "invoice_number"]
    ledger, changes = ledger.select(*columns), materialize(changes.select(*columns))
    replaced = materialize(
        join_lookup(
            ledger, changes.select("entry_id").dropna(), ["entry_id"], "left_semi"
        )
    )
    # Skewed keys are salted by entry ID. Inserted rows have none, so use the row index in the materialized copy.
    indexed_changes = changes.withColumn("entry_id", col("_metadata.row_index"))
    checks = zip(
        *(build_entry_checks(df, master) for df in (ledger, replaced, indexed_changes))
    )
    sizes = materialize(
        union_by_name(
            [
                _compute_group_sizes(base, removed, added)
                for base, removed, added in checks
            ]
        )
    )

    is_vendor_check = col("check_name") == REFERENTIAL_INTEGRITY
    vendors = sizes.filter(is_vendor_check)
    for run, run_master in (("before", master), ("after", new_master)):
        vendors = (
            with_in_master(vendors, run_master)
            .withColumn(run, ~col("in_master"))
            .drop("in_master")
        )
    is_size_check = col("check_name").isin(*_GROUP_SIZE_CHECKS)
    flags_by_run = {
        run: ~is_size_check | (col(f"n_{run}") > 1) for run in ("before", "after")
    }
    other_groups = sizes.filter(~is_vendor_check).withColumns(flags_by_run)
    flagged = Lookup(
        union_by_name([vendors, other_groups]).filter("before or after"), _GROUP_KEY
    )

    removed, added = (
        _explode_check_groups(build_entry_checks(df, master)).withColumn(
            "role", lit(role)
        )
        for role, df in (("gone", replaced), ("added", changes))
    )
    matches = flagged.join(removed.union(added).dropna(subset="entry_id")).filter(
        "if(role = 'gone', before, after)"
    )
    still_flagged = (
        matches.groupBy("check_name", "entry_id")
        .count()
        .filter("count = 2")
        .drop("count")
    )
    all_check_names = ledger.sparkSession.tvf.explode(lit(list(ISSUES))).toDF(
        "check_name"
    )

    def sum_counts_if(count_column: str, condition: str) -> Column:
        return sum_of_counts(when(expr(condition), col(count_column)))

    n_before = sum_counts_if("n_before", "before")
    n_after = sum_counts_if("n_after", "after")
    n_persisting = sum_counts_if("n_staying", "before and after") + count("entry_id")
    return (
        union_by_name([flagged.table, still_flagged, all_check_names])
        .groupBy("check_name")
        .agg(
            n_before.alias("n_before"),
            n_after.alias("n_after"),
            n_persisting.alias("n_persisting"),
            (n_before - n_persisting).alias("n_resolved"),
            (n_after - n_persisting).alias("n_new"),
        )
    )


def _compute_group_sizes(base: Check, removed: Check, added: Check) -> DataFrame:
    """Return the before, after and unchanged entry counts for each group that a check could flag.

    Nearly every transaction ID and payment key is unique, and aggregating those would make each task hold one group
    per input row, so they are filtered out first.
    """
    keys = base.groups.keys if base.groups else []
    entries = union_by_name(
        [
            check.table.filter(check.condition).select(
                "entry_id", *keys, lit(change).alias("change")
            )
            for check, change in ((base, 0), (removed, -1), (added, 1))
        ]
    )
    n_base, n_removed, n_added = (
        count_if(col("change") == change) for change in (0, -1, 1)
    )
    n_unchanged = n_base - n_removed
    counts = (
        n_base.alias("n_before"),
        (n_unchanged + n_added).alias("n_after"),
        n_unchanged.alias("n_staying"),
    )
    if base.name in _GROUP_SIZE_CHECKS:
        # The last key column has the highest cardinality, so sorting by it first is cheapest.
        duplicates = filter_duplicate_keys(
            entries, keys[::-1], get_shuffle_partitions(entries.sparkSession)
        )
        sizes = (
            duplicates.groupBy(*keys)
            .agg(*counts)
            .filter(greatest("n_before", "n_after") > 1)
        )
    else:
        sizes = entries.groupBy(*keys).agg(*counts)
    return sizes.withColumn("check_name", lit(base.name))


def _explode_check_groups(checks: Sequence[Check]) -> DataFrame:
    """Explode each entry into one row per check that could flag it, with that check's grouping key."""

    def build_group_key(check: Check) -> Column:
        keys = check.groups.keys if check.groups else ()
        values = (
            when(lit(column in keys), col(column)).alias(column)
            for column in _GROUP_KEY[1:]
        )
        return struct(when(check.condition, check.name).alias("check_name"), *values)

    return (
        checks[0]
        .table.select("entry_id", inline(array(*map(build_group_key, checks))))
        .filter("check_name is not null")
    )
