"""Approval checks: control exceptions, manual journals, and purchases split to stay below an approval limit."""

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    last_day,
    lit,
    nullif,
    sort_array,
    struct,
    sum_distinct,
    try_element_at,
    upper,
    when,
)

from tieout.functions.money import leading_digit, total
from tieout.functions.nulls import all_not_null
from tieout.functions.text import business_unit, strip
from tieout.operators.controls import format_check_result
from tieout.operators.profiles import APPROVAL_LIMIT, ROUND_UNIT
from tieout.primitives.keyed import keep_last, join_lookup
from tieout.schema import MONEY
from tieout.storage.scratch import materialize

log = logging.getLogger(__name__)

APPROVAL_ISSUES = ("unapproved", "self_approved", "over_limit")
# An approver is unusual for a preparer if they approve less than this percentage of that preparer's entries.
USUAL_APPROVER_PCT = 2

_USER_COLUMNS = ("prepared_by", "approver", "second_approver")
_ENTRY_COLUMNS = ("gl_account", "txn_date", "amount")


def with_approval_limit(
    entries: DataFrame, limits: DataFrame, default: Decimal | int = APPROVAL_LIMIT
) -> DataFrame:
    """Add the ``approval_limit`` of each entry's business unit as of its transaction date.

    Uses the latest ``valid_from`` on or before that date, breaking ties by the last recorded limit. Draft limits with
    a null unit, date or amount are ignored. Falls back to ``default`` when no limit applies.
    """
    limit_key = ["business_unit", "valid_from"]
    deduplicated = keep_last(
        limits.filter(all_not_null([*limit_key, "approval_limit"])),
        limit_key,
        ["limit_id"],
    )
    history = sort_array(collect_list(struct("valid_from", "approval_limit"))).alias(
        "_limits"
    )
    limits_by_unit = deduplicated.groupBy(col("business_unit").alias("_unit")).agg(
        history
    )
    limits_to_date = F.filter(
        "_limits", lambda limit: limit["valid_from"] <= col("txn_date")
    )
    effective_limit = coalesce(
        try_element_at(limits_to_date, lit(-1))["approval_limit"],
        lit(default).cast(MONEY),
    )
    joined = join_lookup(
        entries.withColumn("_unit", business_unit(col("gl_account"))),
        limits_by_unit,
        ["_unit"],
        "left",
    )
    return joined.withColumn("approval_limit", effective_limit).drop("_unit", "_limits")


def approval_exceptions(
    ledger: DataFrame, approvals: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return one row per entry and approval ``issue``.

    An entry is ``unapproved`` if it has no approver, ``self_approved`` if the approver is its preparer, and
    ``over_limit`` if its absolute amount is at or above the limit without an independent second approver.
    """
    prepared_by, approver, second_approver = map(col, _USER_COLUMNS)
    lacks_second_approval = (
        second_approver.isNull()
        | (second_approver == approver)
        | (second_approver == prepared_by)
    )
    conditions = (
        approver.isNull(),
        approver == prepared_by,
        (F.abs("amount") >= col("approval_limit")) & lacks_second_approval,
    )
    issue = explode(array(*map(when, conditions, APPROVAL_ISSUES))).alias("issue")
    entries = ledger.select("entry_id", *_ENTRY_COLUMNS).join(
        _normalize_users(approvals), "entry_id", "left"
    )
    entries = with_approval_limit(entries, limits)
    return entries.select(
        "entry_id", issue, *_ENTRY_COLUMNS, "approval_limit", *_USER_COLUMNS[:2]
    ).filter("issue is not null")


def log_approval_results(exceptions: DataFrame) -> DataFrame:
    """Log the count per issue and the overall result (a pass only if all counts are zero), then return the exceptions."""
    exceptions = materialize(exceptions)
    counts = dict(exceptions.groupBy("issue").count().collect())
    for issue in APPROVAL_ISSUES:
        log.info(format_check_result(issue, None, counts.get(issue, 0)))
    log.info(format_check_result("approvals", not counts, sum(counts.values())))
    return exceptions


def screen_manual_journals(ledger: DataFrame, approvals: DataFrame) -> DataFrame:
    """Return each manual journal with four risk flags and a count of those set. Null flags are treated as false.

    The amount has a ``leading_nine`` or is a ``round_amount``; the entry is ``backdated`` to a month earlier than the
    one it was entered in; or it has an ``unusual_approver``, based on all of its preparer's entries.
    """
    pair_key = list(_USER_COLUMNS[:2])
    amount = col("amount")
    entries = ledger.select("entry_id", *_ENTRY_COLUMNS).join(
        _normalize_users(approvals), "entry_id"
    )
    pair_counts = materialize(
        entries.filter(all_not_null(pair_key)).groupBy(*pair_key).count()
    )
    pair_stats = join_lookup(
        pair_counts,
        pair_counts.groupBy("prepared_by").agg(F.sum("count").alias("prepared")),
        ["prepared_by"],
    )
    unusual_pairs = pair_stats.filter(
        100 * col("count") < USUAL_APPROVER_PCT * col("prepared")
    )
    risk_flags = {
        "leading_nine": leading_digit(amount) == 9,
        "round_amount": (amount != 0) & (amount % ROUND_UNIT == 0),
        "backdated": col("entered_at").cast("date") > last_day("txn_date"),
        "unusual_approver": isnotnull("prepared"),
    }
    journals = join_lookup(entries.filter("is_manual"), unusual_pairs, pair_key, "left")
    flag_cols = (
        condition.eqNullSafe(True).alias(name) for name, condition in risk_flags.items()
    )
    flagged = journals.select("entry_id", *_ENTRY_COLUMNS, *pair_key, *flag_cols)
    return flagged.withColumn(
        "n_signs", sum(col(name).cast("int") for name in risk_flags)
    )


def find_split_payments(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """Find (vendor, account, date) groups whose invoices are each below the approval limit but together reach it.

    An invoice's amount is the sum of its distinct positive amounts that day, since the same amount posted twice is a
    duplicate, not a split. Postings without an invoice number can't be distinguished, so they count as one invoice.
    """
    group_keys = ["vendor_id", "gl_account", "txn_date"]
    payments = ledger.filter(all_not_null(group_keys) & (col("amount") > 0))
    invoices = payments.groupBy(*group_keys, "invoice_number").agg(
        sum_distinct("amount").alias("amount")
    )
    below_limit = with_approval_limit(invoices, limits).filter(
        "amount < approval_limit"
    )
    daily_totals = below_limit.groupBy(*group_keys, "approval_limit").agg(
        count("*").alias("n_invoices"),
        F.max("amount").cast(MONEY).alias("largest_amount"),
        total("amount").alias("total_amount"),
    )
    return daily_totals.filter("n_invoices > 1 and total_amount >= approval_limit")


def _normalize_users(approvals: DataFrame) -> DataFrame:
    def normalize_user(name: str) -> Column:
        return nullif(upper(strip(col(name))), lit(""))

    return approvals.withColumns({name: normalize_user(name) for name in _USER_COLUMNS})
