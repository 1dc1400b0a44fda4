"""Variance analysis for reconciliation breaks: duplicate attribution, cause classification and reconciling items."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    min_by,
    when,
)

from tieout.functions.dates import month_index, month_start
from tieout.functions.frames import union_by_name
from tieout.functions.money import PENNY, amount_or_zero, total, is_within_tolerance
from tieout.functions.nulls import all_not_null
from tieout.operators.duplicates import find_duplicate_payments
from tieout.operators.reconciliation import (
    ACCOUNT_MONTH_KEY,
    find_breaks,
    with_posting_month,
)
from tieout.primitives.keyed import Lookup, keep_top_n, join_lookup
from tieout.schema import TOTAL
from tieout.storage.scratch import materialize

_BREAK_COLUMNS = (*ACCOUNT_MONTH_KEY, "variance")


def attribute_to_duplicates(
    ledger: DataFrame, control_totals: DataFrame, tolerance: Decimal | float = PENNY
) -> DataFrame:
    """Split each unreconciled account's variance into the amount due to duplicate payments and a residual."""
    duplicate_totals = (
        find_duplicate_payments(ledger)
        .groupBy("gl_account")
        .agg(count("*").alias("n"), total("amount").alias("value"))
    )
    residual = (col("variance") - amount_or_zero("value")).cast(TOTAL)
    breaks = find_breaks(ledger, control_totals, tolerance=tolerance).join(
        duplicate_totals, "gl_account", "left"
    )
    return breaks.select(
        "gl_account",
        "variance",
        coalesce("n", lit(0)).alias("duplicate_rows"),
        amount_or_zero("value").alias("duplicate_amount"),
        "null_amount_rows",
        residual.alias("residual"),
        is_within_tolerance(residual, tolerance).alias("explained"),
    )


def classify_breaks(
    ledger: DataFrame, period_controls: DataFrame, tolerance: Decimal | float = PENNY
) -> DataFrame:
    """Label each monthly break with the first matching ``cause``.

    The cause is ``timing`` if the account has an offsetting variance in an adjacent month, ``mapping`` if another
    account has one in the same month, ``completeness`` if the variance is negative or any amount is null, and
    ``posting`` otherwise.
    """
    breaks = materialize(
        find_breaks(
            with_posting_month(ledger), period_controls, ACCOUNT_MONTH_KEY, tolerance
        )
    )
    variance = col("variance")
    offsetting_variances = breaks.select(
        "posting_month", (-variance).alias("variance"), lit(True).alias("offset")
    ).distinct()

    month = month_index(month_start(col("posting_month")))
    account_window = Window.partitionBy("gl_account").orderBy(month)
    reversal_conditions = [
        (lead(month, step).over(account_window) == month + step)
        & (lead(variance, step).over(account_window) == -variance)
        for step in (-1, 1)
    ]
    cause = (
        when(reversal_conditions[0] | reversal_conditions[1], "timing")
        .when(col("offset"), "mapping")
        .when((variance < 0) | (col("null_amount_rows") > 0), "completeness")
        .otherwise("posting")
    )
    return join_lookup(
        breaks, offsetting_variances, ["posting_month", "variance"], "left"
    ).select(*_BREAK_COLUMNS, cause.alias("cause"))


def find_reconciling_items(
    ledger: DataFrame, period_controls: DataFrame, tolerance: Decimal | float = PENNY
) -> DataFrame:
    """Match each monthly break to one entry equal to its variance or, failing that, two entries that sum to it.

    Each amount has exactly one complement (variance minus amount), so grouping by the smaller of the two finds
    pairs without a self-join. Ties are broken by the lowest entry IDs.
    """
    ledger = with_posting_month(ledger)
    breaks_lookup = Lookup(
        find_breaks(ledger, period_controls, ACCOUNT_MONTH_KEY, tolerance).select(
            *_BREAK_COLUMNS
        ),
        ACCOUNT_MONTH_KEY,
    )
    entries = breaks_lookup.join(
        ledger.filter(all_not_null(["amount"])).select(
            "entry_id", *ACCOUNT_MONTH_KEY, "amount"
        )
    )

    entry_id = col("entry_id")
    amount = col("amount")
    is_larger = col("is_larger")
    complement = col("variance") - amount
    # An amount of exactly half the variance is its own complement, so pair the first two entries with that amount.
    half_variance_entries = keep_top_n(
        entries.filter(amount == complement),
        ACCOUNT_MONTH_KEY,
        ["entry_id"],
        2,
        "place",
    )
    labeled_entries = union_by_name(
        [
            entries.filter(amount != complement).withColumn(
                "is_larger", amount > complement
            ),
            half_variance_entries.withColumn("is_larger", col("place") == 2),
        ]
    )
    matches = labeled_entries.groupBy(
        *_BREAK_COLUMNS, least(amount, complement).alias("part")
    ).agg(
        F.min(when(complement == 0, entry_id)).alias("single"),
        F.min(when(~is_larger, entry_id)).alias("smaller"),
        F.min(when(is_larger, entry_id)).alias("larger"),
    )
    is_pair = all_not_null(["smaller", "larger"])
    pair_min_id = when(is_pair, least("smaller", "larger"))
    single_id = F.min("single")
    first_id = F.min(pair_min_id)
    second_id = min_by(greatest("smaller", "larger"), pair_min_id)
    candidates = union_by_name(
        [matches.filter(is_pair | all_not_null(["single"])), breaks_lookup.table]
    )
    return candidates.groupBy(*_BREAK_COLUMNS).agg(
        when(single_id.isNotNull(), 1)
        .when(first_id.isNotNull(), 2)
        .otherwise(0)
        .alias("n_items"),
        coalesce(single_id, first_id).alias("first_entry_id"),
        when(single_id.isNull(), second_id).alias("second_entry_id"),
    )
