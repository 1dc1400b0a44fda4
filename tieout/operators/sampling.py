"""Sample entries for auditors to inspect. Both methods are deterministic, so the samples are reproducible."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, desc, lit, when

from tieout.functions.money import PENNY, pence
from tieout.operators.duplicates import find_duplicate_payments
from tieout.primitives.keyed import keep_top_n
from tieout.primitives.running import with_running_total_by_id
from tieout.schema import TOTAL

SAMPLE_START = Decimal("50000.00")
SAMPLE_INTERVAL = Decimal("100000.00")


def monetary_unit_sample(
    ledger: DataFrame,
    start: Decimal | int = SAMPLE_START,
    interval: Decimal | int = SAMPLE_INTERVAL,
) -> DataFrame:
    """Select the payments at which the running total, in entry order, reaches ``start`` and each ``interval`` after.

    Adds the ``cumulative_amount`` and the number of ``hits``. A payment as large as the interval is always selected.
    """
    if any(value <= 0 or value % PENNY for value in (start, interval)):
        raise ValueError(
            "The start and the interval of a sample must be positive, in whole pence"
        )

    def count_sampling_points(upper_bound: Column) -> Column:
        whole_intervals = coalesce(
            call_function(
                "div", pence(upper_bound - start), pence(lit(Decimal(interval)))
            ),
            call_function("div", upper_bound - start, lit(interval)),
        )
        return when(upper_bound >= start, whole_intervals + 1).otherwise(0)

    amount = col("amount")
    cumulative_amount = col("cumulative_amount")
    payments = with_running_total_by_id(
        ledger.filter(amount > 0), "cumulative_amount", amount, "entry_id"
    )
    hits = count_sampling_points(cumulative_amount) - count_sampling_points(
        cumulative_amount - amount
    )
    return payments.withColumns(
        {"cumulative_amount": cumulative_amount.cast(TOTAL), "hits": hits}
    ).filter("hits > 0")


def sample_largest_duplicates(ledger: DataFrame, n_per_account: int = 3) -> DataFrame:
    """Return each account's largest duplicate payments, with their ``sample_rank`` and ``original_entry_id``."""
    duplicates = find_duplicate_payments(ledger.filter("amount > 0"))
    return keep_top_n(
        duplicates,
        ["gl_account"],
        [desc("amount"), "entry_id"],
        n_per_account,
        "sample_rank",
    )
