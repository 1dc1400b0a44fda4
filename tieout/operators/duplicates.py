"""Duplicate payment analysis: exposure, recovery through credit notes and candidates for review.

The payment key is vendor, invoice number and amount. Invoice numbers use null-safe equality; entries with a null
vendor or amount never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    least,
    lit,
    when,
)

from tieout.functions.frames import union_by_name
from tieout.functions.money import total
from tieout.functions.nulls import all_not_null
from tieout.primitives.keyed import (
    GROUP_SIZE,
    keep_top_n,
    join_lookup,
    repeated,
    filter_duplicate_keys,
)
from tieout.primitives.running import with_running_total
from tieout.schema import PAYMENT_KEY
from tieout.storage.scratch import materialize

# A payment and the credit notes that reverse it differ only in sign.
_UNSIGNED_PAYMENT_KEY = ("vendor_id", "invoice_number", "magnitude")


def filter_payments(ledger: DataFrame) -> DataFrame:
    """Return the entries with a non-null vendor and amount, which can be compared as payments."""
    return ledger.filter(all_not_null(["vendor_id", "amount"]))


def find_duplicate_payments(ledger: DataFrame) -> DataFrame:
    """Return entries that duplicate an earlier payment, with the first entry's ID as ``original_entry_id``."""
    payments = filter_payments(ledger)
    originals = repeated(
        payments, PAYMENT_KEY, F.min("entry_id").alias("original_entry_id")
    ).drop(GROUP_SIZE)
    return join_lookup(payments, originals, PAYMENT_KEY).filter(
        "entry_id > original_entry_id"
    )


def top_duplicate_groups(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently duplicated payments. In this summary, null vendor IDs also match each other."""
    groups = repeated(
        ledger.filter(all_not_null(["amount"])), PAYMENT_KEY
    ).withColumnRenamed(GROUP_SIZE, "occurrences")
    return groups.orderBy(desc("occurrences"), *PAYMENT_KEY).limit(limit)


def exposure(ledger: DataFrame) -> DataFrame:
    """Return each vendor's duplicate payment amount and how much of it was recovered through credit notes."""
    amount = col("amount")
    abs_amount = col("magnitude")
    n_duplicates = col("extra")
    groups = (
        filter_payments(ledger)
        .withColumn("magnitude", F.abs(amount))
        .groupBy(*_UNSIGNED_PAYMENT_KEY)
        .agg(
            (count_if(amount > 0) - 1).alias("extra"),
            count_if(amount < 0).alias("credits"),
        )
        .filter(n_duplicates > 0)
    )
    n_credited = least(n_duplicates, "credits")
    return groups.groupBy("vendor_id").agg(
        count("*").alias("n_groups"),
        F.sum(n_duplicates).alias("extra_payments"),
        total(abs_amount * n_duplicates).alias("exposure"),
        total(abs_amount * n_credited).alias("recovered"),
        total(abs_amount * (n_duplicates - n_credited)).alias("outstanding"),
    )


def cross_vendor_duplicates(ledger: DataFrame, vendors: DataFrame) -> DataFrame:
    """Find invoices paid under multiple vendor IDs that share a name in the cleaned vendor master."""
    names = materialize(vendors.select("vendor_id", "vendor_name")).filter(
        "vendor_id is not null and vendor_name != ''"
    )
    entries = join_lookup(
        ledger.filter(all_not_null(PAYMENT_KEY)),
        filter_duplicate_keys(names, ["vendor_name"]),
        ["vendor_id"],
    )
    invoices = entries.groupBy("vendor_name", "invoice_number", "amount").agg(
        count_distinct("vendor_id").alias("n_vendor_ids"),
        count("*").alias("n_entries"),
        F.min("entry_id").alias("first_entry_id"),
    )
    return invoices.filter("n_vendor_ids > 1")


def match_credit_notes(ledger: DataFrame) -> DataFrame:
    """Match each credit to the payment it reverses, adding ``payment_entry_id`` and ``days_after`` (null if unmatched).

    Credits and payments for the same invoice are numbered separately in date order, then paired by row number.
    """
    is_credit = col("is_credit")
    entries = ledger.filter(
        "amount < 0 or (amount > 0 and vendor_id is not null)"
    ).selectExpr(
        "entry_id",
        "vendor_id",
        "invoice_number",
        "txn_date",
        "abs(amount) as magnitude",
        "amount < 0 as is_credit",
    )
    credit_keys = entries.filter(is_credit).select(*_UNSIGNED_PAYMENT_KEY).distinct()
    candidates = materialize(
        join_lookup(entries, credit_keys, _UNSIGNED_PAYMENT_KEY, "left_semi")
    )
    order_by = [asc_nulls_last("txn_date"), "entry_id"]
    numbered = with_running_total(
        candidates, "turn", lit(1), order_by, per=[*_UNSIGNED_PAYMENT_KEY, "is_credit"]
    )
    pairs = numbered.groupBy(*_UNSIGNED_PAYMENT_KEY, "turn").agg(
        *(
            F.max(when(condition, col(column))).alias(f"{entry_type}_{column}")
            for entry_type, condition in (
                ("credit", is_credit),
                ("payment", ~is_credit),
            )
            for column in ("entry_id", "txn_date")
        )
    )
    return pairs.filter(all_not_null(["credit_entry_id"])).select(
        col("credit_entry_id").alias("entry_id"),
        "vendor_id",
        "invoice_number",
        (-col("magnitude")).alias("amount"),
        "payment_entry_id",
        datediff("credit_txn_date", "payment_txn_date").alias("days_after"),
    )


def screen_new_payments(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return standardized export rows that duplicate a ledger payment, with ``n_prior`` and ``first_entry_id``.

    Ledger entries with the row's own transaction ID are excluded, since the row is only a redelivery of them.
    """
    txn_key = [*PAYMENT_KEY, "transaction_id"]
    batch = filter_payments(
        materialize(
            batch.select("source_file", "line_no", "transaction_id", *PAYMENT_KEY)
        )
    )
    matches = join_lookup(
        filter_payments(ledger),
        batch.select(*PAYMENT_KEY).distinct(),
        PAYMENT_KEY,
        "left_semi",
    )
    counts = materialize(count_entries_by_key(matches, txn_key))
    same_txn = counts.filter(all_not_null(["transaction_id"])).withColumnsRenamed(
        {"n": "own_n", "first": "own_first"}
    )

    candidates = join_lookup(
        batch, merge_entry_counts(counts, PAYMENT_KEY), PAYMENT_KEY
    ).distinct()
    n_prior = col("n") - coalesce("own_n", lit(0))
    first_prior_id = when(col("first") == col("own_first"), col("runner_up")).otherwise(
        col("first")
    )
    duplicates = join_lookup(candidates, same_txn, txn_key, "left").filter(n_prior > 0)
    return duplicates.select(
        *batch.columns, n_prior.alias("n_prior"), first_prior_id.alias("first_entry_id")
    )


def count_entries_by_key(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the entry count (``n``) and minimum entry ID (``first``) per key."""
    return entries.groupBy(*keys).agg(
        count("*").alias("n"), F.min("entry_id").alias("first")
    )


def merge_entry_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up entry counts to a subset of their keys. ``runner_up`` is the second-lowest ``first`` in each group."""
    second_ranked = keep_top_n(counts, keys, ["first"], 2, "place").filter("place = 2")
    combined = union_by_name(
        [counts, second_ranked.select(*keys, col("first").alias("runner_up"))]
    )
    return combined.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.min("runner_up").alias("runner_up"),
    )
