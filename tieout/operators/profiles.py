"""Profile a ledger and the patterns in its amounts to identify areas for further review."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from tieout.functions.dates import month_label
from tieout.functions.frames import union_by_name
from tieout.functions.money import leading_digit, pence, total
from tieout.functions.nulls import all_not_null
from tieout.functions.text import strip
from tieout.schema import CRITICAL_COLUMNS, MONEY
from tieout.storage.scratch import materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Quantiles are exact up to this many amounts; above that, the rank error is under 0.1%.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

FREQUENT_SHARE = Decimal("0.001")
ROUND_UNIT = 100
# Payments at or above this limit need a second approval; those up to 10% below it count as near the limit.
APPROVAL_LIMIT = 5000
NEAR_LIMIT_SHARE = Decimal("0.9")


def distinct_profile(ledger: DataFrame) -> DataFrame:
    """Estimate distinct vendors, transaction IDs and invoices per ``month``, including ``undated`` and ``all``.

    The ledger is scanned once: the overall estimates come from merging the monthly sketches.
    """
    columns_by_metric = {
        "approx_vendors": ["vendor_id"],
        "approx_transaction_ids": ["transaction_id"],
        "approx_invoices": ["vendor_id", "invoice_number"],
    }
    # Hash the values first because the sketch would skip empty strings.
    sketches = [
        hll_sketch_agg(
            when(all_not_null(columns), xxhash64(*columns)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, columns in columns_by_metric.items()
    ]
    monthly = ledger.groupBy(trunc("txn_date", "month").alias("start")).agg(
        count("*").alias("n_rows"), *sketches
    )
    rollup_labels = explode(
        array(coalesce(month_label("start"), lit("undated")), lit("all"))
    )
    default_total_row = ledger.sparkSession.sql("select 'all' as month, 0 as n_rows")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    ]
    months = union_by_name(
        [monthly.withColumn("month", rollup_labels), default_total_row]
    ).groupBy("month")
    return months.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def amount_quantiles(ledger: DataFrame, group_column: str = "gl_account") -> DataFrame:
    """Return each group's amount count and approximate ``QUANTILES``, which are always amounts from that group.

    The sketch stores integer pence, so even the largest amounts lose no precision.
    """
    sketch = kll_sketch_agg_bigint(pence(col("amount")), QUANTILE_SKETCH_SIZE)
    groups = (
        ledger.filter(all_not_null([group_column, "amount"]))
        .groupBy(group_column)
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .withColumn(
            "pence",
            kll_sketch_get_quantile_bigint("sketch", lit(list(QUANTILES.values()))),
        )
    )
    amounts = (
        col("pence")[i].cast("decimal(18,0)") / 100 for i in range(len(QUANTILES))
    )
    return groups.select(
        group_column,
        "n",
        *(amount.cast(MONEY).alias(name) for amount, name in zip(amounts, QUANTILES))
    )


def frequent_amounts(
    ledger: DataFrame, min_share: Decimal = FREQUENT_SHARE
) -> DataFrame:
    """Return amounts found in at least ``min_share`` of non-zero entries, with leading ``digit`` and count ``n``."""
    amounts = ledger.filter("amount != 0")
    n_amounts = amounts.agg(count("*")).scalar()
    frequent = (
        amounts.groupBy("amount")
        .agg(count("*").alias("n"))
        .filter(col("n") >= ceil(n_amounts * min_share))
    )
    return frequent.select("amount", leading_digit(col("amount")).alias("digit"), "n")


def round_amount_screen(ledger: DataFrame, unit: int = ROUND_UNIT) -> DataFrame:
    """Return each vendor's share of amounts that are multiples of ``unit``, and its ``lift`` over the overall share."""
    entries = ledger.filter("vendor_id is not null and amount != 0")
    is_round = _is_multiple(unit)
    vendor_stats = entries.groupBy("vendor_id").agg(
        count("*").alias("n_amounts"),
        count_if(is_round).alias("n_round"),
        total(when(is_round, F.abs("amount"))).alias("round_value"),
    )
    vendor_stats = materialize(vendor_stats)
    overall_share = vendor_stats.agg(
        try_divide(F.sum("n_round"), F.sum("n_amounts"))
    ).scalar()
    share = col("n_round") / col("n_amounts")
    return vendor_stats.filter("n_round > 0").withColumns(
        {"round_share": share, "lift": try_divide(share, overall_share)}
    )


def approver_profile(
    transactions: DataFrame, approval_limit: Decimal | int = APPROVAL_LIMIT
) -> DataFrame:
    """Return spend and total, incomplete, round and near-limit transaction counts per ``approver``, including null."""
    amount = col("amount")
    approver = (
        strip(col("approver"))
        if "approver" in transactions.columns
        else lit(None).cast("string")
    )
    return transactions.groupBy(approver.alias("approver")).agg(
        count("*").alias("n_txns"),
        total(amount).alias("total_spend"),
        count_if(~all_not_null(CRITICAL_COLUMNS)).alias("n_incomplete"),
        count_if((amount != 0) & _is_multiple(ROUND_UNIT)).alias("n_round"),
        count_if(
            (amount >= approval_limit * NEAR_LIMIT_SHARE) & (amount < approval_limit)
        ).alias("n_near_limit"),
    )


def _is_multiple(unit: int) -> Column:
    return pence(col("amount")) % (unit * 100) == 0
