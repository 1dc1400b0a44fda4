"""Spend aggregations. Totals are exact, net of credits, and include duplicate postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    nullif,
    trunc,
    upper,
    when,
)

from tieout.functions.dates import month_label
from tieout.functions.frames import union_by_name
from tieout.functions.money import total
from tieout.functions.nulls import all_not_null
from tieout.functions.text import strip
from tieout.primitives.running import with_running_total
from tieout.schema import TOTAL

HOME_CURRENCY = "GBP"


def top_vendor_spend(
    ledger: DataFrame, vendors: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return a cleaned master's top vendor names by spend, merging IDs that share a name and dropping orphan IDs."""
    by_id = _aggregate_spend(
        ledger.filter(all_not_null(["vendor_id", "amount"])), "vendor_id"
    )
    by_name = (
        by_id.join(vendors, "vendor_id")
        .groupBy("vendor_name")
        .agg(*_rollup_aggregates())
    )
    top_vendors = by_name.orderBy(desc("total_spend"), "vendor_name").limit(top_n)
    return top_vendors.select("vendor_name", "total_spend", "n_txns")


def monthly_spend(ledger: DataFrame) -> DataFrame:
    """Return spend per calendar month in month order, omitting months with no entries."""
    by_day = _aggregate_spend(
        ledger.filter(all_not_null(["txn_date", "amount"])), "txn_date"
    )
    by_month = by_day.groupBy(month_label("txn_date").alias("month")).agg(
        total("total_spend").alias("total_spend")
    )
    return by_month.orderBy("month")


def spend_by_category_month(ledger: DataFrame, vendors: DataFrame) -> DataFrame:
    """Roll up spend by category and month, by category and overall; each ``level`` sums to the ledger total.

    Unknown vendors and missing dates form their own null groups. The ledger is pre-aggregated to one row per
    vendor and month before joining to the master, so large vendors do not skew the join.
    """
    by_vendor = _aggregate_spend(
        ledger.filter(all_not_null(["amount"])),
        "vendor_id",
        trunc("txn_date", "month").alias("start"),
    )
    by_category_month = (
        by_vendor.join(vendors, "vendor_id", "left")
        .groupBy("category", "start")
        .agg(*_rollup_aggregates())
    )
    level = col("level")
    levels = by_category_month.withColumn(
        "level", explode(lit(["month", "category", "total"]))
    ).select(
        level,
        when(level != "total", col("category")).alias("category"),
        when(level == "month", month_label("start")).alias("month"),
        "n_txns",
        "total_spend",
    )
    # Unlike DataFrame.rollup, this reports a total of zero for an empty ledger.
    default_total_row = ledger.sparkSession.sql("select 'total' as level, 0 as n_txns")
    return (
        union_by_name([levels, default_total_row])
        .groupBy("level", "category", "month")
        .agg(*_rollup_aggregates())
    )


def account_running_total(ledger: DataFrame) -> DataFrame:
    """Return spend per account with a running total in account order, null account first."""
    account_totals = (
        ledger.filter(all_not_null(["amount"]))
        .groupBy("gl_account")
        .agg(total("amount").alias("account_total"))
    )
    running_totals = with_running_total(
        account_totals, "running_total", col("account_total"), ["gl_account"]
    )
    return running_totals.withColumn(
        "running_total", col("running_total").cast(TOTAL)
    ).orderBy("gl_account")


def account_running_balance(ledger: DataFrame) -> DataFrame:
    """Compute each account's running ``balance`` after every entry, in date order with null dates last."""
    entries = ledger.select("entry_id", "gl_account", "txn_date", "amount").filter(
        all_not_null(["gl_account", "amount"])
    )
    order_by = [asc_nulls_last("txn_date"), "entry_id"]
    balances = with_running_total(
        entries, "balance", col("amount"), order_by, per=["gl_account"]
    )
    return balances.withColumn("balance", col("balance").cast(TOTAL))


def currency_mix(ledger: DataFrame, home_currency: str = HOME_CURRENCY) -> DataFrame:
    """Return unconverted totals per currency for each account with any entry not in the home currency."""
    currency = coalesce(nullif(upper(strip(col("currency"))), lit("")), lit("UNKNOWN"))
    entries = ledger.filter(all_not_null(["gl_account", "amount"]))
    by_currency = _aggregate_spend(
        entries, "gl_account", currency.alias("currency")
    ).withColumnRenamed("total_spend", "total_amount")
    has_foreign_currency = bool_or(col("currency") != home_currency).over(
        Window.partitionBy("gl_account")
    )
    return (
        by_currency.withColumn("mixed", has_foreign_currency)
        .filter("mixed")
        .drop("mixed")
    )


def _aggregate_spend(entries: DataFrame, *keys: Column | str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        count("*").alias("n_txns"), total("amount").alias("total_spend")
    )


def _rollup_aggregates() -> tuple[Column, Column]:
    return F.sum("n_txns").alias("n_txns"), total("total_spend").alias("total_spend")
