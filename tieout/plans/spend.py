"""Queries that aggregate spend in ``ledger_entries`` by vendor, month, category, account and currency."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import spend
from tieout.operators.vendors import clean_vendors
from tieout.sources.tables import load_ledger, load_table


def top_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vendor names by total spend."""
    vendors = clean_vendors(load_table(spark, data_dir, "vendor_master"))
    return spend.top_vendor_spend(load_ledger(spark, data_dir), vendors)


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per month."""
    return spend.monthly_spend(load_ledger(spark, data_dir))


def spend_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend by vendor category and month, with subtotals and a grand total."""
    vendors = clean_vendors(load_table(spark, data_dir, "vendor_master"))
    return spend.spend_by_category_month(load_ledger(spark, data_dir), vendors)


def account_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per account with a running total in account order."""
    return spend.account_running_total(load_ledger(spark, data_dir))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running account balance after each entry, so totals can be traced to their entries."""
    return spend.account_running_balance(load_ledger(spark, data_dir))


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-currency totals for accounts that contain non-GBP amounts."""
    return spend.currency_mix(load_ledger(spark, data_dir))
