"""Queries that screen, profile and sample the amounts in ``ledger_entries``."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import benford, outliers, profiles, sampling
from tieout.sources.tables import load_ledger


def leading_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's first significant digit, for drilling down into the Benford distribution."""
    return benford.with_first_digit(load_ledger(spark, data_dir)).select(
        "entry_id", "amount", "digit"
    )


def benford_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first digit's observed frequency and its expected frequency under Benford's law."""
    return benford.compute_digit_distribution(
        benford.count_first_digits(load_ledger(spark, data_dir))
    )


def benford_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how closely the first digits conform to Benford's law."""
    return benford.conformity(benford.count_first_digits(load_ledger(spark, data_dir)))


def benford_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries with the most over-represented first digit."""
    return benford.get_top_digit_entries(load_ledger(spark, data_dir)).drop(
        "currency", "description"
    )


def benford_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first-digit test per vendor and flag whether the vendor's amounts are suitable for the test."""
    return benford.run_first_digit_test_by_group(
        load_ledger(spark, data_dir), "vendor_id"
    )


def benford_first_two_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the more granular first-two-digits test, which reveals amounts clustered just below an approval limit."""
    return benford.compute_two_digit_distribution(load_ledger(spark, data_dir))


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts that occur in at least 0.1% of entries, a common cause of Benford spikes. Counts are exact."""
    return profiles.frequent_amounts(load_ledger(spark, data_dir)).withColumnRenamed(
        "n", "approx_count"
    )


def round_amount_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's share of multiples of 100 with the overall share, to detect estimated or fabricated amounts."""
    return profiles.round_amount_screen(load_ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier amounts per vendor, iterating so that large outliers can't mask smaller ones."""
    return outliers.amount_outliers(load_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's approximate median, 90th and 99th percentiles, for setting audit testing thresholds."""
    return profiles.amount_quantiles(load_ledger(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of vendors, transaction IDs and invoices per month in a single pass."""
    return profiles.distinct_profile(load_ledger(spark, data_dir))


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    start: Decimal = sampling.SAMPLE_START,
    interval: Decimal = sampling.SAMPLE_INTERVAL,
) -> DataFrame:
    """Draw a monetary unit sample: every pound paid is equally likely to be selected, which favors large payments."""
    entries = load_ledger(spark, data_dir).select(
        "entry_id", "transaction_id", "vendor_id", "amount"
    )
    return sampling.monetary_unit_sample(entries, start, interval)
