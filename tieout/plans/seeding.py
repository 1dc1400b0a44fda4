"""Queries that inject known defects into copies of ``ledger_entries`` to test the audit checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.draws import DEFAULT_SEED
from tieout.jobs import drills
from tieout.operators import seeding
from tieout.schema import POSTING_COLUMNS
from tieout.sources.tables import load_ledger, load_table
from tieout.storage.scratch import new_scratch_path


def seed_duplicates(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    rate: float = seeding.DUPLICATE_RATE,
) -> DataFrame:
    """Return the ledger with known duplicate payments injected."""
    seeded = seeding.seed_duplicates(load_ledger(spark, data_dir), seed, rate)
    return seeded.select("entry_id", "planted", *POSTING_COLUMNS)


def seed_value_defects(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    rates: Mapping[str, float] = seeding.DEFECT_RATES,
) -> DataFrame:
    """Return the ledger with injected orphan vendor IDs, missing values and amounts with a leading digit of 9."""
    master = load_table(spark, data_dir, "vendor_master")
    seeded = seeding.seed_value_defects(
        load_ledger(spark, data_dir), master, seed, rates
    )
    return seeded.drop("currency", "description", "source_file")


def seed_format_noise(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Export the ledger and vendor master with format noise, and return each amount and date's style and text."""
    ledger = load_ledger(spark, data_dir)
    master = load_table(spark, data_dir, "vendor_master")
    drills.write_noisy_exports(
        ledger, master, folder or new_scratch_path(spark, "landing"), seed
    )
    noisy = seeding.with_format_noise(ledger, seed)
    return noisy.select(
        "entry_id", "amount_style", "amount_text", "date_style", "date_text"
    )


def seeded_defect_recall(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    missed_folder: str | None = None,
) -> DataFrame:
    """Measure the checks' recall per injected defect type, and write false negatives to ``missed_folder``."""
    ledger = load_ledger(spark, data_dir)
    master = load_table(spark, data_dir, "vendor_master")
    return drills.measure_recall(
        ledger, master, missed_folder or new_scratch_path(spark, "missed"), seed
    )
