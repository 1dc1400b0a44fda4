"""Test the audit on copies of a real ledger with injected defects. The source ledger is never modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.functions.draws import DEFAULT_SEED
from tieout.operators import seeding
from tieout.operators.reconciliation import snapshot_control_totals
from tieout.schema import BUSINESS_COLUMNS, VENDOR_COLUMNS, InputError
from tieout.sources.landing import CONTROL_PREFIX, EXPORT_PREFIX, VENDOR_PREFIX
from tieout.storage.files import list_names
from tieout.storage.outputs import CSV, publish
from tieout.storage.scratch import materialize


def inject_defects(
    ledger: DataFrame, master: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject duplicates into the ledger, then inject value defects into both original and duplicate rows."""
    return seeding.seed_value_defects(
        seeding.seed_duplicates(ledger, seed), master, seed
    )


def measure_recall(
    ledger: DataFrame, master: DataFrame, missed_folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject defects, run the checks and return recall per defect type. Write undetected defects to ``missed``."""
    traced_df = materialize(
        seeding.trace_defects(inject_defects(ledger, master, seed), master)
    )
    publish(traced_df.filter("not caught").drop("caught"), missed_folder, "missed")
    return seeding.recall(traced_df)


def write_noisy_exports(
    ledger: DataFrame, master: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> None:
    """Write the ledger and vendor master to a new landing folder as CSV files with inconsistent formatting."""
    text_columns = {"amount": col("amount_text"), "txn_date": col("date_text")}
    exports_df = (
        seeding.with_format_noise(ledger, seed)
        .withColumns(text_columns)
        .select(*BUSINESS_COLUMNS)
    )
    vendors_df = (
        seeding.with_name_noise(master, seed).orderBy("line_no").select(*VENDOR_COLUMNS)
    )
    _write_landing_files(exports_df, folder, EXPORT_PREFIX)
    _write_landing_files(vendors_df, folder, VENDOR_PREFIX)


def write_practice_folder(
    ledger: DataFrame, master: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> None:
    """Write a complete landing folder for ``run_audit``, with injected defects and the original control totals."""
    write_noisy_exports(inject_defects(ledger, master, seed), master, folder, seed)
    _write_landing_files(snapshot_control_totals(ledger), folder, CONTROL_PREFIX)


def _write_landing_files(df: DataFrame, folder: str, prefix: str) -> None:
    """Append ``df`` to a landing folder as CSV files whose names start with ``prefix`` and sort in row order."""
    if list_names(df.sparkSession, folder, prefix):
        raise InputError(f"{folder} already holds files that start with {prefix}")
    writer = df.write.options(**CSV.write_options).option(
        "mapreduce.output.basename", f"{prefix}part"
    )
    writer.mode("append").csv(folder)
