"""Build upserts for the ledger from new exports, and for the vendor master from vendor updates.

Both tables record each row's ``action`` (``kept``, ``updated`` or ``inserted``) and when its values were sent.
Merges are therefore idempotent: a replayed batch, or one that arrives after a newer one, yields no changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tieout.functions.frames import null_safe_join, union_by_name
from tieout.functions.nulls import all_not_null
from tieout.operators.cleaning import standardize
from tieout.operators.vendors import clean_vendors, standardize_vendors
from tieout.primitives.keyed import GROUP_SIZE, keep_last, join_lookup, aggregate_by_key
from tieout.schema import ARRIVAL_COLUMNS, POSTING_COLUMNS, VENDOR_COLUMNS
from tieout.storage.scratch import materialize


def build_initial_ledger(ledger: DataFrame) -> DataFrame:
    """Convert the ledger to the target schema for merging exports."""
    null_metadata_columns = (
        "cast(null as bigint) as line_no",
        "cast(null as timestamp_ntz) as received_at",
    )
    return ledger.selectExpr(
        "entry_id", *POSTING_COLUMNS, *null_metadata_columns, "'kept' as action"
    )


def build_ledger_upserts(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the upserts from raw export lines for a ledger initialized by ``build_initial_ledger``.

    A line updates an entry only if its transaction ID matches exactly one entry, and the latest update wins.
    Any other line is inserted without an ``entry_id``, so a missing or ambiguous ID never overwrites anything.
    """
    join_keys = ["transaction_id"]
    lines = materialize(standardize(lines).select(*POSTING_COLUMNS, *ARRIVAL_COLUMNS))
    entries = ledger.filter("entry_id is not null and transaction_id != ''")
    matched_entries = join_lookup(
        entries, lines.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    targets = aggregate_by_key(
        matched_entries, join_keys, F.min("entry_id").alias("entry_id")
    ).filter(col(GROUP_SIZE) == 1)
    lines = join_lookup(lines, targets.drop(GROUP_SIZE), join_keys, "left")

    incoming_updates = lines.filter(all_not_null(["entry_id"])).withColumn(
        "applied", lit(False)
    )
    applied_updates = ledger.filter("action = 'updated'").withColumn(
        "applied", lit(True)
    )
    latest = keep_last(
        union_by_name([incoming_updates, applied_updates]),
        ["entry_id"],
        ["received_at", "source_file", "line_no", "applied"],
    )
    updated = latest.filter("not applied").withColumn("action", lit("updated"))

    unmatched = lines.filter("entry_id is null").select(*POSTING_COLUMNS).distinct()
    inserted = null_safe_join(
        unmatched, ledger.filter("action = 'inserted'"), POSTING_COLUMNS, "left_anti"
    )
    upserts = union_by_name([updated, inserted.withColumn("action", lit("inserted"))])
    return upserts.select(*(col(column).cast(dtype) for column, dtype in ledger.dtypes))


def build_initial_master(master: DataFrame) -> DataFrame:
    """Clean the vendor master, drop vendors without an ID and convert it to the target schema for merging updates."""
    null_metadata_columns = (
        "cast(null as bigint) as update_id",
        "cast(null as timestamp_ntz) as changed_at",
    )
    vendors = clean_vendors(master).filter(all_not_null(["vendor_id"]))
    return vendors.selectExpr(
        *VENDOR_COLUMNS, *null_metadata_columns, "'kept' as action"
    )


def build_master_upserts(vendors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the upserts from raw vendor updates for a master initialized by ``build_initial_master``.

    A vendor's latest update replaces its whole record. Timestamp ties go to the update delivered last.
    """
    version_columns = ["changed_at", "update_id"]
    latest = keep_last(
        standardize_vendors(updates).filter(all_not_null(["vendor_id"])),
        ["vendor_id"],
        version_columns,
    )
    stored_versions = vendors.select(
        "vendor_id",
        struct(*version_columns).alias("stored"),
        col("action").alias("stored_action"),
    )
    upserts = latest.join(stored_versions, "vendor_id", "left").filter(
        isnull("stored") | (struct(*version_columns) > col("stored"))
    )
    action = when(col("stored_action") != "inserted", "updated").otherwise("inserted")
    return upserts.withColumn("action", action).select(
        *(col(column).cast(dtype) for column, dtype in vendors.dtypes)
    )
