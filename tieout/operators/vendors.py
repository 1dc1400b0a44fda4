"""Cleaning, deduplication and data quality checks for the vendor master."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from tieout.functions.money import total
from tieout.functions.text import (
    FINGERPRINT_COLUMNS,
    normalize_alphanumeric,
    collapse_whitespace,
    normalize_name,
)
from tieout.operators.cleaning import normalize_headers, trim_identifiers
from tieout.primitives.clusters import cluster_members
from tieout.primitives.edits import with_wildcard_variants
from tieout.primitives.keyed import (
    keep_first,
    join_lookup,
    repeated,
    filter_duplicate_keys,
)
from tieout.schema import require_columns
from tieout.session import run_concurrently
from tieout.storage.scratch import materialize

FILE_ORDER = ("line_no",)


def standardize_vendors(records: DataFrame) -> DataFrame:
    """Trim vendor IDs and normalize vendor names without dropping any records."""
    return _with_trimmed_ids(records).withColumn(
        "vendor_name", normalize_name(col("vendor_name"))
    )


def deduplicate_vendors(
    master: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Keep the first record per trimmed vendor ID, treating null IDs as one key. Names are left unchanged."""
    return keep_first(_with_trimmed_ids(master), ["vendor_id"], order).drop(*order)


def clean_vendors(master: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep each vendor's first record by ``order``, even if a later one is more complete, and normalize its name."""
    return deduplicate_vendors(master, order).withColumn(
        "vendor_name", normalize_name(col("vendor_name"))
    )


def get_known_vendor_ids(master: DataFrame) -> DataFrame:
    """Return the distinct trimmed, non-null vendor IDs from a raw or cleaned master."""
    return (
        trim_identifiers(master.select("vendor_id"), ["vendor_id"]).dropna().distinct()
    )


def with_in_master(vendors: DataFrame, master: DataFrame) -> DataFrame:
    """Add an ``in_master`` flag to a table with one row per vendor. The flag is null when the vendor ID is null."""
    known_ids = get_known_vendor_ids(master).withColumn("in_master", lit(True))
    in_master = when(isnotnull("vendor_id"), isnotnull("in_master"))
    return vendors.join(known_ids, "vendor_id", "left").withColumn(
        "in_master", in_master
    )


def find_master_conflicts(master: DataFrame) -> DataFrame:
    """Return records dropped by deduplication whose name or category differs from the retained record."""
    records = standardize_vendors(master).dropna(subset="vendor_id")
    record = struct("line_no", "vendor_name", "category")
    duplicates = join_lookup(
        records,
        repeated(records, ["vendor_id"], F.min(record).alias("kept")),
        ["vendor_id"],
    )
    retained = col("kept")
    matches_retained = col("vendor_name").eqNullSafe(retained["vendor_name"]) & col(
        "category"
    ).eqNullSafe(retained["category"])
    return duplicates.filter(~matches_retained).select(
        "line_no",
        "vendor_id",
        "vendor_name",
        "category",
        retained["line_no"].alias("kept_line_no"),
        retained["vendor_name"].alias("kept_name"),
        retained["category"].alias("kept_category"),
    )


def orphan_remediation(
    ledger: DataFrame, master: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each vendor ID missing from the master with its spend, a suggested correction and its onboarding date."""
    known_ids = get_known_vendor_ids(master)
    normalized_id = normalize_alphanumeric(col("vendor_id"))
    orphans = (
        ledger.dropna(subset="vendor_id")
        .groupBy("vendor_id")
        .agg(
            count("*").alias("n_rows"),
            total("amount").alias("total_spend"),
            F.min("received_at").cast("date").alias("first_seen"),
        )
        .join(known_ids, "vendor_id", "left_anti")
        .withColumn("core", normalized_id)
    )
    suggestions = (
        known_ids.groupBy(normalized_id.alias("core"))
        .agg(F.min("vendor_id").alias("suggested_id"))
        .filter("core != ''")
    )
    onboarding_dates = (
        trim_identifiers(updates, ["vendor_id"])
        .groupBy("vendor_id")
        .agg(F.min("changed_at").cast("date").alias("onboarded_on"))
    )
    status = (
        when(isnotnull("onboarded_on"), "onboarded")
        .when(isnotnull("suggested_id"), "miskeyed")
        .otherwise("open")
    )
    return (
        join_lookup(orphans, suggestions, ["core"], "left")
        .join(onboarding_dates, "vendor_id", "left")
        .select(
            "vendor_id",
            "n_rows",
            "total_spend",
            "first_seen",
            "onboarded_on",
            datediff("onboarded_on", "first_seen").alias("days_to_onboard"),
            "suggested_id",
            status.alias("status"),
        )
    )


def cluster_vendor_names(master: DataFrame) -> DataFrame:
    """Transitively cluster vendors whose names are within an edit distance of one, after normalizing case and whitespace."""
    normalized_name = lower(collapse_whitespace(col("vendor_name"))).alias("name")
    vendors = deduplicate_vendors(
        master.select(*FILE_ORDER, "vendor_id", "vendor_name")
    )
    vendors = materialize(
        vendors.select(col("vendor_id").alias("member"), normalized_name).dropna()
    ).filter("name != ''")
    name_variants = with_wildcard_variants(
        vendors.groupBy("name").agg(F.min("member").alias("member")), "name"
    )

    def build_edges(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        groups = repeated(df, key_columns, F.min("member").alias("anchor"))
        return join_lookup(df, groups, key_columns).select("member", "anchor")

    shared_fingerprints = materialize(
        filter_duplicate_keys(
            name_variants.select("member", *FINGERPRINT_COLUMNS), FINGERPRINT_COLUMNS
        )
    )
    exact_edges, fuzzy_edges = run_concurrently(
        master.sparkSession,
        lambda: build_edges(vendors, ["name"]),
        lambda: build_edges(shared_fingerprints, FINGERPRINT_COLUMNS),
    )
    return cluster_members(exact_edges.union(fuzzy_edges)).withColumnRenamed(
        "member", "vendor_id"
    )


def _with_trimmed_ids(records: DataFrame) -> DataFrame:
    records = normalize_headers(records)
    require_columns(records.columns, ["vendor_id", "vendor_name"], "the vendor master")
    return trim_identifiers(records, ["vendor_id"])
