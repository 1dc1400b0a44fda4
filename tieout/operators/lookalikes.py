"""Detect duplicates that exact matching misses: mistyped invoices, transitive partial matches and overlapping exports.

None of these operators compares entries pairwise. Entries are counted by shared match keys and the counts are
combined, so a recurring fee with a billion similar entries costs no more than a billion unrelated entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lag,
    lead,
    least,
    lit,
    pmod,
    reduce,
    sequence,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tieout.functions.frames import union_by_name
from tieout.functions.money import total
from tieout.functions.nulls import all_not_null
from tieout.functions.text import (
    FINGERPRINT_COLUMNS,
    normalize_alphanumeric,
    fingerprint,
)
from tieout.operators.duplicates import merge_entry_counts, count_entries_by_key
from tieout.primitives.clusters import cluster_members
from tieout.primitives.edits import with_wildcard_variants
from tieout.primitives.keyed import (
    SALT_COLUMN,
    join_lookup,
    filter_duplicate_keys,
    with_salt,
    spread,
)
from tieout.schema import BUSINESS_COLUMNS, PAYMENT_KEY
from tieout.storage.scratch import materialize

# Maximum number of days between a payment and its re-posting.
REPOSTING_DAYS = 3
# Placeholders for unassigned transaction IDs, which are never used to link entries.
PLACEHOLDER_IDS = ("", "PENDING")
FILES_PER_SLICE = 50

_DAILY_GROUP_KEY = ("vendor_id", "amount", "day", "core")


def near_duplicates(ledger: DataFrame, days: int = REPOSTING_DAYS) -> DataFrame:
    """Return entries that share a vendor and amount within ``days`` but have slightly different invoice numbers.

    The raw invoice numbers must differ, while their normalized alphanumeric forms are equal or one edit apart. Each
    row includes ``n_matches`` and the lowest matching entry ID as ``first_match_id``.
    """
    columns = ["entry_id", "vendor_id", "invoice_number", "txn_date", "amount"]
    entries = ledger.select(*columns, unix_date("txn_date").alias("day")).filter(
        all_not_null(columns)
    )
    candidates = _prefilter_candidates(entries, days).withColumn(
        "core", normalize_alphanumeric(col("invoice_number"))
    )
    candidates = materialize(candidates).filter("core != ''")

    raw_invoice_key = [*_DAILY_GROUP_KEY, "invoice_number"]
    raw_invoice_counts = count_entries_by_key(candidates, raw_invoice_key)
    exact_matches = raw_invoice_counts.select(
        *raw_invoice_key,
        F.sum("n").over(_date_range_window(PAYMENT_KEY, days)).alias("own_n"),
        collect_list("first")
        .over(_date_range_window(PAYMENT_KEY, days))
        .alias("own_ids"),
    )
    daily_groups = materialize(merge_entry_counts(raw_invoice_counts, _DAILY_GROUP_KEY))
    matches = join_lookup(
        exact_matches, _count_fuzzy_matches(daily_groups, days), _DAILY_GROUP_KEY
    ).select(
        *raw_invoice_key,
        (col("n") - col("own_n")).alias("n_matches"),
        array_min(array_except("ids", "own_ids")).alias("first_match_id"),
    )
    return join_lookup(
        candidates, matches.filter("n_matches > 0"), raw_invoice_key
    ).drop("day", "core")


def duplicate_cases(
    ledger: DataFrame,
    days: int = REPOSTING_DAYS,
    placeholders: Sequence[str] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Cluster entries linked transitively by any match rule, returning each one's ``case_id`` and ``case_size``.

    Entries match on transaction ID; on vendor, invoice and amount; or, within ``days``, on amount plus either
    vendor or invoice.
    """
    day = unix_date("txn_date")
    constant_day = lit(0)
    is_valid_id = ~col("transaction_id").isin(*placeholders)
    # Map each rule's key columns to the day used for matching; null if the entry lacks a required value.
    match_rules = {
        ("transaction_id",): when(
            all_not_null(["transaction_id"]) & is_valid_id, constant_day
        ),
        PAYMENT_KEY: when(all_not_null(["vendor_id", "amount"]), constant_day),
        ("vendor_id", "amount"): when(all_not_null(["vendor_id", "amount"]), day),
        ("invoice_number", "amount"): when(
            all_not_null(["invoice_number", "amount"]), day
        ),
    }
    match_keys = union_by_name(
        [
            ledger.withColumns(
                {**fingerprint(lit(rule_id), *map(col, columns)), "day": match_day}
            )
            for rule_id, (columns, match_day) in enumerate(match_rules.items())
        ]
    )
    match_keys = match_keys.filter(all_not_null(["day"])).select(
        "entry_id", *FINGERPRINT_COLUMNS, "day"
    )
    cases = cluster_members(
        _find_session_members(match_keys, days).select(
            col("entry_id").alias("member"), "anchor"
        )
    )
    return cases.withColumnsRenamed(
        {"member": "entry_id", "cluster_id": "case_id", "cluster_size": "case_size"}
    )


def file_overlap(ledger: DataFrame) -> DataFrame:
    """Return pairs of export files that share postings, with the count and total amount of those postings.

    Postings found in the same set of files are aggregated first, so each set is expanded into pairs only once.
    """
    occurrences = ledger.withColumns(fingerprint(*map(col, BUSINESS_COLUMNS)))
    occurrences = filter_duplicate_keys(
        occurrences.select("entry_id", *FINGERPRINT_COLUMNS, "amount", "source_file"),
        FINGERPRINT_COLUMNS,
    )
    posting = struct(*FINGERPRINT_COLUMNS).alias("posting")
    occurrences = materialize(
        occurrences.select(posting, "amount", "source_file").distinct()
    )

    file_set_fingerprint = [
        bit_xor(hash_part).alias(name)
        for name, hash_part in fingerprint(col("source_file")).items()
    ]
    file_sets = (
        occurrences.groupBy("posting", "amount")
        .agg(count("*").alias("n_files"), *file_set_fingerprint)
        .filter("n_files > 1")
        .groupBy("n_files", *FINGERPRINT_COLUMNS)
        .agg(
            F.min("posting").alias("posting"),
            count("*").alias("n"),
            total("amount").alias("value"),
        )
    )
    members = spread(
        join_lookup(occurrences, file_sets, ["posting"]), ["posting", "source_file"]
    )
    file = col("source_file")
    n_slices = ceil(col("n_files") / FILES_PER_SLICE)
    left = members.select(
        "posting",
        "n",
        "value",
        file.alias("file_a"),
        pmod(F.hash(file), n_slices).alias("slice"),
    )
    right = members.select(
        "posting",
        file.alias("file_b"),
        explode(sequence(lit(0), n_slices - 1)).alias("slice"),
    )
    # The output requires every pair. Salt the self-join by slice so that a large file set is split across tasks.
    join_keys = ["posting", "slice"]
    pairs = (
        spread(left, join_keys)
        .join(right.hint("merge"), join_keys)
        .filter("file_a < file_b")
        .groupBy("file_a", "file_b")
    )
    return pairs.agg(
        F.sum("n").alias("shared_postings"), total("value").alias("shared_amount")
    )


def _prefilter_candidates(entries: DataFrame, days: int) -> DataFrame:
    """Cheaply drop the many entries that have no other invoice with the same vendor and amount on a nearby date.

    Dates are bucketed into periods, and an entry counts towards every period within ``days`` of its date.
    """

    def period_key(offset: int) -> Column:
        return xxhash64(
            "vendor_id", "amount", floor((col("day") + offset) / (4 * days + 1))
        )

    invoice_hash = xxhash64("invoice_number")
    nearby_periods = when(
        period_key(-days) == period_key(days), array(period_key(0))
    ).otherwise(array(period_key(-days), period_key(days)))
    periods = entries.withColumn("period", explode(nearby_periods)).groupBy("period")
    multi_invoice_periods = (
        periods.agg((F.min(invoice_hash) != F.max(invoice_hash)).alias("mixed"))
        .filter("mixed")
        .select("period")
    )
    return join_lookup(
        entries.withColumn("period", period_key(0)),
        multi_invoice_periods,
        ["period"],
        "left_semi",
    ).drop("period")


def _date_range_window(partition_keys: Sequence[str], days: int) -> WindowSpec:
    """Build a +/- ``days`` window. Rows are daily counts, so the date range and character set bound partition size."""
    return Window.partitionBy(*partition_keys).orderBy("day").rangeBetween(-days, days)


def _count_fuzzy_matches(daily_groups: DataFrame, days: int) -> DataFrame:
    """Return each daily group's count ``n`` and lowest ``ids`` of entries within ``days`` and one edit of ``core``."""
    invoice_window = _date_range_window(["vendor_id", "amount", "core"], days)
    normalized_matches = daily_groups.withColumns(
        {
            "n": F.sum("n").over(invoice_window),
            "ids": flatten(
                collect_list(array("first", "runner_up")).over(invoice_window)
            ),
        }
    )

    def is_new_fuzzy_match(other: Column) -> Column:
        """Check that a group sharing this variant has a different ``core`` and isn't counted under an earlier variant."""
        masked = col("hidden")
        other_masked = other["hidden"]
        return (
            when(masked == "", other["starts_run"])
            .when(other_masked == "", col("starts_run"))
            .otherwise(masked != other_masked)
        )

    variant_matches = collect_list(struct("hidden", "starts_run", "n", "first")).over(
        _date_range_window(FINGERPRINT_COLUMNS, days)
    )
    others = col("others")
    n_others = reduce(others["n"], lit(0).cast("long"), lambda acc, n: acc + n)
    # The first entry ID is unique to each daily group, so it serves as the group's key.
    one_edit_matches = (
        with_wildcard_variants(daily_groups, "core", within=["vendor_id", "amount"])
        .withColumn("alike", variant_matches)
        .filter(size("alike") > 1)
        .withColumn("others", F.filter("alike", is_new_fuzzy_match))
        .groupBy("first")
        .agg(
            F.sum(n_others).alias("other_n"),
            F.min(array_min(others["first"])).alias("other_first"),
        )
    )
    return normalized_matches.join(one_edit_matches, "first", "left").select(
        *_DAILY_GROUP_KEY,
        (col("n") + coalesce("other_n", lit(0))).alias("n"),
        array_append("ids", col("other_first")).alias("ids"),
    )


def _sessionize(df: DataFrame, partition_keys: Sequence[str], days: int) -> DataFrame:
    """Add a session number, ``run``, within each partition. A gap of more than ``days`` starts a new session."""
    window = Window.partitionBy(*partition_keys).orderBy("day")
    gaps = df.withColumn("gap", col("day") - lag("day").over(window))
    return gaps.withColumn("run", count_if(col("gap") > days).over(window))


def _find_session_members(match_keys: DataFrame, days: int) -> DataFrame:
    """Return the rows in multi-entry sessions, with each session's lowest entry ID as ``anchor``.

    One shuffle handles all but the hot keys, whose sessions span salt buckets and are computed from daily counts.
    """
    partition_keys = [*FINGERPRINT_COLUMNS, SALT_COLUMN]
    is_hot_key = col(SALT_COLUMN).isNotNull()
    day = col("day")
    window = Window.partitionBy(*partition_keys).orderBy("day")
    has_nearby_entry = (
        least(day - lag(day).over(window), lead(day).over(window) - day) <= days
    )
    candidates = (
        with_salt(match_keys, FINGERPRINT_COLUMNS)
        .withColumn("kept", is_hot_key | has_nearby_entry)
        .filter("kept")
    )
    anchor = F.min("entry_id").over(Window.partitionBy(*partition_keys, "run"))
    members = materialize(
        _sessionize(candidates, partition_keys, days).select(
            *match_keys.columns, SALT_COLUMN, anchor.alias("anchor")
        )
    )

    hot_key_rows = members.filter(is_hot_key).drop("anchor")
    hot_key_members = join_lookup(
        hot_key_rows,
        _find_session_anchors(hot_key_rows, days),
        [*FINGERPRINT_COLUMNS, "day"],
    )
    return members.filter(~is_hot_key).unionByName(hot_key_members)


def _find_session_anchors(match_keys: DataFrame, days: int) -> DataFrame:
    """Return the session's lowest entry ID for each match key and day, excluding single-entry sessions."""
    session_window = Window.partitionBy(*FINGERPRINT_COLUMNS, "run")
    return (
        _sessionize(
            count_entries_by_key(match_keys, [*FINGERPRINT_COLUMNS, "day"]),
            FINGERPRINT_COLUMNS,
            days,
        )
        .select(
            *FINGERPRINT_COLUMNS,
            "day",
            F.min("first").over(session_window).alias("anchor"),
            F.sum("n").over(session_window).alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
