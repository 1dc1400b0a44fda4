"""Vendor change history (SCD Type 2) with posting totals for each version.

Updates are sorted within each vendor-day partition, and windows over a vendor's full history see only one row per day.
This limits skew, as no single task sorts all the updates or postings of a high-volume vendor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
)

from tieout.functions.frames import union_by_name
from tieout.functions.money import total
from tieout.functions.nulls import all_not_null, sum_of_counts
from tieout.operators.vendors import clean_vendors, standardize_vendors
from tieout.primitives.keyed import keep_last, join_lookup
from tieout.schema import TOTAL
from tieout.storage.scratch import materialize

_VENDOR_DAY_KEY = ("vendor_id", "valid_from")
_UPDATE_ORDER = ("changed_at", "update_id")


def build_change_history(
    master: DataFrame, updates: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return one row per vendor ``version``, valid over ``[valid_from, valid_to)``; a null bound is open-ended.

    Version 0 is the master record (``listed``) or a placeholder if there is none (``unlisted``), so postings under the
    latter predate onboarding. An update creates a version if it ``onboarded``, ``renamed`` or ``recategorised`` the vendor.
    """
    versions = materialize(_build_versions(master, updates))
    valid_postings = postings.selectExpr(
        "vendor_id", "txn_date as valid_from", "amount", "1 as n"
    ).filter(all_not_null(_VENDOR_DAY_KEY))
    daily_totals = union_by_name(
        [versions.select(*_VENDOR_DAY_KEY, "place"), valid_postings]
    ).groupBy(*_VENDOR_DAY_KEY)
    daily_totals = daily_totals.agg(
        count("place").alias("n_new"),
        count("n").alias("n"),
        total("amount").alias("amount"),
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("valid_from")
    daily_totals = materialize(
        daily_totals.withColumn(
            "closing", (F.sum("n_new").over(vendor_window) - 1).cast("int")
        )
    )

    change_dates = daily_totals.filter("n_new > 0").select(
        *_VENDOR_DAY_KEY,
        "n_new",
        "closing",
        lead("valid_from").over(vendor_window).alias("next")
    )
    numbered_versions = join_lookup(versions, change_dates, _VENDOR_DAY_KEY).select(
        "vendor_id",
        (col("closing") - col("n_new") + col("place")).cast("int").alias("version"),
        "change_type",
        "record.vendor_name",
        "record.category",
        "valid_from",
        expr("if(place = n_new, next, valid_from)").alias("valid_to"),
    )
    spend = daily_totals.groupBy("vendor_id", col("closing").alias("version"))
    spend = spend.agg(
        sum_of_counts("n").alias("n_postings"), total("amount").alias("total_amount")
    )
    defaults = {"n_postings": lit(0), "total_amount": lit(0).cast(TOTAL)}
    history = numbered_versions.join(spend, ["vendor_id", "version"], "left")
    return history.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def _build_versions(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the records that start a version, with their ``change_type`` and 1-based row number per day (``place``)."""
    record = struct("vendor_name", "category").alias("record")
    updates = standardize_vendors(updates).filter(all_not_null(["vendor_id"]))
    updates = updates.select(
        "vendor_id", to_date("changed_at").alias("valid_from"), *_UPDATE_ORDER, record
    ).distinct()
    master_records = (
        clean_vendors(master)
        .filter(all_not_null(["vendor_id"]))
        .select("vendor_id", record)
    )
    records = union_by_name(
        [
            master_records.join(
                updates.select("vendor_id").distinct(), "vendor_id", "full"
            ),
            updates,
        ]
    )

    # Carry each day's last record forward to the start of the vendor's next update day, so lag() can compare across days.
    next_date = lead("valid_from").over(
        Window.partitionBy("vendor_id").orderBy("valid_from")
    )
    carried_forward = keep_last(records, _VENDOR_DAY_KEY, _UPDATE_ORDER).select(
        "vendor_id", next_date.alias("valid_from"), "record"
    )
    vendor_day_window = Window.partitionBy(*_VENDOR_DAY_KEY).orderBy(*_UPDATE_ORDER)
    with_previous = union_by_name(
        [records, carried_forward.dropna(subset="valid_from")]
    )
    with_previous = with_previous.withColumn(
        "last", lag("record").over(vendor_day_window)
    )
    change_type = expr(
        """case when valid_from is null then if(record is null, 'unlisted', 'listed')
                when update_id is null then null
                when last is null then 'onboarded'
                when not record.vendor_name <=> last.vendor_name then 'renamed'
                when not record.category <=> last.category then 'recategorised' end"""
    )
    changes = with_previous.withColumn("change_type", change_type).filter(
        "change_type is not null"
    )
    return changes.select(
        *_VENDOR_DAY_KEY,
        row_number().over(vendor_day_window).alias("place"),
        "change_type",
        "record"
    )
