"""Route exceptions to the business units that own them and summarize residual risk for finance leadership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, when

from tieout.functions.money import total
from tieout.functions.text import business_unit
from tieout.operators.controls import (
    DUPLICATE_PAYMENTS,
    RECONCILIATION,
    REFERENTIAL_INTEGRITY,
)
from tieout.operators.vendors import get_known_vendor_ids
from tieout.primitives.keyed import join_lookup
from tieout.session import run_concurrently
from tieout.storage.outputs import CSV, publish, write_output
from tieout.storage.scratch import materialize

STATUSES = ("confirmed", "cleared", "remediated", "open")
AT_RISK_STATUSES = ("confirmed", "open")


def with_status(
    register: DataFrame, reviews: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add ``business_unit`` and ``status`` columns to the exception register.

    A duplicate-payment candidate is ``confirmed`` or ``cleared`` by an auditor's review of the same ``entry_id``. An
    orphan is ``remediated`` once its vendor appears in ``updates``. All other exceptions are ``open``.
    """
    check_name = col("check_name")
    verdicts = reviews.select("entry_id", col("confirmed").alias("_confirmed")).dropna()
    onboarded = get_known_vendor_ids(updates).withColumn("_onboarded", lit(True))
    status = (
        when((check_name == DUPLICATE_PAYMENTS) & col("_confirmed"), "confirmed")
        .when((check_name == DUPLICATE_PAYMENTS) & ~col("_confirmed"), "cleared")
        .when((check_name == REFERENTIAL_INTEGRITY) & col("_onboarded"), "remediated")
        .otherwise("open")
    )
    joined_df = join_lookup(
        join_lookup(register, verdicts, ["entry_id"], "left"),
        onboarded,
        ["vendor_id"],
        "left",
    )
    status_df = joined_df.withColumns(
        {"business_unit": business_unit(col("gl_account")), "status": status}
    )
    return status_df.drop("_confirmed", "_onboarded")


def summarize_statuses(status_df: DataFrame) -> DataFrame:
    """Count exceptions by status and sum the at-risk ``residual_value`` for each business unit and check."""
    status = col("status")
    exposure = F.abs(
        when(col("check_name") == RECONCILIATION, col("variance")).otherwise(
            col("amount")
        )
    )
    return status_df.groupBy("business_unit", "check_name").agg(
        count("*").alias("n_exceptions"),
        *(count_if(status == name).alias(f"n_{name}") for name in STATUSES),
        total(when(status.isin(*AT_RISK_STATUSES), exposure)).alias("residual_value"),
    )


def escalate(
    register: DataFrame, reviews: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the ``summary`` and ``extracts`` CSV outputs under ``folder`` and return the summary read from storage.

    At-risk exceptions are partitioned into ``extracts/owner=unit-<unit>``, or ``owner=unassigned`` if the unit is null.
    """
    status_df = with_status(materialize(register), reviews, updates)
    owner = coalesce(concat(lit("unit-"), "business_unit"), lit("unassigned"))
    # Rebalancing writes a single file for a small unit while still splitting a very large unit across tasks.
    extracts = (
        status_df.filter(col("status").isin(*AT_RISK_STATUSES))
        .withColumn("owner", owner)
        .hint("rebalance", "owner")
    )
    summary, _ = run_concurrently(
        register.sparkSession,
        lambda: publish(summarize_statuses(status_df), folder, "summary", CSV),
        lambda: write_output(extracts, folder, "extracts", CSV, by=["owner"]),
    )
    return summary
