"""Queries that check ``ledger_entries`` against ``entry_approvals`` and each business unit's ``approval_limits``."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import approvals
from tieout.sources.tables import load_ledger, load_table


def approval_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries that are unapproved, self-approved, or at or above the limit with too few approvers. Log the result."""
    entry_approvals, limits = (
        load_table(spark, data_dir, name)
        for name in ("entry_approvals", "approval_limits")
    )
    return approvals.log_approval_results(
        approvals.approval_exceptions(
            load_ledger(spark, data_dir), entry_approvals, limits
        )
    )


def manual_journal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all manual journals, flagging leading nines, round amounts, backdating and rare preparer-approver pairs."""
    return approvals.screen_manual_journals(
        load_ledger(spark, data_dir), load_table(spark, data_dir, "entry_approvals")
    )


def split_payment_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that may have been split into several same-day invoices to stay below the approval limit."""
    return approvals.find_split_payments(
        load_ledger(spark, data_dir), load_table(spark, data_dir, "approval_limits")
    )
