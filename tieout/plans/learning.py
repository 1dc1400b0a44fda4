"""Queries that train models on ``ledger_entries`` and score the full table."""

from pyspark.sql import DataFrame, SparkSession

from tieout.models import account_coding, duplicate_review, unusual_postings
from tieout.sources.tables import load_ledger, load_table
from tieout.storage.scratch import new_scratch_path


def duplicate_review_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train on ``duplicate_reviews`` and predict the probability that each candidate is a true duplicate."""
    ledger = load_ledger(spark, data_dir)
    reviews = load_table(spark, data_dir, "duplicate_reviews")
    return duplicate_review.score_candidates(
        ledger, reviews, model_folder or new_scratch_path(spark, "model")
    )


def account_coding_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each entry's nominal code from similar entries, to fill in missing codes and detect miscoding."""
    return account_coding.predict_account_codes(
        load_ledger(spark, data_dir), model_folder or new_scratch_path(spark, "model")
    )


def unusual_posting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entries by anomaly score and report the main contributing feature for each."""
    ledger, master = (
        load_table(spark, data_dir, name)
        for name in ("ledger_entries", "vendor_master")
    )
    return unusual_postings.score_postings(ledger, master)
