import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support.frames import (
    assert_same_rows,
    column,
    ledger,
    master,
    read_rows,
    run_sql,
    table,
)
from tieout.models import account_coding, duplicate_review, unusual_postings
from tieout.models.holdout import held_out
from tieout.plans import duplicates_sql, learning


def test_holdout_split_is_exact_and_deterministic_with_few_labels(spark):
    df = spark.range(60).selectExpr(
        "id as entry_id", "if(id < 40, id % 2, null) as label"
    )
    holdout_ids = column(df.filter(held_out(df, "label", 0.25, seed=1)), "entry_id")
    assert len(holdout_ids) == 10 and max(holdout_ids) < 40

    relabelled = df.withColumn("label", 1 - col("label")).repartition(5)
    assert (
        column(
            relabelled.filter(held_out(relabelled, "label", 0.25, seed=1)), "entry_id"
        )
        == holdout_ids
    )


def test_duplicate_model_meets_holdout_auc_threshold(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "tieout"):
        scored = learning.duplicate_review_model(spark, sample_dir).collect()
    holdout = [row for row in scored if row.held_out]
    assert 0.2 <= len(holdout) / sum(row.confirmed is not None for row in scored) <= 0.3

    positives, negatives = (
        [row.score for row in holdout if row.confirmed is label]
        for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    assert auc >= 0.8
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(auc)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_candidate_and_reviewed_entry_is_scored(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(
        data_dir,
        f"""SELECT entry_id, confirmed FROM ledger_entries LEFT JOIN duplicate_reviews USING (entry_id)
        WHERE duplicate_reviews.entry_id IS NOT NULL
            OR entry_id IN (SELECT entry_id FROM ({duplicates_sql.DUPLICATE_PAYMENTS}))""",
    )
    scored = learning.duplicate_review_model(spark, data_dir).filter(
        "score between 0 and 1 and held_out is not null"
    )
    assert_same_rows(
        scored.select("entry_id", "confirmed"),
        (row.values() for row in expected.to_pylist()),
    )


@pytest.mark.parametrize(("verdict", "score"), [(None, 0.5), (True, 1.0), (False, 0.0)])
def test_scores_are_constant_with_insufficient_training_data(
    spark, tmp_path, verdict, score
):
    entries = ledger(spark, *[{"invoice_number": "same"}] * 3)
    reviews = table(spark, "duplicate_reviews", [(1, verdict)])
    scored = duplicate_review.score_candidates(
        entries, reviews, str(tmp_path / "model")
    )
    assert column(scored, "score") == [score] * 3


def test_coding_model_meets_holdout_accuracy_threshold(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "tieout"):
        predictions = learning.account_coding_model(spark, sample_dir).collect()
    holdout = [row for row in predictions if row.held_out]
    assert (
        0.15
        <= len(holdout) / sum(row.nominal_code is not None for row in predictions)
        <= 0.25
    )

    accuracy = sum(row.predicted_code == row.nominal_code for row in holdout) / len(
        holdout
    )
    assert accuracy >= 0.75
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(accuracy)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_entry_gets_a_code_seen_in_training(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = learning.account_coding_model(spark, data_dir).collect()
    accounts = {
        row["entry_id"]: row["gl_account"]
        for row in read_rows(data_dir, "ledger_entries")
    }
    assert sorted(row.entry_id for row in predictions) == sorted(accounts)

    training_codes = {row.nominal_code for row in predictions if not row.held_out} - {
        None
    }
    for row in predictions:
        assert row.nominal_code == (
            accounts[row.entry_id] and accounts[row.entry_id].split("-")[0]
        )
        assert row.predicted_code in training_codes and 0 <= row.confidence <= 1


def test_saved_coding_model_predicts_on_new_entries(spark, tmp_path):
    rent = {"vendor_id": "V1", "gl_account": "7100-1", "description": "Office rent"}
    fuel = {"vendor_id": "V2", "gl_account": "7300-2", "description": "Diesel"}
    account_coding.predict_account_codes(
        ledger(spark, *[rent, fuel] * 10), str(tmp_path / "model")
    )

    unseen = ledger(
        spark,
        {"vendor_id": "V2", "description": None},
        {"vendor_id": "V3", "description": "RENT for May"},
    )
    predictions = account_coding.CodingModel.load(
        spark, str(tmp_path / "model")
    ).predict(unseen)
    assert_same_rows(
        predictions.select("entry_id", "predicted_code"), [(1, "7300"), (2, "7100")]
    )


def test_coding_model_handles_high_cardinality_labels(spark, tmp_path):
    def make_posting(code):
        word = str(code).translate(str.maketrans("0123456789", "abcdefghij"))
        return {
            "vendor_id": f"V{code % 3}",
            "gl_account": f"{code}-1",
            "description": word,
        }

    entries = ledger(
        spark, *(make_posting(code) for code in range(1500) for _ in range(4))
    )
    predictions = account_coding.predict_account_codes(entries, str(tmp_path / "model"))
    assert account_coding.compute_accuracy(predictions.filter("held_out")) >= 0.95


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    baseline = [{"amount": 90 + i % 20} for i in range(300)]
    other_vendor = [
        {"vendor_id": "V2", "gl_account": "7000", "description": "Diesel"}
    ] * 300
    anomalies = {
        "vendor": {"vendor_id": "V9"},
        "account": {"gl_account": "7000", "description": "Diesel"},
        "amount": {"amount": 250_000},
        "timing": {"txn_date": date(2019, 12, 29)},
        "wording": {"description": "Yacht charter"},
    }
    entries = ledger(spark, *anomalies.values(), *baseline, *other_vendor)
    entries = entries.withColumn("received_at", lit(date(2026, 4, 2)))
    scores = unusual_postings.score_postings(entries, master(spark, "V1", "V2"))
    assert_same_rows(
        scores.filter("unusual_rank <= 5").select("entry_id", "main_reason"),
        enumerate(anomalies, 1),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_entry_is_scored_and_ranked_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = learning.unusual_posting_scores(spark, data_dir).collect()
    scores.sort(key=lambda row: (-row.score, row.entry_id))
    assert [row.unusual_rank for row in scores] == list(
        range(1, len(read_rows(data_dir, "ledger_entries")) + 1)
    )
    assert all(
        row.score >= 0 and row.main_reason in unusual_postings.SCORE_COMPONENTS
        for row in scores
    )
