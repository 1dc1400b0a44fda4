"""Score duplicate-payment candidates with a model trained on past auditor reviews.

Instalments, recurring fees and rows exported twice are all false positives in the duplicate screen. A random forest
learns to separate them from true duplicates using features of the duplicate group, such as the days between entries.
"""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, datediff, isnull, lit

from tieout.functions.draws import DEFAULT_SEED
from tieout.functions.frames import union_by_name
from tieout.models.holdout import held_out
from tieout.operators.duplicates import filter_payments
from tieout.primitives.keyed import GROUP_SIZE, join_lookup, repeated
from tieout.schema import PAYMENT_KEY
from tieout.storage.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.25
DEFAULT_SCORE = 0.5
# Labels may be scarce, so bootstrapping is disabled. Trees differ through feature subsampling instead.
RANDOM_FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 6,
    "maxBins": 64,
    "minInstancesPerNode": 5,
    "bootstrap": False,
    "featureSubsetStrategy": "0.5",
}


def score_candidates(
    ledger: DataFrame, reviews: DataFrame, model_folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on reviews outside the holdout set, save to a new folder, and ``score`` all candidates with the saved model."""
    candidates = materialize(build_candidate_features(ledger, reviews))
    candidates = candidates.withColumn(
        "held_out", held_out(candidates, "confirmed", HOLDOUT_FRACTION, seed)
    )
    train_df = candidates.filter("confirmed is not null and not held_out")
    if train_df.isEmpty():
        log.warning(
            "There are no verdicts to learn from, so every candidate scores %s",
            DEFAULT_SCORE,
        )
        return candidates.withColumn("score", lit(DEFAULT_SCORE)).drop("evidence")

    train(train_df, seed).save(model_folder)
    scored = score(candidates, model_folder)
    log.info(
        "Area under the ROC curve on held-out verdicts: %s",
        compute_roc_auc(scored.filter("held_out")),
    )
    return scored


def build_candidate_features(ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``confirmed`` label and ``evidence`` features of each entry with a duplicate payment key or a review."""
    compared_columns = ("transaction_id", "description", "gl_account", "source_file")
    mismatch_flags = array(
        *(F.min(F.hash(column)) != F.max(F.hash(column)) for column in compared_columns)
    )
    groups = repeated(
        filter_payments(ledger),
        PAYMENT_KEY,
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        mismatch_flags.alias("varies"),
    )
    features = [
        col(GROUP_SIZE),
        isnull("invoice_number"),
        col("amount"),
        datediff("last_date", "first_date"),
        datediff("txn_date", "first_date"),
        *(col("varies")[position] for position in range(len(compared_columns))),
    ]
    entries = ledger.select("entry_id", *PAYMENT_KEY, "txn_date")
    matched = union_by_name(
        [
            join_lookup(filter_payments(entries), groups, PAYMENT_KEY),
            join_lookup(entries, reviews, ["entry_id"]),
        ]
    )
    aggregates = (
        F.max(column).alias(column)
        for column in matched.columns
        if column not in entries.columns
    )
    candidates = matched.groupBy(*entries.columns).agg(*aggregates)
    imputed_features = array(
        *(coalesce(feature.cast("double"), lit(-1.0)) for feature in features)
    )
    return candidates.select(
        "entry_id", "confirmed", imputed_features.alias("evidence")
    )


def train(train_df: DataFrame, seed: int = DEFAULT_SEED) -> RandomForestRegressionModel:
    """Fit a random forest that predicts the fraction of confirmed duplicates among similar candidates."""
    features_df = train_df.select(
        array_to_vector("evidence").alias("features"), col("confirmed").cast("double")
    )
    return RandomForestRegressor(
        labelCol="confirmed", predictionCol="score", seed=seed, **RANDOM_FOREST_PARAMS
    ).fit(features_df)


def score(candidates: DataFrame, model_folder: str) -> DataFrame:
    """Apply a saved model to the candidates, replacing the ``evidence`` features with a ``score``."""
    model = RandomForestRegressionModel.load(model_folder)
    return model.transform(
        candidates.withColumn("features", array_to_vector("evidence"))
    ).drop("evidence", "features")


def compute_roc_auc(scored: DataFrame) -> float:
    """Return the ROC AUC: the probability that a confirmed candidate outscores an unconfirmed one, ties counting half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(
        scored.withColumn("label", col("confirmed").cast("double"))
    )
