"""Predict a posting's nominal code from its vendor, description and amount.

The model is naive Bayes stored as DataFrames, so it scales to any number of codes, words and vendors. One table holds
each vendor's most frequent code, which is used as a feature alongside the words. The other holds the weights for each
observed (feature, code) pair. Scoring joins the distinct feature sets to the weights table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    lit,
    log1p,
    log2,
    max_by,
    signum,
    struct,
    to_json,
)

from tieout.functions.draws import DEFAULT_SEED
from tieout.functions.text import FINGERPRINT_COLUMNS, fingerprint, nominal_code, words
from tieout.models.holdout import held_out
from tieout.primitives.keyed import Lookup, join_lookup, spread
from tieout.schema import InputError
from tieout.session import run_concurrently
from tieout.storage.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2
SMOOTHING = 0.01

# Added to every feature set. It maps to the most frequent code, so entries with only unseen features get a prediction.
_FALLBACK_TOKEN = ""
_PREDICTION_SCHEMA = "entry_id bigint, nominal_code string, held_out boolean, predicted_code string, confidence double"


@dataclass(frozen=True)
class CodingModel:
    """Naive Bayes model: ``habits`` holds each vendor's ``usual_code``, ``evidence`` the weights per ``clue`` and ``code``.

    A ``clue`` is a feature token. A code's log score is its ``prior``, plus ``unseen`` for each of the entry's
    in-vocabulary features, plus the ``lift`` of the features observed with that code. ``part`` sums to one over a
    feature's rows, so summing it counts the in-vocabulary features.
    """

    habits: DataFrame
    evidence: DataFrame

    @classmethod
    def train(cls, entries: DataFrame) -> "CodingModel":
        """Fit the model on all given entries, which must have a ``nominal_code``."""
        entries = entries.withColumnRenamed("nominal_code", "code")
        vendor_code_counts = materialize(entries.groupBy("vendor_id", "code").count())
        if vendor_code_counts.isEmpty():
            raise InputError("No entry has an account to learn from")
        usual_codes = vendor_code_counts.groupBy("vendor_id").agg(
            F.max(struct("count", "code"))["code"].alias("usual_code")
        )
        vendor_lookup = Lookup(
            usual_codes.filter("vendor_id is not null"), ["vendor_id"]
        )

        tokens = _with_feature_tokens(vendor_lookup.join(entries, "left")).select(
            "code", explode("clues").alias("clue")
        )
        token_counts = materialize(tokens.groupBy("clue", "code").count())
        vocabulary = Lookup(
            token_counts.groupBy("clue").agg((1 / count("*")).alias("part")), ["clue"]
        )
        vocabulary.prepare()
        unseen_log_prob = F.log(
            SMOOTHING / (F.sum("count") + SMOOTHING * vocabulary.table.count())
        ).alias("unseen")
        priors = vendor_code_counts.groupBy("code").agg(
            F.log(F.sum("count")).alias("prior")
        )
        code_lookup = Lookup(
            priors.join(token_counts.groupBy("code").agg(unseen_log_prob), "code"),
            ["code"],
        )

        lifts = token_counts.select(
            "clue", "code", log1p(col("count") / SMOOTHING).alias("lift")
        )
        weights = code_lookup.join(vocabulary.join(lifts))
        most_frequent_code = code_lookup.table.orderBy(desc("prior"), "code").limit(1)
        fallback = most_frequent_code.withColumns(
            {"clue": lit(_FALLBACK_TOKEN), "lift": lit(0.0), "part": lit(0.0)}
        )
        return cls(vendor_lookup.table, weights.unionByName(fallback))

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add the most likely code as ``predicted_code`` and its probability as ``confidence``.

        Candidates are the codes observed with any of the entry's features. Naive Bayes assumes independent
        features, so confidences rank predictions well but tend to be overestimated.
        """
        featurized = _with_feature_tokens(
            join_lookup(entries, self.habits, ["vendor_id"], "left")
        )
        featurized = featurized.withColumns(fingerprint(to_json("clues")))
        feature_sets = spread(
            featurized.select(*FINGERPRINT_COLUMNS, "clues").distinct(),
            FINGERPRINT_COLUMNS,
        )
        tokens = feature_sets.select(
            *FINGERPRINT_COLUMNS,
            explode(array_append("clues", _FALLBACK_TOKEN)).alias("clue"),
        )
        candidates = (
            join_lookup(tokens, self.evidence, ["clue"])
            .groupBy(*FINGERPRINT_COLUMNS, "code", "prior", "unseen")
            .agg(F.sum("lift").alias("lift"), F.sum("part").alias("part"))
        )
        feature_set_window = Window.partitionBy(*FINGERPRINT_COLUMNS)
        score = (
            col("prior")
            + col("lift")
            + col("unseen") * F.sum("part").over(feature_set_window)
        )
        scored = candidates.withColumn("score", F.round(score, 9))
        predictions = (
            scored.withColumn(
                "odds", exp(col("score") - F.max("score").over(feature_set_window))
            )
            .groupBy(*FINGERPRINT_COLUMNS)
            .agg(
                max_by("code", struct("score", "code")).alias("predicted_code"),
                (1 / F.sum("odds")).alias("confidence"),
            )
        )
        return join_lookup(featurized, predictions, FINGERPRINT_COLUMNS).select(
            *entries.columns, "predicted_code", "confidence"
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        run_concurrently(
            self.habits.sparkSession,
            lambda: self.habits.write.parquet(f"{folder}/habits"),
            lambda: self.evidence.write.parquet(f"{folder}/evidence"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CodingModel":
        """Load a saved model from ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/habits"),
            spark.read.parquet(f"{folder}/evidence"),
        )


def predict_account_codes(
    ledger: DataFrame, model_folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on coded entries outside the holdout set, save to a new folder, and predict all entries with the saved model.

    A high-confidence prediction that differs from the entry's ``nominal_code`` suggests a mapping error.
    """
    if ledger.isEmpty():
        return ledger.sparkSession.createDataFrame([], _PREDICTION_SCHEMA)
    entries = ledger.withColumn("nominal_code", nominal_code(col("gl_account")))
    entries = entries.withColumn(
        "held_out", held_out(entries, "nominal_code", HOLDOUT_FRACTION, seed)
    )
    CodingModel.train(entries.filter("nominal_code is not null and not held_out")).save(
        model_folder
    )

    scored = CodingModel.load(ledger.sparkSession, model_folder).predict(entries)
    predictions = materialize(
        scored.select(
            "entry_id", "nominal_code", "held_out", "predicted_code", "confidence"
        )
    )
    log.info(
        "Accuracy on held-out entries: %s",
        compute_accuracy(predictions.filter("held_out")),
    )
    return predictions


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of entries whose predicted code matches the actual code, or None if there are no entries."""
    return predictions.agg(
        avg((col("predicted_code") == col("nominal_code")).cast("int"))
    ).first()[0]


def _with_feature_tokens(entries: DataFrame) -> DataFrame:
    """Add feature tokens as ``clues``: the vendor's usual code, a signed log2 amount bucket and the description's words."""
    amount = col("amount")
    amount_bucket = (signum(amount) * ceil(log2(F.abs(amount) + 1))).cast("int")
    categorical_features = {"usual_code": col("usual_code"), "band": amount_bucket}
    categorical_tokens = array(
        *(
            concat_ws("", lit(f"{name}="), value)
            for name, value in categorical_features.items()
        )
    )
    return entries.withColumn(
        "clues", concat(categorical_tokens, words(col("description")))
    )
