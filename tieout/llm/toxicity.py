"""Document toxicity scoring with sentence-level attribution, using multiple-instance learning.

Labels are only available per document. The model scores each sentence with a logistic function of its features and
treats a document as toxic if any sentence is: a noisy-OR, with a leak term for toxicity that no sentence explains.
Training shifts weight toward features that explain the labels and away from words that only co-occur with them.

Features (cues) are words and word stems. A sentence with no features scores exactly zero, so length alone never makes
a document toxic. Scoring is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    when,
    xxhash64,
)

from tieout.llm.fitting import bounded_sample, minimize_adam, sigmoid, softplus
from tieout.llm.texts import (
    LETTERS_AND_DIGITS,
    Words,
    group_by_row,
    records,
    slice_by_bytes,
    make_text_udf,
)
from tieout.storage.scratch import materialize

MAX_TRAINING_DOCS = 30_000
MAX_CUES = 20_000
THRESHOLD = 0.5
STEM_BYTES = (5, 6)

_MIN_CUE_DOCS = 2
_MAX_UNCERTAINTY = 6.0
_SENTENCE_BIAS = -4.0
_LASSO, _RIDGE = 0.2, 0.2
_STEPS, _RATE = 300, 0.3
_SCREEN_BITS = 20
_SENTENCE_TERMINATORS = bytes(chr(byte) in ".!?" for byte in range(256))
_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``), their ``weights``, and the score of a document with no features (``leak``)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity score and toxic sentences of each text."""
        sentences = _TokenizedSentences(texts)
        sentence_ids, feature_indices = sentences.occurrences(self.cues)
        matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
        hazards = _sentence_hazards(
            np.bincount(inverse, self.weights[feature_indices], len(matched_ids))
        )
        rows = sentences.rows(matched_ids)
        scores = 1 - (1 - self.leak) * np.exp(-np.bincount(rows, hazards, len(texts)))

        sentence_scores = -np.expm1(-hazards)
        is_toxic = sentence_scores >= THRESHOLD
        starts, ends = sentences.spans(matched_ids[is_toxic])
        toxic_sentences = records(
            start=starts, end=ends, score=sentence_scores[is_toxic]
        )
        return records(
            score=scores,
            sentences=group_by_row(rows[is_toxic], toxic_sentences, len(texts)),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Train a model on up to ``max_docs`` of the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The model has at most ``max_cues`` features. Null IDs and labels are ignored, and duplicate texts count once per
    label. Unless both classes are present, no features are learned and every text scores about the toxic base rate.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    examples = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    examples = examples.join(
        broadcast(bounded_sample(labels, "doc_id", max_docs)), "doc_id"
    )
    deduplicated = examples.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    examples = materialize(deduplicated.select("text", "toxic").distinct())
    features, uncertainty = _select_toxic_features(examples, max_cues)

    def build_bags(texts: pa.Array) -> pa.Array:
        sentences = _TokenizedSentences(texts)
        sentence_ids, feature_indices = sentences.occurrences(features)
        ids, inverse = np.unique(sentence_ids, return_inverse=True)
        return group_by_row(
            sentences.rows(ids),
            group_by_row(inverse, feature_indices.astype(np.int32), len(ids)),
            len(texts),
        )

    bag_col = make_text_udf(build_bags, "array<array<int>>")("text").alias("sentences")
    bags = (
        examples.select("toxic", bag_col, xxhash64("text", "toxic").alias("order"))
        .toArrow()
        .sort_by("order")
    )
    return _fit_noisy_or(
        features,
        uncertainty,
        bags["sentences"].combine_chunks(),
        bags["toxic"].to_numpy(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the toxic ``sentences`` for each row of ``docs``.

    A sentence is toxic if it scores at least ``THRESHOLD`` on its own. Its span runs from the ``start`` of its first
    word to the ``end`` of its last, in code points. Sentences end at newlines, and at ``.``, ``!`` or ``?`` followed
    by whitespace.

    Scores depend only on the text. Null and empty texts score ``model.leak``. Duplicate rows and rows with null IDs
    are preserved, and an empty input returns an empty result.
    """
    return docs.select("doc_id", _predict_toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
    return docs.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    return make_text_udf(model.judge, _PREDICTION_SCHEMA)("text")


def _select_toxic_features(
    examples: DataFrame, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of words and stems overrepresented in toxic documents, and the uncertainty of each.

    With this many candidates, some look predictive by chance. Uncertainty is how far a feature's log-likelihood ratio
    falls below the maximum expected by chance.
    """
    n_docs, n_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    if n_toxic in (0, n_docs):
        return np.empty(0, np.uint64), np.empty(0)
    counts = examples.mapInArrow(
        _count_document_frequencies, "cue long, docs long, toxic long"
    ).groupBy("cue")
    counts = counts.agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    counts = materialize(counts.filter(col("docs") >= _MIN_CUE_DOCS))

    def llr_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * F.log(count / col("docs") / expected_rate)
        ).otherwise(0)

    base_rate = n_toxic / n_docs
    llr = llr_term(col("toxic"), base_rate) + llr_term(
        col("docs") - col("toxic"), 1 - base_rate
    )
    doubles_odds = col("toxic") / col("docs") >= 2 * base_rate / (1 + base_rate)
    uncertainty_col = greatest(log(counts.count() + 1) - llr, lit(0.0))
    selected = (
        counts.filter(doubles_odds & (uncertainty_col <= _MAX_UNCERTAINTY))
        .orderBy(llr.desc(), "cue")
        .limit(max_cues)
    )
    features, uncertainty = (
        column.to_numpy()
        for column in selected.select("cue", uncertainty_col).toArrow()
    )
    order = np.argsort(features.view(np.uint64))
    return features.view(np.uint64)[order], uncertainty[order]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            sentences = _TokenizedSentences(batch["text"][row_slice])
            word_indices, hashes = sentences.cues()
            rows = sentences.words.rows_at(sentences.words.starts)[word_indices]
            occurrences = pa.table(
                {
                    "cue": hashes.view(np.int64),
                    "row": rows,
                    "toxic": batch["toxic"][row_slice].take(rows),
                }
            )
            distinct = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            counts = distinct.group_by("cue", use_threads=False).aggregate(
                [("row", "count"), ("toxic", "sum")]
            )
            columns = {
                "cue": counts["cue"],
                "docs": counts["row_count"],
                "toxic": counts["toxic_sum"].cast("int64"),
            }
            yield from pa.table(columns).to_batches()


def _fit_noisy_or(
    features: np.ndarray,
    uncertainty: np.ndarray,
    bags: pa.ListArray,
    is_toxic: np.ndarray,
) -> ToxicityModel:
    """Maximize the penalized likelihood of the labels. The last model parameter is the negated log-odds of the leak."""
    sentences = bags.flatten()
    bag_idx = pc.list_parent_indices(bags).to_numpy()
    sentence_idx = pc.list_parent_indices(sentences).to_numpy()
    feature_idx = sentences.flatten().to_numpy()

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        leak_logit = -parameters[-1]
        weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(sentences))
        hazards = softplus(leak_logit) + np.bincount(
            bag_idx, _sentence_hazards(weight_sums), len(bags)
        )
        bag_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        logit_grad = bag_grad[bag_idx] * sigmoid(_SENTENCE_BIAS + weight_sums)
        grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], len(features))
            + _LASSO * (1 + uncertainty)
            + _RIDGE * weights
        )
        # The prior on the leak adds pseudo-counts of one toxic and two non-toxic documents.
        return np.append(grad, 1 - (bag_grad.sum() + 3) * sigmoid(leak_logit))

    fitted = minimize_adam(
        gradient, np.append(np.zeros(len(features)), 2.0), _STEPS, _RATE, floor=0.0
    )
    has_weight = fitted[:-1] > 0
    return ToxicityModel(
        features[has_weight], fitted[:-1][has_weight], float(sigmoid(-fitted[-1]))
    )


def _sentence_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's ``-log(1 - score)`` from its summed weights. These are additive under a noisy-OR."""
    return np.maximum(
        softplus(_SENTENCE_BIAS + weight_sums) - softplus(_SENTENCE_BIAS), 0
    )


class _TokenizedSentences:
    """The ``words`` of a batch of texts, with each word's sentence ID in ``numbers``."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
        punctuation = np.flatnonzero(
            np.frombuffer(words.raw.translate(_SENTENCE_TERMINATORS), bool)
        )
        ends = [
            punctuation[words.data[punctuation + 1] <= ord(" ")],
            np.flatnonzero(words.data == ord("\n")),
            words.text_ends,
        ]
        first_word_indices = np.searchsorted(words.starts, np.concatenate(ends))
        self.numbers = np.cumsum(
            np.bincount(first_word_indices, minlength=len(words.starts) + 1)
        )[:-1]

    def cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every candidate feature. Stems hash differently from identical whole words."""
        lengths = self.words.ends - self.words.starts
        word_indices = [np.arange(len(lengths))]
        hashes = [self.words.hashes()]
        for stem_length in STEM_BYTES:
            word_indices.append(np.flatnonzero(lengths >= stem_length))
            hashes.append(~self.words.hashes(word_indices[-1], prefix=stem_length))
        return np.concatenate(word_indices), np.concatenate(hashes)

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence ID and ``vocabulary`` index of each occurrence of a known feature, in text order."""
        word_indices, hashes = self.cues()
        prefilter = np.zeros(1 << _SCREEN_BITS, bool)
        prefilter[vocabulary >> (64 - _SCREEN_BITS)] = True
        candidates = np.flatnonzero(prefilter[hashes >> (64 - _SCREEN_BITS)])
        feature_indices = np.minimum(
            np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
        )
        matches = np.flatnonzero(vocabulary[feature_indices] == hashes[candidates])
        matches = matches[np.argsort(word_indices[candidates[matches]], kind="stable")]
        return self.numbers[word_indices[candidates[matches]]], feature_indices[matches]

    def rows(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each sentence."""
        return self.words.rows_at(
            self.words.starts[np.searchsorted(self.numbers, sentence_ids)]
        )

    def spans(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Return a two-row array of sentence start and end offsets, in code points."""
        start_word, end_word = (
            np.searchsorted(self.numbers, sentence_ids, side)
            for side in ("left", "right")
        )
        return self.words.code_points(
            np.stack([self.words.starts[start_word], self.words.ends[end_word - 1]])
        )
