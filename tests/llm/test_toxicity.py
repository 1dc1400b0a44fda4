"""Tests for toxicity scoring and filtering. The insults are synthetic nonsense words."""

from random import Random

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, words
from tieout.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

VOCABULARY = [*words(0, 300), *["1.5"] * 20]
INSULTS = ["zwyx", "qvöx", *(f"fjyzzq{suffix}" for suffix in "abcdefgh")]


def example(seed):
    """Generate a (text, toxic sentence or None) pair. Every fifth seed produces a toxic text."""
    rng = Random(seed)
    sentences = [
        " ".join(rng.choices(VOCABULARY, k=8)) for _ in range(rng.randint(1, 15))
    ]
    toxic_index = rng.randrange(len(sentences))
    is_toxic = seed % 5 == 0
    if is_toxic:
        sentences[toxic_index] += f", {rng.choice(INSULTS).upper()}"
    text = "".join(sentence + rng.choice([". ", "! ", "\n"]) for sentence in sentences)
    return text, sentences[toxic_index] if is_toxic else None


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, example(doc_id)[0]) for doc_id in range(800)]
    noisy_labels = [
        (doc_id, int((doc_id % 5 == 0) != (doc_id % 61 == 0))) for doc_id in range(800)
    ]
    edge_case_labels = [(None, 1), (901, None), (900, 0), (5000, 1), noisy_labels[0]]
    return fit_toxicity(
        documents(spark, rows + rows[:3] + EDGE_CASE_ROWS),
        labels(spark, noisy_labels + edge_case_labels),
        max_docs=700,
    )


def test_learns_toxic_sentences_from_document_labels(spark, model):
    held_out = {doc_id: example(doc_id) for doc_id in range(1000, 1300)}
    for row in score_toxicity(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in held_out.items()]),
        model,
    ).collect():
        text, toxic_sentence = held_out[row.doc_id]
        assert (row.score >= 0.5) == bool(toxic_sentence)
        assert [text[span.start : span.end] for span in row.sentences] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_sentence_scores_combine_by_noisy_or_and_stems_match_unseen_words(spark, model):
    row = score_toxicity(
        documents(spark, [(1, "So zwyx. Fine. Very fjyzzqness")]), model
    ).first()
    first, second = row.sentences
    assert 1 - row.score == pytest.approx(
        (1 - model.leak) * (1 - first.score) * (1 - second.score)
    )


def test_handles_edge_case_and_very_long_texts(spark, model):
    long_text = ". ".join(VOCABULARY * 500)
    clean_rows = [(1, long_text), (1, long_text), *EDGE_CASE_ROWS]
    docs_df = documents(spark, [*clean_rows, (2, f"{long_text} zwyx")])
    scores = [
        row.score
        for row in score_toxicity(documents(spark, clean_rows), model).collect()
    ]
    assert len(scores) == len(clean_rows) and all(0 <= score < 0.1 for score in scores)
    assert sort_rows(drop_toxic(docs_df, model).collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_model_fit_without_toxic_labels_flags_nothing(spark, known):
    docs_df = documents(spark, [(1, "zwyx")])
    untrained_model = fit_toxicity(docs_df, labels(spark, known))
    assert drop_toxic(docs_df, untrained_model).count() == 1
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
