import random

import numpy as np
import pyarrow as pa
import pytest

from rosterloom.llm import queries, text_cnn
from rosterloom.llm.arrays import term_hashes
from rosterloom.llm.toxicity import (
    calibrate_thresholds,
    fit_classifier,
    classify_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, words
from tests.llm.samples import read_table_rows

DOCUMENTS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, toxic int"
# A made-up word used as a placeholder for an insult.
TOXIC_WORD = "grumbletoad"


def train_model(texts, labels):
    terms = term_hashes(pa.array(texts))
    return text_cnn.train(np.split(terms.data, terms.offsets[1:-1]), np.array(labels))


def test_held_out_accuracy_and_recall_meet_targets(spark, sample_dir):
    result = collect_by_id(
        queries.toxicity_scores(spark, sample_dir), "held_out", "predicted", "score"
    )
    labels = read_table_rows(sample_dir, "labels", "doc_id", "toxic")
    held_out = [
        (result[doc_id][1], toxic) for doc_id, toxic in labels if result[doc_id][0]
    ]
    assert np.mean([predicted == toxic for predicted, toxic in held_out]) >= 0.96
    assert np.mean([predicted for predicted, toxic in held_out if toxic]) >= 0.8
    assert all(0 <= score <= 1 for *_, score in result.values())


def test_wider_filters_learn_word_order():
    rng = random.Random(0)
    phrases = ["go away", "away go"] * 400
    texts = [
        " ".join([*words(rng, 3, 10), phrase, *words(rng, 3, 10)]) for phrase in phrases
    ]
    weights = train_model(texts[:600], [1, 0] * 300)
    scores = text_cnn.predict(weights, term_hashes(pa.array(texts[600:])))
    assert np.mean((scores >= 0.5) == [True, False] * 100) >= 0.95


def test_gradients_match_finite_differences():
    terms = term_hashes(pa.array(["a b c d", "", "c e a a f"]))
    labels = np.array([1, 0, 0])
    rng, weights = np.random.default_rng(0), text_cnn.train([], labels[:0])
    weights = {name: values.astype(float) for name, values in weights.items()}
    weights["table"][1:] = rng.normal(size=weights["table"][1:].shape)
    weights["filter_bias"] += 0.1
    weights["output"] *= 0.1

    def compute_loss():
        texts = map(
            term_hashes, (pa.array([text]) for text in ["a b c d", "", "c e a a f"])
        )
        scores = np.concatenate([text_cnn.predict(weights, text) for text in texts])
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    embedding_rows, gradients = text_cnn.compute_gradients(weights, terms, labels)
    for name, gradient in gradients.items():
        index = embedding_rows if name == "table" else slice(None)
        step = 1e-4 * np.sign(gradient)
        weights[name][index] -= step
        loss_before = compute_loss()
        weights[name][index] += 2 * step
        assert compute_loss() - loss_before == pytest.approx(
            2 * (gradient * step).sum(), rel=0.02
        )
        weights[name][index] -= step


def test_thresholds_are_calibrated_per_language(spark):
    scores = [
        ("harsh", 0.705, 0),
        ("harsh", 0.9, 1),
        ("shy", 0.1, 0),
        ("shy", 0.305, 1),
    ] * 20
    scores += [("few", 0.95, 0), ("few", 1.0, 1)]
    rows = [(doc_id, lang, score) for doc_id, (lang, score, _) in enumerate(scores)]
    labels_df = spark.createDataFrame(
        [(doc_id, row[2]) for doc_id, row in enumerate(scores)], LABELS
    )
    scored_df = spark.createDataFrame(rows, "doc bigint, lang string, score double")
    expected = {"harsh": 0.71, "shy": 0.3, "few": 0.5}
    assert (
        collect_by_id(calibrate_thresholds(scored_df, labels_df), "threshold")
        == expected
    )


def test_edge_case_scores_depend_only_on_full_text(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    rows = [
        (doc_id, " ".join(words(rng, 40, 99) + [TOXIC_WORD] * toxic), "en")
        for doc_id, toxic in labels
    ]
    labels += [(0, 0), (None, 1), (1, None)]
    long_text = " ".join(words(rng, 200_000, 99))
    rows += [(300 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (400, long_text, "en"),
        (401, f"{long_text} {TOXIC_WORD.upper()}!", "xx"),
        (None, rows[0][1], "de"),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0]], DOCUMENTS)
    result = classify_toxicity(
        docs_df, make_documents_df(spark, labels, LABELS)
    ).collect()
    assert len(result) == len(rows) + 1
    assert {row.doc_id for row in result if row.rejected} == {
        *range(0, 200, 4),
        401,
        None,
    }
    same_text_scores = [row.score for row in result if row.doc_id in (0, None)]
    assert same_text_scores == pytest.approx([same_text_scores[0]] * 3)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        text_cnn, "train", lambda texts, labels: [list(text) for text in texts]
    )
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {doc_id:05}", "en") for doc_id in range(100)], DOCUMENTS
    )
    labels_df = make_documents_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS
    )
    sample = fit_classifier(docs_df, labels_df, max_rows=7)
    assert len(sample) == 7
    assert fit_classifier(docs_df.repartition(5), labels_df, max_bytes=75) == sample
