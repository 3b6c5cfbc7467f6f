"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.corpus import read_corpus_table
from millrace.llm.network import calibrate_temperature, fit_network
from millrace.llm.quality_classifier import fit_quality, score_quality
from millrace.llm.random_indexing import fit_embedding_spaces, pool_embeddings
from millrace.llm.toxicity import Ftrl, collect_examples, fit_toxicity, score_toxicity
from millrace.llm.training import sample_examples, sigmoid
from tests.building import make_df
from tests.llm.corpora import LONG_TEXT, collect_ordered_by_id, documents, generate_text


@pytest.mark.parametrize(
    "query, label, rare, min_recall",
    [
        (queries.toxicity_scores, "toxic", 1, 0.75),
        (queries.quality_scores, "quality", 0, 0.9),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, rare, min_recall):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels")
    rows = query(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    is_correct = rows["predicted"] == rows[label]
    assert is_correct[rows[label] == rare].mean() >= min_recall
    assert is_correct[rows[label] != rare].mean() >= 0.99


@pytest.mark.parametrize(
    "query, folds, held, cut",
    [(queries.toxicity_scores, 3, 1, 0.7), (queries.quality_scores, 5, 0, 0.3)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_dir, tmp_path, query, folds, held, cut
):
    before = sorted(query(spark, sample_dir).collect())
    for row in before:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= cut)

    is_held_out = (
        F.col("doc_id").isin([row.doc_id for row in before if row.held_out]).cast("int")
    )
    flipped_labels = {
        name: F.abs(F.col(name) - is_held_out) for name in ("toxic", "quality")
    }
    masked_metadata = dict.fromkeys(("lang", "source"), F.lit("other"))
    for name, overrides in (("labels", flipped_labels), ("documents", masked_metadata)):
        modified_df = read_corpus_table(spark, sample_dir, name).withColumns(overrides)
        modified_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    after = collect_ordered_by_id(query(spark, str(tmp_path)), "score")
    assert after == pytest.approx([row.score for row in before])


def test_toxicity_handles_word_order_gaps_and_long_texts(spark):
    def make_text(n, first, second):
        return (
            f"{generate_text(n, 20)} {first} filler{n} {second} {generate_text(-n, 20)}"
        )

    pairs = [("vile", "you"), ("you", "vile")]
    texts = [make_text(n, *pairs[n % 2]) for n in range(200)]
    labels = make_df(spark, "doc_id long, label int", [(n, n % 2) for n in range(200)])
    model = fit_toxicity(sample_examples(documents(spark, texts), labels))
    assert len(model.features) < 20
    eval_texts = [
        make_text(500, "vile", "you"),
        make_text(501, "YOU", "vile!"),
        f"{LONG_TEXT} you are vile",
    ]
    benign_score, *toxic_scores = collect_ordered_by_id(
        score_toxicity(documents(spark, eval_texts), model), "score"
    )
    assert benign_score < 0.1 and min(toxic_scores) > 0.9


def test_ftrl_learns_log_odds_and_zeroes_rare_features():
    rows = [np.array([0])] * 400 + [np.array([1])]
    labels = np.array([1, 1, 1, 0] * 100 + [1])
    weights = Ftrl(alpha=0.1, l1=2, min_updates=0).fit(rows, np.ones(2), labels)
    assert weights[0] == pytest.approx(np.log(3), abs=0.15) and weights[1] == 0


def test_words_in_similar_contexts_have_similar_embeddings(spark):
    texts = ["the cat sleeps", "the dog sleeps", "seven tons rusted"] * 5
    spaces = fit_embedding_spaces(
        documents(spark, [*texts, generate_text(0, 2000)]),
        dimensions=512,
        max_terms=100,
    )
    cat, dog, tons = pool_embeddings(pa.array(["cat", "dog", "tons"]), spaces)[:, :512]
    # The word and its context contribute equally to each unit vector.
    assert cat @ dog > 0.45 and cat @ tons < 0.15


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = fit_network(
        points[:1500], labels[:1500], hidden_units=16, calibration_share=0.2
    )
    assert ((network.probabilities(points[1500:]) > 0.5) == labels[1500:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert calibrate_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, ["x" * size for size in range(1, 101)])
    labels = make_df(
        spark, "doc_id long, label int", [(n, n % 2) for n in range(-500, 500)]
    )
    texts, sampled_labels = collect_examples(
        sample_examples(docs, labels, max_examples=30), 10**6
    )
    assert [(len(text) - 1) % 2 for text in texts.to_pylist()] == list(
        sampled_labels
    ) and len(sampled_labels) == 30
    byte_limited_texts = collect_examples(sample_examples(docs, labels), max_bytes=60)[
        0
    ].to_pylist()
    assert sorted(map(len, byte_limited_texts)) == list(range(1, 11))


@pytest.mark.parametrize(
    "fit, score", [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_scores_default_to_half_without_labels(spark, fit, score):
    docs = documents(spark, [None, "", "some words"])
    model = fit(sample_examples(docs, make_df(spark, "doc_id long, label int", [])))
    assert collect_ordered_by_id(score(docs, model), "score") == [0.5] * 3
