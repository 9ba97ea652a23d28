"""Tests for the quality classifier: gradient checks, full-text coverage, held-out accuracy and label leakage."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from lakeworks.llm.convnet import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteConvNet,
    compute_chunk_starts,
)
from lakeworks.llm.quality import (
    drop_low_quality,
    is_held_out,
    predict_quality,
    train_classifier,
)
from lakeworks.llm.queries import quality_scores
from lakeworks.sources.datasets import read_table
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, evaluate_column, prose
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting synthetic prose."""
    return prose(seed, words).replace(" ", "#@! ")


@pytest.fixture(scope="module")
def network(frame) -> ByteConvNet:
    rows = [(n, (prose if n % 2 else junk)(n, 60)) for n in range(40)]
    docs = frame(
        DOCUMENTS_SCHEMA,
        *rows,
        *rows[:3],
        (None, "no id"),
        (40, None),
        (1, prose(99, 9000)),
    )
    labels = frame(
        LABELS_SCHEMA,
        *((n, n % 2) for n in [*range(41), 1, 1, 77]),
        (None, 1),
        (2, None),
    )
    return train_classifier(docs.withColumn("target", lit("x")), labels, steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        weight + rng.normal(0, 0.1, weight.shape)
        for weight in astuple(ByteConvNet.untrained(0.5, rng))
    ]
    chunks = rng.integers(250, 256, (5, CHUNK_BYTES), np.uint8)
    doc_indices = np.array([0, 0, 1, 2, 2])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(index: int, delta: np.ndarray) -> float:
        perturbed = [
            weight + delta if i == index else weight for i, weight in enumerate(weights)
        ]
        return -np.log(
            np.abs(
                1 - labels - ByteConvNet(*perturbed).probabilities(chunks, doc_indices)
            )
        ).mean()

    for index, gradient in enumerate(
        astuple(ByteConvNet(*weights).gradients(chunks, doc_indices, labels))
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (loss(index, delta) - loss(index, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 249, 250, 5000])
def test_chunks_cover_every_convolution_window(size):
    _, starts = compute_chunk_starts(np.array([0, size]))
    covered = {
        start + offset
        for start in starts
        for offset in range(CHUNK_BYTES - FILTER_WIDTH + 1)
    }
    assert covered >= set(range(max(size - FILTER_WIDTH + 1, 1)))


def test_long_documents_are_scored_without_truncation(documents, network):
    mostly_bad = f"{prose(1, 2000)} {junk(2, 30_000)}"
    mostly_good = f"{junk(3, 2000)} {prose(4, 30_000)}"
    bad_score, good_score = evaluate_column(
        documents(mostly_bad, mostly_good), predict_quality("text", network)
    )
    assert bad_score < 0.1 and good_score > 0.9


def test_edge_case_scores_are_independent_of_row_order(documents, network):
    scores = evaluate_column(
        documents(*EDGE_CASE_TEXTS), predict_quality("text", network)
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    reversed_scores = evaluate_column(
        documents(*EDGE_CASE_TEXTS[::-1]), predict_quality("text", network)
    )
    assert reversed_scores == pytest.approx(scores[::-1], abs=1e-5)


def test_quality_filter_preserves_columns_and_duplicates(frame, network):
    good_row = (None, prose(50, 80), "clash")
    docs = frame(
        f"{DOCUMENTS_SCHEMA}, score string",
        good_row,
        good_row,
        (1, junk(51, 80), "clash"),
    )
    assert_rows(drop_low_quality(docs, network), [good_row, good_row])
    assert drop_low_quality(frame(DOCUMENTS_SCHEMA), network).isEmpty()


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_predicts_smoothed_prior_when_a_class_is_missing(
    frame, documents, labels, share
):
    docs = documents("one text", "another")
    constant_model = train_classifier(docs, frame(LABELS_SCHEMA, *labels))
    assert evaluate_column(
        docs, predict_quality("text", constant_model)
    ) == pytest.approx([share] * 2)


def test_held_out_accuracy_is_high_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels = read_table(spark, sample_tables, "labels")
    scores = quality_scores(spark, sample_tables)
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.98

    flipped_label = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = read_table(spark, sample_tables, "documents").select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(quality_scores(spark, str(tmp_path)), scores)
