"""Tests for embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lakeworks.llm.embedding_dedup import (
    SearchSettings,
    tune_beam_width,
    embedding_duplicates,
)
from lakeworks.llm.hnsw import HnswGraph
from tests.llm.support import connected_sets
from tests.support import assert_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate random vectors, neighbours around the threshold, a dense cluster (a third of rows) and exact copies."""
    rng = np.random.default_rng(1)
    unrelated = normalize_vectors(rng.standard_normal((700, 32)))
    neighbours = unrelated[:200] + 0.068 * rng.standard_normal((200, 32))
    cluster = unrelated[300] + 0.02 * rng.standard_normal((500, 32))
    return rng.permutation(
        normalize_vectors(
            np.vstack([unrelated, neighbours, cluster, unrelated[[0, 1, 400] * 20]])
        )
    )


def test_edges_and_components_across_shards_match_brute_force(frame, vectors):
    df = frame(
        EMBEDDINGS_SCHEMA,
        *((n, vector.tolist(), 1) for n, vector in enumerate(vectors))
    )
    actual = sorted(
        embedding_duplicates(df, settings=SearchSettings(shard_size=500)).collect()
    )
    adjacency = (vectors @ vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)
    components = connected_sets(range(len(vectors)), zip(*np.nonzero(adjacency)))
    degrees = np.array([row.n_links for row in actual])
    true_degrees = adjacency.sum(axis=1)
    assert (degrees <= true_degrees).all() and degrees.sum() % 2 == 0
    assert (degrees == true_degrees)[
        (true_degrees > 0) & (true_degrees < 5)
    ].mean() >= 0.97
    assert degrees.sum() >= 0.99 * true_degrees.sum()
    assert all(
        row.component_id in components[row.vec_id]
        and row.kept == (row.vec_id == row.component_id)
        for row in actual
    )
    assert (
        np.mean([row.component_id == min(components[row.vec_id]) for row in actual])
        >= 0.99
    )


def test_tuning_increases_beam_width_when_recall_is_low(vectors):
    vectors_f32 = vectors.astype(np.float32)
    graph = HnswGraph.build(vectors_f32, degree=4, beam=8)
    tuned_beam = tune_beam_width(graph, vectors_f32, 0.93, SearchSettings(beam=1))
    expected = vectors_f32[:256] @ vectors_f32.T >= 0.93
    base_recall, tuned_recall = (
        (
            (graph.within(vectors_f32[:256], 0.91, b) & expected).sum(1)
            / expected.sum(1)
        ).mean()
        for b in (1, tuned_beam)
    )
    assert base_recall < 0.9 < 0.97 < tuned_recall and len(graph.layers) > 2


@pytest.mark.parametrize("shard_size", [1, 1000])
def test_handles_edge_case_rows(frame, shard_size):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(24, [-1.0, 0.0], 1), (25, [3.0], 1)]
    duplicates = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [1e300, 1e299], 1),
        (None, [1e-300, 0.0], 1),
    ]
    df = frame(EMBEDDINGS_SCHEMA, *singletons, *duplicates, (None, None, None))
    colliding_df = df.withColumns(
        dict.fromkeys(["node", "digest", "vector", "kept", "n_links"], lit("x"))
    )
    expected = [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (None, 3, 2, False),
        (None, 0, None, False),
    ]
    result_df = embedding_duplicates(
        colliding_df, settings=SearchSettings(shard_size=shard_size)
    )
    assert_rows(result_df, expected + [(row[0], 0, row[0], True) for row in singletons])


def test_empty_input_returns_no_rows(frame):
    assert embedding_duplicates(frame(EMBEDDINGS_SCHEMA)).isEmpty()
