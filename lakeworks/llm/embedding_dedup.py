"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated into one weighted node. Each label's nodes are hash-partitioned into shards of
bounded size, so a skewed label just gets more shards. Each shard's graph is built once, then queried by its own nodes
and those of every later shard, with one task per shard pair. Tasks emit link counts and a spanning forest rather than
the matching pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from lakeworks.llm.arrow import lengths_to_offsets, flat, to_list_array, prepare_session
from lakeworks.llm.hnsw import BATCH_SIZE, HnswGraph
from lakeworks.llm.linkage import find_connected_components, union_find, with_components
from lakeworks.operators.joins import splittable_join
from lakeworks.sources.storage import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)

# Vectors are only compared when they share these keys.
_VECTOR_SPACE_KEYS = ["label", "dimensions"]
# The search also traverses nodes this far below the threshold, since a match may be reachable only through them.
_SEARCH_MARGIN = 0.02
_SINGLE_PRECISION_ERROR = 1e-5


@dataclass(frozen=True)
class SearchSettings:
    """Sharding and HNSW search parameters.

    ``shard_size`` is the mean number of vectors per shard; a task holds two shards in double precision. Each task
    starts at beam width ``beam`` and doubles it until recall on ``audit_size`` sample queries reaches ``min_recall``.
    """

    shard_size: int = 20_000
    degree: int = 16
    beam: int = 32
    audit_size: int = 256
    min_recall: float = 0.99


def embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``embedding`` and ``label`` into connected components of near-duplicates.

    Two rows are linked if they have the same label and dimensions and their double-precision cosine similarity is at
    least ``threshold``. The search may miss links but has no false positives. Each input row yields ``vec_id``,
    ``n_links`` (the number of other directly linked rows), ``component_id`` (the smallest id in its component) and
    ``kept`` (whether ``vec_id`` equals ``component_id``).

    Rows with a null label, or whose vector is null, empty, zero or has a null or non-finite element, have no links.
    Duplicate rows link to each other. A row with a null id links as usual, but is never kept and never provides the
    component id. Other columns are ignored, and empty input returns no rows.
    """
    spark = embeddings_df.sparkSession
    prepare_session(spark)
    vector = col("embedding").cast("array<double>")
    digest = when(
        col("label").isNotNull() & _is_finite_nonzero(vector),
        _compute_digest("label", vector),
    )
    vectors_df = embeddings_df.select(
        "vec_id", "label", vector.alias("vector"), digest.alias("digest")
    )
    with temporary_folder(spark, "embedding_search") as folder:
        nodes_df = materialize(_deduplicate_vectors(vectors_df), f"{folder}/nodes")
        graphs_df = materialize(_build_graphs(nodes_df, settings), f"{folder}/graphs")
        matches_df = materialize(
            _search_graphs(graphs_df, threshold, settings), f"{folder}/found"
        )
        components_df = find_connected_components(
            matches_df.filter("node != root").selectExpr("root AS a", "node AS b"),
            folder,
        )

        members_df = with_components(
            nodes_df.select("digest", "node", "first_id", "copies"), components_df
        )
        component_ids_df = members_df.groupBy("group").agg(
            F.min("first_id").alias("component_id")
        )
        link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        node_results_df = splittable_join(
            members_df.join(link_counts_df, "node", "left"), component_ids_df, ["group"]
        )
        component_id = coalesce("component_id", "vec_id")
        result_df = splittable_join(
            vectors_df.select("vec_id", "digest"), node_results_df, ["digest"]
        ).select(
            "vec_id",
            expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
            component_id.alias("component_id"),
            (col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
        )
        return materialize(
            result_df, f"{create_scratch_folder(spark, 'embedding_duplicates')}/rows"
        )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )


def _compute_digest(*columns: Column | str) -> Column:
    return unhex(sha2(to_json(struct(*columns)), 256))


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    return (
        vectors_df.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimensions": F.size("vector")}
        )
    )


def _build_graphs(nodes_df: DataFrame, settings: SearchSettings) -> DataFrame:
    """Build one graph per shard, returning each node with its shard, index (``place``) and per-layer ``neighbours``."""
    shard_counts_df = nodes_df.groupBy(*_VECTOR_SPACE_KEYS).agg(
        ceil(count("*") / settings.shard_size).alias("shards")
    )
    joined_df = splittable_join(
        nodes_df.drop("first_id"), shard_counts_df, _VECTOR_SPACE_KEYS
    )
    sharded_df = joined_df.withColumn("shard", pmod(xxhash64("digest"), "shards"))
    schema = f"{sharded_df.schema.toNullable().toDDL()}, place long, neighbours array<array<int>>"
    return sharded_df.groupBy(*_VECTOR_SPACE_KEYS, "shard").applyInArrow(
        lambda shard: _build_graph(shard, settings), schema
    )


def _build_graph(shard: pa.Table, settings: SearchSettings) -> pa.Table:
    shuffled = shard.sort_by("digest")
    layers = HnswGraph.build(
        _normalize_vectors(shuffled).astype(np.float32), settings.degree, settings.beam
    ).layers
    indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = pa.concat_arrays(
        [
            to_list_array(layer.ravel(), np.arange(len(layer) + 1) * layer.shape[1])
            for layer in layers
        ]
    )
    neighbours = to_list_array(
        adjacency.take(np.argsort(indices, kind="stable")),
        lengths_to_offsets(np.bincount(indices)),
    )
    return shuffled.append_column("place", pa.array(range(len(shard)))).append_column(
        "neighbours", neighbours
    )


def _deserialize_layers(neighbours: pa.ChunkedArray) -> list[np.ndarray]:
    layer_counts = pc.list_value_length(neighbours).to_numpy()
    sizes = [int((layer_counts > level).sum()) for level in range(layer_counts[0])]
    return [
        flat(pc.list_element(neighbours[:size], level)).reshape(size, -1)
        for level, size in enumerate(sizes)
    ]


def _normalize_vectors(shard: pa.Table) -> np.ndarray:
    vectors = flat(shard["vector"]).reshape(len(shard), -1)
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _search_graphs(
    graphs_df: DataFrame, threshold: float, settings: SearchSettings
) -> DataFrame:
    """Return each linked ``node`` per shard pair, with its ``links`` count and union-find ``root`` in that pair."""
    task_keys = [*_VECTOR_SPACE_KEYS, "searched", "asking"]
    query_shard_id = explode(sequence("shard", col("shards") - 1))
    index_shard_id = explode(sequence(lit(0), "shard"))
    index_df = graphs_df.select(
        *_VECTOR_SPACE_KEYS,
        "shard",
        query_shard_id,
        "node",
        "copies",
        "vector",
        "place",
        "neighbours",
    )
    query_df = graphs_df.select(
        *_VECTOR_SPACE_KEYS,
        index_shard_id,
        "shard",
        "node",
        "copies",
        "vector",
        "place",
    )
    left, right = (
        df.toDF(*task_keys, *df.columns[len(task_keys) :]).groupBy(*task_keys)
        for df in (index_df, query_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda shard, queries: _search_graph(shard, queries, threshold, settings),
        "node long, links long, root long",
    )


def _search_graph(
    index_shard: pa.Table,
    query_shard: pa.Table,
    threshold: float,
    settings: SearchSettings,
) -> pa.Table:
    if not (len(index_shard) and len(query_shard)):
        return pa.table(
            dict.fromkeys(["node", "links", "root"], pa.array([], pa.int64()))
        )
    index_shard = index_shard.sort_by("place")
    query_shard = query_shard.sort_by("place")
    vectors = _normalize_vectors(index_shard)
    queries = _normalize_vectors(query_shard)
    graph = HnswGraph(
        vectors.astype(np.float32), _deserialize_layers(index_shard["neighbours"])
    )
    beam_width = tune_beam_width(graph, queries.astype(np.float32), threshold, settings)

    # Index nodes are numbered first, followed by query nodes, unless both sides are the same shard.
    is_same_shard = index_shard["searched"][0] == index_shard["asking"][0]
    shards = [index_shard] if is_same_shard else [index_shard, query_shard]
    nodes, copy_counts = (
        np.concatenate([shard[name].to_numpy() for shard in shards])
        for name in ("node", "copies")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(queries), BATCH_SIZE):
        batch = queries[start : start + BATCH_SIZE]
        query_indices = np.arange(start, start + len(batch)) + len(nodes) - len(queries)
        is_candidate = graph.within(
            batch.astype(np.float32), threshold - _SEARCH_MARGIN, beam_width
        )
        is_candidate &= np.arange(len(vectors)) < query_indices[:, None]
        candidate_indices = np.flatnonzero(is_candidate.any(axis=0))
        is_link = is_candidate[:, candidate_indices] & (
            batch @ vectors[candidate_indices].T >= threshold
        )
        link_counts[query_indices] += is_link @ copy_counts[candidate_indices]
        link_counts[candidate_indices] += copy_counts[query_indices] @ is_link
        link_rows, link_cols = np.nonzero(is_link)
        roots = union_find(
            query_indices[link_rows], candidate_indices[link_cols], roots
        )
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def tune_beam_width(
    graph: HnswGraph, queries: np.ndarray, threshold: float, settings: SearchSettings
) -> int:
    """Double the beam width until mean recall against brute force reaches ``min_recall`` or the beam covers the graph.

    Few real queries have a match, so half of the sample consists of synthetic probes: indexed vectors rotated until
    they are only just within the similarity threshold.
    """
    rng = np.random.default_rng(0)
    n_probes = max(settings.audit_size // 2, 1)
    base_vectors = rng.choice(graph.vectors, n_probes)
    orthogonal = rng.standard_normal(base_vectors.shape, np.float32)
    orthogonal -= (
        np.einsum("ij,ij->i", orthogonal, base_vectors)[:, None] * base_vectors
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    probes = threshold * base_vectors + max(1 - threshold**2, 0) ** 0.5 * orthogonal
    eval_queries = np.vstack(
        [probes, rng.choice(queries, min(n_probes, len(queries)), replace=False)]
    )

    ground_truth = eval_queries @ graph.vectors.T >= threshold - _SINGLE_PRECISION_ERROR
    eval_queries = eval_queries[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]
    beam_width = settings.beam
    while len(eval_queries) and beam_width < len(graph.vectors):
        batches = np.split(
            eval_queries, range(BATCH_SIZE, len(eval_queries), BATCH_SIZE)
        )
        retrieved = np.vstack(
            [
                graph.within(batch, threshold - _SEARCH_MARGIN, beam_width)
                for batch in batches
            ]
        )
        if (
            (retrieved & ground_truth).sum(axis=1) / ground_truth.sum(axis=1)
        ).mean() >= settings.min_recall:
            break
        beam_width *= 2
    return beam_width
