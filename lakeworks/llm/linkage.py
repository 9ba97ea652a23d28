"""Connected components for duplicate graphs, which have many dense, low-diameter components.

Each pass range-partitions the edges into blocks of bounded size, runs union-find within each block, and contracts the
graph to its roots. Range partitioning puts most of a duplicate group in one block, so few edges remain after the first
pass. Roots are chosen at random, which shrinks any other graph, including long chains, by a constant factor per pass.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from lakeworks.llm.arrow import prepare_session
from lakeworks.llm.hashing import mix64
from lakeworks.operators.joins import splittable_join
from lakeworks.sources.storage import materialize

EDGES_PER_BLOCK = 1_000_000


def union_find(src: np.ndarray, dst: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the edges (``src``, ``dst``) and return the smallest node in each node's component.

    ``parents`` is the result of a previous call, or ``arange(num_nodes)`` for the first one.
    """
    parents = parents.copy()
    while (needs_merge := parents[src] != parents[dst]).any():
        src = parents[src[needs_merge]]
        dst = parents[dst[needs_merge]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def find_connected_components(
    input_edges: DataFrame,
    folder: str,
    links_per_block: int = EDGES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to ``group``, a representative node of its connected component.

    The output of every pass, including the final result, is materialized under ``folder``.
    """
    prepare_session(input_edges.sparkSession)
    edges = materialize(input_edges.select("a", "b"), f"{folder}/links_{seed}")
    num_blocks = max(math.ceil(edges.count() / links_per_block), 1)
    local_roots = (
        edges.repartitionByRange(num_blocks, "a", "b")
        .coalesce(num_blocks)
        .mapInArrow(partial(_union_find_block, seed), "node long, root long, draw long")
    )
    roots = materialize(
        local_roots.groupBy("node").agg(min_by("root", "draw").alias("group")),
        f"{folder}/moves_{seed}",
    )
    if num_blocks == 1:
        return roots
    root_edges = splittable_join(
        splittable_join(edges, roots.toDF("a", "root_a"), ["a"]),
        roots.toDF("b", "root_b"),
        ["b"],
    )
    endpoints = least("root_a", "root_b").alias("a"), greatest(
        "root_a", "root_b"
    ).alias("b")
    root_components = find_connected_components(
        root_edges.filter("root_a != root_b").select(*endpoints).distinct(),
        folder,
        links_per_block,
        seed + 1,
    )
    joined = splittable_join(
        roots, root_components.toDF("group", "later_group"), ["group"]
    )
    components = joined.select("node", coalesce("later_group", "group").alias("group"))
    return materialize(components, f"{folder}/groups_{seed}")


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component of each ``node`` as ``group``. An isolated node forms its own component."""
    return splittable_join(nodes, components, ["node"]).withColumn(
        "group", coalesce("group", "node")
    )


def _union_find_block(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], axis=1)
        for batch in batches
    ]
    if edge_arrays:
        nodes = np.concatenate(edge_arrays).ravel()
        node_hashes = mix64(mix64(nodes) + np.uint64(seed)).view(np.int64)
        priorities, first_idx, inverse = np.unique(
            node_hashes, return_index=True, return_inverse=True
        )
        roots = union_find(inverse[::2], inverse[1::2], np.arange(len(priorities)))
        yield pa.record_batch(
            {
                "node": nodes[first_idx],
                "root": nodes[first_idx[roots]],
                "draw": priorities[roots],
            }
        )
