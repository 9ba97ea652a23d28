"""Connected components by randomised contraction.

Each iteration assigns every node to the member of its neighbourhood with the lowest hash, then rewrites the edges
to connect those representatives. Reseeding the hash each time shrinks any graph, including long chains, by a
constant factor, so the number of iterations is logarithmic and each is cheaper than the last. See Bögeholz, Brand
and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from lakeworks.operators.joins import skew_safe_join
from lakeworks.sources.storage import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node ID) and ``size`` for each node connected to another.

    ``input_edges`` has two columns of node IDs. Edge direction, duplicates, nulls and self-loops are ignored.
    """
    spark = input_edges.sparkSession
    with temporary_folder(spark, "contraction") as folder:
        edges = materialize(
            _deduplicate_edges(input_edges.toDF("a", "b")), f"{folder}/edges"
        )
        assignments = []
        while not assignments or not edges.isEmpty():
            iteration = len(assignments)
            assignments.append(
                materialize(
                    _assign_groups(edges, seed=iteration), f"{folder}/moves_{iteration}"
                )
            )
            edges = materialize(
                _contract_edges(edges, assignments[-1]), f"{folder}/edges_{iteration}"
            )
        groups = materialize(
            reduce(_compose_assignments, reversed(assignments)), f"{folder}/groups"
        )
        group_stats = groups.groupBy("group").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
        components = skew_safe_join(groups, group_stats, ["group"]).drop("group")
        return materialize(
            components, f"{create_scratch_folder(spark, 'components')}/nodes"
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _assign_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` to a ``group``: itself or a neighbour, whichever has the lowest hash."""
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("id"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.id", "offer.draw").alias("group")
    )


def _contract_edges(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """Replace each endpoint with its group from ``moves`` and return the distinct edges between groups."""
    joined = skew_safe_join(edges, moves.toDF("a", "group_a"), ["a"])
    joined = skew_safe_join(joined, moves.toDF("b", "group_b"), ["b"], key_source=edges)
    return _deduplicate_edges(joined.select("group_a", "group_b").toDF("a", "b"))


def _compose_assignments(later: DataFrame, moves: DataFrame) -> DataFrame:
    """Resolve each node in ``moves`` to its final group, using the assignments from later iterations."""
    joined = skew_safe_join(moves, later.toDF("group", "final_group"), ["group"])
    return joined.select("node", coalesce("final_group", "group").alias("group"))
