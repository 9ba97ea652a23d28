"""Exact all-pairs set similarity without materializing a row per pair.

Both sides of a block are split into tiles of bounded size. Each tile pair is processed as one cogroup, where matrix
multiplication computes all intersection sizes at once and only matching pairs are emitted.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakeworks.llm.arrow import flat
from lakeworks.llm.linkage import union_find
from lakeworks.operators.joins import splittable_join

# Upper bounds on the average tile size.
_SETS_PER_TILE, _SHINGLES_PER_TILE = 1024, 500_000
_SHINGLES_PER_PRODUCT = 4096


def meets_jaccard_threshold(
    threshold: Fraction, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
) -> Column | np.ndarray:
    """Return whether two sets have Jaccard similarity >= ``threshold``, given their overlap and summed sizes."""
    return jaccard_margin(threshold, overlap, size_sum) >= 0


def jaccard_margin(
    threshold: Fraction, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
) -> Column | np.ndarray:
    """Return the ``meets_jaccard_threshold`` margin. It is linear, so each set's term can be computed separately."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        - size_sum * threshold.numerator
    )


def find_similar_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all similar pairs ``a`` < ``b``, with ``jaccard``, per ``block`` of ``members`` (``node``, ``size``)."""

    def compute_pairs(x: pa.Table, y: pa.Table) -> pa.Table:
        a, b, jaccard = _compare_tiles(x, y, threshold)
        return pa.table({"a": a, "b": b, "jaccard": jaccard}).filter(a < b)

    return _by_tiles(
        members.withColumn("asks", lit(True)),
        sets,
        compute_pairs,
        "a long, b long, jaccard double",
    )


def find_spanning_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match probe members (``asks``) within their block and return edges ``a``, ``b`` that span each component."""

    def build_spanning_forest(x: pa.Table, y: pa.Table) -> pa.Table:
        a, b, _ = _compare_tiles(x, y, threshold)
        nodes, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
        roots = nodes[
            union_find(indices[: len(a)], indices[len(a) :], np.arange(len(nodes)))
        ]
        return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)

    return _by_tiles(members, sets, build_spanning_forest, "a long, b long")


def _by_tiles(
    members: DataFrame, sets: DataFrame, compare: Callable, schema: str
) -> DataFrame:
    tile_fraction = greatest(
        lit(1 / _SETS_PER_TILE), least(col("size") / _SHINGLES_PER_TILE, lit(1.0))
    )
    tile_counts = members.groupBy("block").agg(
        ceil(F.sum(when(col("asks"), tile_fraction))).alias("x_tiles"),
        ceil(F.sum(tile_fraction)).alias("y_tiles"),
    )
    with_counts = splittable_join(members, tile_counts, ["block"])
    with_shingles = splittable_join(
        with_counts, sets.select("node", "shingles"), ["node"], "inner"
    )

    def group_by_tile(df: DataFrame, axis: str, other_axis: str) -> GroupedData:
        tile_id = pmod(xxhash64("node"), f"{axis}_tiles")
        other_tile_ids = explode(sequence(lit(0), col(f"{other_axis}_tiles") - 1))
        replicated = df.select("block", tile_id, other_tile_ids, "node", "shingles")
        return replicated.toDF("block", axis, other_axis, "node", "shingles").groupBy(
            "block", "x", "y"
        )

    return (
        group_by_tile(with_shingles.filter("asks"), "x", "y")
        .cogroup(group_by_tile(with_shingles, "y", "x"))
        .applyInArrow(compare, schema)
    )


def _compare_tiles(
    x: pa.Table, y: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``x`` nodes, ``y`` nodes and Jaccard similarities of the pairs that meet the threshold."""
    shared = np.intersect1d(
        *(pc.unique(flat(tile["shingles"])) for tile in (x, y)), assume_unique=True
    )
    overlaps = np.zeros((len(x), len(y)), np.int64)
    for start in range(0, len(shared), _SHINGLES_PER_PRODUCT):
        left, right = (
            _build_incidence_matrix(tile, shared[start : start + _SHINGLES_PER_PRODUCT])
            for tile in (x, y)
        )
        overlaps += (left @ right.T).astype(np.int64)
    size_sums = np.add.outer(
        *(pc.list_value_length(tile["shingles"]).to_numpy() for tile in (x, y)),
        dtype=np.int64,
    )
    matches = np.nonzero(meets_jaccard_threshold(threshold, overlaps, size_sums))
    return (
        x["node"].to_numpy()[matches[0]],
        y["node"].to_numpy()[matches[1]],
        overlaps[matches] / (size_sums - overlaps)[matches],
    )


def _build_incidence_matrix(tile: pa.Table, shingles: np.ndarray) -> np.ndarray:
    """Build a 0/1 membership matrix with a row per set and a column per shingle. ``shingles`` must be sorted."""
    values = flat(tile["shingles"])
    rows = pc.list_parent_indices(tile["shingles"]).to_numpy()
    in_range = (values >= shingles[0]) & (values <= shingles[-1])
    columns = np.searchsorted(shingles, values[in_range])
    is_match = shingles[columns] == values[in_range]
    matrix = np.zeros((len(tile), len(shingles)), np.float32)
    matrix[rows[in_range][is_match], columns[is_match]] = 1
    return matrix
