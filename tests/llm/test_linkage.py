"""Tests for connected components against a brute-force reference, with edges spanning many blocks."""

import random

from lakeworks.llm.linkage import find_connected_components
from tests.llm.support import connected_sets


def test_finds_components_of_chain_star_and_random_graphs_across_blocks(
    frame, tmp_path
):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1500, n) for n in range(1000, 1150)]
        + [(-7, 2**62)] * 2
    )
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    actual = find_connected_components(
        frame("a long, b long", *edges), str(tmp_path), links_per_block=100
    ).collect()
    expected = connected_sets({node for edge in edges for node in edge}, edges)
    assert sorted(row.node for row in actual) == sorted(expected)
    assert all(row.group in expected[row.node] for row in actual)
    assert len({row.group for row in actual}) == len(set(expected.values()))
    assert (tmp_path / "moves_1").exists()
