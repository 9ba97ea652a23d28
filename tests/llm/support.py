"""Synthetic text and brute-force reference helpers for the corpus operator tests."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import Column, DataFrame

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Synthetic edge cases: null, empty, blank, non-ASCII, control characters, and very long with and without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "São João 🚗 漢字 e\u0301",
    "\0\x1c\x85\u2028",
]
EDGE_CASE_TEXTS += ["long text " * 120_000, "x" * 70_000]


def prose(seed: int, words: int) -> str:
    """Generate text from random synthetic words. Different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "sta", "ul", "vo", "ther", "in", "bé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def evaluate_column(docs_df: DataFrame, column: Column) -> list:
    """Evaluate ``column`` and return its values ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(
            docs_df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def connected_sets(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
