"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from lakeworks.llm import set_tiles
from lakeworks.llm.jaccard_join import (
    _build_postings,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from lakeworks.llm.partenum import PartEnum
from lakeworks.llm.shingles import count_exclusive_shingles
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    connected_sets,
    evaluate_column,
    prose,
)
from tests.support import assert_rows


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_similar_pairs(
    texts: list, threshold: Fraction, width: int
) -> list[tuple[int, int, float]]:
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text in enumerate(texts)
        if (shingle_set := shingles(text, width))
    ]
    similarities = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= threshold
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate distinct texts: cumulative edits at varied lengths, prefixes across size bands and passage variants."""
    rng = random.Random(6)
    corpus = [*EDGE_CASE_TEXTS, "ÉA  b\vc", "éa b c", "Éa\nB c"]
    for seed, size in enumerate([6, 9, 14, 20, 36, 70, 135, 260, 520] * 3):
        words = prose(seed, size).split()
        for step in range(8):
            corpus.append(" ".join(words))
            for _ in range(1 + size // 70):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = [f"new{step}"] * rng.randrange(2)
    corpus += [prose(100, size) for size in range(1, 42, 2)]
    corpus += [f"{prose(200, 60)} {prose(300 + i, 4 + i % 30)}" for i in range(90)]
    return list(dict.fromkeys(corpus))


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(3, 4), 5), (Fraction(2, 5), 2), (Fraction(1), 5)]
)
def test_join_pairs_match_brute_force(documents, texts, threshold, width, monkeypatch):
    monkeypatch.setattr(set_tiles, "_SETS_PER_TILE", 8)
    members_df, pairs_df = jaccard_join(
        documents(*texts, texts[-1]), float(threshold), width
    )
    assert_rows(pairs_df, brute_force_similar_pairs(texts, threshold, width))
    assert_rows(
        members_df, [*((n, n) for n in range(len(texts))), (len(texts), len(texts) - 1)]
    )


def test_groups_match_brute_force_connected_components(documents, texts, as_if_large):
    skewed_texts = texts + [texts[40]] * (len(texts) // 2)
    components = connected_sets(
        range(len(skewed_texts)),
        (
            pair[:2]
            for pair in brute_force_similar_pairs(skewed_texts, Fraction(3, 4), 5)
        ),
    )
    expected = [
        (n, len(shingles(text)), min(components[n]))
        for n, text in enumerate(skewed_texts)
    ]
    assert_rows(
        find_near_duplicate_groups(documents(*skewed_texts).repartition(4)), expected
    )


def test_groups_texts_connected_only_through_peripheral_cluster_members(documents):
    # Edits use a small set of positions, so many texts are closer to another variant than to the cluster's hub.
    rng, corpus = random.Random(8), []
    for cluster_id in range(12):
        base = prose(400 + cluster_id, 60 + 20 * cluster_id).split()
        positions = rng.sample(range(len(base)), 4 + cluster_id)
        for _ in range(50):
            edited_positions = rng.sample(
                positions, rng.choice([0, 1, len(positions) // 2, len(positions) - 1])
            )
            words = [
                f"edit{pos}" if pos in edited_positions else word
                for pos, word in enumerate(base)
            ]
            corpus.append(
                " ".join(
                    words
                    + [
                        f"own{len(corpus)}x{n}"
                        for n in range(rng.randint(1, len(base) // 4))
                    ]
                )
            )
    components = connected_sets(
        range(len(corpus)),
        (pair[:2] for pair in brute_force_similar_pairs(corpus, Fraction(3, 4), 5)),
    )
    result_df = find_near_duplicate_groups(documents(*corpus)).drop("n_shingles")
    assert_rows(result_df, [(n, min(components[n])) for n in range(len(corpus))])


def test_skips_pairwise_comparison_for_templated_texts_and_nearby_clusters(
    documents, monkeypatch
):
    # Any two templated texts, and any two texts from nearby clusters, are just below the similarity threshold.
    texts = [
        f"{prose(1, 80)} {' '.join(f'field{n}x{word}' for word in range(16))}"
        for n in range(100)
    ]
    components = list(range(len(texts)))
    for prefix_seed, suffix_seed, num_copies in [
        (2, 3, 60),
        (2, 4, 40),
        (5, 6, 40),
        (5, 7, 60),
    ]:
        components += [len(texts)] * num_copies
        texts += [
            f"{prose(prefix_seed, 172)} {prose(suffix_seed, 28)} copy{n}"
            for n in range(num_copies)
        ]
    original_by_tiles = set_tiles._by_tiles
    member_counts = []

    def spy_by_tiles(members_df, *args):
        member_counts.append(members_df.count())
        return original_by_tiles(members_df, *args)

    monkeypatch.setattr(set_tiles, "_by_tiles", spy_by_tiles)
    assert_rows(
        find_near_duplicate_groups(documents(*texts)).drop("n_shingles"),
        enumerate(components),
    )
    assert member_counts == [0]


def test_sets_at_threshold_share_a_signature_and_unrelated_sets_rarely_collide(frame):
    rng, rows = random.Random(7), []
    for doc_id in range(1500):
        features = [rng.getrandbits(63) for _ in range(4 * rng.randint(1, 40))]
        num_left_only = rng.randint(0, len(features) // 4)
        rows.append(
            (
                doc_id,
                features[: 3 * len(features) // 4 + num_left_only],
                features[num_left_only:],
            )
        )
    sets_df = frame("doc_id long, a array<long>, b array<long>", *rows)
    scheme = PartEnum(Fraction(3, 4))
    left, right = (
        list(map(set, evaluate_column(sets_df, scheme.signatures(side)["signature"])))
        for side in "ab"
    )
    assert all(a & b for a, b in zip(left, right))
    assert sum(bool(a & b) for a, b in zip(left, right[1:])) < 5


def test_set_with_all_features_in_one_part_shares_a_signature_with_its_match(frame):
    # This size band has six parts. The first set's empty subsets are rare, but the second emits no signatures for them.
    df = frame(
        "node long, size long, private long, shingles array<long>",
        (1, 3, 0, [6, 12, 18]),
    )
    postings_df = _build_postings(
        df.union(df.selectExpr("2", "4", "0", "array_append(shingles, 1L)")),
        Fraction(3, 4),
    )
    assert not postings_df.groupBy("signature").count().filter("count = 2").isEmpty()


def test_counts_exclusive_shingles_across_buckets(documents, texts):
    sets = [shingles(text) for text in texts[:120]]
    counts = [
        (n, len(shingle_set.difference(*sets[:n], *sets[n + 1 :])))
        for n, shingle_set in enumerate(sets)
    ]
    nodes_df = (
        documents(*texts[:120]).withColumnRenamed("doc_id", "node").repartition(3)
    )
    assert_rows(
        count_exclusive_shingles(nodes_df, 5, text_bytes=10**8),
        [count for count in counts if count[1]],
    )


def test_handles_null_ids_duplicate_ids_and_column_collisions(frame):
    text, other_text = prose(1, 50), prose(2, 50)
    rows = [
        (7, text, "b"),
        (7, text, "a"),
        (None, text, "c"),
        (8, f"{text} end", "d"),
        (8, other_text, "e"),
    ]
    rows += [(None, "alone", "f"), (None, None, "g"), (3, " ", "h"), (3, " ", "h")]
    df = frame(f"{DOCUMENTS_SCHEMA}, digest string", *rows).withColumns(
        dict.fromkeys(["row", "node", "a.b"], lit(0))
    )
    components = [7, 7, 7, 7, 8, None, None, 3, 3]
    assert_rows(
        find_near_duplicate_groups(df),
        [(row[0], len(shingles(row[1])), c) for row, c in zip(rows, components)],
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_rows(deduped_df.select("digest"), [(name,) for name in "aefghh"])


def test_empty_input_returns_no_rows_and_zero_threshold_raises(frame):
    assert find_near_duplicate_groups(frame(DOCUMENTS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(frame(DOCUMENTS_SCHEMA), threshold=0)
