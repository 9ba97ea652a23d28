"""Tests for Order MinHash: accuracy of similarity estimates and sensitivity to edits."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from lakeworks.llm.fingerprints import OrderMinHash
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column, prose


@pytest.fixture
def likenesses(frame):
    def compute_similarities(
        minhash: OrderMinHash, original: str, *others: str
    ) -> list[float]:
        pairs_df = frame(
            "doc_id long, a string, b string",
            *((n, original, other) for n, other in enumerate(others)),
        )
        fingerprints_df = pairs_df.withColumns(
            {name: minhash.fingerprint(name) for name in ("a", "b")}
        )
        return evaluate_column(fingerprints_df, minhash.likeness(col("a"), col("b")))

    return compute_similarities


def test_single_kmers_estimate_multiset_jaccard_similarity(likenesses):
    first = prose(1, 900) + "again " * 500
    second = prose(1, 600) + prose(2, 300) + "again " * 100
    a, b = (
        Counter(text[start : start + 8] for start in range(len(text)))
        for text in (first, second)
    )
    [estimate] = likenesses(OrderMinHash(tuple_size=1, slots=2000), first, second)
    assert estimate == pytest.approx((a & b).total() / (a | b).total(), abs=0.04)


def test_similarity_decreases_with_edit_count(likenesses):
    text = prose(3, 3000)
    edited = [
        "".join("#" if i % interval == 0 else char for i, char in enumerate(text))
        for interval in (500, 100, 30)
    ]
    scores = likenesses(OrderMinHash(slots=256), text, text, *edited, prose(4, 3000))
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.8
    )


def test_reordering_passages_lowers_similarity_despite_shared_kmers(likenesses):
    first = prose(5, 2000)
    second = prose(6, 2000).upper()
    [unordered], [ordered] = (
        likenesses(OrderMinHash(8, size, 512), first + second, second + first)
        for size in (1, 2)
    )
    # Half of all k-mer pairs span both passages, so swapping the passages reverses their order.
    assert unordered > 0.98 and ordered == pytest.approx(0.5, abs=0.08)


def test_long_text_is_not_truncated(likenesses):
    prefix = prose(7, 50_000)
    assert (
        likenesses(
            OrderMinHash(), prefix + prefix.upper(), prefix + "0123456789" * 35_000
        )[0]
        < 0.4
    )


def test_edge_case_fingerprints_are_deterministic_and_treat_null_as_empty(documents):
    actual = evaluate_column(
        documents(*EDGE_CASE_TEXTS * 2), OrderMinHash().fingerprint("text")
    )
    assert (
        actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
        and actual[0] == actual[1]
    )
    assert len(set(actual)) == len(EDGE_CASE_TEXTS) - 1 and {
        len(fingerprint) for fingerprint in actual
    } == {256}
    assert evaluate_column(documents(), OrderMinHash().fingerprint("text")) == []
    assert (
        len(
            evaluate_column(
                documents(""),
                OrderMinHash(kmer_size=1, tuple_size=3).fingerprint("text"),
            )[0]
        )
        == 256
    )
