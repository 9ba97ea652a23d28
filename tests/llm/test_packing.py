"""Tests for sequence packing: parity with the tokenizers library, gapless sequences and best-two-fit bin packing."""

import math
import random
import zlib
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from lakeworks.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from lakeworks.llm.queries import PACKING_VOCABULARY, packing_plan
from lakeworks.llm.tokenizing import get_vocabulary_path
from lakeworks.sources.datasets import read_table
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import assert_rows


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(PACKING_VOCABULARY)))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece := ids[start : start + capacity]),
                    piece.tobytes(),
                )
            )
    return pieces


def reference_bin_fills(
    lengths: list[int], bins: list[list[int]], capacity: int
) -> list[int]:
    """Compute each bin's expected best-two-fit fill by trying all pairs, excluding items packed in earlier bins."""
    remaining = sorted(lengths, reverse=True)
    fills = []
    for items in bins:
        selected, skipped = [], []
        for length in remaining:
            (selected if sum(selected) + length <= capacity else skipped).append(length)
        swap_fills = (
            sum(selected[:-1]) + sum(pair)
            for pair in combinations(skipped, 2)
            if len(selected) > 1
        )
        fills.append(
            max(fill for fill in (sum(selected), *swap_fills) if fill <= capacity)
        )
        for item in items:
            remaining.remove(lengths[item])
    return fills


def count_gapless_sequences(packed_rows: list[Row], capacity: int) -> int:
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id):
        end = 0
        for piece in pieces:
            assert piece.offset == end
            end += piece.length
        assert end <= capacity
    return len({row.sequence_id for row in packed_rows})


def test_two_for_one_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 30), max_size=25))
def test_bin_fills_match_brute_force(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert [
        sum(lengths[item] for item in items) for items in bins
    ] == reference_bin_fills(lengths, bins, 30)


def test_edge_case_documents_match_reference_pieces_and_are_fully_packed(frame):
    rng = random.Random(8)
    fragments = [*"   \n\xa0.Σİ漢\u0301", "The", "'S", "12", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *("".join(rng.choices(fragments, k=n % 30)) for n in range(1500)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a"), (3, "a")]
    pieces_df = tokenize_and_split(
        frame(DOCUMENTS_SCHEMA, *rows).coalesce(1),
        get_vocabulary_path(PACKING_VOCABULARY),
        64,
        end_id=1,
    )
    packed_df = pack_pieces(pieces_df, 64, pool_size=2000)
    assert_rows(packed_df.drop("sequence_id", "offset"), reference_pieces(rows, 64))

    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert (
        count_gapless_sequences(packed_rows, 64)
        <= sum(row.length for row in packed_rows) / 64 + 5
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_preserves_extra_columns_overwrites_output_columns_and_rejects_invalid_lengths(
    frame,
):
    ddl = "length int, serial string, row string, offset string"
    assert_rows(
        pack_pieces(frame(ddl, *[(2, "s", "r", "x")] * 2), 4),
        [(2, "s", "r", 0, 0), (2, "s", "r", 2, 0)],
    )
    assert pack_pieces(frame(ddl), 4).isEmpty()
    for length in (None, 5):
        with pytest.raises(Exception, match="from 1 to 4"):
            pack_pieces(frame(ddl, {"length": length}), 4)


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, sample_tables):
    plan_df = packing_plan(spark, sample_tables)
    pieces = reference_pieces(
        read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect(),
        4096,
    )
    assert_rows(
        plan_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert count_gapless_sequences(plan_df.collect(), 4096) == math.ceil(
        sum(piece[3] for piece in pieces) / 4096
    )
