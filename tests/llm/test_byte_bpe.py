"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from lakeworks.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from lakeworks.llm.queries import BYTE_BPE_RANKS, byte_bpe_round_trip
from lakeworks.llm.tokenizing import get_vocabulary_path
from lakeworks.sources.datasets import read_table
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"   \n\t\r\xa0\u3000\x1c\x85.,é漢🚗٣",
    "the",
    "'s",
    "'LL",
    "123",
    "<|endoftext|>",
    "\u0301",
]


@pytest.fixture(scope="module")
def codec() -> ByteBpe:
    return ByteBpe.from_ranks(get_vocabulary_path(BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def encode_plainly():
    lines = map(
        bytes.split, get_vocabulary_path(BYTE_BPE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(3000)
        ),
    ]


def test_token_ids_match_tiktoken_and_round_trip(
    documents, codec, encode_plainly, texts
):
    encoded_df = (
        documents(*texts)
        .withColumn("ids", lit("clash"))
        .withColumn("ids", codec.encode("text"))
    )
    assert evaluate_column(encoded_df, col("ids")) == [
        encode_plainly(text or "") for text in texts
    ]
    assert evaluate_column(encoded_df, codec.decode("ids")) == [
        text or "" for text in texts
    ]
    assert evaluate_column(documents(), codec.encode("text")) == []


def test_offsets_match_tokenizers_library_on_unsplit_text(documents, codec, texts):
    tokenizer = Tokenizer.from_str(codec.definition)
    short_texts = [text for text in texts if len(text or "") < 1000]
    actual = evaluate_column(
        documents(*short_texts), codec.offsets(codec.encode("text"))
    )
    assert [list(map(tuple, spans)) for spans in actual] == [
        tokenizer.encode(text or "").offsets for text in short_texts
    ]


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(
    frame, codec, encode_plainly
):
    emoji_ids = encode_plainly("🚗")
    df = frame(
        "doc_id long, ids array<int>",
        *enumerate([emoji_ids, emoji_ids[:-1], [None, -1, 10**6, 64], None]),
    )
    assert len(emoji_ids) > 1 and evaluate_column(df, codec.decode("ids")) == [
        "🚗",
        "\ufffd",
        "\ufffd\ufffd\ufffda",
        "",
    ]
    assert "🚗".encode().startswith(evaluate_column(df, codec.decode_bytes("ids"))[1])


def test_round_trip_report_matches_reference_on_sample_documents(
    spark, sample_tables, encode_plainly
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = encode_plainly(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    docs = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        byte_bpe_round_trip(spark, sample_tables),
        [build_expected_row(*doc) for doc in docs],
    )
