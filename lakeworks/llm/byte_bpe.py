"""Column functions for byte-level BPE: encoding, character offsets and lossless decoding.

The tokenizers library merges characters, so every byte is first mapped to a printable character. Decoding reverses
that mapping. A token may hold a partial character, so tokens are concatenated as bytes and never decoded individually.
"""

import base64
import json
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from lakeworks.llm.arrow import (
    apply_in_slices,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    to_utf8_buffer,
)
from lakeworks.llm.tokenizing import TOKEN_ID_DTYPE, encode_texts

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_byte_table() -> dict[int, int]:
    """Map visible Latin-1 bytes to their own code points and all other bytes to code points starting at 256."""
    code_points = count(256)
    return {
        byte: (
            byte if chr(byte).isprintable() and chr(byte) != " " else next(code_points)
        )
        for byte in range(256)
    }


BYTE_TO_CHARACTER = _build_byte_table()
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


@dataclass(frozen=True)
class ByteBpe:
    """BPE tokenizer stored as ``tokenizers`` JSON. It is serialized with the job, so executors need no file."""

    definition: str = field(repr=False)

    @classmethod
    def from_ranks(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file with one base64-encoded token and its id per line. Lower ids merge first."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(n)
            for token, n in lines
        }
        merges = [
            (token[:split_pos], token[split_pos:])
            for token in sorted(ranks, key=ranks.get)
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, treating special tokens as plain text. Null or empty text has no ids."""
        return apply_in_slices(self._encode, text, "array<int>")

    def offsets(self, ids: Column | str) -> Column:
        """Return the ``start`` and ``end`` offsets of each token in the decoded text, in code points.

        When a character is split across tokens, each token's span covers the whole character.
        """
        return apply_in_slices(
            self._offsets, ids, "array<struct<start: int, end: int>>"
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null list is treated as empty; a null or unknown id decodes to U+FFFD."""
        return apply_in_slices(self._decode, ids, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning its ``ids`` packed as little-endian uint32 and the ``decoded`` bytes.

        Doing both in one pass allows checking that a corpus encodes losslessly with one Python worker per task.
        """
        return apply_in_slices(
            self._round_trip, text, "struct<ids: binary, decoded: binary>"
        )

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        id_lists = self._encode(texts)
        ids = id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE)
        offsets = id_lists.offsets.to_numpy()
        packed_ids = to_binary_array(
            ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize
        )
        return pa.StructArray.from_arrays(
            [packed_ids, self._decode(id_lists)], ["ids", "decoded"]
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = encode_texts(self.definition, texts)
        return to_list_array(ids.astype(np.int32), offsets)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        data, token_offsets, list_offsets = self._spell(id_lists)
        return to_binary_array(data, token_offsets[list_offsets])

    def _offsets(self, id_lists: pa.Array) -> pa.Array:
        data, token_offsets, list_offsets = self._spell(id_lists)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        text_starts = np.repeat(
            char_offsets[token_offsets[list_offsets[:-1]]], np.diff(list_offsets)
        )
        starts = np.maximum(
            char_offsets[token_offsets[:-1] + 1] - 1 - text_starts, 0
        ).astype(np.int32)
        ends = (char_offsets[token_offsets[1:]] - text_starts).astype(np.int32)
        return to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), list_offsets
        )

    def _spell(self, id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token bytes, the token offsets (in bytes) and the list offsets (in tokens)."""
        decode_table = _build_decode_table(self.definition)
        unk_id = len(decode_table) - 1
        ids = pc.list_flatten(id_lists).fill_null(unk_id).to_numpy()
        data, token_offsets = to_utf8_buffer(
            decode_table.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        return (
            data,
            token_offsets,
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )


@lru_cache(maxsize=1)
def _build_decode_table(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    decode_table = ["\ufffd".encode()] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        decode_table[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
    return pa.array(decode_table, pa.large_binary())
