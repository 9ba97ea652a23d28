"""Tokenization of Arrow batches with the tokenizers library, encoding each distinct word only once."""

import os
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeworks.llm.arrow import lengths_to_offsets, to_binary_array, to_utf8_buffer

# The dtype used to store and hash token ids.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Limits the word cache to about 80 MB per Python worker.
_MAX_KNOWN_WORDS = 600_000
_MAX_KNOWN_WORD_BYTES = 32
# Encoding this many words per string is about twice as fast as encoding them individually.
_WORDS_PER_STRING = 128
# Leading bytes of UTF-8 characters that may be whitespace or control characters.
_MAY_START_WHITESPACE = np.isin(
    np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]
)


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def encode_texts(tokenizer_json: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and per-text offsets. Nulls are treated as empty; no special tokens are added.

    The pre-tokenizer in ``tokenizer_json`` must split at the space before a word and must not special-case the start
    of a text. The usual byte-level pre-tokenizers meet both requirements.
    """
    data, offsets = to_utf8_buffer(texts)
    is_boundary = _mark_spaces_before_words(data, offsets)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()
    id_bytes, id_offsets = to_utf8_buffer(
        _get_word_encoder(tokenizer_json).encode(words.dictionary).take(words.indices)
    )
    return (
        id_bytes.view(TOKEN_ID_DTYPE),
        id_offsets[np.searchsorted(word_offsets, offsets)] // TOKEN_ID_DTYPE.itemsize,
    )


def _mark_spaces_before_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask, of length ``len(data) + 1``, of the spaces followed by a visible character in the same text."""
    mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    mask[spaces] = ~_MAY_START_WHITESPACE[data[spaces + 1]]
    mask[offsets - 1] = False
    return mask


class _WordEncoder:
    def __init__(self, tokenizer_json: str):
        # Spark allocates one core to this task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The first words seen are cached, since frequent words appear early."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, word_bytes), object, len(words))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        if len(cache_misses):
            encoded[cache_misses] = self._ask_library(
                words.take(cache_misses)
            ).to_numpy(zero_copy_only=False)
            cacheable = cache_misses[
                pc.binary_length(words).to_numpy()[cache_misses]
                <= _MAX_KNOWN_WORD_BYTES
            ]
            self._known.update(
                islice(
                    zip(word_bytes[cacheable], encoded[cacheable]),
                    _MAX_KNOWN_WORDS - len(self._known),
                )
            )
        return pa.array(encoded, pa.large_binary())

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Concatenate words where safe, encode them, and split the token ids back into words using their offsets."""
        data, offsets = to_utf8_buffer(words)
        is_string_start = ~_mark_spaces_before_words(data, offsets)[offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        strings = (
            to_binary_array(data, offsets[is_string_start])
            .cast(pa.string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch(strings, add_special_tokens=False)

        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        token_ends = np.fromiter(
            map(
                itemgetter(1),
                chain.from_iterable(encoding.offsets for encoding in encodings),
            ),
            np.int64,
        )
        char_offsets = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.string())).to_numpy()
        )
        token_ends += np.repeat(
            char_offsets[is_string_start][:-1], list(map(len, encodings))
        )
        return to_binary_array(
            ids.view(np.uint8),
            np.searchsorted(token_ends, char_offsets, "right")
            * TOKEN_ID_DTYPE.itemsize,
        )


# Python workers are reused across tasks, so cache the most recently used tokenizer.
_get_word_encoder = lru_cache(maxsize=1)(_WordEncoder)
