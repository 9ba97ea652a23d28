"""Word shingling, and counting of the shingles that are exclusive to each text."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from lakeworks.llm.arrow import (
    MAX_SLICE_SIZE,
    apply_in_slices,
    lengths_to_offsets,
    flat,
    to_list_array,
    prepare_session,
    mark_run_starts,
    iter_slices,
)
from lakeworks.llm.hashing import hash_windows

# Approximate amount of text whose shingles are shuffled into one bucket.
_TEXT_BYTES_PER_BUCKET = 12 << 20
# Sentinel node id for a shingle already known to occur in multiple texts.
_MULTIPLE_NODES = -1
_COMMON_SHINGLE_SLOTS = 1 << 16


def has_words(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the distinct 64-bit hashes of all ``width``-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. Fewer than ``width`` words form one shingle; a null or blank text has none.
    """
    return apply_in_slices(
        lambda texts: to_list_array(*_hash_shingles(texts, width)), text, "array<long>"
    )


def count_exclusive_shingles(
    texts: DataFrame, width: int, text_bytes: int
) -> DataFrame:
    """Count the ``private`` shingles per ``node``: those found in no other ``text``. Nodes with none are omitted.

    Shingles are partitioned into buckets of bounded size by one half of their hash and compared by the other half.
    Hash collisions can only lower a count. Shingles are shuffled as arrays rather than rows, and each task emits a
    common shingle roughly once. ``text_bytes`` is the total size of all texts.
    """
    prepare_session(texts.sparkSession)
    buckets = max(math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), 1)
    return (
        texts.select("node", "text")
        .mapInArrow(
            partial(_partition_shingles, width, buckets),
            "bucket long, nodes array<long>, marks array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda dealt: _count_exclusive_in_bucket(dealt, buckets),
            "bucket long, nodes array<long>, counts array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(_sum_partial_counts, "node long, private long")
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hash sets of all texts and the per-text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = pc.list_flatten(token_lists)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    words = tokens.dictionary_encode()
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    # Zero-pad between texts so that a short text still yields one full-width shingle.
    padded = np.zeros(len(text_indices) + width * len(texts), np.uint64)
    padded[np.arange(len(text_indices)) + width * text_indices] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    hashes = hash_windows(padded, width).view(np.int64)
    sets = []
    for start, end in pairwise(
        lengths_to_offsets(
            np.bincount(text_indices, minlength=len(texts)) + width
        ).tolist()
    ):
        word_count = end - start - width
        sorted_hashes = np.sort(
            hashes[start : start + max(word_count - width + 1, min(word_count, 1))]
        )
        sets.append(sorted_hashes[mark_run_starts(sorted_hashes)])
    return np.concatenate(sets), lengths_to_offsets(
        np.array([len(shingles) for shingles in sets])
    )


def _partition_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Direct-mapped cache of emitted common shingles. Initial values map to other slots, so they never cause a hit.
    emitted_cache = np.arange(_COMMON_SHINGLE_SLOTS) + 1
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 2 * MAX_SLICE_SIZE):
            hashes, offsets = _hash_shingles(batch["text"][row_slice], width)
            is_miss = emitted_cache[hashes % _COMMON_SHINGLE_SLOTS] != hashes
            nodes = np.repeat(batch["node"][row_slice].to_numpy(), np.diff(offsets))[
                is_miss
            ]
            hashes = hashes[is_miss]

            order = np.argsort(hashes)
            duplicates = np.flatnonzero(~mark_run_starts(hashes[order]))
            nodes[order[duplicates - 1]], common_hashes = (
                _MULTIPLE_NODES,
                hashes[order[duplicates]],
            )
            emitted_cache[common_hashes % _COMMON_SHINGLE_SLOTS] = common_hashes
            nodes = np.delete(nodes, order[duplicates])
            hashes = np.delete(hashes, order[duplicates])
            yield from _group_by_bucket(
                (hashes >> 32) % buckets, nodes=nodes, marks=hashes.astype(np.int32)
            ).to_batches()


def _count_exclusive_in_bucket(dealt: pa.Table, buckets: int) -> pa.Table:
    fingerprints = flat(dealt["marks"])
    order = np.argsort(fingerprints)
    is_first = mark_run_starts(fingerprints[order])
    is_unique = is_first & np.append(is_first[1:], True)
    source_nodes = flat(dealt["nodes"])[order[is_unique]]
    nodes, counts = np.unique(
        source_nodes[source_nodes != _MULTIPLE_NODES], return_counts=True
    )
    return _group_by_bucket(
        nodes % buckets, nodes=nodes, counts=counts.astype(np.int32)
    )


def _sum_partial_counts(dealt: pa.Table) -> pa.Table:
    counts = pa.table({"node": flat(dealt["nodes"]), "count": flat(dealt["counts"])})
    return (
        counts.group_by("node", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(["node", "private"])
    )


def _group_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Collect each column into one list per bucket, preserving input order so that runs compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(buckets[order]))
    list_columns = {
        name: to_list_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.table({"bucket": buckets[order[starts]], **list_columns})
