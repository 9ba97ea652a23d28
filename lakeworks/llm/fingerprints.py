"""Order MinHash: fingerprints whose similarity decreases as the edit distance between two texts grows.

Each k-mer is tagged with its occurrence number, which captures frequency. Each hash function selects its few
lowest-ranked tagged k-mers, and these are hashed in text order, which captures relative position. See Marçais,
DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sequence, transform

from lakeworks.llm.arrow import apply_in_slices, positions_in_runs
from lakeworks.llm.hashing import mix64, hash_windows

_SLOT_DTYPE = np.dtype(">u4")
# Pads both ends of a text so that even an empty one has k-mers. It is not a valid code point.
_BOUNDARY_SENTINEL = 0x110000
# K-mers are ranked in blocks of this size to bound the intermediate array regardless of text length.
_BLOCK_SIZE = 4096
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``slots`` hashes, each over ``tuple_size`` k-mers of ``kmer_size`` code points."""

    kmer_size: int = 8
    tuple_size: int = 2
    slots: int = 64

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a deterministic fingerprint of the full text, four bytes per slot. Null is treated as empty."""
        return apply_in_slices(self._fingerprints, text, "binary")

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots, or null if either is null."""
        width = lit(_SLOT_DTYPE.itemsize)
        starts = sequence(lit(1), lit(self.slots * _SLOT_DTYPE.itemsize), width)
        slot_matches = transform(
            starts,
            lambda start: left.substr(start, width) == right.substr(start, width),
        )
        return (
            aggregate(
                slot_matches, lit(0), lambda acc, is_match: acc + is_match.cast("int")
            )
            / self.slots
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        # An odd multiplier permutes the 32-bit keys, so each slot ranks them in a different order.
        multipliers = mix64(np.arange(self.slots)).astype(np.uint32)[:, None] | 1
        tuples = np.stack(
            [self._lowest_kmers(text or "", multipliers) for text in texts.to_pylist()],
            axis=1,
        )
        return pa.array(
            [
                slots.astype(_SLOT_DTYPE).tobytes()
                for slots in hash_windows(tuples, self.tuple_size)[0]
            ]
        )

    def _lowest_kmers(self, text: str, multipliers: np.ndarray) -> np.ndarray:
        """Return the lowest-ranked k-mers in text order, with one column per slot."""
        padded = np.full(
            len(text) + 2 * self.kmer_size - 1, _BOUNDARY_SENTINEL, np.uint64
        )
        padded[self.kmer_size - 1 : -self.kmer_size] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
        kmers = hash_windows(padded, self.kmer_size)
        keys = _compute_occurrence_keys(kmers)
        blocks = range(0, len(keys), _BLOCK_SIZE)
        indices = np.hstack(
            [
                start + self._lowest(multipliers * keys[start : start + _BLOCK_SIZE])
                for start in blocks
            ]
        )
        if len(blocks) > 1:
            indices = np.take_along_axis(
                indices, self._lowest(multipliers * keys[indices]), axis=1
            )
        return np.resize(
            kmers[np.sort(indices, axis=1).T], (self.tuple_size, self.slots)
        )

    def _lowest(self, ranks: np.ndarray) -> np.ndarray:
        """Return the column indices of the lowest ranks in each row. Modifies ``ranks`` in place."""
        rows, min_indices = np.arange(len(ranks)), []
        for _ in range(min(self.tuple_size, ranks.shape[1])):
            min_indices.append(ranks.argmin(axis=1))
            ranks[rows, min_indices[-1]] = _LOW_32_BITS_MASK
        return np.stack(min_indices, axis=1)


def _compute_occurrence_keys(kmers: np.ndarray) -> np.ndarray:
    """Compute a 32-bit key for each position from its k-mer and that k-mer's number of earlier occurrences."""
    sorted_pairs = np.sort(
        kmers & ~_LOW_32_BITS_MASK | np.arange(len(kmers), dtype=np.uint64)
    )
    hashes = sorted_pairs & ~_LOW_32_BITS_MASK
    keys = np.empty(len(kmers), np.uint32)
    keys[(sorted_pairs & _LOW_32_BITS_MASK).view(np.int64)] = mix64(
        hashes + positions_in_runs(hashes).view(np.uint64)
    )
    return keys
