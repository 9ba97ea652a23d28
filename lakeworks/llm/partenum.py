"""PartEnum signatures: any two sets that meet a Jaccard threshold are guaranteed to share at least one.

Sets are bucketed into bands by size. Within a band, the Hamming distance between similar sets is bounded. Features are
hash-partitioned into groups, and each group into parts. The number of groups exceeds half the distance bound, so some
group contains at most one difference, and in that group the two sets agree on all parts but one. Every leave-one-out
subset of a group's parts is enumerated, and a signature is the hash of a set's features in one such subset. See Arasu,
Ganti and Kaushik, "Efficient exact set-similarity joins" (2006).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lakeworks.llm.arrow import apply_in_slices, lengths_to_offsets, to_list_array
from lakeworks.llm.hashing import mix64

PARTS_PER_GROUP = 3
# Using more groups than the guarantee requires lets a set skip its most frequent signatures.
_SPARE_GROUPS = 1.5
_FIELD_DTYPES = {
    "signature": np.int64,
    "band": np.int32,
    "group": np.int32,
    "tolerance": np.int32,
}


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for one threshold. Band ``b`` covers set sizes in ``(2 ** (b - 1), 2 ** b]``."""

    threshold: Fraction

    def signatures(self, features: Column | str) -> Column:
        """Compute each ``signature`` of a non-empty set of 64-bit hashes, along with its ``band`` and ``group``.

        A pair is matched in the band of its larger set, so a set gets signatures in every band that could hold a larger
        match. Within a band, any subset of its signatures suffices if ``tolerance`` differences cannot change them all.
        """
        fields = "signature: long, band: int, group: int, tolerance: int"
        return apply_in_slices(self._sign_sets, features, f"array<struct<{fields}>>")

    def _sign_sets(self, sets: pa.Array) -> pa.Array:
        set_signatures = [
            self._sign_set(features.values.to_numpy().view(np.uint64))
            for features in sets
        ]
        columns = [
            column.astype(dtype)
            for column, dtype in zip(np.hstack(set_signatures), _FIELD_DTYPES.values())
        ]
        counts = np.array([signatures.shape[1] for signatures in set_signatures])
        return to_list_array(
            pa.StructArray.from_arrays(columns, list(_FIELD_DTYPES)),
            lengths_to_offsets(counts),
        )

    def _sign_set(self, features: np.ndarray) -> np.ndarray:
        max_match_size = math.floor(len(features) / self.threshold)
        bands = range(
            (len(features) - 1).bit_length(), (max_match_size - 1).bit_length() + 1
        )
        return np.hstack(
            [
                self._sign_in_band(features, band, min(max_match_size, 2**band))
                for band in bands
            ]
        )

    def _sign_in_band(
        self, features: np.ndarray, band: int, max_match_size: int
    ) -> np.ndarray:
        num_groups = math.ceil(
            _SPARE_GROUPS * (self._max_distance(2**band, 2**band) + 1) / 2
        )
        max_distance = self._max_distance(len(features), max_match_size)
        part_ids = (features % (num_groups * PARTS_PER_GROUP)).astype(np.intp)
        part_sums = np.zeros((num_groups, PARTS_PER_GROUP), np.uint64)
        np.add.at(part_sums.ravel(), part_ids, features)
        part_sizes = np.bincount(part_ids, minlength=part_sums.size).reshape(
            part_sums.shape
        )

        # Column i represents the subset that excludes part i.
        subset_salts = mix64(np.arange(part_sums.size) + (band << 40)).reshape(
            part_sums.shape
        )
        signatures = mix64(
            part_sums.sum(axis=1, keepdims=True) - part_sums + subset_salts
        ).view(np.int64)
        is_nonempty = part_sizes.sum(axis=1, keepdims=True) > part_sizes
        # Unrelated sets collide on empty subsets, so emit those only if a match could differ on all non-empty ones.
        # That match may have emitted either kind, so in this case the set needs all of its signatures.
        needs_all = np.minimum((part_sizes > 0).sum(axis=1), 2).sum() <= max_distance
        group, subset = np.nonzero(is_nonempty | needs_all)
        tolerance = 2 * num_groups if needs_all else max_distance
        return np.stack(
            np.broadcast_arrays(signatures[group, subset], band, group, tolerance)
        )

    def _max_distance(self, size: int, other_size: int) -> int:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return math.floor(
            (size + other_size) * (1 - self.threshold) / (1 + self.threshold)
        )
