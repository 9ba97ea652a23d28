"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into pools of bounded size, and each pool is bin-packed with best-two-fit using only the
piece lengths. See Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991). A pool fills thousands
of sequences, and only the last is underfilled as a result of packing pools independently.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeworks.llm.arrow import (
    apply_in_slices,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    prepare_session,
    concat_ranges,
)
from lakeworks.llm.tokenizing import TOKEN_ID_DTYPE, encode_texts
from lakeworks.sources.storage import materialize, create_scratch_folder


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``. Duplicate
    rows and null ids are processed normally, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        token_ids, offsets = encode_texts(tokenizer_json, texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        num_pieces = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], num_pieces) + capacity * concat_ranges(
            np.zeros_like(num_pieces), num_pieces
        )
        byte_offsets = np.append(starts, len(token_ids)) * TOKEN_ID_DTYPE.itemsize
        return to_list_array(
            to_binary_array(token_ids.view(np.uint8), byte_offsets),
            lengths_to_offsets(num_pieces),
        )

    pieces = docs.select(
        "doc_id",
        posexplode(apply_in_slices(tokenize_batch, "text", "array<binary>")).alias(
            "piece", "ids"
        ),
    )
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 20_000) -> DataFrame:
    """Pack pieces contiguously by ``length``, adding each row's ``sequence_id`` and ``offset`` within that sequence.

    Every row, including duplicates and ties, is assigned exactly once and keeps its other columns. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. The job fails if a length is null or not between 1 and
    ``capacity``. Empty input produces empty output.
    """
    prepare_session(pieces.sparkSession)
    length_error = raise_error(f"A piece must have a length from 1 to {capacity}")
    length = when(col("length").between(1, capacity), col("length")).otherwise(
        length_error
    )
    indexed = pieces.select(
        monotonically_increasing_id().alias("serial"),
        length.alias("length"),
        struct("*").alias("row"),
    )
    materialized = materialize(
        indexed, f"{create_scratch_folder(pieces.sparkSession, 'packing')}/pieces"
    )
    num_pools = max(math.ceil(materialized.count() / pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        sorted_pool = pool.sort_by("serial")
        lengths = sorted_pool["length"].to_numpy()
        bins = list(best_two_fit(lengths.tolist(), capacity))
        order = np.concatenate(bins)
        item_counts = np.array([len(items) for items in bins])
        pool_offsets = lengths_to_offsets(lengths[order])[:-1]
        offsets = pool_offsets - np.repeat(
            pool_offsets[lengths_to_offsets(item_counts)[:-1]], item_counts
        )
        sequence_ids = (
            np.repeat(np.arange(len(bins)), item_counts) * num_pools
            + pool["pool"][0].as_py()
        )
        return pa.table(
            {
                "serial": sorted_pool["serial"].take(order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = (
        materialized.select(
            "serial", "length", pmod(xxhash64("serial"), num_pools).alias("pool")
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "serial long, sequence_id long, offset long")
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized.join(assignments, "serial")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids, "pieces.offset", "pieces.doc_id")
        .toDF("sequence_id", "ids", "offsets", "doc_ids")
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items with best-two-fit, yielding each bin as a list of indices into ``lengths``.

    Each bin is filled greedily with the longest item that fits. If it holds more than one item, the shortest is then
    swapped for the best-fitting pair of unpacked items, provided that leaves less free space.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        pair = (
            unpacked.tightest_pair(free_space + shortest)
            if free_space and len(items) > 1
            else ()
        )
        if sum(pair) > shortest:
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(items.pop(), shortest)
            items += replacements
        yield items


class _UnpackedItems:
    """Items not yet assigned to a bin. ``lengths`` holds their distinct lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths, self._items = [], defaultdict(list)
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            self.lengths.insert(bisect_left(self.lengths, length), length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def longest_within(self, free_space: int) -> int:
        """Return the largest length that fits in ``free_space``, or 0 if none fits."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two item lengths with the largest sum that fits in ``free_space``, or ``()`` if no pair fits."""
        best = ()
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low <= high and sum(best) < free_space:
            longer = self.lengths[high]
            shorter = self.lengths[low]
            if longer + shorter > free_space:
                high -= 1
                continue
            if longer + shorter > sum(best) and (
                low < high or len(self._items[shorter]) > 1
            ):
                best = longer, shorter
            low += 1
        return best
