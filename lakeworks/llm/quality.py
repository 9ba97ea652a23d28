"""A document quality classifier that trains on a bounded sample of labelled texts and scores every text in full."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, crc32, xxhash64

from lakeworks.llm.arrow import (
    apply_in_slices,
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    to_utf8_buffer,
)
from lakeworks.llm.convnet import (
    CHUNK_BYTES,
    ByteConvNet,
    compute_chunk_starts,
    extract_chunks,
    fit,
)


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the evaluation holdout set (one third of all ids). Null ids are never held out."""
    return (crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    chunks_per_document: int = 16,
    steps: int = 600,
) -> ByteConvNet:
    """Train a model to predict ``quality`` (0 or 1) from ``text``, joining ``labels`` to ``docs`` on ``doc_id``.

    Training uses the ``max_documents`` labelled ids with the lowest hashes, each with at most ``chunks_per_document``
    evenly spaced chunks: 8 MB by default, regardless of corpus size. Null ids and labels are ignored, multiple labels
    for an id are averaged, and an id with several texts counts once. If either class is missing, the model predicts
    the smoothed positive rate for every text, which is 0.5 if there are no labels at all.
    """
    targets = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    matched_targets = targets.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sample = matched_targets.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    chunks = apply_in_slices(
        lambda texts: _sample_chunks(texts, chunks_per_document), "text", "binary"
    )
    examples = sorted(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "target", chunks.alias("chunks"))
        .groupBy("doc_id", "target")
        .agg(F.min("chunks").alias("chunks"))
        .collect()
    )
    doc_chunks = [
        np.frombuffer(example.chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for example in examples
    ]
    return fit(doc_chunks, np.array([example.target for example in examples]), steps)


def predict_quality(text: Column | str, model: ByteConvNet) -> Column:
    """Return the probability that a text of any length is high quality. A null text is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        text_indices, starts = compute_chunk_starts(offsets)
        return pa.array(
            model.probabilities(
                extract_chunks(data, starts, offsets[text_indices + 1]), text_indices
            )
        )

    return apply_in_slices(score_batch, text, "double")


def drop_low_quality(
    docs: DataFrame, model: ByteConvNet, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``min_score``, preserving duplicates and all columns."""
    return docs.filter(predict_quality("text", model) >= min_score)


def _sample_chunks(texts: pa.Array, max_chunks: int) -> pa.Array:
    """Sample and concatenate up to ``max_chunks`` evenly spaced chunks for each text."""
    data, offsets = to_utf8_buffer(texts)
    text_indices, starts = compute_chunk_starts(offsets)
    num_chunks = np.bincount(text_indices)
    num_samples = np.minimum(num_chunks, max_chunks)
    rows = np.repeat(np.arange(len(texts)), num_samples)
    chunk_indices = (
        lengths_to_offsets(num_chunks)[rows]
        + concat_ranges(np.zeros_like(num_samples), num_samples)
        * num_chunks[rows]
        // num_samples[rows]
    )
    return to_binary_array(
        extract_chunks(data, starts[chunk_indices], offsets[rows + 1]).ravel(),
        lengths_to_offsets(num_samples) * CHUNK_BYTES,
    )
