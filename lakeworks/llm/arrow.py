"""Utilities for running NumPy and Arrow code inside Spark tasks on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import lakeworks
from lakeworks.sources.storage import publish_file, create_scratch_folder

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of about this size.
MAX_SLICE_SIZE = 1 << 20
# Several copies of each batch are held off-heap on the executor, so Spark's default of 64 MB adds up.
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "lakeworks-shipped.zip"


def prepare_session(spark: SparkSession) -> None:
    """Make this package importable on the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * MAX_SLICE_SIZE)
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    package_dir = Path(lakeworks.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
    publish_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily override Spark settings. On exit, restore the previous values and unset keys that had none."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to slices of a string or array column as an Arrow UDF. It must return one result per value.

    Nested results can be several times larger than their input, so they are returned to Spark per slice. Other types
    are returned per batch, which lets Spark run all such UDFs of a projection in one Python worker.
    """
    prepare_session(SparkSession.active())

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice])

    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map_slices([batch])))

    return arrow_udf(
        map_slices if return_type.startswith(("array", "struct")) else map_batch,
        return_type,
    )(column)


def iter_slices(values: pa.Array, max_size: int = MAX_SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most ``max_size`` bytes or list items, excluding its first row."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_func(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_size)) + 1),
        len(values),
    ]
    return (
        slice(int(start), int(end))
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to ``len(lengths) + 1`` cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    return np.concatenate(
        [
            np.ones(min(len(sorted_values), 1), bool),
            sorted_values[1:] != sorted_values[:-1],
        ]
    )


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal values."""
    indices = np.arange(len(sorted_values))
    return indices - np.maximum.accumulate(
        np.where(mark_run_starts(sorted_values), indices, 0)
    )
