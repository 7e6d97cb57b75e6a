"""Utilities for running NumPy and Arrow code inside Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import beaconlake
from beaconlake.folders import create_scratch_folder

_SHIPPED_CONTEXTS = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    context = spark.sparkContext
    package_dir = Path(beaconlake.__file__).parent
    # A library loaded from an archive was submitted with the application, so executors have it.
    if context in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    scratch_dir = create_scratch_folder(spark).qualified()
    target = scratch_dir / f"{scratch_dir.name}.zip"
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.path)
    _SHIPPED_CONTEXTS.add(context)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sizes_to_local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element within its own list, given the list sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def iter_batch_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[slice]:
    """Yield batch slices of at most ``max_bytes`` bytes; a larger text gets its own batch."""
    # Workers are reused, and Arrow's allocator would otherwise retain memory freed by earlier jobs.
    pa.default_memory_pool().release_unused()
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the size of each list."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list column and the size of each list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes
