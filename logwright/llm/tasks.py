"""Helpers for operators that process Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import logwright
from logwright import filesystem
from logwright.workspace import new_temp_path

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it even where it is not installed."""
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids:
            return
        package_dir = Path(logwright.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_temp_path(spark, 'code')}/logwright-tasks.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_app_ids.add(context.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Batches:
    """Rebatch rows, in order, to about ``target_size`` bytes or elements of ``column`` per batch."""
    pending, capacity = [], target_size
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_func(batch[column]).fill_null(0).to_numpy() + 1
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + capacity)), batch.num_rows
            )
            pending.append(batch.slice(start, end - start))
            capacity -= offsets[end] - offsets[start]
            start = end
            if capacity <= 0:
                yield pa.concat_batches(pending)
                pending, capacity = [], target_size
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten_with_offsets(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a flat ``dtype`` array, along with their offsets in it."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``flat`` into binary values at ``offsets``. Inverse of ``flatten_with_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> 29)
