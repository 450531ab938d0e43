"""Helpers for passing models and size-bounded batches of text to NumPy code in Spark tasks."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofmill.operators.distribution import get_shuffle_partitions

SLICE_BYTES = 1 << 20
"""Target bytes of text per kernel call, chosen for CPU cache locality. A single long text may exceed it."""


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, including its code, on executors without this package."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model whose size is bounded by its settings. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit partition count, so AQE does not coalesce small but compute-heavy groups."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last element, is at most `limit`."""
    bucket_ids = sizes_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, limit)


def unpack_binary(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat view of a string or binary array, and its value offsets. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of a flat array into one binary value. Inverse of `unpack_binary`."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, data]
    ).cast(pa.binary())


def lists(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def release_memory() -> None:
    """Return freed memory to the OS. A reused worker would otherwise retain its peak memory usage across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a non-null text column in size-bounded slices.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for each reference to its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            kernel(texts[chunk])
            for texts in batches
            for chunk in slice_by_bytes(texts, limit)
        )
        release_memory()

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sized_by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to slices of rows, bounded by the byte size of the non-null column `sized_by`."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            kernel(batch[chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch[sized_by], limit)
        )
        release_memory()

    apply.__name__ = kernel.__name__
    return df.mapInArrow(apply, schema)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no group spans batches. Group sizes must be bounded."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names and keeping the rest."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: df[temp_col][name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
