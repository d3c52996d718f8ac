"""Helpers for running NumPy and Arrow code over a column in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from doorplate.llm.corpus import text_or_empty

_SLICE_BYTES = 3 << 20


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even if its module is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a vocabulary or model so each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def batched_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on a few MB at a time without splitting values."""
    broadcast_func = broadcast_by_value(spark, func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                yield broadcast_func.value(batch[batch_slice])

    return F.arrow_udf(apply, return_type)


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a string or list array, each at most ``_SLICE_BYTES`` plus one value."""
    if pa.types.is_list(values.type):
        sizes = values.value_lengths().fill_null(0).to_numpy() * np.int64(8)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    _, starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES, return_index=True
    )
    for bounds in pairwise([*starts.tolist(), len(values)]):
        yield slice(*bounds)
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | pa.Array | list[int]) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
