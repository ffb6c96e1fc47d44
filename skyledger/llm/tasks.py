"""Helpers for NumPy text processing in Spark tasks: size-bounded slices, ragged arrays and per-worker caching."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Spark batches by row count. Text processing needs tens of times the input size in memory, so also slice by bytes.
SLICE_BYTES = 2 * 2**20

# Maps an array of non-null texts to one value per text.
TextFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def cache_per_worker[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast with everything it references, so the caller must keep its closure size bounded.
    """
    broadcast_state = SparkSession.active().sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = pickle.loads(
                broadcast_state.value["recipe"]
            )()
        return broadcast_state.value["built"]

    return get_or_create


def map_texts(
    text: Column | str,
    factory: Callable[[], TextFunction],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply the function returned by ``factory`` to each full text in a column, treating nulls as empty strings."""
    get_function = cache_per_worker(factory)

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches(
            [pa.record_batch({"text": texts})], slice_bytes=slice_bytes
        )
        return pa.concat_arrays([get_function()(batch["text"]) for batch in batches])

    return arrow_udf(apply, data_type)(sanitize_text(text))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``slice_bytes`` of data in ``column``."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slices(pc.binary_length(batch[column]).to_numpy(), slice_bytes)
        )
        # Workers are reused across jobs, and memory held by Arrow's pool is unavailable to NumPy in the next job.
        pa.default_memory_pool().release_unused()


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group items into contiguous slices. A slice may exceed ``target_size`` by less than its last item's size."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(sizes)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row in a ragged array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of a ragged array as binary. Spark copies binary values in bulk but lists element by element."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
