"""Arrow data cut into slices of bounded size, so that what a task builds from a batch does not grow with the batch."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a function turns into Python objects at a time, and what an item of a list counts for.
SLICE_BYTES, _ITEM_BYTES = 1 << 18, 1 << 5


def slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text gets a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def _sizes(column: pa.Array) -> np.ndarray:
    """Bytes of each text, or items of each list; nulls count nothing."""
    measure = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    return pc.fill_null(measure(column), 0).to_numpy(zero_copy_only=False)


def batch_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a text or array column holds at most ``limit`` bytes or values, or a single longer row."""
    for batch in batches:
        for first, last in slices(np.concatenate([[0], np.cumsum(_sizes(batch[column]), dtype=np.int64)]), limit):
            yield batch.slice(first, last - first)


def in_slices(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Call an array function on one slice of its text and list columns after the other."""

    @functools.wraps(function)
    def run(*columns: pa.Array) -> pa.Array:
        sizes = sum(_sizes(c).astype(np.int64) * (_ITEM_BYTES if pa.types.is_list(c.type) else 1) for c in columns)
        ranges = slices(np.concatenate([[0], np.cumsum(sizes)]), SLICE_BYTES)
        parts = [function(*(c.slice(first, last - first) for c in columns)) for first, last in ranges]
        return pa.concat_arrays(parts) if parts else function(*columns)

    return run
