"""Helpers for ragged Arrow and NumPy arrays (variable-length rows)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and row offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``items``, split at ``offsets`` (measured in items, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with a total weight of at most ``max_weight``. A row over the limit gets its own slice."""
    cumulative = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative,
                    cumulative[start] - weights[start] + max_weight,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def enumerate_items(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each flattened item, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
