"""NumPy helpers for ragged arrays, stored as a flat array of values plus the length of each list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the indices where it occurs, in ascending order. Labels must fit in 31 bits."""
    packed_keys = np.sort(labels.astype(np.int64) << 32 | np.arange(len(labels)))
    for start, length in zip(*find_runs(packed_keys >> 32)):
        yield int(packed_keys[start] >> 32), packed_keys[
            start : start + length
        ] & 0xFFFFFFFF


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start and length of consecutive chunks whose total size is at most ``max_size``.

    An item larger than ``max_size`` gets its own chunk.
    """
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop - start
        start = stop


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in an Arrow binary array without copying it. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert flat ``values`` to an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )
