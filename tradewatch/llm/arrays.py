"""Conversions between Arrow's nested columns and flat NumPy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Values = pa.Array | pa.ChunkedArray


def to_contiguous(values: Values) -> pa.Array:
    """Return a column as a single contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def numbers(values: Values) -> np.ndarray:
    """Convert a numeric or boolean column that has no nulls to a NumPy array."""
    return to_contiguous(values).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def unnest(lists: Values) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its values and row offsets."""
    lists = to_contiguous(lists)
    return numbers(lists.flatten()), lengths_to_offsets(
        numbers(lists.value_lengths().fill_null(0))
    )


def nest(values, offsets) -> pa.ListArray:
    """Build a list array from flat values and row offsets. Inverse of `unnest`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(values: Values) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into its bytes and row offsets."""
    values = to_contiguous(values).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and row offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_matrix(packed: Values, dtype) -> np.ndarray:
    """Unpack equal-length binary values into the rows of a matrix."""
    return flatten_bytes(packed)[0].view(dtype).reshape(len(packed), -1)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value. Inverse of `unpack_matrix`."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return to_binary_array(
        np.ascontiguousarray(matrix).ravel(), np.arange(len(matrix) + 1) * row_bytes
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_run(offsets: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each value within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def balanced_slices(sizes, soft_limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices of similar total size, up to about `soft_limit`.

    Items are never split, so a slice can exceed the limit by less than the size of its last item.
    """
    offsets = lengths_to_offsets(sizes)
    total_size = max(int(offsets[-1]), 1)
    target_size = total_size / -(-total_size // soft_limit)
    bounds = run_offsets(offsets[:-1] // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def group_by_shard(shards: np.ndarray, **columns: np.ndarray) -> dict[str, object]:
    """Group values into list columns with one row per `shard` to reduce shuffle cost."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shards[order])
    lists = {name: nest(values[order], offsets) for name, values in columns.items()}
    return {"shard": shards[order][offsets[:-1]].astype(np.int64)} | lists
