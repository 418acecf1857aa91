"""Ragged arrays: variable-length rows stored as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices), dtype=np.min_scalar_type(-len(indices)))
    return indices


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype | str = "u1") -> RaggedArray:
        """View a null-free Arrow binary or string array as rows of ``dtype`` values."""
        _, offsets, data = array.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls((offsets - offsets[0]) // values.itemsize, values)

    @classmethod
    def from_lists(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """View a null-free Arrow array of numeric lists as a ragged array."""
        if isinstance(array, pa.ChunkedArray):
            array = array.chunk(0) if array.num_chunks == 1 else array.combine_chunks()
        return cls(
            lengths_to_offsets(array.value_lengths().to_numpy()),
            array.flatten().to_numpy(),
        )

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> RaggedArray:
        """View a 2D array as a ragged array with equal-length rows."""
        return cls(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def mapped(self, lookup_table: np.ndarray) -> RaggedArray:
        """Replace each value with ``lookup_table[value]``."""
        return RaggedArray(self.offsets, lookup_table[self.values])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray(
            lengths_to_offsets(lengths),
            self.values[concat_ranges(self.offsets[indices], lengths)],
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, keeping every row even if it becomes empty."""
        n_dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return RaggedArray(self.offsets - n_dropped_before, self.values[mask])

    def ended_with(self, value: int) -> RaggedArray:
        """Append one value to every row."""
        return RaggedArray(
            lengths_to_offsets(self.lengths + 1),
            np.insert(self.values, self.offsets[1:], value),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, in double precision."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(self))
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        array = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
        return array.cast(pa.binary())

    def to_lists(self, values: pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, replacing the flat values with ``values`` if given."""
        values = pa.array(self.values) if values is None else values
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)
