"""Ragged arrays backed by a flat NumPy array, with vectorized conversion to and from Arrow."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes per batch. Intermediate arrays are about 20 times larger.
BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows covering all of `values`; row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> "Ragged":
        """Build from a string or binary column with no nulls, reading its bytes as `dtype`."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        """Build from an Arrow column of numeric lists. A null list becomes an empty row."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_ranges(
        cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Ragged":
        """Build one row per range of `values`. Ranges may overlap and need not be sorted."""
        offsets = lengths_to_offsets(ends - starts)
        indices = np.repeat(starts - offsets[:-1], ends - starts)
        indices += np.arange(offsets[-1])
        return cls(values[indices], offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at the given indices."""
        return Ragged.from_binary(self._as_bytes().take(indices), self.values.dtype)

    def append(self, other: "Ragged") -> "Ragged":
        """Return a new array with the rows of `other` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def merge(self, boundaries: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive boundaries into a single row."""
        return Ragged(self.values, self.offsets[boundaries])

    def reduce(self, ufunc: np.ufunc, default: float) -> np.ndarray:
        """Reduce each row with a ufunc such as `np.add`, returning `default` for empty rows."""
        result = np.full(len(self), default, self.values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result

    def _as_bytes(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's bytes."""
        return self._as_bytes().cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), self.values
        )


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into slices of similar total size. Only a slice's last item may cross `max_size`."""
    offsets = lengths_to_offsets(sizes)
    n_slices = max(1, -(-int(offsets[-1]) // max_size))
    split_points = np.searchsorted(
        offsets[:-1], np.arange(n_slices) * offsets[-1] / n_slices
    )
    boundaries = np.unique(np.append(split_points, len(sizes))).tolist()
    return map(slice, boundaries, boundaries[1:])


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text column with no nulls into slices of similar byte size."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches, which are sized by row count, by the byte size of `text`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
