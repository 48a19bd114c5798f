"""NumPy helpers for vectorised operations on variable-length rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in a flat buffer: row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build a ragged array from values and their row indices, which must be ascending."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_to_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(stops - starts, 0)
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_lengths(starts: np.ndarray) -> np.ndarray:
    """Return the length of the run containing each row, given a ``run_starts`` mask."""
    lengths = np.diff(np.flatnonzero(starts), append=len(starts))
    return np.repeat(lengths, lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the bijective SplitMix64 step."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed
