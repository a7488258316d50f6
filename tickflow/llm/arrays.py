"""NumPy helpers for ragged arrays (variable-length rows) within a single task."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a boolean mask of run starts."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two unsigned 64-bit hashes element-wise into one order-sensitive hash."""
    mixed = first * _GOLDEN_RATIO_64 + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        """Convert an Arrow list array. Null rows become empty, and null numbers become NaN."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def stack(cls, arrays: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of ``arrays`` in order."""
        lengths = np.concatenate([array.lengths() for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where ``mask`` is true."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with all values of the ``lookup`` row that it indexes."""
        lengths = lookup.lengths()[self.values]
        values = lookup.values[concat_ranges(lookup.offsets[self.values], lengths)]
        return Ragged(values, lengths_to_offsets(lengths)[self.offsets])

    def windows(self, width: int, combine: Callable = hash_pairs) -> "Ragged":
        """Reduce each sliding window of ``width`` values in a row to one value, by default a hash.

        The covered width doubles at each step, so the cost is logarithmic in ``width``. The two
        halves passed to ``combine`` can overlap.
        """
        counts = np.maximum(self.lengths() - width + 1, 0)
        values, covered = self.values, 1
        while covered < width:
            step = min(covered, width - covered)
            values = combine(values[:-step], values[step:])
            covered = covered + step
        return Ragged(
            values[concat_ranges(self.offsets[:-1], counts)], lengths_to_offsets(counts)
        )
