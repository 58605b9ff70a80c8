"""Ragged arrays of variable-length vectors, treated as zero-padded but stored without padding."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Quantile of the vector lengths used by ``Ragged.usual_length``.
USUAL_SHARE = 0.9


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which vector i is ``values[starts[i] : starts[i] + lengths[i]]``."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Wrap an Arrow list array, which must not contain null lists or null elements."""
        lengths = pc.list_value_length(list_array).to_numpy().astype(np.int64)
        return cls(
            pc.list_flatten(list_array).to_numpy(), lengths.cumsum() - lengths, lengths
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each value. Only valid before any ``take``."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def usual_length(self) -> int:
        """Return an outlier-robust matrix width: the ``USUAL_SHARE`` length quantile, at least 1."""
        return max(1, int(np.quantile(self.lengths, USUAL_SHARE, method="lower")))

    def unit_length(self) -> "Ragged":
        """L2-normalize non-zero vectors, applying max-abs scaling first to avoid overflow."""
        values = self.values.astype(np.float64)
        values /= np.repeat(
            np.maximum.reduceat(np.abs(values), self.starts), self.lengths
        )
        values /= np.repeat(
            np.sqrt(np.add.reduceat(values**2, self.starts)), self.lengths
        )
        return replace(self, values=values)

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged(self.values, self.starts[indices], self.lengths[indices])

    def columns(self, start: int, stop: int) -> np.ndarray:
        """Return columns ``start:stop`` of every vector as a dense, zero-padded matrix."""
        column_indices = np.arange(start, stop)
        in_bounds = column_indices < self.lengths[:, None]
        matrix = np.zeros(in_bounds.shape, self.values.dtype)
        matrix[in_bounds] = self.values[
            (self.starts[:, None] + column_indices)[in_bounds]
        ]
        return matrix

    def products(self, other: "Ragged") -> np.ndarray:
        """Return the pairwise inner products between these vectors and those of ``other``.

        Columns are split into blocks at each distinct vector length, and each block multiplies
        only the vectors that span it. With equal lengths, this is a single matrix multiplication.
        """
        min_length, *longer_lengths = np.union1d(
            self.lengths, other.lengths
        ).tolist() or [0]
        products = self.columns(0, min_length) @ other.columns(0, min_length).T
        for start, stop in pairwise([min_length, *longer_lengths]):
            left, right = (
                np.flatnonzero(operand.lengths >= stop) for operand in (self, other)
            )
            blocks = self.take(left).columns(start, stop), other.take(right).columns(
                start, stop
            )
            products[np.ix_(left, right)] += blocks[0] @ blocks[1].T
        return products
