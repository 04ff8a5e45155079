"""NumPy helpers for ragged arrays and binary serialization of array lists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(length)` for each length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_runs(mask: np.ndarray, row_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (row_ids[1:] == row_ids[:-1])
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `n` is `values[offsets[n]:offsets[n + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """View a string or binary column without nulls as rows of `dtype`."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_ids: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Group values by row index."""
        return cls(
            values[np.argsort(row_ids, kind="stable")],
            lengths_to_offsets(np.bincount(row_ids, minlength=n_rows)),
        )

    @classmethod
    def concatenate(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one integer or boolean weight per value."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index. Arrow copies whole rows, which is faster than element-wise indexing."""
        return RaggedArray.from_binary(
            self.to_binary().take(indices), self.values.dtype
        )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def pack_arrays(magic: bytes, arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize 1-D arrays in little-endian order after an 8-byte `magic` header.

    Each array is stored as an 8-byte NumPy dtype code, an 8-byte length, and its values padded to an 8-byte boundary.
    """
    parts = [magic]
    for values in arrays:
        little_endian = values.astype(values.dtype.newbyteorder("<"), copy=False)
        parts += [
            little_endian.dtype.str.encode().ljust(8),
            len(little_endian).to_bytes(8, "little"),
        ]
        parts += [little_endian.tobytes(), bytes(-little_endian.nbytes % 8)]
    return b"".join(parts)


def unpack_arrays(magic: bytes, data: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack_arrays` into zero-copy views of `data`."""
    if not data.startswith(magic):
        raise ValueError(
            f"expected data that begins with {magic!r}, found {data[:8]!r}"
        )
    arrays, offset = [], len(magic)
    while offset < len(data):
        dtype = data[offset : offset + 8].decode().strip()
        length = int.from_bytes(data[offset + 8 : offset + 16], "little")
        arrays.append(values := np.frombuffer(data, dtype, length, offset + 16))
        offset += 16 + values.nbytes + -values.nbytes % 8
    return arrays
