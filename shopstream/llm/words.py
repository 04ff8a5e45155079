"""Vectorised tokenisation and 64-bit hashing of words and n-grams for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopstream.llm.arrays import RaggedArray, ragged_arange

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to an integer array."""
    values = values.astype(np.uint64) + _GOLDEN
    for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        values ^= values >> np.uint64(shift)
        values *= factor
    return values ^ (values >> np.uint64(31))


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling the span. The final step's two spans may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into a single hash."""
    return sliding_reduce(
        hashes,
        width,
        lambda left, right: (left ^ (left >> np.uint64(29))) * _FIRST_FACTOR + right,
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(
        positions: np.ndarray, remaining: np.ndarray, salt: np.ndarray
    ) -> np.ndarray:
        return mix_bits(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + salt.view(np.uint64) * _SECOND_FACTOR
        )

    hashes = hash_chunks(starts, sizes, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunks)
    offsets = 8 * (ragged_arange(extra_chunks) + 1)
    np.add.at(
        hashes,
        span_indices,
        hash_chunks(
            starts[span_indices] + offsets, sizes[span_indices] - offsets, -offsets
        ),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts: word `hashes` per text, and each word's start and end byte offsets in `text`."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Tokenise on `separators`, which must include a space: one is appended to terminate each text's last word."""
        text = RaggedArray.from_binary(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        word_mask = text.values.tobytes().translate(
            bytes(byte not in separators for byte in range(256))
        )
        starts, ends = (
            np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        hashes = RaggedArray(
            _hash_spans(text.values, starts, ends - starts),
            np.searchsorted(starts, text.offsets),
        )
        return cls(text, starts, ends, hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word index and text index of every n-gram of `width` words within a single text."""
        rows = self.hashes.rows()
        end_rows = rows[width - 1 :]
        start_indices = np.flatnonzero(rows[: len(end_rows)] == end_rows)
        return start_indices, rows[start_indices]
