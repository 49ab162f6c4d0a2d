"""Represent text columns as contiguous UTF-8 byte blocks for vectorized processing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from countercheck.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    lengths_to_segment_ids,
    segment_sums,
    splitmix64,
)

_BLOCK_BYTES = 1 << 19
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Mask n keeps the first n bytes of a little-endian 64-bit value.
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that marks the byte values in `members`."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WHITE_SPACE = byte_class(b" \t\n\v\f\r")


class Segments(NamedTuple):
    """Byte ranges within a block. The segments of text i are at `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class TextBlock(NamedTuple):
    """Complete texts concatenated in one buffer: text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "TextBlock":
        """Build a block from an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def parts(self, max_texts: int = 4096) -> Iterator["TextBlock"]:
        """Yield sub-blocks that fit in the CPU cache. An oversized text gets its own block."""
        first = 0
        while first < self.n_texts:
            begin = self.bounds[first]
            stop = np.searchsorted(self.bounds, begin + _BLOCK_BYTES, "right") - 1
            bounds = self.bounds[
                first : np.clip(stop, first + 1, first + max_texts) + 1
            ]
            yield TextBlock(self.data[begin : bounds[-1]], bounds - begin)
            first += len(bounds) - 1

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def split(self, separators: np.ndarray) -> Segments:
        """Split each text into maximal runs of bytes outside the `separators` byte class."""
        in_segment = ~separators.take(self.data)
        is_continuation = np.zeros(len(in_segment) + 1, bool)
        is_continuation[1:-1] = in_segment[1:] & in_segment[:-1]
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(in_segment & ~is_continuation[:-1])
        ends = np.flatnonzero(in_segment & ~is_continuation[1:]) + 1
        return Segments(starts, ends - starts, np.searchsorted(starts, self.bounds))

    def hashes(self, segments: Segments) -> np.ndarray:
        """Compute a 64-bit hash of each full segment, reading eight bytes at a time."""
        n_chunks = (segments.lengths + 7) // 8
        segment_ids = lengths_to_segment_ids(n_chunks)
        offsets = 8 * expand_ranges(0, n_chunks)
        values = sliding_uint64(self.data)[segments.starts[segment_ids] + offsets]
        remaining = segments.lengths[segment_ids] - offsets
        values &= _PREFIX_MASKS[np.minimum(remaining, 8)]
        chunk_hashes = splitmix64(
            splitmix64(values) + remaining.view(np.uint64) * _GOLDEN_RATIO
        )
        return segment_sums(chunk_hashes, lengths_to_offsets(n_chunks))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
