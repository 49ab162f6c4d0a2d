"""Select and partition the suffixes that must be sorted to find every duplicate window.

A window is a substring of the minimum match length. Its anchor is a position within it determined
only by its bytes (a minimizer), so equal windows have their anchors at the same offset. Consecutive
windows usually share an anchor and are all represented by the suffix that starts there. A suffix's
core is the prefix contained in every window that could have selected that anchor. The core is the
partition key, so equal windows are assigned to the same bucket.
"""

import zlib
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from countercheck.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    splitmix64,
)
from countercheck.llm.texts import TextBlock, sliding_uint64

_CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFF)
_NARROWING_FACTOR = 4

ByteRange = tuple[int, int, int]


@dataclass(frozen=True)
class Anchoring:
    """Anchor selection and partitioning settings shared by all tasks of a sort.

    `splitters` range-partition the sorted cores, and each range is hashed into `slots` buckets.
    `crowded` holds the hot keys: cores that are too frequent for a single bucket.
    """

    window: int
    splitters: Sequence[bytes] = ()
    slots: int = 1
    crowded: frozenset[bytes] = frozenset()

    @classmethod
    def fit(
        cls, sample: Sequence[bytes], window: int, ranges: int, slots: int
    ) -> "Anchoring":
        """Detect hot cores and choose splitters from a uniform sample of the corpus's windows."""
        text = b"".join(sample)
        block = TextBlock(
            np.frombuffer(text, np.uint8), lengths_to_offsets([window] * len(sample))
        )
        anchoring = cls(window, slots=slots)
        groups = list(anchoring.stretches(block, 0, len(text)))
        max_count = max(2, len(sample) // (4 * ranges * slots))
        while True:
            cores = [
                core
                for group in groups
                for core, _ in anchoring.place(text, group)
                if core
            ]
            hot_cores = {
                core for core, count in Counter(cores).items() if count > max_count
            }
            if not hot_cores:
                step = max(1, -(-len(cores) // ranges))
                return replace(anchoring, splitters=sorted(cores)[step::step])
            anchoring = replace(anchoring, crowded=anchoring.crowded | hot_cores)

    @property
    def reach(self) -> int:
        """The number of leading positions in a window that are anchor candidates."""
        return max(1, self.window - max(8, self.window // 8) + 1)

    @property
    def n_buckets(self) -> int:
        return (len(self.splitters) + 1) * self.slots

    def bucket(self, core: bytes) -> int:
        return bisect(self.splitters, core) * self.slots + zlib.crc32(core) % self.slots

    def stretches(self, block: TextBlock, begin: int, end: int) -> Iterator[ByteRange]:
        """Group consecutive windows starting in `[begin, end)` by anchor.

        Yields the (first window, last window, anchor) positions of each group.
        """
        for low in range(begin, end, _CHUNK_BYTES):
            high = min(low + _CHUNK_BYTES, end)
            first_text, last_text = np.searchsorted(
                block.bounds, [low, high - 1], "right"
            )
            offsets = block.bounds[first_text - 1 : last_text + 1]
            first_starts = np.maximum(offsets[:-1], low)
            counts = np.minimum(offsets[1:] - self.window + 1, high) - first_starts
            starts = expand_ranges(first_starts, np.maximum(counts, 0))
            anchors = (
                low
                + self._minimizers(block.data[low : high + self.window])[starts - low]
            )
            runs = run_offsets(anchors)
            columns = starts[runs[:-1]], starts[runs[1:] - 1], anchors[runs[:-1]]
            yield from zip(*(column.tolist() for column in columns))

    def place(
        self, text: bytes, group: ByteRange, reach: int = 0
    ) -> Iterator[tuple[bytes | None, ByteRange]]:
        """Yield (core, window group), splitting hot groups into smaller ones with longer cores.

        A single window that is still hot is a known duplicate from the sample. It does not need to
        be sorted, so its core is None.
        """
        first, last, anchor = group
        reach = reach or self.reach
        core = text[anchor : anchor + self.window - reach + 1]
        if core not in self.crowded:
            yield core, group
        elif reach == 1:
            yield None, group
        else:
            reach = max(1, reach // _NARROWING_FACTOR)
            for new_anchor in range(last + (anchor - last) % reach, first - 1, -reach):
                subgroup = (
                    max(first, new_anchor - reach + 1),
                    min(last, new_anchor),
                    new_anchor,
                )
                yield from self.place(text, subgroup, reach)

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """For each position, return the leftmost position within `reach` of minimum 8-byte hash."""
        minima = splitmix64(sliding_uint64(data)) & ~_POSITION_MASK | np.arange(
            len(data), dtype=np.uint64
        )
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        return (minima & _POSITION_MASK).view(np.int64)
