"""Task-local Jaccard join over a bounded cell of sets, with index-level and answer-level skipping.

The techniques are from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join".
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from countercheck.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    lengths_to_segment_ids,
    segment_sums,
    run_offsets,
)

# With fewer matches than this, a set has too few similar sets for reusing its overlaps to pay off.
_MIN_RESULTS_TO_REUSE = 3


def min_overlap(size: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return ceil(size * ratio), using exact integer arithmetic."""
    return -(-size * ratio.numerator // ratio.denominator)


class JoinCell:
    """The sets joined within one task, some of which are `indexed`.

    Set i has `sizes[i]` elements. `tokens` lists, rarest first, only the `lengths[i]` of them that
    also occur in another set of the corpus. The omitted elements would sort first and never match.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        indexed: np.ndarray,
        threshold: Fraction,
    ):
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.lengths = lengths
        self.sizes = sizes
        self.indexed = np.flatnonzero(indexed)
        self.bounds = lengths_to_offsets(lengths)
        self.prefix_lengths = lengths - min_overlap(sizes, threshold) + 1
        self.share_of_both = threshold / (1 + threshold)
        self.marks = np.zeros(len(vocabulary), bool)
        self.holders = lengths_to_segment_ids(lengths)[np.argsort(self.tokens)]
        self.holder_bounds = lengths_to_offsets(np.bincount(self.tokens))
        self._index_prefixes()

    def answers(self, probe_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe set with its similar indexed sets, including self-matches.

        A set that differs from an already probed set in under half of its elements skips the index
        lookup. Its overlaps are derived from that set's, using the posting lists of the elements
        that differ.
        """
        pending = probe_mask.copy()
        for pivot in np.flatnonzero(probe_mask):
            if not pending[pivot]:
                continue
            pending[pivot] = False
            matches = self._look_up(pivot)
            yield pivot, matches
            if len(matches) < _MIN_RESULTS_TO_REUSE:
                continue
            overlaps = self._holders_of(self._elements(pivot))
            diff_sizes = self.lengths + self.lengths[pivot] - 2 * overlaps
            for probe in np.flatnonzero(pending & (2 * diff_sizes < self.lengths)):
                pending[probe] = False
                yield probe, self._derive(probe, pivot, overlaps)

    def _index_prefixes(self) -> None:
        """Build an inverted index of prefix tokens, blocked by set size and sorted by position."""
        counts = self.prefix_lengths[self.indexed]
        set_ids = np.repeat(self.indexed, counts)
        prefix_offsets = expand_ranges(0, counts)
        tokens = self.tokens[self.bounds[set_ids] + prefix_offsets]
        sizes = self.sizes[set_ids]
        positions = sizes - self.lengths[set_ids] + prefix_offsets
        order = np.lexsort((positions, sizes, tokens))
        block_offsets = run_offsets(tokens[order], sizes[order])
        self.entry_sets = set_ids[order]
        self.entry_keys = (
            lengths_to_segment_ids(np.diff(block_offsets)) << 32 | positions[order]
        )
        self.block_starts = block_offsets[:-1]
        self.block_sizes = sizes[order][self.block_starts]
        self.block_tokens = tokens[order][self.block_starts]

    def _look_up(self, probe: int) -> np.ndarray:
        """Return the indexed sets similar to `probe`, using prefix and positional filtering.

        Each block is scanned only while a first common token still allows the required overlap.
        """
        elements = self._elements(probe)
        prefix = elements[: self.prefix_lengths[probe]]
        first_blocks = np.searchsorted(self.block_tokens, prefix)
        n_blocks = np.searchsorted(self.block_tokens, prefix, "right") - first_blocks
        blocks = expand_ranges(first_blocks, n_blocks)
        required = min_overlap(
            self.sizes[probe] + self.block_sizes[blocks], self.share_of_both
        )
        max_position = self.block_sizes[blocks] - required
        feasible = (
            self.lengths[probe] - lengths_to_segment_ids(n_blocks) >= required
        ) & (max_position >= 0)
        starts = self.block_starts[blocks[feasible]]
        ends = np.searchsorted(
            self.entry_keys, (blocks << 32 | max_position)[feasible], "right"
        )
        candidates = np.unique(self.entry_sets[expand_ranges(starts, ends - starts)])

        lengths = self.lengths[candidates]
        candidate_tokens = self.tokens[expand_ranges(self.bounds[candidates], lengths)]
        overlaps = segment_sums(
            self._among(candidate_tokens, elements), lengths_to_offsets(lengths)
        )
        return self._similar(probe, candidates, overlaps)

    def _derive(self, probe: int, pivot: int, overlaps: np.ndarray) -> np.ndarray:
        current = self._elements(probe)
        base = self._elements(pivot)
        added = current[~self._among(current, base)]
        removed = base[~self._among(base, current)]
        overlaps = overlaps + self._holders_of(added) - self._holders_of(removed)
        return self._similar(probe, self.indexed, overlaps[self.indexed])

    def _similar(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        combined_sizes = self.sizes[probe] + self.sizes[candidates]
        return candidates[overlaps >= min_overlap(combined_sizes, self.share_of_both)]

    def _elements(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def _among(self, tokens: np.ndarray, elements: np.ndarray) -> np.ndarray:
        self.marks[elements] = True
        is_member = self.marks[tokens]
        self.marks[elements] = False
        return is_member

    def _holders_of(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set in the cell contains."""
        starts = self.holder_bounds[tokens]
        postings = self.holders[
            expand_ranges(starts, self.holder_bounds[tokens + 1] - starts)
        ]
        return np.bincount(postings, minlength=len(self.sizes))
