"""Vectorized computation of word shingle sets for a batch of texts, as 64-bit hashes."""

from typing import NamedTuple

import numpy as np

from countercheck.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    segment_sums,
    run_offsets,
    splitmix64,
)
from countercheck.llm.texts import WHITE_SPACE, TextBlock


class ShingleSets(NamedTuple):
    """One set per text, concatenated in `shingles`. Equal sets have equal `digests`."""

    shingles: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray


def build_shingle_sets(block: TextBlock, width: int) -> ShingleSets:
    """Return each text's distinct `width`-word shingles, lowercasing A-Z and splitting on whitespace.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    block = block.lower()
    words = block.split(WHITE_SPACE)
    word_hashes = np.append(block.hashes(words), np.zeros(width, np.uint64))
    n_words = np.diff(words.bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingle_starts = expand_ranges(words.bounds[:-1], n_shingles)
    text_ends = np.repeat(words.bounds[1:], n_shingles)

    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(width):
        word_indices = shingle_starts + offset
        shingles = splitmix64(
            shingles + word_hashes[word_indices] * (word_indices < text_ends)
        )
    bounds = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    unique_indices = run_offsets(shingles, text_ends)[:-1]
    shingles = shingles[unique_indices]
    bounds = np.searchsorted(unique_indices, bounds)
    digests = segment_sums(splitmix64(shingles), bounds)
    return ShingleSets(shingles.view(np.int64), np.diff(bounds), digests.view(np.int64))
