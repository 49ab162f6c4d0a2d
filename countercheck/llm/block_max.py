"""Exact top-k cosine search over sparse vectors, with a block-max inverted index.

The indexed vectors are split into blocks, and the index stores each term's maximum weight per
block. This gives an upper bound on a query's score in a block without reading any postings. Blocks
are scored in descending order of that bound, until no remaining block can beat the k-th result
(Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning").
"""

from typing import NamedTuple

import numpy as np

from countercheck.llm.arrays import expand_ranges, lengths_to_segment_ids, run_offsets

# Scores are rounded to this many decimals so that summation order cannot affect tie-breaking.
_DECIMALS = 12
_INITIAL_BLOCKS = 4


class SparseVectors(NamedTuple):
    """CSR layout: vector i has the `terms` and positive `weights` at `bounds[i]:bounds[i + 1]`."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.terms[row_slice], self.weights[row_slice]


class BlockMaxIndex:
    """Inverted index sorted by term and vector. A segment is one term's postings in one block."""

    def __init__(self, vectors: SparseVectors, n_terms: int, block_size: int = 32):
        vector_ids = lengths_to_segment_ids(np.diff(vectors.bounds))
        order = np.lexsort((vector_ids, vectors.terms))
        terms = vectors.terms[order]
        self.vectors = vector_ids[order].astype(np.int32)
        self.weights = vectors.weights[order]
        self.segment_bounds = run_offsets(terms, self.vectors // block_size)
        starts = self.segment_bounds[:-1]
        self.segment_blocks = self.vectors[starts] // block_size
        self.segment_maxima = np.maximum.reduceat(self.weights, starts)
        self.term_bounds = np.searchsorted(terms[starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to `k` vectors with the largest positive dot products.

        Ties are broken by the lower vector id.
        """
        n_segments = self.term_bounds[terms + 1] - self.term_bounds[terms]
        segments = expand_ranges(self.term_bounds[terms], n_segments)
        weights = np.repeat(weights, n_segments)
        blocks = self.segment_blocks[segments]
        upper_bounds = np.bincount(blocks, weights * self.segment_maxima[segments])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.zeros(0, np.int32)
        scores = np.zeros(0)
        step = _INITIAL_BLOCKS
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:step]] = True
            new_ids, new_scores = self._score(
                segments[in_batch[blocks]], weights[in_batch[blocks]]
            )
            top_ids = np.append(top_ids, new_ids)
            scores = np.append(scores, new_scores)
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending = pending[step:]
            step = 4 * step
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return top_ids, scores

    def _score(
        self, segments: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.segment_bounds[segments + 1] - self.segment_bounds[segments]
        postings = expand_ranges(self.segment_bounds[segments], lengths)
        vector_ids, inverse = np.unique(self.vectors[postings], return_inverse=True)
        products = np.repeat(weights, lengths) * self.weights[postings]
        return vector_ids, np.bincount(inverse, products).round(_DECIMALS)
