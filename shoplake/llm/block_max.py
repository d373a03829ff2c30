"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from shoplake.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)

_BLOCK_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex:
    """Inverted index of non-negative sparse unit vectors, with postings grouped into blocks of consecutive vectors.

    Each term's maximum weight per block gives an upper bound on a query's cosine similarity to any vector in the block.
    The bounds are tightest when similar vectors are stored next to each other.
    """

    def __init__(
        self, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        """Build the index. Vector ``i`` consists of the next ``lengths[i]`` entries of ``terms`` and ``weights``."""
        term_order = np.argsort(terms, kind="stable")
        self._vectors = lengths_to_segment_ids(lengths)[term_order]
        self._weights = weights[term_order]
        self._n_blocks = len(lengths) // _BLOCK_SIZE + 1
        starts = run_starts(
            terms[term_order].astype(np.int64) * self._n_blocks
            + self._vectors // _BLOCK_SIZE
        )
        self._starts = starts
        self._lengths = np.diff(starts, append=len(terms))
        self._blocks, self._maxima = self._vectors[
            starts
        ] // _BLOCK_SIZE, np.maximum.reduceat(self._weights, starts)
        self._of_term = lengths_to_offsets(
            np.bincount(terms[term_order][starts], minlength=n_terms)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive cosine similarity. Ties go to the lower id.

        Blocks are scored in growing batches, by descending upper bound, until none can improve on the k-th result.
        """
        block_counts = self._of_term[terms + 1] - self._of_term[terms]
        entries = concat_ranges(self._of_term[terms], block_counts)
        query_weights = np.repeat(weights, block_counts)
        blocks = self._blocks[entries]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[entries], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[batch] = True
            lengths = self._lengths[entries] * block_mask[blocks]
            postings = concat_ranges(self._starts[entries], lengths)
            scores = np.bincount(
                self._vectors[postings],
                np.repeat(query_weights, lengths) * self._weights[postings],
            )
            hits = np.flatnonzero(scores)
            top_ids = np.concatenate((top_ids, hits))
            top_scores = np.concatenate((top_scores, scores[hits]))
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] >= top_scores[-1] - _ROUNDING_TOLERANCE
                ]
        return top_ids, top_scores
