"""Exact top-k search by dot product over sparse, non-negative vectors."""

from collections.abc import Sequence

import numpy as np

from mealmart.llm.words import expand_spans

# A vector's term ids, in ascending order, and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]

EMPTY_VECTOR = (np.empty(0, np.int64), np.empty(0))


class BlockMaxIndex:
    """An inverted index whose posting lists are split into blocks of `block_size` vector ids.

    Each (term, block) cell stores its maximum weight, so a query's terms give an upper bound on the
    score of any vector in a block. Blocks are scored in descending order of that bound, until no
    remaining block can reach the k-th best score.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 32
    ):
        self.block_size = block_size
        self.n_blocks = len(vectors) // block_size + 1
        terms, weights = map(np.concatenate, zip(EMPTY_VECTOR, *vectors))
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )
        term_order = np.argsort(terms, kind="stable")
        self.owners = vector_ids[term_order]
        self.weights = weights[term_order]

        cells, self.cell_starts, self.cell_sizes = np.unique(
            terms[term_order] * self.n_blocks + self.owners // block_size,
            return_index=True,
            return_counts=True,
        )
        cell_terms, self.cell_blocks = np.divmod(cells, self.n_blocks)
        self.cell_maxima = np.maximum.reduceat(self.weights, self.cell_starts)
        self.first_cells = np.searchsorted(cell_terms, np.arange(n_terms + 1))

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors that share a term with the query.

        Ties are broken by lowest index.
        """
        terms, weights = query
        if not len(terms):
            return EMPTY_VECTOR
        n_cells = self.first_cells[terms + 1] - self.first_cells[terms]
        cells = expand_spans(self.first_cells[terms], n_cells)
        query_weights = np.repeat(weights, n_cells)
        bounds = np.bincount(
            self.cell_blocks[cells], query_weights * self.cell_maxima[cells]
        )
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        (top_ids, scores), batch_size = EMPTY_VECTOR, 4
        while len(pending):
            batch_ids, batch_scores = self._open(
                pending[:batch_size], cells, query_weights
            )
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                can_win_tie = (bounds[pending] == scores[-1]) & (
                    pending * self.block_size < top_ids[-1]
                )
                pending = pending[(bounds[pending] > scores[-1]) | can_win_tie]
        return top_ids, scores

    def _open(
        self, blocks: np.ndarray, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the matching vectors in `blocks`."""
        block_mask = np.zeros(self.n_blocks, bool)
        block_mask[blocks] = True
        cell_mask = block_mask[self.cell_blocks[cells]]
        sizes = self.cell_sizes[cells[cell_mask]]
        postings = expand_spans(self.cell_starts[cells[cell_mask]], sizes)
        vector_ids, inverse_indices = np.unique(
            self.owners[postings], return_inverse=True
        )
        products = np.repeat(query_weights[cell_mask], sizes) * self.weights[postings]
        return vector_ids, np.bincount(inverse_indices, products)
