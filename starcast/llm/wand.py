"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

Posting lists are split into blocks of consecutive entries, each storing its maximum weight (Ding and Suel,
"Faster Top-k Document Retrieval Using Block-Max Indexes"). Blocks are aligned across lists, so a query
first sums its terms' block maxima and prunes blocks where the sum is below the threshold (Dimopoulos et al.,
"Optimizing Top-k Document Retrieval Strategies for Block-Max Indexes"). In the remaining blocks WAND advances
its cursors from pivot to pivot. The threshold is fixed, so searches are independent and can be vectorized.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from starcast.functions.arrays import (
    list_sums,
    parent_indices,
    slices_by_size,
    concat_ranges,
    run_offsets,
    is_run_start,
)

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 4

# Number of most frequent terms whose block maxima are stored densely, so summing them is a matrix product.
_DENSE_TERMS = 256
# Approximate limit on the block bounds or cursors in one batch of queries.
_MAX_CELLS = 2**21
# Bounds are summed in single precision; this tolerance keeps rounding errors from pruning a match.
_MARGIN = 1e-4


@dataclass(frozen=True)
class Bm25Index:
    """Postings sorted by term and entry. Term IDs are assigned in descending order of frequency.

    Each entry's weights are normalized to sum to 1, so a query's score is a fraction of the entry's BM25
    score against itself, and one threshold works for entries of any length.

    Attributes:
        terms: Hash of each term.
        entries: Entry ID of each posting.
        weights: Weight of each posting.
        n_blocks: Number of blocks the entries are split into.
        blocks: Sorted keys, ``term * n_blocks + block``, of the non-empty blocks.
        block_offsets: Offset of each non-empty block's first posting.
        block_maxima: Maximum weight in each non-empty block.
    """

    terms: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    n_blocks: int
    blocks: np.ndarray
    block_offsets: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, lengths: np.ndarray) -> "Bm25Index":
        """Build an index from concatenated term hashes and per-entry term counts. Requires at least one entry."""
        n_entries = len(lengths)
        terms, term_ids, term_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-term_counts, kind="stable")
        posting_keys, term_freq = np.unique(
            np.argsort(frequency_order)[term_ids] * n_entries + parent_indices(lengths),
            return_counts=True,
        )
        term_ids, entry_ids = np.divmod(posting_keys, n_entries)

        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        weights = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * lengths[entry_ids] / lengths.mean()))
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]

        n_blocks = -(-n_entries // BLOCK_ENTRIES)
        block_keys = term_ids * n_blocks + entry_ids // BLOCK_ENTRIES
        offsets = run_offsets(block_keys)
        maxima = np.maximum.reduceat(weights, offsets[:-1])
        return cls(
            terms[frequency_order],
            entry_ids,
            weights,
            n_blocks,
            block_keys[offsets[:-1]],
            offsets,
            maxima,
        )

    def divided_by(self, divisors: np.ndarray) -> "Bm25Index":
        """Return a copy with weights rescaled per entry, so a single threshold acts as a per-entry threshold."""
        weights = self.weights / divisors[self.entries]
        return replace(
            self,
            weights=weights,
            block_maxima=np.maximum.reduceat(weights, self.block_offsets[:-1]),
        )

    def lowest_scores(
        self, hashes: np.ndarray, lengths: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each entry's score for any query containing ``n_words`` of its words.

        ``hashes`` and ``lengths`` must match those passed to :meth:`build`.
        """
        entry_ids = parent_indices(lengths)
        posting_keys = (
            pd.Index(self.terms).get_indexer(hashes) * len(lengths) + entry_ids
        )
        _, posting_idx, term_freq = np.unique(
            posting_keys, return_inverse=True, return_counts=True
        )
        token_weights = (self.weights / term_freq)[posting_idx]
        is_bottom_n = concat_ranges(0, lengths) < n_words[entry_ids]
        return np.bincount(
            entry_ids,
            token_weights[np.lexsort([token_weights, entry_ids])] * is_bottom_n,
        )


class Searcher:
    """Runs batches of queries against an index."""

    def __init__(self, index: Bm25Index):
        self.index = index
        self._terms = pd.Index(index.terms)
        self._blocks = pd.Index(index.blocks)
        self._first_blocks = np.searchsorted(
            index.blocks, np.arange(len(index.terms) + 1) * index.n_blocks
        )
        self._dense = np.zeros((_DENSE_TERMS, index.n_blocks), np.float32)
        is_dense = index.blocks < self._dense.size
        self._dense.flat[index.blocks[is_dense]] = index.block_maxima[is_dense]

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if the term is not indexed."""
        return self._terms.get_indexer(hashes)

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query ID, entry ID and score of every match that meets a positive ``threshold``.

        ``query`` and ``term`` are parallel arrays of query IDs and term IDs. Duplicate pairs count once.
        """
        pairs = np.sort(query << 32 | term)
        pairs = pairs[is_run_start(pairs)]
        query, term = pairs >> 32, pairs & 0xFFFFFFFF
        offsets = run_offsets(query)
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for query_batch in slices_by_size(
            np.full(len(offsets) - 1, _DENSE_TERMS + self.index.n_blocks), _MAX_CELLS
        ):
            starts = offsets[:-1][query_batch]
            lengths = np.diff(offsets)[query_batch]
            upper_bounds = self._block_bounds(
                parent_indices(lengths),
                term[starts[0] : offsets[query_batch.stop]],
                len(starts),
            )
            candidate_queries, candidate_blocks = np.nonzero(
                upper_bounds >= threshold - _MARGIN
            )
            for chunk in slices_by_size(lengths[candidate_queries], _MAX_CELLS):
                term_starts = starts[candidate_queries[chunk]]
                n_terms = lengths[candidate_queries[chunk]]
                search_ids, entry_ids, scores = self._wand(
                    parent_indices(n_terms),
                    term[concat_ranges(term_starts, n_terms)],
                    candidate_blocks[chunk],
                    threshold,
                )
                results.append((query[term_starts[search_ids]], entry_ids, scores))
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))

    def _block_bounds(
        self, query: np.ndarray, term: np.ndarray, n_queries: int
    ) -> np.ndarray:
        """Compute a score upper bound per query and block by summing the query terms' block maxima."""
        index, is_dense = self.index, term < _DENSE_TERMS
        has_term = np.zeros((n_queries, _DENSE_TERMS), np.float32)
        has_term[query[is_dense], term[is_dense]] = 1
        query, term = query[~is_dense], term[~is_dense]
        n_blocks = self._first_blocks[term + 1] - self._first_blocks[term]
        block_positions = concat_ranges(self._first_blocks[term], n_blocks)
        flat_idx = index.blocks[block_positions] + np.repeat(
            (query - term) * index.n_blocks, n_blocks
        )
        sparse_bounds = np.bincount(
            flat_idx, index.block_maxima[block_positions], n_queries * index.n_blocks
        )
        return has_term @ self._dense + sparse_bounds.reshape(n_queries, -1)

    def _wand(
        self,
        search_ids: np.ndarray,
        term: np.ndarray,
        block_ids: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, ...]:
        """Run a batch of single-block WAND searches, with one cursor per term that has postings in the block."""
        index = self.index
        block_positions = self._blocks.get_indexer(
            term * index.n_blocks + block_ids[search_ids]
        )
        search_ids = search_ids[block_positions >= 0]
        block_positions = block_positions[block_positions >= 0]
        cursors = index.block_offsets[block_positions]
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        while len(cursors):
            order = np.argsort(search_ids << 32 | index.entries[cursors], kind="stable")
            search_ids = search_ids[order]
            block_positions = block_positions[order]
            cursors = cursors[order]
            entry_ids = index.entries[cursors]
            offsets = run_offsets(search_ids)
            lengths = np.diff(offsets)

            # The pivot is the first entry at which the cursors' cumulative block maxima reach the threshold.
            cumulative_bounds = np.append(
                0, np.cumsum(index.block_maxima[block_positions].clip(max=threshold))
            )
            pivot_idx = np.maximum(
                np.searchsorted(
                    cumulative_bounds,
                    cumulative_bounds[offsets[:-1]] + threshold - _MARGIN,
                )
                - 1,
                offsets[:-1],
            )
            has_pivot = pivot_idx < offsets[1:]
            pivots = np.take(entry_ids, pivot_idx, mode="clip")

            # Advance cursors that are behind the pivot. Once they are aligned, score the pivot and move past it.
            is_aligned = has_pivot & (entry_ids[offsets[:-1]] == pivots)
            should_advance = entry_ids < np.repeat(pivots + is_aligned, lengths)
            scores = list_sums(index.weights[cursors] * should_advance, offsets)
            is_match = is_aligned & (scores >= threshold - 1e-12)
            results.append(
                (search_ids[offsets[:-1]][is_match], pivots[is_match], scores[is_match])
            )
            cursors += should_advance
            is_active = np.repeat(has_pivot, lengths) & (
                cursors < index.block_offsets[block_positions + 1]
            )
            search_ids = search_ids[is_active]
            block_positions = block_positions[is_active]
            cursors = cursors[is_active]
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))
