"""Threshold retrieval over posting lists using block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011). The
threshold is fixed, so retrieval returns every entry that meets it rather than the top k.
"""

from collections.abc import Iterator

import numpy as np

# Tolerance so that floating-point rounding cannot push a summed upper bound below the true score.
_EPSILON = 1e-7


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal non-negative values, and each value's run id."""
    is_run_start = np.diff(values, prepend=-1) != 0
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _suffix_maxima(values: np.ndarray, run_keys: np.ndarray) -> np.ndarray:
    """Return the maximum from each position to the end of its run of equal ``run_keys``."""
    unique_values, ranks = np.unique(values, return_inverse=True)
    run_offsets = _find_runs(run_keys)[1] * len(unique_values)
    return unique_values[
        np.maximum.accumulate((ranks - run_offsets)[::-1])[::-1] + run_offsets
    ]


class PostingLists:
    """An inverted index from each term to the entries containing it and their impact scores.

    Term and entry ids start at 0. A block is a range of ``block_entries`` entries. Every list ends
    with a sentinel posting for entry ``end``, which marks a cursor as exhausted. Upper bounds cover
    only the postings a cursor has not yet passed, so high-impact entries should come first.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_entries: int = 16,
    ):
        self.end = int(entries.max(initial=0)) + 1
        self.block_entries = block_entries
        sentinels = self._key(np.unique(terms), self.end)
        keys = np.concatenate([self._key(terms, entries), sentinels])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.term, self.entry = np.divmod(self.keys, self.end + 1)
        self.impact = np.concatenate([impacts, np.zeros(len(sentinels))])[order]
        block_keys = self._key(self.term, self.entry // block_entries)
        self.list_max = _suffix_maxima(self.impact, self.term)
        self.block_max = _suffix_maxima(self.impact, block_keys)

    def _key(self, prefix: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return prefix * (self.end + 1) + entries

    def _advanced(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each cursor advanced to the first posting in its list at or after its target."""
        target_keys = self._key(self.term[cursors], np.minimum(targets, self.end))
        return np.maximum(cursors, np.searchsorted(self.keys, target_keys))

    def retrieve(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` that meets the threshold, which must be positive.

        ``queries`` and ``terms`` are parallel arrays of distinct (query, term) pairs. Each pair gets
        a cursor, and the cursors of all queries advance together in vectorized steps.
        """
        min_score = threshold - _EPSILON
        block_size = self.block_entries
        cursors = np.searchsorted(self.keys, self._key(terms, 0))
        while len(cursors):
            order = np.argsort(self._key(queries, self.entry[cursors]))
            queries, cursors = queries[order], cursors[order]
            (starts, query_idx), current_entries = (
                _find_runs(queries),
                self.entry[cursors],
            )

            # The pivot is the first entry whose cumulative upper bound meets the threshold.
            upper_bounds = np.cumsum(self.list_max[cursors])
            upper_bounds -= (upper_bounds - self.list_max[cursors])[starts][query_idx]
            pivot = np.minimum.reduceat(
                np.where(upper_bounds >= min_score, current_entries, self.end), starts
            )
            up_to_pivot = current_entries <= pivot[query_idx]

            # Score the pivot only if the sum of its block maxima also meets the threshold.
            cursors = self._advanced(cursors, pivot[query_idx])
            in_block = up_to_pivot & (
                self.entry[cursors] // block_size == pivot[query_idx] // block_size
            )
            is_candidate = (
                np.add.reduceat(self.block_max[cursors] * in_block, starts) >= min_score
            )
            to_score = is_candidate[query_idx] & (
                self.entry[cursors] == pivot[query_idx]
            )
            scores = np.bincount(
                query_idx[to_score], self.impact[cursors[to_score]], len(starts)
            )
            is_match = scores >= min_score
            yield from zip(
                *(
                    array[is_match].tolist()
                    for array in (queries[starts], pivot, scores)
                )
            )

            # Otherwise skip to the next block or the next list's entry; nothing earlier can match.
            next_list_entry = np.minimum.reduceat(
                np.where(up_to_pivot, self.end, current_entries), starts
            )
            skip_to = np.minimum(
                (pivot // block_size + 1) * block_size, next_list_entry
            )
            cursors = self._advanced(
                cursors, np.where(is_candidate, pivot + 1, skip_to)[query_idx]
            )
            is_active = self.entry[cursors] < self.end
            queries, cursors = queries[is_active], cursors[is_active]
