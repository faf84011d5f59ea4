"""Task-local index for finding the first token span that approximately contains a subsequence.

Token IDs start at 1. A similar subsequence can miss only a few of the query's tokens, so it must
contain one of the rarest few (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Candidate
spans that contain one of these, and enough of the other tokens, are then verified exactly.
"""

import numpy as np

from ripplecast.llm.arrays import (
    lengths_to_offsets,
    mix,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from ripplecast.llm.compact_windows import distinct_tokens
from ripplecast.llm.words import slice_ranges

_SLOT_BITS = 22


class SourceIndex:
    """Inverted index over token spans, which are given in priority order.

    ``fewest`` is the minimum number of distinct tokens in any subsequence of each span.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        fewest: np.ndarray,
        max_token_id: int,
        min_percent: int,
    ):
        self._tokens = tokens
        self._bounds = offsets
        self._fewest = fewest
        self._percent = min_percent
        posting_tokens, self._holders = _distinct_pairs(
            tokens, offsets_to_row_indices(offsets)
        )
        self._frequency = np.bincount(posting_tokens, minlength=max_token_id + 1)
        self._first_holder = lengths_to_offsets(self._frequency)
        # Slots overlap, so membership tests can give false positives but never false negatives.
        self._slots = (mix(np.arange(max_token_id + 1)) >> 64 - _SLOT_BITS).view(
            np.int64
        )
        self._may_hold = np.zeros((1 << _SLOT_BITS) + len(fewest), bool)
        self._may_hold[self._slots[posting_tokens] + self._holders] = True

    def first_alike(self, queries: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return each query's first matching span index below its limit, or the limit if none."""
        rarest_first = np.sort(self._frequency[queries] << 32 | queries) & 0xFFFFFFFF
        is_new = np.diff(rarest_first, prepend=0) != 0
        query_sizes = is_new.sum(axis=1)
        # Upper bound on the overlap with a span that contains none of the rarer tokens.
        remaining = query_sizes[:, None] - is_new.cumsum(axis=1) + 1
        is_probed = is_new & self._is_enough(
            remaining, query_sizes[:, None], self._fewest.min()
        )
        counts = self._frequency[rarest_first] * is_probed
        first_matches = limits.copy()
        for chunk in slice_ranges(8 * counts.sum(axis=1)):
            row, rank = np.nonzero(counts[chunk])
            row += chunk.start
            posting_counts = counts[row, rank]
            span = self._holders[
                concat_ranges(
                    self._first_holder[rarest_first[row, rank]], posting_counts
                )
            ]
            row, max_overlap = row.repeat(posting_counts), remaining[row, rank].repeat(
                posting_counts
            )
            is_candidate = (span < limits[row]) & self._is_enough(
                max_overlap, query_sizes[row], self._fewest[span]
            )
            self._try_in_order(
                queries,
                query_sizes,
                *_distinct_pairs(row[is_candidate], span[is_candidate]),
                first_matches
            )
        return first_matches

    def _is_enough(
        self, overlap: np.ndarray, query_size: np.ndarray, source_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            query_size + np.maximum(source_size - overlap, 0)
        )

    def _try_in_order(
        self,
        queries: np.ndarray,
        query_sizes: np.ndarray,
        rows: np.ndarray,
        spans: np.ndarray,
        first_matches: np.ndarray,
    ) -> None:
        """Verify each query's sorted candidate spans in growing batches until one matches.

        Updates ``first_matches`` in place with the lowest matching span index.
        """
        ranks = concat_ranges(0, np.diff(find_run_offsets(rows)))
        rank_limit = 1
        while len(rows):
            row = rows[ranks < rank_limit]
            span = spans[ranks < rank_limit]
            max_overlap = self._may_hold[self._slots[queries[row]] + span[:, None]].sum(
                axis=1
            )
            is_candidate = self._is_enough(
                max_overlap, query_sizes[row], self._fewest[span]
            )
            row, span = row[is_candidate], span[is_candidate]
            for chunk in slice_ranges(
                8 * (self._bounds[span + 1] - self._bounds[span])
            ):
                matches = self._alike(
                    queries[row[chunk]], query_sizes[row[chunk]], span[chunk]
                )
                np.minimum.at(first_matches, row[chunk][matches], span[chunk][matches])
            is_pending = (ranks >= rank_limit) & (spans < first_matches[rows])
            rows = rows[is_pending]
            spans = spans[is_pending]
            ranks = ranks[is_pending]
            rank_limit = 8 * rank_limit

    def _alike(
        self, queries: np.ndarray, query_sizes: np.ndarray, spans: np.ndarray
    ) -> np.ndarray:
        """Return the indices of queries whose paired span contains a similar subsequence.

        The query's first and last tokens must also occur in or near that subsequence.
        """
        width = queries.shape[1]
        lengths = self._bounds[spans + 1] - self._bounds[spans]
        tokens = self._tokens[concat_ranges(self._bounds[spans], lengths)]
        offsets = lengths_to_offsets(lengths)
        pair_idx = offsets_to_row_indices(offsets)
        query_keys = (np.arange(len(queries))[:, None] << 32 | np.sort(queries)).ravel()
        span_keys = pair_idx << 32 | tokens
        is_shared = (
            query_keys.take(query_keys.searchsorted(span_keys), mode="clip")
            == span_keys
        )
        head_counts, tail_counts = (
            lengths_to_offsets(tokens == queries[pair_idx, end]) for end in (0, -1)
        )

        starts, margin = concat_ranges(offsets[:-1], lengths - width + 1), width - 1
        overlap = distinct_tokens(tokens * is_shared, width)[starts]
        unshared_counts = lengths_to_offsets(~is_shared)
        overlap -= unshared_counts[starts + width] > unshared_counts[starts]
        starts = starts[
            self._is_enough(
                overlap,
                query_sizes[pair_idx[starts]],
                distinct_tokens(tokens, width)[starts],
            )
        ]
        span_starts = offsets[pair_idx[starts]]
        span_ends = offsets[pair_idx[starts] + 1]

        def occurs_in_window(prefix_sums: np.ndarray, shift: int) -> np.ndarray:
            return (
                prefix_sums[np.minimum(starts + shift + width, span_ends)]
                > prefix_sums[np.maximum(starts + shift, span_starts)]
            )

        is_inside = occurs_in_window(head_counts, 0) & occurs_in_window(tail_counts, 0)
        return pair_idx[
            starts[
                is_inside
                | occurs_in_window(head_counts, -margin)
                & occurs_in_window(tail_counts, margin)
            ]
        ]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(first << 32 | second)
    keys = keys[find_run_offsets(keys)[:-1]]
    return keys >> 32, keys & 0xFFFFFFFF
