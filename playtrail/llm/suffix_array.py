"""A suffix array over token ids with vectorized batch search."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Separates texts and replaces words that cannot occur in any query. It never matches.
SEPARATOR_TOKEN = 0

_MAX_STRIDE = 256
_MAX_CELLS_PER_BATCH = 1 << 21


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling and return their offsets, skipping those at a separator.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007). Separators
    get unique ranks, so no comparison runs past one.
    """
    size = len(tokens)
    order = np.flatnonzero(tokens != SEPARATOR_TOKEN)
    rank = np.arange(size)
    rank[order] = size + tokens[order]
    rank_limit = size + max(size, int(tokens.max()) + 1)
    tied, depth = np.arange(len(order)), 1
    while tied.size:
        starts = order[tied]
        keys = rank[starts] * rank_limit + rank[starts + depth]
        by_key = np.argsort(keys)
        starts, keys = starts[by_key], keys[by_key]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied] = starts
        rank[starts] = size + np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        depth = 2 * depth
    return order


class SuffixArray:
    """A suffix array over `tokens`, queried with slices of `probe`.

    Both are arrays of positive token ids; `tokens` may also contain `SEPARATOR_TOKEN`. Search
    methods take parallel arrays `starts` and `lengths`, defining one query slice per element.
    """

    def __init__(self, tokens: np.ndarray, probe: np.ndarray):
        self._tokens = np.pad(tokens, (0, _MAX_STRIDE), constant_values=SEPARATOR_TOKEN)
        self._probe = np.pad(probe, (0, _MAX_STRIDE), constant_values=-1)
        self.order = _sort_suffixes(self._tokens)

    def longest_matches(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest prefix that occurs in the tokens."""
        if not self.order.size:
            return np.zeros_like(lengths)
        insertion_point = self._bisect(starts, lengths, after_equal=False)
        before, after = (
            self.order.take(index, mode="clip")
            for index in (insertion_point - 1, insertion_point)
        )
        return np.maximum(
            *(self._shared(suffixes, starts, lengths) for suffixes in (before, after))
        )

    def ranges(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the slice of `order` that lists all occurrences of each query."""
        return self._bisect(starts, lengths, False), self._bisect(starts, lengths, True)

    def _bisect(
        self, starts: np.ndarray, lengths: np.ndarray, after_equal: bool
    ) -> np.ndarray:
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            suffix = self.order[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self._shared(suffix, start, length)
            is_less = self._tokens[suffix + lcp] < self._probe[start + lcp]
            go_right = np.where(lcp == length, after_equal, is_less)
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
        return low

    def _shared(
        self, suffixes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix and its query."""
        lcp = (self._tokens[suffixes] == self._probe[starts]).astype(np.int64)
        active, stride = np.flatnonzero(lcp), 1
        while (active := active[lcp[active] < lengths[active]]).size:
            stride = min(
                4 * stride, _MAX_STRIDE, max(_MAX_CELLS_PER_BATCH // active.size, 1)
            )
            suffix_windows = sliding_window_view(self._tokens, stride)[
                suffixes[active] + lcp[active]
            ]
            query_windows = sliding_window_view(self._probe, stride)[
                starts[active] + lcp[active]
            ]
            mismatches = suffix_windows != query_windows
            has_mismatch = mismatches.any(axis=1)
            lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
            active = active[~has_mismatch]
        return np.minimum(lcp, lengths)
