"""A compressed FM-index over integer sequences (Ferragina and Manzini, FOCS 2000).

The index stores only the Burrows-Wheeler transform, in a wavelet tree whose size is close to the
entropy of the symbols. All operations are vectorized, so a shard's searches advance in lockstep.
"""

import numpy as np

_SEARCH_BATCH_SIZE = 1 << 14


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = ~(-1 << (positions & 63)).view(np.uint64)
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A wavelet tree whose nodes split their symbol range by frequency rather than at the midpoint.

    This keeps frequent symbols near the root, so a sequence takes at most two bits per symbol more
    than its entropy. Nodes are numbered in level order and share one bit vector.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = np.append(0, np.cumsum(np.bincount(sequence, minlength=2)))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        node = np.zeros(len(sequence), int)
        levels, num_nodes = [], 0
        while len(low):
            start, end = self.smaller[low], self.smaller[high]
            split = np.clip(
                np.searchsorted(self.smaller, (start + end) // 2), low + 1, high - 1
            )
            is_right = sequence >= split[node]
            num_nodes += len(low)
            low = np.c_[low, split].ravel()
            high = np.c_[split, high].ravel()
            is_internal = high - low > 1
            node_idx = np.cumsum(is_internal) - 1
            levels.append(
                (
                    is_right,
                    end - start,
                    split,
                    np.where(is_internal, num_nodes + node_idx, -1),
                )
            )

            child = 2 * node + is_right
            active = np.flatnonzero(is_internal[child])
            sort_keys = child[active].astype(np.min_scalar_type(len(is_internal)))
            order = active[np.argsort(sort_keys, kind="stable")]
            sequence = sequence[order]
            node = node_idx[child[order]]
            low, high = low[is_internal], high[is_internal]

        bits, sizes, self._splits, self._children = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        self._offsets = np.cumsum(sizes) - sizes
        self._ones_before = self.bits.rank(self._offsets)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, for each row of ``positions``."""
        counts = np.empty_like(positions)
        pending = np.arange(len(symbols))
        node = np.zeros(len(symbols), int)
        while len(pending):
            ones = (
                self.bits.rank(self._offsets[node] + positions)
                - self._ones_before[node]
            )
            is_right = symbols >= self._splits[node]
            positions = np.where(is_right, ones, positions - ones)
            node = self._children[2 * node + is_right]
            at_leaf = np.flatnonzero(node < 0)
            if len(at_leaf):
                counts[:, pending[at_leaf]] = positions[:, at_leaf]
                remaining = np.flatnonzero(node >= 0)
                pending = pending[remaining]
                node = node[remaining]
                symbols = symbols[remaining]
                positions = positions.take(remaining, axis=1)
        return counts


class FmIndex:
    """An FM-index over sequences of positive integers concatenated in ``symbols``.

    A sequence flagged in ``is_duplicated`` is stored once but represents two or more copies.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, is_duplicated: np.ndarray
    ):
        text = np.insert(symbols, np.cumsum(lengths), 0)
        suffix_array = _build_suffix_array(text)
        self.tree = WaveletTree(text[suffix_array - 1])
        self._copied = BitVector(np.repeat(is_duplicated, lengths + 1)[suffix_array])
        self._size = len(text)

    def matching_statistics(
        self, query: np.ndarray, starts: np.ndarray, ends: np.ndarray, occurrences: int
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``query[start:end]`` found in the index.

        ``occurrences`` is the minimum match count: 1 for an external query, or 2 to exclude the
        self-match when the query is itself indexed.
        """
        lengths = np.zeros(len(ends), int)
        for offset in range(0, len(ends), _SEARCH_BATCH_SIZE):
            batch = slice(offset, offset + _SEARCH_BATCH_SIZE)
            lengths[batch] = self._search_backward(
                query, starts[batch], ends[batch], occurrences
            )
        return lengths

    def _search_backward(
        self, query: np.ndarray, starts: np.ndarray, ends: np.ndarray, occurrences: int
    ) -> np.ndarray:
        """Run a backward search, tracking the suffix array interval of each current match."""
        match_starts = ends.copy()
        active = np.flatnonzero(match_starts > starts)
        intervals = np.repeat([[0], [self._size]], len(active), axis=1)
        while len(active):
            symbols = query[match_starts[active] - 1]
            in_alphabet = symbols < len(self.tree.smaller) - 1
            symbols = np.where(in_alphabet, symbols, 0)
            intervals = self.tree.smaller[symbols] + self.tree.rank(symbols, intervals)
            low, high = intervals + self._copied.rank(intervals)
            is_match = in_alphabet & (high - low >= occurrences)
            match_starts[active] -= is_match
            remaining = np.flatnonzero(
                is_match & (match_starts[active] > starts[active])
            )
            active = active[remaining]
            intervals = intervals.take(remaining, axis=1)
        return ends - match_starts


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Each 0 terminates a sequence and acts as a unique sentinel, so no comparison runs past it.
    """
    is_sentinel = text == 0
    keys = np.where(is_sentinel, np.cumsum(is_sentinel), text.astype(int) + len(text))
    suffix_array = np.arange(len(text))
    rank = np.empty(len(text), int)
    tied, step = np.arange(len(text)), 1
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied][order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = rank[suffix_array[tied]] * len(text) + rank[suffix_array[tied] + step]
        step *= 2
    return suffix_array
