"""Byte-pair merging driven by a bucket queue with a hierarchical bitmap.

Finding the next merge takes a few bitwise operations regardless of input length, so the cost per
byte is the same for a million-byte pre-token as for a ten-byte one.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise


class RankQueue:
    """Priority queue of positions. Iteration pops them by lowest rank, then leftmost position.

    Each rank has a bucket and an occupancy bit. Every 64-bit word is summarised by one bit in the
    level above, up to a single root word. Pushing during iteration is allowed.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[int]] = defaultdict(list)
        self._unsorted: set[int] = set()
        self._serving = -1
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) // 64))

    def push(self, rank: int, position: int) -> None:
        self._buckets[rank].append(position)
        if rank not in self._unsorted:
            self._unsorted.add(rank)
            self._set(rank)
            if rank <= self._serving:
                self._serving = -1

    def __iter__(self) -> Iterator[tuple[int, int]]:
        while self._levels[-1][0]:
            rank = self._serving = self._first_set()
            bucket = self._buckets[rank]
            if rank in self._unsorted:
                self._unsorted.remove(rank)
                bucket.sort(reverse=True)
            while bucket and self._serving == rank:
                yield rank, bucket.pop()
            if not bucket:
                self._clear(rank)

    def _first_set(self) -> int:
        index = 0
        for level in reversed(self._levels):
            word = level[index]
            index = index * 64 + (word & -word).bit_length() - 1
        return index

    def _set(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] |= 1 << bit

    def _clear(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] &= ~(1 << bit)
            if level[index]:
                break


def merge_pairs(
    pre_tokens: Sequence[bytes],
    ranks: Mapping[bytes, int],
    token_lengths: Sequence[int],
) -> list[list[int]]:
    """Return the token ids of each pre-token. ``token_lengths`` holds byte lengths by rank.

    The pre-tokens are concatenated and share one queue, but merges never cross their boundaries.
    Their tokens form a doubly linked list indexed by starting byte offset.
    """
    data = b"".join(pre_tokens)
    offsets = [0, *accumulate(map(len, pre_tokens))]
    boundaries = set(offsets)
    prev_pos = list(range(-1, len(data)))
    next_pos = list(range(1, len(data) + 2))
    queue = RankQueue(len(token_lengths))
    get_rank, push = ranks.get, queue.push

    for start, end in pairwise(offsets):
        if data[start:end] in ranks:
            next_pos[start] = end
            continue
        for left in range(start, end - 1):
            if (rank := get_rank(data[left : left + 2])) is not None:
                push(rank, left)

    for rank, left in queue:
        # An entry is stale if its left token was merged away or the pair there has since grown.
        right = next_pos[left]
        if (
            right is None
            or (end := next_pos[right]) - left != token_lengths[rank]
            or right in boundaries
        ):
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, None, left
        if (
            left not in boundaries
            and (rank := get_rank(data[prev_pos[left] : end])) is not None
        ):
            push(rank, prev_pos[left])
        if (
            end not in boundaries
            and (rank := get_rank(data[left : next_pos[end]])) is not None
        ):
            push(rank, left)

    def iter_token_ids(start: int, end: int) -> Iterator[int]:
        while start < end:
            yield ranks[data[start : next_pos[start]]]
            start = next_pos[start]

    return [list(iter_token_ids(start, end)) for start, end in pairwise(offsets)]
