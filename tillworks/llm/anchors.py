"""Segment texts so that identical word windows always get the same anchor.

A window's anchor is the minimum hash of the word n-grams inside it (its minimizer; Roberts et al.,
Bioinformatics 2004). Adjacent windows usually share an anchor and form a single segment.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tillworks.llm.fm_index import ragged_range

# Must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Parallel arrays describing text segments.

    Each segment spans ``length`` words from offset ``start`` in the text at index ``row``.
    ``digest`` is the hash of those words.
    """

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def segment_texts(
    texts: Sequence[bytes], window_size: int, hot_anchors: np.ndarray
) -> Segments:
    """Split texts into segments of consecutive windows that share an anchor.

    Every window belongs to exactly one segment, and identical windows never share a segment. A
    window whose minimizer is in ``hot_anchors`` is anchored by the hash of all its words instead.
    """
    words = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    word_counts = np.array([len(hashes) for hashes in words])
    offsets = np.cumsum(word_counts) - word_counts
    window_counts = np.maximum(word_counts - window_size + 1, 0)
    if not window_counts.any():
        return Segments(*np.empty((5, 0), int))
    rolling_hash = _RollingHash(np.concatenate(words))

    ngram_size = max(window_size // 4, 1)
    ngram_hashes = rolling_hash.of(
        np.arange(word_counts.sum() - ngram_size + 1), ngram_size
    )
    starts = ragged_range(offsets, window_counts)
    anchors = _sliding_minimum(ngram_hashes, window_size - ngram_size + 1)[starts]
    is_hot = np.isin(anchors, hot_anchors)
    # End a segment when its minimizer leaves the window, even if an equal hash follows, so that
    # identical windows fall in different segments.
    is_segment_end = is_hot | (ngram_hashes[starts] == anchors)
    is_segment_end[:-1] |= (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)
    is_segment_end[-1] = True
    anchors[is_hot] = rolling_hash.of(starts[is_hot], window_size)

    last_idx = np.flatnonzero(is_segment_end)
    first_idx = np.append(0, last_idx[:-1] + 1)
    rows = np.repeat(np.arange(len(texts)), window_counts)[first_idx]
    lengths = last_idx - first_idx + window_size
    digests = rolling_hash.of(starts[first_idx], lengths)
    return Segments(
        rows, starts[first_idx] - offsets[rows], lengths, anchors[first_idx], digests
    )


class _RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any span of words in constant time."""

    def __init__(self, words: np.ndarray):
        powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.append(np.uint64(0), np.cumsum(words * powers))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return (sums * self._inverses[starts]).view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
