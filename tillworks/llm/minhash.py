"""MinHash signatures with sequential Bayesian pruning (Satuluri and Parthasarathy, VLDB 2012)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Signatures store 16 bits of each minimum. A collision can only cause a pair to survive pruning.
SIGNATURE_VALUE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``threshold``.

    ``miss_probability`` bounds the false negative rate for a pair exactly at the threshold, and is
    split evenly between LSH banding and pruning. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    batch: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )
        if self.shingle_words < 1 or self.hashes % self.batch:
            raise ValueError(
                "A shingle needs a word, and the hashes must make whole batches"
            )
        if not self.band_rows:
            raise ValueError(f"{self.hashes} hashes cannot reach this miss probability")

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def band_rows(self) -> int:
        """The largest (most selective) band size that stays within the false negative budget."""
        valid_sizes = (
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - self.threshold**rows) ** (self.hashes // rows)
            <= self.miss_probability / 2
        )
        return max(valid_sizes, default=0)

    @property
    def bands(self) -> int:
        return self.hashes // self.band_rows

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to remain a candidate, by number of hashes compared.

        Given m matches in n hashes and a uniform prior, the posterior of the similarity is
        Beta(m+1, n-m+1). Its mass at or above the threshold t equals P(Binomial(n+1, t) <= m).
        """
        sample_sizes = range(self.batch, self.hashes + 1, self.batch)
        t = self.exact_threshold
        alpha = self.miss_probability / 2 / len(sample_sizes)

        def compute_min_matches(n: int) -> int:
            pmf = (comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n))
            return sum(cdf < alpha for cdf in accumulate(pmf))

        return {n: compute_min_matches(n) for n in sample_sizes}

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of lowercased word shingles.

        A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
        """
        words = text.lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hashes of the text's shingles in ascending order."""
        shingles = self.shingles(text)
        return np.sort(
            np.fromiter(map(xxh3_64_intdigest, shingles), "<u8", len(shingles))
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the shingle set's size and, if non-empty, its 128-bit digest and signature."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        keys = hashes.astype(np.uint32)
        minima = [
            (keys[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers).min(
                axis=0
            )
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE)
        ]
        signature = np.minimum.reduce(minima).astype(SIGNATURE_VALUE)
        return len(hashes), xxh3_128_digest(hashes.tobytes()), signature.tobytes()

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        t = self.exact_threshold
        return (
            overlap * t.denominator >= (len(left) + len(right) - overlap) * t.numerator
        )

    def share_a_band(self, signatures: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the LSH candidate pairs in a block of signatures."""
        banded = np.ascontiguousarray(signatures[:, : self.bands * self.band_rows])
        keys = banded.view(f"V{self.band_rows * SIGNATURE_VALUE.itemsize}")
        buckets = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
        return (buckets[:, None] == buckets).any(axis=2)

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Drop pairs with too few matches after each batch; return the rest, most matches first."""
        matches = np.zeros(len(pairs), int)
        for num_compared, min_matches in self.fewest_matches.items():
            values = signatures[:, num_compared - self.batch : num_compared]
            matches += (values[pairs[:, 0]] == values[pairs[:, 1]]).sum(axis=1)
            is_candidate = matches >= min_matches
            pairs = pairs[is_candidate]
            matches = matches[is_candidate]
        return pairs[np.argsort(-matches, kind="stable")]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One multiplier per hash function. Each is odd so that it permutes the 32-bit keys."""
        multipliers = [
            xxh3_64_intdigest(b"minhash", seed) >> 32 | 1 for seed in range(self.hashes)
        ]
        return np.array(multipliers, np.uint32)


def find_spanning_edges(
    config: MinHashConfig,
    texts: Sequence[bytes],
    signatures: Sequence[bytes],
    components: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield verified edges, as index pairs, that span the connected components of a block.

    Pairs already connected through ``components`` or earlier edges are skipped.
    """
    matrix = np.frombuffer(b"".join(signatures), SIGNATURE_VALUE).reshape(
        len(texts), -1
    )
    is_candidate = config.share_a_band(matrix) & (components[:, None] < components)
    shingle_ids: dict[bytes, int] = {}

    @cache
    def encode_shingles(index: int) -> set[int]:
        return {
            shingle_ids.setdefault(s, len(shingle_ids))
            for s in config.shingles(texts[index])
        }

    labels = components.tolist()
    for a, b in config.prune(matrix, np.argwhere(is_candidate)).tolist():
        if labels[a] != labels[b] and config.links(
            encode_shingles(a), encode_shingles(b)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
            yield a, b
