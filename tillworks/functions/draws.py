"""Deterministic pseudo-random values derived from a seed and a row id.

``rand(seed)`` depends on the partitioning and can change when a task is retried. Hashing the seed,
the row id and a per-sample label avoids both problems.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RandomSampler:
    """Deterministic sampler keyed by ``row_id``. Samples with different labels are independent."""

    seed: int
    row_id: ColumnOrName

    def uniform(self, label: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        random_bits = F.shiftrightunsigned(self._hash(label), 64 - _DOUBLE_BITS)
        return random_bits * ((high - low) / 2**_DOUBLE_BITS) + low

    def integer(self, label: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return self._below(label, high - low + 1) + low

    def day(self, label: str, first: date, last: date) -> Column:
        """Sample a date between ``first`` and ``last``, inclusive."""
        return F.date_add(
            F.lit(first), self._below(label, (last - first).days + 1).cast("int")
        )

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Sample one of the options with equal probability."""
        return F.get(F.lit(list(options)), self._below(label, len(options)))

    def weighted(self, label: str, weights: Mapping[str, int]) -> Column:
        """Sample a key with probability proportional to its integer weight."""
        return self.choice(
            label, [key for key, weight in weights.items() for _ in range(weight)]
        )

    def uuid(self, label: str) -> Column:
        """Generate a lowercase UUIDv4 by adding hyphens, version and variant to an MD5 digest."""
        text = F.md5(F.concat_ws(":", self._salt(label), self.row_id))
        text = F.overlay(text, F.lit("-"), 21, 0)
        text = F.overlay(text, self.choice(label, ("-8", "-9", "-a", "-b")), 17, 1)
        text = F.overlay(text, F.lit("-4"), 13, 1)
        return F.overlay(text, F.lit("-"), 9, 0)

    def _salt(self, label: str) -> Column:
        return F.lit(f"{self.seed}:{label}")

    def _hash(self, label: str) -> Column:
        return F.xxhash64(self.row_id, self._salt(label))

    def _below(self, label: str, upper_bound: int) -> Column:
        return F.pmod(self._hash(label), F.lit(upper_bound))
