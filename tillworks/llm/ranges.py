"""Range partitioning of binary keys on sampled boundaries, exposed as a column expression.

``repartitionByRange`` would collect full keys, which can be entire documents, and it does not
expose a row's range id, so a window over adjacent rows would shuffle again. Here each row is routed
by a fixed-width key prefix followed by a salt, which lets a hot key span many ranges. Sampling only
affects how rows are partitioned, never which rows are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.session import get_shuffle_partitions

KEY_BYTES = 64
SALT_BYTES = 16
RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 8

_ROUTING_KEY_BYTES = KEY_BYTES + SALT_BYTES


def to_fixed_width(key: Column, width: int) -> Column:
    """Truncate or zero-pad a key to ``width`` bytes. This never reverses the order of two keys."""
    return F.rpad(key, width, F.lit(b"\0"))


def hash_bytes(*cols: Column | str) -> Column:
    return to_fixed_width(F.hex(F.xxhash64(*cols)).cast("binary"), SALT_BYTES)


@dataclass(frozen=True)
class RangeBounds:
    """Lower-bound routing keys of every range but the first, concatenated in ascending order."""

    joined: bytes

    @classmethod
    def sample(cls, df: DataFrame, key: Column, salt: Column) -> RangeBounds:
        """Sample bounds, collecting about 64 80-byte keys per shuffle partition at any scale."""
        sample_size = (
            get_shuffle_partitions(df.sparkSession)
            * RANGES_PER_PARTITION
            * SAMPLES_PER_RANGE
        )
        sampled = df.sample(sample_size / max(df.count(), sample_size), seed=0).select(
            _routing_key(key, salt)
        )
        routing_keys = sorted(
            bytes(routing_key) for (routing_key,) in sampled.collect()
        )
        return cls(b"".join(routing_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))

    def range_of(self, key: Column, salt: Column) -> Column:
        return self._search(_routing_key(key, salt))[0]

    def first_range(self, key: Column) -> Column:
        """Return the lowest range that can contain the key, across all salts."""
        return self._search(_min_routing_key(key))[0]

    def last_range(self, key: Column) -> Column:
        """Return the highest range that can contain the key, across all salts."""
        return self._search(_max_routing_key(key))[0]

    def range_and_bounds(self, key: Column, salt: Column) -> Column:
        """Return ``[range_of, first_range, last_range]`` with a third of the query plan size."""
        return self._search(
            _routing_key(key, salt), _min_routing_key(key), _max_routing_key(key)
        )

    def _search(self, *routing_keys: Column) -> Column:
        """Count the boundaries less than or equal to each routing key, using binary search.

        All keys share one boundary literal, because Spark prints every copy in the plan in full.
        """
        num_bounds = len(self.joined) // _ROUTING_KEY_BYTES
        steps = F.lit([1 << bit for bit in range(num_bounds.bit_length(), -1, -1)])

        def advance(target: Column, index: Column, step: Column) -> Column:
            start = (index + step - 1) * _ROUTING_KEY_BYTES + 1
            boundary = F.substring(F.lit(self.joined), start, F.lit(_ROUTING_KEY_BYTES))
            can_advance = (index + step <= num_bounds) & (boundary <= target)
            return F.when(can_advance, index + step).otherwise(index)

        return F.transform(
            F.array(*routing_keys),
            lambda target: F.aggregate(
                steps, F.lit(0), lambda acc, step: advance(target, acc, step)
            ),
        )


def _routing_key(key: Column, salt: Column) -> Column:
    return F.concat(to_fixed_width(key, KEY_BYTES), hash_bytes(salt))


def _min_routing_key(key: Column) -> Column:
    return to_fixed_width(key, KEY_BYTES)


def _max_routing_key(key: Column) -> Column:
    return F.concat(to_fixed_width(key, KEY_BYTES), F.lit(b"\xff"))
