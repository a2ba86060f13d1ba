"""Detect hot keys that would skew a shuffle, so that they can be salted.

Sampling only affects how rows are partitioned, never the query result.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.session import get_shuffle_partitions

SAMPLED_SHARE = 0.01

# A key needs more sampled rows than this for its frequency estimate to be considered reliable.
MIN_SAMPLED_ROWS = 5

# Salt buckets are this many times smaller than an average partition, because several buckets can
# hash to the same partition.
SPLITS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, grouped by the number of salt buckets they need. Falsy if there are none.

    The hashes are literals in the query plan, so they are consistent across both sides of a join
    and across task retries.
    """

    by_pieces: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.by_pieces)

    def pieces(self, *keys: ColumnOrName) -> Column:
        """Return the number of salt buckets for a key, or 1 if it is not hot."""
        key_hash = F.xxhash64(*keys)
        bucket_counts = (
            F.when(key_hash.isin(*hashes), n) for n, hashes in self.by_pieces.items()
        )
        return F.coalesce(*bucket_counts, F.lit(1))

    def piece(self, *keys: ColumnOrName, row_id: ColumnOrName) -> Column:
        """Return the row's zero-based salt bucket."""
        return F.pmod(F.xxhash64(row_id), self.pieces(*keys)).cast("int")


def find_hot_keys(rows: DataFrame, *keys: ColumnOrName) -> HotKeys:
    """Find values of a single or composite key, including null, that need multiple salt buckets."""
    return _sample_hot_key_hashes(rows, [F.xxhash64(*keys)])[0]


def make_hot_key_finders(
    rows: DataFrame, *keys: Sequence[ColumnOrName]
) -> list[Callable[[], HotKeys]]:
    """Return a hot key finder for each key. They share one scan, run lazily on the first call."""
    get_hot_keys = cache(
        partial(_sample_hot_key_hashes, rows, [F.xxhash64(*key) for key in keys])
    )
    return [
        lambda key_index=key_index: get_hot_keys()[key_index]
        for key_index in range(len(keys))
    ]


def _sample_hot_key_hashes(rows: DataFrame, hashes: Sequence[Column]) -> list[HotKeys]:
    """Sample the rows and return the hot keys for each hash expression.

    Counts are compared with the total on the executors, so only hot values reach the driver. The
    number of hot values per key is bounded by the total number of salt buckets.
    """
    total_buckets = SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    counts_df = (
        rows.sample(SAMPLED_SHARE, seed=0)
        .select(F.posexplode(F.array(*hashes)).alias("place", "key_hash"))
        .groupBy("place", "key_hash")
        .agg(F.count("*").alias("sampled"))
    )
    sample_size = counts_df.agg(F.sum("sampled") / len(hashes)).scalar()
    buckets_df = counts_df.withColumn(
        "needed", total_buckets * F.col("sampled") / sample_size
    )
    hot_keys_df = buckets_df.filter(
        (F.col("sampled") > MIN_SAMPLED_ROWS) & (F.col("needed") > 1)
    )
    hashes_by_bucket_count = [defaultdict(list) for _ in hashes]
    for key_index, key_hash, _, buckets_needed in hot_keys_df.collect():
        hashes_by_bucket_count[key_index][2 ** ceil(log2(buckets_needed))].append(
            key_hash
        )
    return [HotKeys(dict(hot_hashes)) for hot_hashes in hashes_by_bucket_count]
