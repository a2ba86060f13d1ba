"""Prefix matching as a sort-merge range join, using only DataFrame functions.

In byte order, the keys that start with a prefix p form the interval from p to p + 0xFF, a byte that
UTF-8 never uses. Any two such intervals are nested or disjoint, so a sweep line over the sorted
keys and endpoints can track open intervals on a stack: push at a start, pop at an end, and read at
a key. Neither side is broadcast, and keys are only paired with intervals that contain them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.ranges import RangeBounds
from tillworks.sources.scratch import materialize

_PUSH, _READ, _POP = 1, 0, -1


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Match ``points`` (``key``, ``point``) against ``prefixes`` (``key``, ``entry``). Return each
    ``point`` with a ``stack`` holding the ``entry`` of every matching prefix, shortest first.

    Keys must be non-null strings, and prefix keys must be unique. The sweep is range-partitioned
    on sampled boundaries. Keys are salted with a hash of ``point`` so that a hot key spans several
    ranges, and each interval is replicated to every range it overlaps.
    """
    key = F.col("key").cast("binary")
    upper_bound = F.concat(key, F.lit(b"\xff"))
    salted = points.withColumn("salt", F.xxhash64("point"))
    all_keys = salted.select("key", "salt").union(prefixes.select("key", F.lit(0)))
    bounds = RangeBounds.sample(all_keys, key, F.col("salt"))

    overlapping_ranges = F.sequence(
        bounds.first_range(key), bounds.last_range(upper_bound)
    )
    intervals = materialize(prefixes.withColumn("range", F.explode(overlapping_ranges)))
    endpoints = F.array(_sweep_event(key, _PUSH), _sweep_event(upper_bound, _POP))
    interval_events = intervals.select("range", "entry", F.inline(endpoints))
    point_events = salted.select(
        bounds.range_of(key, F.col("salt")).alias("range"),
        "point",
        F.inline(F.array(_sweep_event(key, _READ))),
    )

    # The stack height is a running sum, and each level holds the last entry pushed at that height.
    sweep_window = Window.partitionBy("range").orderBy("at", F.desc("move"))
    running_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    height = F.sum("move").over(running_window).cast("int").alias("height")
    max_height = interval_events.select(height).agg(F.max("height")).first()[0] or 1

    def get_stack_entry(level: int) -> Column:
        is_push_at_level = (F.col("move") == _PUSH) & (F.col("height") == level)
        return F.last(F.when(is_push_at_level, F.col("entry")), ignorenulls=True).over(
            running_window
        )

    events = point_events.unionByName(interval_events, allowMissingColumns=True).select(
        "*", height
    )
    stack = F.slice(
        F.array(*map(get_stack_entry, range(1, max_height + 1))), 1, F.col("height")
    )
    return (
        events.withColumn("stack", stack)
        .filter(F.col("move") == _READ)
        .select("point", "stack")
    )


def _sweep_event(position: Column, stack_op: int) -> Column:
    return F.struct(position.alias("at"), F.lit(stack_op).alias("move"))
