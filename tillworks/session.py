"""Spark session settings and helpers. The library also works with a caller-supplied session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when build-side partitions fit this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketches keep one buffer per group; use hash aggregation for up to this many groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A single load generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions come from ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before AQE coalesces small partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd since Snappy compresses random IDs poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[..., T], *iterables: Iterable
) -> list[T]:
    """Map ``job`` over the iterables concurrently so small Spark jobs don't leave executors idle.

    Waits for all jobs, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), *args)
            for args in zip(*iterables)
        ]
    return [future.result() for future in futures]
