"""Replay a static table through a streaming job, to backfill data or test restart recovery."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.sources.files import Folder
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.store import Store
from tillworks.streaming.runner import StreamJob, read_parquet_stream

NUM_DELIVERIES = 3


def replay(
    store: Store,
    job_factory: Callable[[Store, DataFrame], StreamJob],
    df: DataFrame,
    delivery_id: Column,
) -> None:
    """Partition ``df`` by ``delivery_id`` and feed the partitions to a streaming job in order.

    Each partition is moved into the source directory as a unit. The job stops after processing it
    and resumes from its checkpoint for the next. ``df`` is the job's entire input, so its size is
    used to size the state store.
    """
    spark = store.spark
    with create_scratch_folder(spark, "replay") as folder:
        staging_dir = Folder(spark, folder / "waiting")
        source_dir = Folder(spark, folder / "inbox")
        df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            staging_dir.path
        )
        partitions = [
            name for name in staging_dir.names() if name.startswith("delivery=")
        ]
        source_dir.create()
        job = job_factory(
            store, read_parquet_stream(spark, source_dir.path, df.schema.toDDL())
        )
        job = replace(job, total_bytes=sum(map(staging_dir.size_of, partitions)))
        partitions.sort(key=lambda name: int(name.partition("=")[2]))
        job.work_off(staging_dir, source_dir, batch_bytes=0, deliveries=partitions)


def assign_delivery_by_range(
    df: DataFrame, order_column: str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign delivery IDs by bucketing a numeric column at its approximate quantiles."""
    boundaries = df.approxQuantile(
        order_column, [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    return sum(
        ((F.col(order_column) > boundary).cast("int") for boundary in boundaries),
        start=F.lit(0),
    )


def assign_delivery_by_hash(
    id_column: str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign delivery IDs by hashing ``id_column``, independent of row order."""
    return F.pmod(F.xxhash64(id_column), num_deliveries)
