"""Run Structured Streaming jobs that checkpoint to the same store they write to."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import repeat
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.schema import Table
from tillworks.session import configured, is_local, run_concurrently
from tillworks.sources.files import Folder
from tillworks.sources.scratch import materialized
from tillworks.sources.store import Store

BACKLOG_BATCH_BYTES = 64 * 2**30
INPUT_BYTES_PER_STATE_PARTITION = 128 * 2**20

_STREAMING = "org.apache.spark.sql.execution.streaming"

# State keys never expire, so keep state on disk in RocksDB and upload only the changelog.
# Disable fallocate, or RocksDB preallocates 4 MB per open partition regardless of its size.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# A short run may end before background maintenance snapshots the state, so snapshot every batch.
# ``unloadOnCommit`` is not a safe alternative: once another stream has started Spark's maintenance
# thread, that thread unloads such state stores while tasks are still using them.
_SHORT_RUN_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}

_MAINTENANCE_INTERVAL_KEY = "spark.sql.streaming.stateStore.maintenanceInterval"

# On a local filesystem, the default checkpoint file manager runs several shell commands per file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that writes each micro-batch.

    After a failure, Spark may replay the last batch to ``write_batch``. The store records the
    batch ID with each table version and skips replays, which gives exactly-once semantics.

    ``total_bytes`` is the total input size over the job's lifetime, if known. It determines the
    state partition count unless the session sets ``spark.sql.shuffle.partitions``. A job whose
    state does not grow with its input needs neither and sets ``state_partitions`` explicitly,
    using 0 if it is stateless.
    """

    name: str
    store: Store
    updates: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    settings: Mapping[str, str] = field(default_factory=dict)
    total_bytes: int | None = None
    state_partitions: int | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        ``every`` is a trigger interval such as ``1 minute``. If omitted, the query processes all
        available data and stops.
        """
        spark = self.store.spark
        trigger = {"processingTime": every} if every else {"availableNow": True}
        on_local_disk = self.store.folder.path.startswith("file:")
        settings = {
            **self._state_settings(short_run=not every),
            **(_LOCAL_CHECKPOINT_SETTINGS if on_local_disk else {}),
            **self.settings,
        }
        with configured(spark, settings):
            return (
                self.updates.writeStream.outputMode("update")
                .foreachBatch(self._land_and_write)
                .option(
                    "checkpointLocation", self.store.folder / f"_progress/{self.name}"
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def work_off(
        self,
        backlog: Folder,
        inbox: Folder,
        batch_bytes: int = BACKLOG_BATCH_BYTES,
        deliveries: Sequence[str] | None = None,
    ) -> None:
        """Move ``deliveries`` from the backlog to the inbox and process them in batches.

        Defaults to all deliveries, in name order. Each batch contains as many whole deliveries as
        fit in ``batch_bytes``, and at least one. Spark's own per-trigger limit would split a
        delivery's files across batches, and rows within a delivery may be out of order.
        """
        pending_bytes = 0
        for name in backlog.names() if deliveries is None else deliveries:
            delivery_bytes = backlog.size_of(name)
            if pending_bytes and pending_bytes + delivery_bytes > batch_bytes:
                self.catch_up()
                pending_bytes = 0
            inbox.move_in(backlog / name, name)
            pending_bytes += delivery_bytes
        self.catch_up()

    def _state_settings(self, short_run: bool) -> dict[str, str]:
        if self.state_partitions == 0:
            return {}
        spark = self.store.spark
        partitions = self.state_partitions or int(
            _get_state_partitions(spark, self.total_bytes)
        )
        settings = {
            **_LARGE_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(partitions),
        }
        if short_run:
            settings |= {
                **_SHORT_RUN_SETTINGS,
                _MAINTENANCE_INTERVAL_KEY: _get_maintenance_interval(spark, partitions),
            }
        return settings

    def _land_and_write(self, batch: DataFrame, number: int) -> None:
        """Materialize the micro-batch and pass it to ``write_batch``.

        Otherwise, every action on the batch would reread the input and update the state again.
        The materialized copy also has a known size and supports adaptive query execution, which
        Spark disables for streaming queries.
        """
        with materialized(self.store.spark, batch) as materialized_batch:
            self.write_batch(materialized_batch, number)


def append_batch_to_tables(
    store: Store, new_rows: Mapping[Table, DataFrame], batch: int
) -> None:
    """Append a batch to multiple tables concurrently. A retry skips tables that already have it."""
    run_concurrently(
        store.spark, store.append, new_rows, new_rows.values(), repeat(batch)
    )


def _get_state_partitions(spark: SparkSession, total_bytes: int | None) -> str:
    """Return the state partition count from the session config or the total input size.

    The count is fixed after the first run, so there is deliberately no default on a cluster.
    """
    if configured_partitions := spark.conf.get("spark.sql.shuffle.partitions", None):
        return configured_partitions
    if total_bytes is None and not is_local(spark):
        raise RuntimeError(
            "Set spark.sql.shuffle.partitions to suit the state's eventual size."
        )
    required_partitions = ceil((total_bytes or 0) / INPUT_BYTES_PER_STATE_PARTITION)
    return str(max(required_partitions, spark.sparkContext.defaultParallelism))


def _get_maintenance_interval(spark: SparkSession, partitions: int) -> str:
    """Return the state store maintenance interval for short runs.

    Each restart reopens the state stores, and only maintenance closes those from the previous run.
    At Spark's default of one minute, repeated short runs accumulate open files and threads.
    Maintenance visits every partition, so the interval grows with the partition count. An interval
    set on the session takes precedence.
    """
    return (
        spark.conf.get(_MAINTENANCE_INTERVAL_KEY, None)
        or f"{min(ceil(partitions / 200), 60)}s"
    )


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, reading each once regardless of age."""
    reader = spark.readStream.schema(schema)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(folder)
