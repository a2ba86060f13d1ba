"""Simulate a crash during a load and report what readers see before and after recovery."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import money_sum
from tillworks.operators.constraints import ConstraintResult
from tillworks.operators.rows import union_labelled
from tillworks.plans.loading import run_load
from tillworks.schema import TABLES, TRANSACTIONS, Datasets
from tillworks.sources.store import StagedWrite, Store


class _SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class _CrashingStore(Store):
    """A store that crashes after staging the new transaction files but before publishing them."""

    def publish(self, staged_write: StagedWrite) -> ConstraintResult:
        if staged_write.table is TRANSACTIONS:
            raise _SimulatedCrash
        return super().publish(staged_write)


def inspect_store(store: Store) -> DataFrame:
    """Return each table's row count and monetary total, using the versions current at call time."""
    metrics_by_table = {
        table.name: store.read(table).agg(
            F.count("*").alias("row_count"),
            money_sum(table.money or F.lit(0.0)).alias("money_total"),
        )
        for table in TABLES
    }
    return union_labelled("dataset", metrics_by_table)


def simulate_crash_recovery(
    spark: SparkSession,
    store_location: str,
    export_paths: Datasets[str],
    loaded_at: datetime,
) -> DataFrame:
    """Crash and rerun a load, inspecting the store in the ``stopped`` and ``restarted`` phases.

    Each step creates a new store instance, so only persisted state carries over.
    """
    with suppress(_SimulatedCrash):
        run_load(_CrashingStore(spark, store_location), export_paths, loaded_at)
    metrics_after_crash = inspect_store(Store(spark, store_location))
    run_load(Store(spark, store_location), export_paths, loaded_at)
    metrics_after_restart = inspect_store(Store(spark, store_location))
    return union_labelled(
        "phase", {"stopped": metrics_after_crash, "restarted": metrics_after_restart}
    )
