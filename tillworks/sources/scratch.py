"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import is_local
from tillworks.sources.files import ScratchFolder


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """A new folder under ``spark.checkpoint.dir``. Only local mode may leave that setting unset."""
    return ScratchFolder(spark, _get_shared_root(spark), purpose)


def materialize(
    rows: DataFrame, location: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory (scratch space by default) and read them back.

    This truncates the lineage like a checkpoint, but also enables column pruning in later scans and
    gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    return _materialize_to_parquet(
        spark, rows, location or create_scratch_folder(spark, "step") / "rows", codec
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but bind the result to ``spark`` and delete its files on block exit."""
    with create_scratch_folder(spark, "step") as folder:
        yield _materialize_to_parquet(spark, rows, folder / "rows")


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, location: str, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(location, compression=codec)
    return spark.read.schema(rows.schema).parquet(location)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tillworks-")
