"""Versioned Parquet tables with atomic commits and constraint validation on write."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import all_of
from tillworks.operators.constraints import (
    ConstraintResult,
    count_duplicate_values,
    row_count_aggregates,
)
from tillworks.operators.joins import lookup
from tillworks.operators.merge import drop_matching_rows
from tillworks.operators.rows import conform_to_schema, literal_rows
from tillworks.schema import Table
from tillworks.session import get_parquet_codec, estimate_size_bytes
from tillworks.sources.files import Folder
from tillworks.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

# Compaction merges files smaller than this.
SMALL_FILE_BYTES = 16 * 2**20

# Before an upsert, older deltas are merged into one if the delta count has reached MAX_DELTAS. The
# table is compacted instead if the deltas have reached MAX_DELTA_GROWTH times the base data size.
MAX_DELTAS = 32
MAX_DELTA_GROWTH = 4

# Delta column holding the sequence number of the upsert that added the row.
_ADDED_IN_COLUMN = "_added_in"


class MissingTable(LookupError):
    """Raised when a table does not exist in the store."""


class LoadRefused(ValueError):
    """Raised when incoming rows violate a constraint. The table's rows are left unchanged."""

    def __init__(self, table: Table, result: ConstraintResult):
        super().__init__(f"{table.name} keeps its old rows: {result}")
        self.verdict = result


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written and checked against constraints, but is not yet published."""

    table: Table
    version: Version
    verdict: ConstraintResult

    def accepted(self) -> Version:
        """Return the staged version, or raise ``LoadRefused`` if validation failed."""
        if not self.verdict.passed:
            raise LoadRefused(self.table, self.verdict)
        return self.version


def read_parts(spark: SparkSession, schema: str, parts: Sequence[str]) -> DataFrame:
    """Read Parquet files and directories, returning an empty DataFrame if none are given."""
    if not parts:
        return literal_rows(spark, [], schema).limit(0)
    return spark.read.schema(schema).parquet(*parts)


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read a version's parts and deltas, dropping superseded rows (merge-on-read)."""
    base_df = read_parts(spark, version.schema, version.parts)
    if not version.deltas:
        return base_df
    deltas_df = _read_deltas(spark, version)
    return drop_matching_rows(base_df, deltas_df, version.unique).union(
        _get_latest_upserts(deltas_df, version)
    )


def _write(df: DataFrame, location: str) -> None:
    df.write.parquet(location, compression=get_parquet_codec(df.sparkSession))


def _read_deltas(spark: SparkSession, version: Version) -> DataFrame:
    return read_parts(
        spark, f"{version.schema}, {_ADDED_IN_COLUMN} int", version.deltas
    )


def _get_latest_upserts(deltas_df: DataFrame, version: Version) -> DataFrame:
    """Return the delta rows that are the latest for every one of their unique keys.

    A key occurs at most once per upsert, so the window partitions are small. If there is only one
    delta, it holds a single upsert and needs no deduplication.
    """
    if len(version.deltas) > 1:
        max_seqs = (
            F.max(_ADDED_IN_COLUMN).over(Window.partitionBy(column))
            for column in version.unique
        )
        is_latest = all_of(F.col(_ADDED_IN_COLUMN) == max_seq for max_seq in max_seqs)
        deltas_df = deltas_df.withColumn("_stays", is_latest).filter("_stays")
    return deltas_df.drop(_ADDED_IN_COLUMN, "_stays")


class Store:
    """A table store with one versioned subdirectory per table."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        small_file_bytes: int = SMALL_FILE_BYTES,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._small_file_bytes = small_file_bytes
        self._versions: dict[str, VersionedFolder] = {}

    def versions(self, name: str) -> VersionedFolder:
        if name not in self._versions:
            self._versions[name] = VersionedFolder(self.spark, self.folder / name)
        return self._versions[name]

    def contents(self) -> dict[str, Version]:
        """Return the current version of every table, keyed by table name."""
        current_versions = {
            name: self.versions(name).current() for name in self.folder.names()
        }
        return {
            name: version
            for name, version in current_versions.items()
            if version.number
        }

    def exists(self, table: Table) -> bool:
        return self.versions(table.name).current().number > 0

    def create(self, table: Table) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        is_missing = not self.exists(table)
        if is_missing:
            self.versions(table.name).publish(Version(1, (), table.ddl))
        return is_missing

    def adopt(self, table: Table, version: Version) -> None:
        """Create a table as a shallow clone of trusted Parquet data.

        The files are immutable, so they are referenced in place.
        """
        self.versions(table.name).publish(replace(version, number=1, batch=None))

    def read(self, table: Table) -> DataFrame:
        """Read the current version. Later writes to the table do not affect the result."""
        version = self.versions(table.name).current()
        if version.number == 0:
            raise MissingTable(f"{self.folder.path} has no table {table.name}")
        return self.read_version(version)

    def read_version(self, version: Version) -> DataFrame:
        """Read the given version, whether published or staged."""
        return read_version(self.spark, version)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table. If it is missing, return an empty DataFrame without creating it."""
        return (
            self.read(table)
            if self.exists(table)
            else read_parts(self.spark, table.ddl, ())
        )

    def stage(self, table: Table, df: DataFrame) -> StagedWrite:
        """Write and validate a full overwrite of the table without publishing it.

        Nulls are counted during the write, so validation reads back only the unique columns.
        """
        versions = self.versions(table.name)
        observation = Observation()
        location = versions.new_location()
        version = versions.current().successor([location], table.ddl)
        _write(
            conform_to_schema(df, table.columns).observe(
                observation, *row_count_aggregates(table)
            ),
            location,
        )
        duplicates = count_duplicate_values(self.read_version(version), table.unique)
        return StagedWrite(
            table,
            version,
            ConstraintResult(**observation.get, repeated_values=duplicates),
        )

    def publish(self, staged: StagedWrite) -> ConstraintResult:
        """Commit a staged write, or raise ``LoadRefused`` if validation failed."""
        self.versions(staged.table.name).publish(staged.accepted())
        log.info(
            "Published %s with %d rows", staged.table.name, staged.verdict.offered_rows
        )
        return staged.verdict

    def replace(self, table: Table, df: DataFrame) -> ConstraintResult:
        """Overwrite the table, or raise ``LoadRefused`` and leave it unchanged."""
        return self.publish(self.stage(table, df))

    def upsert(self, table: Table, df: DataFrame, batch: int | None = None) -> None:
        """Atomically insert rows, replacing existing rows that match on any unique column.

        Only ``df`` is written, as a delta, and only it needs validation, since all conflicting
        existing rows are superseded. A streaming ``batch`` that is already committed is skipped.
        """
        versions = self.versions(table.name)
        if versions.current().includes(batch):
            return
        self._limit_deltas(table.name)
        base = versions.current()
        sequenced_table = replace(
            table, columns={**table.columns, _ADDED_IN_COLUMN: "int"}
        )
        staged = self.stage(
            sequenced_table, df.withColumn(_ADDED_IN_COLUMN, F.lit(base.upserts + 1))
        ).accepted()
        parts, deltas = (
            (base.parts, base.deltas + staged.parts)
            if base.parts
            else (staged.parts, ())
        )
        version = replace(
            base.successor(parts, table.ddl, batch), upserts=base.upserts + 1
        )
        versions.publish(replace(version, deltas=deltas, unique=table.unique))

    def append(self, table: Table, df: DataFrame, batch: int | None = None) -> None:
        """Append to a table without unique columns, skipping an already committed ``batch``."""
        if table.unique:
            raise ValueError(f"{table.name} has unique columns, so it needs an upsert")
        versions = self.versions(table.name)
        base = versions.current()
        if not base.includes(batch):
            staged = self.stage(table, df).accepted()
            versions.publish(
                base.successor([*base.parts, *staged.parts], table.ddl, batch)
            )

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows that match the single-column ``keys_df`` by rewriting the table."""
        versions, (join_key,) = self.versions(name), keys_df.columns
        base = versions.current()
        location = versions.new_location()
        df = self.read_version(base)
        hashed_df = df.withColumn("_row", F.xxhash64(*df.columns))
        retained_df = lookup(
            hashed_df, keys_df, join_key, "left_anti", spread_by="_row"
        )
        _write(retained_df.select(*df.columns), location)
        versions.publish(base.successor([location]))

    def compact(self, name: str) -> None:
        """Apply the deltas and merge small files so that reads need only a plain scan."""
        versions = self.versions(name)
        base = versions.current()
        if len(base.parts + base.deltas) < 2:
            return
        deltas_df = _read_deltas(self.spark, base)
        merged_parts = base.deltas
        if len(merged_parts) > 1:
            merged_parts = (versions.new_location(),)
            _write(_get_latest_upserts(deltas_df, base), merged_parts[0])
        retained_parts = self._carry_over(
            name, replace(base, deltas=()), deltas_df, base.unique
        )
        versions.publish(base.successor([*retained_parts, *merged_parts]))

    def _limit_deltas(self, name: str) -> None:
        """Compact the table if its deltas are too large, or merge older ones if too numerous.

        Merging retains superseded rows, because each may still supersede an older row.
        """
        versions = self.versions(name)
        base = versions.current()
        if not base.deltas:
            return
        deltas_df = _read_deltas(self.spark, base)
        base_df = self.read_version(replace(base, deltas=()))
        if estimate_size_bytes(deltas_df) >= MAX_DELTA_GROWTH * estimate_size_bytes(
            base_df
        ):
            self.compact(name)
        elif len(base.deltas) >= MAX_DELTAS:
            *older_deltas, latest_delta = base.deltas
            merged_delta = versions.new_location()
            _write(
                _read_deltas(self.spark, replace(base, deltas=older_deltas)),
                merged_delta,
            )
            versions.publish(
                replace(base.successor(base.parts), deltas=(merged_delta, latest_delta))
            )

    def _carry_over(
        self, name: str, base: Version, updates_df: DataFrame, unique: Sequence[str]
    ) -> list[str]:
        """Return paths holding the rows of ``base`` that ``updates_df`` does not supersede.

        Only small files and files containing superseded rows are rewritten.
        """
        needs_rewrite = self._is_outdated(base, updates_df, unique)
        unchanged_parts = [part for part in needs_rewrite if not needs_rewrite[part]]
        if len(unchanged_parts) == len(needs_rewrite):
            return unchanged_parts
        rewrite_df = read_parts(
            self.spark,
            base.schema,
            [part for part in needs_rewrite if needs_rewrite[part]],
        )
        rewritten_part = self.versions(name).new_location()
        _write(drop_matching_rows(rewrite_df, updates_df, unique), rewritten_part)
        return [*unchanged_parts, rewritten_part]

    def _is_outdated(
        self, base: Version, updates_df: DataFrame, unique: Sequence[str]
    ) -> dict[str, bool]:
        """Map each file to whether it needs rewriting, scanning only the unique columns."""
        df = self.read_version(base)
        if not base.parts or estimate_size_bytes(df) < self._small_file_bytes:
            return dict.fromkeys(base.parts, True)
        df = df.select(*unique, "_metadata.file_path", "_metadata.file_size")
        rewrite_condition = F.col("file_size") < self._small_file_bytes
        for column in unique:
            match_flag = f"loses_{column}"
            df = df.join(
                updates_df.select(column, F.lit(True).alias(match_flag)), column, "left"
            )
            rewrite_condition |= F.isnotnull(match_flag)
        file_flags = df.groupBy("file_path").agg(F.bool_or(rewrite_condition)).collect()
        return {unquote(uri): needs_rewrite for uri, needs_rewrite in file_flags}
