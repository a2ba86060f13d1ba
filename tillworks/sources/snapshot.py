"""Point-in-time snapshots of the exports, uploads and stored tables.

A snapshot is a directory of Parquet tables: ``raw_*``, ``stored_*`` and the pending inputs
``csv_uploads``, ``feed_transactions`` and ``erasure_requests``. An optional ``snapshot.json``
manifest records the snapshot time and the file paths of tables stored outside the directory.
"""

import json
from dataclasses import asdict, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.running import number_rows
from tillworks.schema import CUSTOMER_REVENUE, EXPORTS, TABLES, Datasets, Export, Table
from tillworks.sources.csv_files import land_exports
from tillworks.sources.files import Folder
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.store import Store, read_version
from tillworks.sources.uploads import UPLOADS_SCHEMA, uploads_as_export
from tillworks.sources.versions import Version

_MANIFEST = "snapshot.json"

# Inputs that have not been applied yet. ``feed`` is the source of an additional transaction export.
PENDING_INPUT_SCHEMAS = {
    "csv_uploads": UPLOADS_SCHEMA,
    "feed_transactions": ", ".join(
        [
            "row_no bigint",
            *(f"`{name}` string" for name in ("feed", *EXPORTS.transactions.columns)),
        ]
    ),
    "erasure_requests": "request_no bigint, customer_id string",
}

# Without a manifest, use fixed times instead of the system clock to keep results reproducible.
_MANIFEST_DEFAULTS = {
    "time": "2027-01-01T00:00:00Z",
    "loaded_on": "2026-07-01",
    "elsewhere": {},
}


def get_raw_schema(export: Export) -> str:
    """Return the raw DDL: ``row_no``, string columns and, for transactions, ``received_at``."""
    columns = ["row_no bigint", *(f"`{column}` string" for column in export.columns)]
    if export is EXPORTS.transactions:
        columns.append("received_at timestamp")
    return ", ".join(columns)


def get_snapshot_table_name(table: Table) -> str:
    """Return a table's name in a snapshot, e.g. ``stored_revenue`` for ``customer_revenue``."""
    return f"stored_{table.name.removeprefix('customer_')}"


class Snapshot:
    """Reader for a snapshot directory.

    Jobs use ``time`` as the current time. Stored sales are complete up to ``loaded_on``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        manifest = dict(_MANIFEST_DEFAULTS)
        if self._folder.has(_MANIFEST):
            manifest |= json.loads(self._folder.read_text(_MANIFEST))
        self.time = datetime.fromisoformat(manifest["time"])
        self.loaded_on = date.fromisoformat(manifest["loaded_on"])
        self._elsewhere = manifest["elsewhere"]

    def raw(self, export: Export) -> DataFrame:
        return self._read(f"raw_{export.name}", get_raw_schema(export))

    def stored(self, table: Table) -> DataFrame:
        return self._read(get_snapshot_table_name(table), table.ddl)

    def uploads(self) -> DataFrame:
        return self.waiting("csv_uploads")

    def waiting(self, name: str) -> DataFrame:
        return self._read(name, PENDING_INPUT_SCHEMAS[name])

    def uploaded(self, export: Export) -> DataFrame:
        return uploads_as_export(self.uploads(), export)

    def exports(self) -> Datasets[DataFrame]:
        return Datasets(*map(self.raw, EXPORTS))

    def tables(self) -> Datasets[DataFrame]:
        return Datasets(*map(self.stored, TABLES))

    def scratch_store(self, *tables: Table) -> Store:
        """Create a temporary store seeded with shallow clones of the given stored tables."""
        store = Store(self.spark, create_scratch_folder(self.spark, "store").path)
        for table in tables:
            store.adopt(table, self._version(get_snapshot_table_name(table), table.ddl))
        return store

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_version(self.spark, self._version(name, schema))

    def _version(self, name: str, schema: str) -> Version:
        metadata = self._elsewhere.get(
            name, {"parts": [self._folder / f"{name}.parquet"]}
        )
        return replace(Version(**metadata), schema=schema)


def take_snapshot(
    folder: str,
    store: Store,
    export_paths: Datasets[str],
    time: datetime,
    uploads_path: str | None = None,
) -> Snapshot:
    """Create a snapshot in a new directory so that multiple reports read consistent data.

    The CSV exports are parsed into the directory. Stored tables are not copied: the manifest
    references the immutable files of their current versions.
    """
    spark = store.spark
    target_dir = Folder(store.spark, folder)
    with create_scratch_folder(spark, "landing") as landing_dir:
        for export, df in zip(
            EXPORTS, land_exports(spark, export_paths, landing_dir.path)
        ):
            numbered_df = number_rows(
                df.withColumnRenamed("row_no", "place"), ["place"], "row_no"
            )
            raw_schema = StructType.fromDDL(get_raw_schema(export))
            raw_df = numbered_df.withColumn("received_at", F.lit(time)).to(raw_schema)
            raw_df.write.parquet(target_dir / f"raw_{export.name}.parquet")
    external_tables = dict.fromkeys(PENDING_INPUT_SCHEMAS, {}) | {
        get_snapshot_table_name(table): asdict(store.versions(table.name).current())
        for table in (*TABLES, CUSTOMER_REVENUE)
    }
    if uploads_path:
        external_tables["csv_uploads"] = {"parts": [Folder(spark, uploads_path).path]}
    manifest = {
        "time": time.isoformat(),
        "loaded_on": str(time.date()),
        "elsewhere": external_tables,
    }
    target_dir.create_text(_MANIFEST, json.dumps(manifest, indent=2))
    return Snapshot(spark, folder)
