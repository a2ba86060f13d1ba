"""Atomic replacement of a directory's contents, without modifying or deleting any file.

New data is written alongside existing data, and is committed by a small numbered manifest::

    data-3f2a.../            files written by Spark
    _versions/1.json         {"parts": ["data-3f2a..."], ...}

Readers use the highest-numbered manifest, so failed or rejected writes are never visible.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

from tillworks.sources.files import Folder

_DATA_PREFIX = "data-"


class ConcurrentChange(RuntimeError):
    """Raised when another writer committed first. Retry the job against the newer version."""


@dataclass(frozen=True)
class Version:
    """Metadata for a table version: its data paths and the last committed streaming ``batch``.

    ``deltas`` hold rows upserted since the base ``parts`` were written, oldest first. A delta row
    supersedes every older row that matches it on any ``unique`` column. ``upserts`` is the total
    number of upserts; unlike ``number``, it is not reset when the table is cloned.
    """

    number: int = 0
    parts: tuple[str, ...] = ()
    schema: str = ""
    batch: int | None = None
    deltas: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    upserts: int = 0

    def successor(
        self, parts: Iterable[str], schema: str = "", batch_id: int | None = None
    ) -> Self:
        """Return the next version without deltas, inheriting schema and batch ID unless given."""
        return replace(
            self,
            number=self.number + 1,
            parts=tuple(parts),
            schema=schema or self.schema,
            batch=self.batch if batch_id is None else batch_id,
            deltas=(),
        )

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return (
            batch_id is not None and self.batch is not None and batch_id <= self.batch
        )


class VersionedFolder:
    """The commit log of one table. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._records = Folder(spark, self._folder / "_versions")

    def current(self) -> Version:
        """Return the latest version with absolute paths, or version 0 if none exists."""
        version_number = self._latest_number()
        if version_number == 0:
            return Version()
        manifest = json.loads(self._records.read_text(f"{version_number}.json"))
        return Version(
            version_number,
            self._full(manifest["parts"]),
            manifest["schema"],
            manifest["batch"],
            self._full(manifest.get("deltas", ())),
            tuple(manifest.get("unique", ())),
            manifest.get("upserts", 0),
        )

    def new_location(self) -> str:
        """Return a unique data path that readers ignore until it is published."""
        return self._folder / f"{_DATA_PREFIX}{uuid4().hex}"

    def publish(self, version: Version) -> None:
        """Commit a version. Its number must immediately follow that of its base version."""
        paths = {
            "parts": self._relative(version.parts),
            "deltas": self._relative(version.deltas),
        }
        manifest_json = json.dumps(asdict(version) | paths)
        try:
            self._records.create_text(f"{version.number}.json", manifest_json)
        except FileExistsError as exc:
            raise ConcurrentChange(
                f"{self._folder.path} changed during the write"
            ) from exc

    def unused_locations(self) -> list[str]:
        """List superseded, rejected and incomplete data directories for retention cleanup."""
        version = self.current()
        referenced = {
            part.partition("/")[0]
            for part in self._relative(version.parts + version.deltas)
        }
        data_dirs = [
            name for name in self._folder.names() if name.startswith(_DATA_PREFIX)
        ]
        return [self._folder / name for name in data_dirs if name not in referenced]

    def _relative(self, parts: Iterable[str]) -> list[str]:
        """Make paths under the table directory relative so that the directory can be moved."""
        return [part.removeprefix(self._folder / "") for part in parts]

    def _full(self, parts: Iterable[str]) -> tuple[str, ...]:
        return tuple(
            self._folder / p if p.startswith(_DATA_PREFIX) else p for p in parts
        )

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search.

        This relies on contiguous version numbers and avoids listing a long history.
        """
        latest, step = 0, 1
        while step:
            if self._records.has(f"{latest + step}.json"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
