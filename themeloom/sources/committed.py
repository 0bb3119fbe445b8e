"""Parquet tables with commit markers, so jobs can resume safely after an interruption.

Assumes a single writer at a time, as for any Spark output directory.
"""

import json
from collections.abc import Collection, Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from themeloom.sources.filesystem import Location, ManagedFolder, escape_glob
from themeloom.sources.tables import empty_table

COMMIT_MARKER = "_COMMITTED"


class CommittedTable:
    """A Parquet directory with a commit marker, written last, that stores the schema and metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def is_committed(self) -> bool:
        return self._marker().exists()

    def commit(self, rows: DataFrame, **facts) -> None:
        """Overwrite any uncommitted output with ``rows``, then write the marker. Fails if already committed."""
        if self.is_committed():
            raise FileExistsError(f"there is a complete table at {self.path} already")
        rows.write.parquet(self.path, mode="overwrite")
        self._marker().publish_text(
            json.dumps({"schema": rows.schema.jsonValue(), "facts": facts})
        )

    def facts(self) -> dict:
        return self._manifest()["facts"]

    def schema(self) -> StructType:
        return StructType.fromJson(self._manifest()["schema"])

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(escape_glob(self.path))

    def _marker(self) -> Location:
        return Location(self.spark, f"{self.path}/{COMMIT_MARKER}")

    def _manifest(self) -> dict:
        marker = self._marker()
        if not marker.exists():
            raise FileNotFoundError(f"no complete table at {self.path}")
        return json.loads(marker.read_text())


class VersionedTable:
    """Numbered `CommittedTable` directories, used as either full snapshots or incremental batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own: dict[int, ManagedFolder] = {}

    def __getitem__(self, version: int) -> CommittedTable:
        return CommittedTable(self.spark, f"{self.path}/{version:010d}")

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(
            int(name)
            for name in Location(self.spark, self.path).subfolders_holding(
                COMMIT_MARKER
            )
        )

    def latest_version(self) -> int:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return versions[-1]

    def latest(self) -> CommittedTable:
        return self[self.latest_version()]

    def commit_once(self, version: int, rows: DataFrame, **facts) -> None:
        """Commit a version unless it is already committed, making batch replays idempotent."""
        if not self[version].is_committed():
            with suppress(FileExistsError):
                self._own[version] = ManagedFolder(
                    self.spark, self.path, f"{version:010d}", exact_name=True
                )
            self[version].commit(rows, **facts)

    def expire(self, keep: Collection[int]) -> None:
        """Delete versions created by this instance's `commit_once`, except those in ``keep``.

        Versions from earlier runs are retained.
        """
        for version in self._own.keys() - keep:
            self._own.pop(version).remove()

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read one or more versions in a single scan."""
        tables = [self[version] for version in versions]
        paths = [escape_glob(table.path) for table in tables]
        return self.spark.read.schema(tables[-1].schema()).parquet(*paths)

    def read_all(self, schema: str) -> DataFrame:
        """Read all committed versions, or return an empty DataFrame with ``schema`` if there are none."""
        versions = self.versions()
        return self.read(versions) if versions else empty_table(self.spark, schema)
