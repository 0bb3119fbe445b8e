"""Parquet tables hash-partitioned by key, so the cost of an update scales with the data it affects.

Each bucket is a short stack of layers, oldest first. An update appends one layer to each affected bucket and
compacts it with preceding layers that are not much larger. This keeps the layer count logarithmic, and the base
layer is rewritten only when the accumulated changes are large relative to it. A single small manifest, written
last, lists the active layers of every table in the store. Assumes a single writer at a time.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from themeloom.sources.committed import COMMIT_MARKER
from themeloom.sources.files import tune_for_small_files
from themeloom.sources.filesystem import Location, ManagedFolder, escape_glob

# An existing layer is compacted into the new one if it has at most this many times the new layer's row count.
_COMPACTION_SIZE_RATIO = 4


@dataclass(frozen=True)
class KeyedTable:
    """A table definition. ``fold`` merges rows from any consecutive layers into at most one row per ``key``."""

    name: str
    key: str
    fold: Callable[[DataFrame], DataFrame]


class BucketStore:
    """A versioned store of bucketed tables. Data read from a version stays valid for ``keep_versions`` commits.

    Expired layers and manifests written by this instance are deleted. Those from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep_versions: int = 3):
        self.spark, self.path = spark, path
        self._own: dict[str, tuple[ManagedFolder, set[str]]] = {}
        self._in_use: deque[set[tuple[str, str]]] = deque(maxlen=keep_versions + 1)

    def exists(self) -> bool:
        return bool(self._manifests())

    def first_version(self, n_buckets: int) -> "Version":
        return Version(
            self, {"number": -1, "n_buckets": n_buckets, "facts": {}, "tables": {}}
        )

    def latest(self) -> "Version":
        manifests = self._manifests()
        if not manifests:
            raise FileNotFoundError(f"no complete store at {self.path}")
        marker = Location(
            self.spark, f"{self.path}/manifests/{max(manifests)}/{COMMIT_MARKER}"
        )
        return Version(self, json.loads(marker.read_text()))

    def commit(self, version: "Version") -> None:
        """Atomically publish ``version`` as the latest version of the store."""
        version.manifest["number"] += 1
        name = self.new_folder(
            f"manifests/{version.manifest['number']:010d}", [COMMIT_MARKER]
        )
        Location(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}").publish_text(
            json.dumps(version.manifest)
        )
        self._in_use.append({(name, COMMIT_MARKER), *version.layers()})
        self._expire()

    def new_folder(self, label: str, entries: Iterable[str]) -> str:
        """Create a directory for ``entries`` and return its name.

        Each entry is deleted once no retained version references it.
        """
        folder = ManagedFolder(self.spark, self.path, label)
        self._own[folder.name] = folder, set(entries)
        return folder.name

    def _expire(self) -> None:
        referenced_entries = set().union(*self._in_use)
        for name, (folder, entries) in list(self._own.items()):
            for entry in [
                entry for entry in entries if (name, entry) not in referenced_entries
            ]:
                folder.remove_entry(entry)
                entries.remove(entry)
            if not entries:
                self._own.pop(name)[0].remove()

    def _manifests(self) -> list[str]:
        return Location(self.spark, f"{self.path}/manifests").subfolders_holding(
            COMMIT_MARKER
        )


class Version:
    """A snapshot of a store. Writes become visible to other readers only after the store commits it."""

    def __init__(self, store: BucketStore, manifest: dict):
        self._store = store
        self.manifest = manifest
        self.facts = manifest["facts"]

    def layers(self) -> list[tuple[str, str]]:
        """Return the directory and bucket subdirectory of every layer."""
        tables = self.manifest["tables"].values()
        return [
            (name, bucket)
            for table in tables
            for bucket, stack in table["stacks"].items()
            for name, _ in stack
        ]

    def read(
        self,
        table: KeyedTable,
        levels: slice = slice(None),
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read unmerged rows from the selected ``levels``. If ``keys`` is given, scan only the matching buckets."""
        stacks = self.manifest["tables"][table.name]["stacks"]
        buckets = stacks if keys is None else self._rows_per_bucket(table, keys)
        return self._scan(
            table,
            [
                (name, bucket)
                for bucket in buckets
                for name, _ in stacks.get(bucket, [])[levels]
            ],
        )

    def add(self, table: KeyedTable, df: DataFrame) -> None:
        """Write ``df`` as the newest layer of each affected bucket, compacting older layers as needed.

        ``df`` must have at most one row per key. Its key column is evaluated twice.
        """
        table_metadata = self.manifest["tables"].setdefault(
            table.name, {"schema": df.schema.jsonValue(), "stacks": {}}
        )
        row_counts = self._rows_per_bucket(table, df)
        if not row_counts:
            return
        layer_name = self._store.new_folder(f"{table.name}/layer", row_counts)
        layers_to_compact = []
        for bucket, row_count in row_counts.items():
            stack = table_metadata["stacks"].setdefault(bucket, [])
            while stack and stack[-1][1] <= _COMPACTION_SIZE_RATIO * row_count:
                previous_layer_name, previous_row_count = stack.pop()
                layers_to_compact.append((previous_layer_name, bucket))
                row_count += previous_row_count
            stack.append([layer_name, row_count])
        if layers_to_compact:
            df = table.fold(self._scan(table, layers_to_compact).unionByName(df))
        bucketed_df = df.withColumn("bucket", self._bucket(table)).hint(
            "rebalance", "bucket"
        )
        layer_dir = Location(self._store.spark, f"{self._store.path}/{layer_name}")
        bucketed_df.write.partitionBy("bucket").parquet(str(layer_dir), mode="append")
        for empty_bucket in row_counts.keys() - layer_dir.entry_names():
            table_metadata["stacks"][empty_bucket].pop()

    def _bucket(self, table: KeyedTable) -> Column:
        return F.pmod(
            F.xxhash64(F.col(table.key).cast("string")), self.manifest["n_buckets"]
        )

    def _rows_per_bucket(self, table: KeyedTable, df: DataFrame) -> dict[str, int]:
        return {
            f"bucket={bucket}": count
            for bucket, count in df.groupBy(self._bucket(table)).count().collect()
        }

    def _scan(self, table: KeyedTable, layers: list[tuple[str, str]]) -> DataFrame:
        spark = self._store.spark
        schema = StructType.fromJson(self.manifest["tables"][table.name]["schema"])
        paths = [
            escape_glob(f"{self._store.path}/{name}/{bucket}")
            for name, bucket in layers
        ]
        with tune_for_small_files(spark):
            return spark.read.schema(schema).parquet(*paths)
