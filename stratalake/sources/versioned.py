"""Partitioned tables with atomic read-modify-write updates across partitions.

Dynamic overwrite cannot empty a partition, and a crash can leave an update partly applied. Neither
is acceptable for merges or streaming sinks. Here an update writes the changed partitions to a new
directory and then publishes a small manifest that maps each partition to its directory.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stratalake.sources.storage import StorageDirectory
from stratalake.sources.tables import Table, partition_text


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its partition directories, last committed micro-batch and schema."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int = -1
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: str = ""


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table at ``path``, partitioned by one column, whose updates are atomic."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: str

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> VersionedTable | None:
        """Load the table at ``path`` with its latest schema, or return None if it has no commits."""
        version = cls(spark, path, {}, "").version()
        return (
            cls(spark, path, version.columns, version.partition_by)
            if version.number
            else None
        )

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if nothing has been committed."""
        versions = self._versions()
        names = [name for name in versions.names() if name.endswith(".json")]
        return (
            TableVersion(**json.loads(versions.read_text(names[-1])))
            if names
            else TableVersion()
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not change the returned DataFrame."""
        return self._read(self.version().folders.values())

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions from the current snapshot."""
        folders = self.version().folders
        return self._read(
            folders[key] for key in folders.keys() & map(partition_text, values)
        )

    def locations(self) -> dict[str, str]:
        """Return the storage location of each current partition, keyed by partition value."""
        root = StorageDirectory(self.spark, self.path).address
        return {
            value: f"{root}/{folder}"
            for value, folder in self.version().folders.items()
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed, as when it is replayed on restart."""
        return batch_id <= self.version().batch_id

    def commit(
        self, df: DataFrame, replacing: Iterable = (), batch_id: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``replacing``."""
        current = self.version()
        name = f"update={uuid.uuid4().hex}"
        update = Table(
            self.spark, f"{self.path}/{name}", self.columns, (self.partition_by,)
        )
        update.append(df)

        dropped = set(map(partition_text, replacing))
        folders = {
            key: path for key, path in current.folders.items() if key not in dropped
        }
        for (key,), path in update.partitions().items():
            folders[key] = path.removeprefix(f"{self.path}/")
        last_batch_id = current.batch_id if batch_id is None else batch_id
        version = TableVersion(
            current.number + 1,
            folders,
            last_batch_id,
            dict(self.columns),
            self.partition_by,
        )
        manifest = json.dumps(asdict(version)).encode()
        self._versions().publish(f"{version.number:010d}.json", manifest)

    def superseded_folders(self) -> list[str]:
        """List partition directories the current version no longer uses, for retention cleanup."""
        root = StorageDirectory(self.spark, self.path)
        used = set(self.version().folders.values())
        return [
            f"{self.path}/{update}/{partition}"
            for update in root.names()
            for partition in root.child(update).names()
            if partition.startswith(f"{self.partition_by}=")
            and f"{update}/{partition}" not in used
        ]

    def _versions(self) -> StorageDirectory:
        return StorageDirectory(self.spark, f"{self.path}/_versions")

    def _read(self, folders: Iterable[str]) -> DataFrame:
        table = Table(self.spark, self.path, self.columns, (self.partition_by,))
        return table.read_folders(sorted(f"{self.path}/{folder}" for folder in folders))
