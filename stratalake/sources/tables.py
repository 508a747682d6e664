"""Parquet or JSON tables stored as plain directories with a declared schema, readable by any engine.

These tables are not transactional, so they support only one writer at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.documents import UNLIMITED_STRING_OPTIONS
from stratalake.functions.text import sql_name
from stratalake.operators.joins import lookup_join
from stratalake.runtime import MIN_PARTITION_SIZE_KEY, default_settings
from stratalake.sources.storage import StorageDirectory

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Table subdirectories, hidden from readers, for writes that a crash must not leave partly applied.
PENDING_APPENDS_DIR = "_appends"
REWRITE_BACKUPS_DIR = "_rewrites"
RETIRED_PARTITIONS_DIR = "_retired"

# The default JSON timestamp format drops microseconds.
FORMAT_OPTIONS = {
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        **UNLIMITED_STRING_OPTIONS,
    },
    "parquet": {},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{sql_name(name)} {dtype}" for name, dtype in columns.items())


def partition_text(value: object) -> str:
    """Format a date, integer or code as Spark does in a partition directory name."""
    return NULL_PARTITION if value is None else str(value)


class NoRowsError(ValueError):
    """Raised when the input for a table is empty."""


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise if it is empty so that it cannot overwrite a valid mart."""
    if df.isEmpty():
        raise NoRowsError(message)
    return df


@dataclass(frozen=True)
class Table:
    """A table at ``path`` with ``columns`` (name to type) and optional Hive-style partitioning.

    Writes rebalance rows by partition, which gives a small partition one file and spreads a large
    one over as many tasks as it needs. With ``keep_layout``, the DataFrame's existing partitioning
    and sort order are preserved instead.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    @cached_property
    def folder(self) -> StorageDirectory:
        """The table's root directory."""
        return StorageDirectory(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.exists()

    def read(self, ignore_corrupt_files: bool = False) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if self.exists():
            return self.read_folders([self.path], ignore_corrupt_files)
        previous = self._swapped_out()
        return (
            previous.read(ignore_corrupt_files) if previous else self.read_folders([])
        )

    def partitions(self) -> dict[tuple[str, ...], str]:
        """Return each partition's path, keyed by its partition values as strings."""
        return {
            values: folder.path for values, folder in self.partition_folders().items()
        }

    def partition_folders(self) -> dict[tuple[str, ...], StorageDirectory]:
        """Return each partition's ``StorageDirectory``, keyed as in ``partitions``."""
        discovered = {(): self.folder}
        for column in self.partition_by:
            discovered = {
                (*values, unquote(name.partition("=")[2])): folder.child(name)
                for values, folder in discovered.items()
                for name in folder.names()
                if name.startswith(f"{column}=")
            }
        return discovered

    def read_partitions(
        self, partitions: Iterable, ignore_corrupt_files: bool = False
    ) -> DataFrame:
        """Read the given partitions, each identified by its value or tuple of values.

        Files in other partitions are not listed, and missing partitions are ignored.
        """
        keys = {
            tuple(
                map(partition_text, values if isinstance(values, tuple) else (values,))
            )
            for values in partitions
        }
        paths = [path for values, path in self.partitions().items() if values in keys]
        return self.read_folders(paths, ignore_corrupt_files)

    def read_folders(
        self, paths: Sequence[str], ignore_corrupt_files: bool = False
    ) -> DataFrame:
        """Read the given table directories in a single scan."""
        if not paths:
            nulls = (f"NULL AS {sql_name(name)}" for name in self.columns)
            return self._declared(self.spark.range(0).selectExpr(*nulls)).limit(0)
        reader = self.spark.read.format(self.format).schema(to_ddl(self.columns))
        reader = reader.options(
            basePath=self.path, mode="FAILFAST", **FORMAT_OPTIONS[self.format]
        )
        reader = reader.option("ignoreCorruptFiles", ignore_corrupt_files)
        # By default Spark starts one task for every directory that it lists.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with default_settings(self.spark, listing_conf):
            return self._declared(reader.load(list(paths)))

    def append(self, df: DataFrame, keep_layout: bool = False) -> None:
        """Append rows without modifying existing files."""
        self._write(df, "append", "static", keep_layout)

    def fill(self, df: DataFrame) -> None:
        """Load the initial rows into an empty table, filling missing columns with nulls."""
        if self.folder.names():
            raise FileExistsError(f"{self.path} is not empty")
        self.append(self.read_folders([]).unionByName(df, allowMissingColumns=True))

    def append_whole(self, df: DataFrame) -> None:
        """Append to an unpartitioned table; the write is all-or-nothing once ``recover`` has run."""
        with self.folder.child(PENDING_APPENDS_DIR).workspace() as workspace:
            replace(self, path=f"{workspace.path}/rows").append(df)
            workspace.publish("complete", b"")
            self._take_files(workspace.child("rows"))

    def replace(self, df: DataFrame, keep_layout: bool = False) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self._write(df, "overwrite", "static", keep_layout)

    def replace_partitions(self, df: DataFrame, keep_layout: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, "overwrite", "dynamic", keep_layout)

    def replace_within(
        self, column: str, values: Iterable, df: DataFrame, keep_layout: bool = False
    ) -> None:
        """Replace all data for the given values of a partition column with ``df``.

        A matching partition with no rows in ``df`` is retired: its files move to a directory that
        readers ignore, and are left for a retention policy to clean up.
        """
        index = self.partition_by.index(column)
        targets = set(map(partition_text, values))
        existing = self.partition_folders() if targets else {}
        folders = [folder for key, folder in existing.items() if key[index] in targets]
        files_before = [folder.names() for folder in folders]
        self.replace_partitions(df, keep_layout)
        for folder, names in zip(folders, files_before):
            if folder.names() == names:
                retired = self.folder.child(
                    f"{RETIRED_PARTITIONS_DIR}/_{uuid.uuid4().hex}"
                )
                retired.create()
                folder.move_to(f"{retired.path}/rows")

    def rewrite_partitions(
        self, df: DataFrame, order_by: Sequence[str] = (), file_bytes: int | None = None
    ) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        Spark replaces a partition in two steps, and a crash between them would lose the source
        data. A backup is therefore written first, from which ``recover`` restores missing
        partitions. It is also used to estimate the row count for a file of ``file_bytes``.
        """
        with self.folder.child(REWRITE_BACKUPS_DIR).workspace() as workspace:
            backup = Table(self.spark, f"{workspace.path}/rows", self.columns)
            backup.append(df)
            workspace.publish("complete", b"")
            backup_df, rows_per_file = backup.read(), None
            if file_bytes:
                rows_per_file = math.ceil(
                    file_bytes * backup_df.count() / backup.folder.size()
                )
            if order_by:
                # The hash lets rows with equal sort keys spread over several tasks.
                backup_df = backup_df.orderBy(
                    *self.partition_by, *order_by, F.xxhash64(*self.columns)
                )
            self._write(
                backup_df, "overwrite", "dynamic", bool(order_by), rows_per_file
            )

    def recover(self) -> None:
        """Recover from an interrupted ``swap_in``, ``append_whole`` or ``rewrite_partitions``."""
        if not self.exists() and (previous := self._swapped_out()):
            previous.folder.move_to(self.path)
        handlers = {
            PENDING_APPENDS_DIR: self._take_files,
            REWRITE_BACKUPS_DIR: self._restore_missing,
        }
        for dir_name, handler in handlers.items():
            staging_dir = self.folder.child(dir_name)
            for workspace in map(staging_dir.child, staging_dir.names()):
                names = workspace.names()
                if "complete" in names and "recovered" not in names:
                    handler(workspace.child("rows"))
                    workspace.publish("recovered", b"")

    def swap_in(self, df: DataFrame) -> str | None:
        """Replace the whole table through a staging table, so ``df`` may read from this table.

        The new files are fully written before the old ones move, so a failure leaves the previous
        data readable. The old files are kept in a sibling directory, whose path is returned.
        """
        self.recover()
        swap_id = uuid.uuid4().hex
        staging_table = replace(self, path=f"{self.path}.next-{swap_id}")
        staging_table.append(df)
        previous_path = f"{self.path}.previous-{swap_id}" if self.exists() else None
        if previous_path:
            self.folder.move_to(previous_path)
        staging_table.folder.move_to(self.path)
        return previous_path

    def _take_files(self, staging_dir: StorageDirectory) -> None:
        for name in staging_dir.names():
            if name.startswith("part-"):
                staging_dir.child(name).move_to(f"{self.path}/{name}")

    def _restore_missing(self, backup_dir: StorageDirectory) -> None:
        backup_df = Table(self.spark, backup_dir.path, self.columns).read()
        existing_df = self.read().select(*self.partition_by).distinct()
        self.replace_partitions(
            lookup_join(backup_df, existing_df, self.partition_by, "left_anti")
        )

    def _swapped_out(self) -> Table | None:
        """Return the previous table if ``swap_in`` was interrupted between its two renames."""
        parent, _, name = self.folder.address.rpartition("/")
        siblings = StorageDirectory(self.spark, parent).names()
        for sibling in siblings:
            swap_id = sibling.removeprefix(f"{name}.previous-")
            if f"{name}.next-{swap_id}" in siblings:
                return replace(self, path=f"{parent}/{sibling}")
        return None

    def _declared(self, df: DataFrame) -> DataFrame:
        quoted = {sql_name(name): dtype for name, dtype in self.columns.items()}
        casts = (f"cast({name} AS {dtype}) AS {name}" for name, dtype in quoted.items())
        return df.selectExpr(*casts)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str,
        keep_layout: bool,
        rows_per_file: int | None = None,
    ) -> None:
        df = self._declared(df)
        if self.partition_by and not keep_layout:
            df = df.hint("rebalance", *self.partition_by)
        options = {
            "partitionOverwriteMode": overwrite_mode,
            **FORMAT_OPTIONS[self.format],
        }
        if rows_per_file:
            options["maxRecordsPerFile"] = rows_per_file
        # Creating a file has a fixed overhead regardless of its size, so many small partitions
        # must not be coalesced into one task.
        min_partition_size = "1k" if self.partition_by else "128k"
        with default_settings(
            df.sparkSession, {MIN_PARTITION_SIZE_KEY: min_partition_size}
        ):
            df.write.save(
                self.path, self.format, mode, list(self.partition_by), **options
            )
