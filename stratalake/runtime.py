"""Spark runtime utilities: shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stratalake.sources.storage import StorageDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# Number of active ``default_settings`` blocks using each (session, config key) pair.
_setting_ref_counts = Counter()
_settings_lock = threading.Lock()

_contexts_with_package = WeakSet()
_shipping_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stratalake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).resolve().parent
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        staging_dir = StorageDirectory(spark, new_scratch_path(spark, "code"))
        staging_dir.publish("stratalake-tasks.zip", buffer.getvalue())
        sc.addPyFile(f"{staging_dir.address}/stratalake-tasks.zip")
        _contexts_with_package.add(sc)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    # A checkpoint's partition count fixes downstream parallelism, however expensive that work is.
    with default_settings(rows.sparkSession, {MIN_PARTITION_SIZE_KEY: "128k"}):
        return rows.checkpoint()


def stage(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Materialize ``rows`` as Parquet so downstream reads benefit from column pruning."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Settings are reference-counted across nested or concurrent blocks: the first to enter sets a
    value and the last to exit unsets it.
    """
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        refs = [
            (spark, key)
            for key in settings
            if key in unset_keys or _setting_ref_counts[spark, key]
        ]
        _setting_ref_counts.update(refs)
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(refs)
            for _, key in refs:
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so a retry never races an active write.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
