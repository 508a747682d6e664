"""Test table write isolation and failure recovery guarantees."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratalake import runtime
from stratalake.operators.dimensions import Dimension
from stratalake.plans.warehouse.compaction import compact
from stratalake.sources import catalog
from stratalake.sources.merges import extend_dimension
from stratalake.sources.storage import StorageDirectory
from stratalake.sources.tables import Table
from tests.builders import list_data_files, make_df
from tests.comparison import assert_rows

COLUMNS = {"v": "bigint", "p": "bigint"}
LEVEL_DIMENSION = Dimension("level_id", "level", "LVL-", 2, {"note": "string"})


@pytest.fixture
def table(spark, lake) -> Table:
    table = lake.table("t", COLUMNS, "p")
    table.append(make_df(spark, COLUMNS, [(1, 1), (2, 2), (2, 2)]))
    return table


def inject_failure(df):
    return df.withColumn(
        "v", F.when(F.col("v") == 2, F.raise_error("lost")).otherwise(F.col("v"))
    )


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    df = lake.table("absent", COLUMNS, "p").read()
    assert df.isEmpty() and dict(df.dtypes) == COLUMNS


def test_replace_partitions_preserves_other_partitions(spark, table):
    files_before = list_data_files(f"{table.path}/p=1")
    table.replace_partitions(make_df(spark, COLUMNS, [(7, 2), (8, 3)]))
    table.replace_partitions(make_df(spark, COLUMNS, []))
    assert_rows(table.read(), [(1, 1), (7, 2), (8, 3)])
    assert list_data_files(f"{table.path}/p=1") == files_before


def test_read_partitions_prunes_input_files(table):
    df = table.read_partitions([2, 99])
    assert_rows(df, [(2, 2), (2, 2)])
    assert all("/p=2/" in path for path in df.inputFiles())


def test_skewed_partition_is_written_by_multiple_tasks(spark, table, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    table.replace(
        spark.range(40_000, numPartitions=8).selectExpr(
            "xxhash64(id) v", "least(id, 1) p"
        )
    )
    assert (
        len(list_data_files(f"{table.path}/p=0"))
        == 1
        < len(list_data_files(f"{table.path}/p=1"))
    )


def test_corrupt_files_fail_unless_ignored(table):
    # Deliberately corrupted for the test.
    Path(table.path, "p=1", "part-broken.parquet").write_text("not parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()
    assert len(table.read(ignore_corrupt_files=True).collect()) == 3


def test_compaction_sorts_deduplicates_and_splits_files(spark, table):
    values = random.Random(1).sample(range(2**62), 10_000)
    for _ in range(2):
        table.append(make_df(spark, COLUMNS, [(value, 3) for value in values]))
    compact(table, "v", file_bytes=30_000)
    files = sorted(list_data_files(f"{table.path}/p=3"))
    assert [
        v for path in files for v in pq.read_table(path)["v"].to_pylist()
    ] == sorted(values)
    assert max(path.stat().st_size for path in files) <= 1.1 * 30_000
    assert not list_data_files(f"{table.path}/_rewrites")


def test_interrupted_partition_swap_loses_no_rows(spark, table, tmp_path, monkeypatch):
    original_write = Table._write

    def crash_between_moves(self, df, mode, *options):
        if mode == "overwrite":
            Path(table.path, "p=2").rename(tmp_path / "taken-away")
            raise KeyboardInterrupt
        original_write(self, df, mode, *options)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", crash_between_moves)
        compact(table, "v")
    table.replace_partitions(make_df(spark, COLUMNS, [(9, 1)]))
    compact(table, "v")
    assert_rows(table.read(), [(9, 1), (2, 2)])


def test_failed_swap_preserves_existing_table(table):
    with pytest.raises(Exception, match="lost"):
        table.swap_in(inject_failure(table.read()))
    assert table.read().count() == 3
    backup_path = table.swap_in(table.read().filter("v = 1"))
    assert_rows(table.read(), [(1, 1)])
    assert replace(table, path=backup_path).read().count() == 3


def test_versioned_commits_are_atomic_and_can_empty_a_partition(spark, lake):
    table = lake.versioned("t", COLUMNS, "p")
    assert table.read().isEmpty()
    table.commit(make_df(spark, COLUMNS, [(1, 1), (2, 2), (3, None)]), batch_id=0)
    snapshot_df = table.read()
    with pytest.raises(Exception, match="lost"):
        table.commit(inject_failure(snapshot_df), replacing=[1, 2, None], batch_id=1)
    assert table.has_batch(0) and not table.has_batch(1)

    table.commit(table.read_partitions([None]).fillna(2), replacing=[None])
    assert_rows(table.read(), [(1, 1), (3, 2)])
    assert_rows(snapshot_df, [(1, 1), (2, 2), (3, None)])
    assert len(table.superseded_folders()) == 2 and table.has_batch(0)


def test_registered_tables_include_new_partitions_after_refresh(spark, table):
    tables = {"registered": replace(table, path=os.path.relpath(table.path))}
    catalog.register_tables(tables)
    catalog.register_tables(tables)
    table.replace_partitions(make_df(spark, COLUMNS, [(5, 2), (6, 3)]))
    catalog.refresh_tables(tables)
    assert_rows(spark.sql("SELECT * FROM registered"), [(1, 1), (5, 2), (6, 3)])
    assert dict(spark.table("registered").dtypes) == COLUMNS


def test_registration_never_drops_a_managed_table(spark, table):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_tables({"precious": table})
    assert spark.table("precious").count() == 3


def test_extend_dimension_continues_from_max_key_and_preserves_existing_rows(
    spark, lake
):
    dim_table = lake.table("dim", LEVEL_DIMENSION.columns)
    existing_rows = [("LVL-99", "a", "old"), ("LVL-100", "b", None)]
    dim_table.append(make_df(spark, LEVEL_DIMENSION.columns, existing_rows))
    source_rows = [
        ("z", "second", 5),
        ("a", "renamed", 0),
        ("", "blank", 4),
        ("z", None, 2),
        (None, "x", 1),
    ]
    source_df = make_df(spark, "level string, note string, arrival int", source_rows)
    extend_dimension(dim_table, source_df, LEVEL_DIMENSION)
    files_before = list_data_files(dim_table.path)
    extend_dimension(dim_table, source_df, LEVEL_DIMENSION)
    assert_rows(
        dim_table.read(),
        [*existing_rows, ("LVL-101", "z", None), ("LVL-102", "", "blank")],
    )
    assert list_data_files(dim_table.path) == files_before


def test_interrupted_swap_does_not_reset_surrogate_keys(spark, lake, monkeypatch):
    dim_table = lake.table("dim", LEVEL_DIMENSION.columns)
    existing_rows = [("LVL-07", "a", "old")]
    dim_table.append(make_df(spark, LEVEL_DIMENSION.columns, existing_rows))
    original_move = StorageDirectory.move_to

    def crash_before_second_move(directory, path):
        if path == dim_table.path:
            raise KeyboardInterrupt
        original_move(directory, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StorageDirectory, "move_to", crash_before_second_move)
        dim_table.swap_in(dim_table.read().withColumn("note", F.lit("new")))
    assert_rows(dim_table.read(), existing_rows)
    source_df = make_df(
        spark, "level string, note string, arrival int", [("b", None, 1)]
    )
    extend_dimension(dim_table, source_df, LEVEL_DIMENSION)
    assert_rows(dim_table.read(), [*existing_rows, ("LVL-08", "b", None)])


@pytest.mark.usefixtures("many_tasks")
def test_interrupted_append_leaves_no_surrogate_key_gaps(spark, lake, monkeypatch):
    dim_table = lake.table("dim", LEVEL_DIMENSION.columns)
    original_move = StorageDirectory.move_to
    source_df = spark.range(1, 81).selectExpr(
        "string(id) level", "'' note", "id arrival"
    )

    def skip_first_file_then_crash(directory, path):
        if "part-00000" not in path:
            original_move(directory, path)
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StorageDirectory, "move_to", skip_first_file_then_crash)
        extend_dimension(dim_table, source_df, LEVEL_DIMENSION)
    assert 0 < dim_table.read().count() < 80
    extend_dimension(dim_table, source_df, LEVEL_DIMENSION)
    assert_rows(dim_table.read(), [(f"LVL-{n:02d}", str(n), "") for n in range(1, 81)])


def test_restore_does_not_overwrite_existing_table(lake, data_root):
    lake.restore(str(data_root / "sf0.001"), "dim_alert")
    with pytest.raises(FileExistsError):
        lake.restore(str(data_root / "sf0.001"), "dim_alert")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_preserve_session_config_and_unset_on_last_exit(
    spark, configure
):
    configure("test.chosen", "mine")
    first_context = runtime.default_settings(spark, {"test.open": "default"})
    first_context.__enter__()
    with runtime.default_settings(
        spark, {"test.chosen": "default", "test.open": "default"}
    ):
        first_context.__exit__(None, None, None)
        assert (spark.conf.get("test.chosen"), spark.conf.get("test.open")) == (
            "mine",
            "default",
        )
    assert (spark.conf.get("test.chosen"), spark.conf.get("test.open", None)) == (
        "mine",
        None,
    )
