"""Register lake tables in the session catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from stratalake.functions.text import sql_name, sql_string_literal
from stratalake.sources.tables import NULL_PARTITION, Table, to_ddl
from stratalake.sources.versioned import VersionedTable


def register_tables(tables: Mapping[str, Table], database: str | None = None) -> None:
    """Idempotently register table directories as external tables with their declared schemas."""
    for name, table in tables.items():
        spark = table.spark
        qualified_name = _qualify(name, database)
        if spark.catalog.tableExists(qualified_name):
            if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
            # Dropping an external table removes only its metadata, not its data files.
            spark.sql(f"DROP TABLE {qualified_name}")
        table.folder.create()
        partition_cols = ", ".join(map(sql_name, table.partition_by))
        spark.sql(
            f"CREATE TABLE {qualified_name} ({to_ddl(table.columns)}) USING {table.format}"
            + (f" PARTITIONED BY ({partition_cols})" if partition_cols else "")
            + f" LOCATION {sql_string_literal(table.folder.address)}"
        )
    refresh_tables(tables, database)


def register_versions(
    tables: Mapping[str, VersionedTable], database: str | None = None
) -> None:
    """Register the current version of each table, with an explicit location per partition.

    Any engine that uses the catalog then reads exactly the current rows. Rerun after each commit.
    """
    for name, table in tables.items():
        partition_col = table.partition_by
        root_table = Table(
            table.spark, f"{table.path}/registered", table.columns, (partition_col,)
        )
        register_tables({name: root_table}, database)
        partition_specs = " ".join(
            f"PARTITION ({sql_name(partition_col)} = {'NULL' if value == NULL_PARTITION else sql_string_literal(value)})"
            f" LOCATION {sql_string_literal(location)}"
            for value, location in table.locations().items()
        )
        if partition_specs:
            table.spark.sql(
                f"ALTER TABLE {_qualify(name, database)} ADD {partition_specs}"
            )


def refresh_tables(tables: Mapping[str, Table], database: str | None = None) -> None:
    """Refresh catalog metadata to pick up files and partitions written since registration."""
    for name, table in tables.items():
        catalog = table.spark.catalog
        qualified_name = _qualify(name, database)
        if table.partition_by:
            catalog.recoverPartitions(qualified_name)
        catalog.refreshTable(qualified_name)


def _qualify(name: str, database: str | None) -> str:
    return f"{sql_name(database)}.{sql_name(name)}" if database else sql_name(name)
