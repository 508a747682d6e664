"""Register lake tables in the Spark catalog so they can be queried by name in SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratalake.functions.text import sql_name, sql_string_literal
from stratalake.sources.catalog import (
    refresh_tables,
    register_tables,
    register_versions,
)
from stratalake.sources.lake import Lake
from stratalake.sources.storage import StorageDirectory


def create_database(lake: Lake, database: str) -> None:
    """Create a database for the lake's tables in the session catalog if it does not exist."""
    name = sql_name(database)
    location = StorageDirectory(lake.spark, f"{lake.root}/catalog").address
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string_literal(location)}"
    )


def register_marts(lake: Lake, database: str | None = None) -> None:
    """Register each mart's current version as a plain Parquet table. Rerun after each publish."""
    register_tables(lake.published_tables(), database)
    register_versions(lake.live_tables(), database)


def register_lake(lake: Lake, database: str | None = None) -> None:
    """Register both star schemas and every mart, in the current database by default."""
    if database:
        create_database(lake, database)
    register_tables(lake.star_tables, database)
    register_marts(lake, database)


def count_table_rows(lake: Lake, database: str) -> DataFrame:
    """Count the rows in each dimension and fact partition by querying the registered tables."""

    def build_count_sql(name: str, partition_by: tuple[str, ...]) -> str:
        partition_exprs = (
            ", ".join(f"concat('{column}=', {column})" for column in partition_by)
            or "''"
        )
        group_by_clause = f"GROUP BY {', '.join(partition_by)}" if partition_by else ""
        return (
            f"SELECT '{name}' AS table_name, concat_ws('/', {partition_exprs}) AS partition_name,"
            f" count(*) AS row_count FROM {sql_name(database)}.{name} {group_by_clause}"
        )

    queries = (
        build_count_sql(name, table.partition_by)
        for name, table in lake.star_tables.items()
    )
    return lake.spark.sql(" UNION ALL ".join(queries))


def register_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the lake's tables, then populate them and count their rows through the catalog."""
    lake = Lake.scratch(spark)
    database = f"lake_{uuid.uuid4().hex}"
    register_lake(lake, database)
    lake.restore(data_dir, *lake.star_tables)
    refresh_tables(lake.star_tables, database)
    return count_table_rows(lake, database)
