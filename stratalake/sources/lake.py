"""Table layout under the lake's root directory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratalake.runtime import run_concurrently, new_scratch_path
from stratalake.sources import schemas
from stratalake.sources.inputs import read_input
from stratalake.sources.storage import StorageDirectory
from stratalake.sources.tables import Table
from stratalake.sources.versioned import VersionedTable

# Maps each silver table to the input table that holds its previously stored rows.
STORED_INPUT_NAMES = {
    "dim_place": "stored_places",
    "dim_alert": "stored_alerts",
    "dim_type": "stored_types",
    "fact_earthquake": "stored_quake_facts",
    "dim_country": "stored_countries",
    "dim_indicator": "stored_indicators",
    "fact_indicator": "stored_indicator_facts",
}
QUAKE_DIMENSIONS = ("dim_place", "dim_alert", "dim_type")
INDICATOR_DIMENSIONS = ("dim_country", "dim_indicator")

# Suffix of the staging and backup directories that ``Table.swap_in`` creates next to a table.
SWAP_DIR_PATTERN = re.compile(r"\.(next|previous)-[0-9a-f]{32}$")


class Lake:
    """The bronze, silver, gold and quarantine tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

        partition_cols = ("dataset", "run_date")
        self.documents = self.table(
            "bronze/documents", schemas.DOCUMENTS_SCHEMA, *partition_cols, format="json"
        )
        self.rejected_responses = self.table(
            "quarantine/responses",
            {**schemas.RESPONSES_SCHEMA, "outcome": "string"},
            *partition_cols,
        )

        self.dim_place = self.table("silver/dim_place", schemas.PLACE.columns)
        self.dim_alert = self.table("silver/dim_alert", schemas.ALERT.columns)
        self.dim_type = self.table("silver/dim_type", schemas.EVENT_TYPE.columns)
        self.fact_earthquake = self.table(
            "silver/fact_earthquake", schemas.FACTS_WITH_LINEAGE_SCHEMA, "dt"
        )

        self.dim_country = self.table("silver/dim_country", schemas.COUNTRY.columns)
        self.dim_indicator = self.table(
            "silver/dim_indicator", schemas.INDICATOR.columns
        )
        self.fact_indicator = self.table(
            "silver/fact_indicator", schemas.INDICATOR_FACTS_SCHEMA, "year"
        )
        self.code_sightings = self.table(
            "silver/code_sightings", schemas.CODE_OCCURRENCES_SCHEMA, "run_date"
        )
        self.released_codes = self.table(
            "silver/released_codes", schemas.CODE_OCCURRENCES_SCHEMA
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def star_tables(self) -> dict[str, Table]:
        """The dimension and fact tables of both star schemas, keyed by name."""
        return {name: getattr(self, name) for name in STORED_INPUT_NAMES}

    def restore(self, data_dir: str, *names: str) -> Lake:
        """Restore empty silver tables from the corresponding input tables in ``data_dir``."""

        def restore_table(name: str) -> None:
            self.star_tables[name].fill(
                read_input(self.spark, data_dir, STORED_INPUT_NAMES[name])
            )

        run_concurrently(self.spark, (partial(restore_table, name) for name in names))
        return self

    def table(
        self,
        path: str,
        columns: Mapping[str, str],
        *partition_by: str,
        format: str = "parquet",
    ) -> Table:
        """Return an unversioned table at ``path``, relative to the lake root."""
        return Table(self.spark, f"{self.root}/{path}", columns, partition_by, format)

    def versioned(
        self, path: str, columns: Mapping[str, str], partition_by: str
    ) -> VersionedTable:
        """Return a versioned table with atomic commits at ``path``, relative to the lake root."""
        return VersionedTable(self.spark, f"{self.root}/{path}", columns, partition_by)

    def publish(self, name: str, df: DataFrame) -> Table:
        """Overwrite the named gold table with ``df``, preserving row order.

        A failure leaves the previous table intact and requires no cleanup before a retry.
        """
        mart = self.table(f"gold/{name}", dict(df.dtypes))
        mart.swap_in(df)
        return mart

    def published_tables(self) -> dict[str, Table]:
        """Return the gold tables written by ``publish``, keyed by name, with inferred schemas."""
        gold_dir = StorageDirectory(self.spark, f"{self.root}/gold")
        names = (name for name in gold_dir.names() if not SWAP_DIR_PATTERN.search(name))
        paths = {name: f"{gold_dir.path}/{name}" for name in names}
        return {
            name: Table(self.spark, path, dict(self.spark.read.parquet(path).dtypes))
            for name, path in paths.items()
            if any(entry.endswith(".parquet") for entry in gold_dir.child(name).names())
        }

    def live_tables(self) -> dict[str, VersionedTable]:
        """Return the versioned gold tables, keyed by name."""
        gold_dir = StorageDirectory(self.spark, f"{self.root}/gold")
        tables = {
            name: VersionedTable.find(self.spark, gold_dir.child(name).path)
            for name in gold_dir.names()
        }
        return {name: table for name, table in tables.items() if table}

    def quarantine(
        self,
        name: str,
        df: DataFrame,
        *partition_by: str,
        run_dates: Iterable[date] = (),
    ) -> Table:
        """Quarantine ``df`` for inspection; a rerun overwrites the partitions it wrote before.

        All quarantined rows for ``run_dates`` are replaced, even for dates with no rows in ``df``.
        """
        table = self.table(f"quarantine/{name}", dict(df.dtypes), *partition_by)
        if run_dates:
            table.replace_within("run_date", run_dates, df)
        else:
            table.replace_partitions(df)
        return table
