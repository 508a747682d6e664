"""Track the runs loaded into a fact table so that jobs can load incrementally.

Each partition contains the rows of the latest run that has data for it. For every run, the ledger
records its fingerprint at load time and the partitions it covers. Runs and partitions are both
date-based, so the ledger fits in one small file. Each change publishes a new version of that file.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from stratalake.sources.tables import Table

Reader = Callable[[Sequence[date]], DataFrame]


class Ledger:
    """Incremental load state for a table partitioned by a single day or year column."""

    def __init__(self, table: Table) -> None:
        (self._partition,) = table.partition_by
        self._folder = table.folder.child("_ledger")
        version_files = [
            name for name in self._folder.names() if name.endswith(".json")
        ]
        state = (
            json.loads(self._folder.read_text(version_files[-1]))
            if version_files
            else {}
        )
        self._version = state.get("version", 0)
        self._runs = state.get("runs", {})
        self._unsettled = state.get("unsettled", [])

    def due(self, fingerprints: Mapping[date, str]) -> list[date]:
        """Return the runs that have not been loaded with their current fingerprint."""
        loaded = {run: entry["fingerprint"] for run, entry in self._runs.items()}
        return [
            run
            for run, fingerprint in fingerprints.items()
            if loaded.get(str(run)) != fingerprint
        ]

    def holders(self) -> dict[str, date]:
        """Map each loaded partition to the run its rows came from."""
        return {
            partition: date.fromisoformat(run)
            for run in sorted(self._runs)
            for partition in self._runs[run]["partitions"]
        }

    def load(
        self,
        fingerprints: Mapping[date, str],
        df: DataFrame,
        read_runs: Reader,
        write: Callable[[DataFrame, Iterable[str]], None],
    ) -> None:
        """Load ``df``, the rows of the runs in ``fingerprints``. Runs may arrive out of order.

        ``write`` receives the affected partitions and their rows. Partitions loaded from a later
        run are left unchanged. A partition that its source run no longer covers falls back to an
        earlier run, read with ``read_runs``, or becomes empty.

        Partitions are marked as pending before they are written, so the next load overwrites any
        partial output from an interrupted load, even if the runs have changed again by then.
        """
        old_sources = self.holders()
        partitions_by_run = {run: [] for run in fingerprints}
        run_partitions_df = df.select("run_date", self._partition).dropna().distinct()
        for run, partition in run_partitions_df.collect():
            partitions_by_run[run].append(str(partition))
        for run, partitions in partitions_by_run.items():
            self._runs[str(run)] = {
                "fingerprint": None,
                "partitions": sorted(partitions),
            }
        new_sources = self.holders()
        affected_partitions = set(self._unsettled) | {
            partition
            for partition in old_sources.keys() | new_sources.keys()
            if old_sources.get(partition) in partitions_by_run
            or new_sources.get(partition) in partitions_by_run
        }
        if affected_partitions:
            self._publish(affected_partitions)
            sources = {
                partition: new_sources[partition]
                for partition in affected_partitions & new_sources.keys()
            }
            if fallback_runs := sorted(
                set(sources.values()) - partitions_by_run.keys()
            ):
                df = df.unionByName(read_runs(fallback_runs))
            # Use a single SQL IN list: building a literal for each of thousands of days is slow.
            in_list = (
                ", ".join(f"'{partition}/{run}'" for partition, run in sources.items())
                or "NULL"
            )
            write(
                df.filter(f"concat({self._partition}, '/', run_date) IN ({in_list})"),
                affected_partitions,
            )
        for run, fingerprint in fingerprints.items():
            self._runs[str(run)]["fingerprint"] = fingerprint
        self._publish(())

    def _publish(self, pending_partitions: Iterable[str]) -> None:
        self._version, self._unsettled = self._version + 1, sorted(pending_partitions)
        state = {
            "version": self._version,
            "runs": self._runs,
            "unsettled": self._unsettled,
        }
        self._folder.publish(f"{self._version:010d}.json", json.dumps(state).encode())
