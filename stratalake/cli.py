"""Load a lake, maintain it, and run SQL or any of the library's queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stratalake import plans, streaming
from stratalake.functions.times import TrailingWindow
from stratalake.plans.indicators.job import run_indicator_job
from stratalake.plans.indicators.quarantine import release_quarantine
from stratalake.plans.ingest.extraction import extract_inputs
from stratalake.plans.quakes.cleansing import Cleansing
from stratalake.plans.quakes.job import run_quake_job
from stratalake.plans.quakes.reconciliation import reconcile_lake
from stratalake.plans.warehouse.backfill import backfill_lake
from stratalake.plans.warehouse.compaction import TARGET_FILE_BYTES, compact
from stratalake.plans.warehouse.registration import register_lake
from stratalake.session import build_session
from stratalake.sources.archive import import_archive, read_snapshot_files
from stratalake.sources.bronze import land_responses
from stratalake.sources.lake import Lake
from stratalake.sources.schemas import RESPONSES_SCHEMA
from stratalake.sources.tables import to_ddl

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the library's ``(spark, data_dir) -> DataFrame`` query functions, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stratalake").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def _quakes(spark: SparkSession, options: argparse.Namespace) -> None:
    mart = run_quake_job(
        Lake(spark, options.root),
        _read_responses(spark, options),
        TrailingWindow(options.as_of, options.days),
        options.run_date,
        options.min_magnitude,
        options.event_type,
    )
    print(f"Published {mart.read().count()} rows to {mart.path}")


def _indicators(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(spark, options.root)
    responses_df = _read_responses(spark, options)
    mart = run_indicator_job(
        lake, responses_df, options.run_date, options.keep_absent_metrics
    )
    print(f"Published {mart.read().count()} rows to {mart.path}")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(spark, options.root)
    responses_df = _read_responses(spark, options)
    if responses_df is not None:
        land_responses(lake, responses_df)
    cleansing_config = Cleansing(options.min_magnitude, options.event_type)
    backfill_lake(lake, options.runs_per_step, options.retry_delay, cleansing_config)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    import_archive(Lake(spark, options.root), options.archive, options.run_date)


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    print(f"Released {release_quarantine(Lake(spark, options.root)).count()} records")


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    window = TrailingWindow(options.as_of, options.days)
    cleansing_config = Cleansing(options.min_magnitude, options.event_type)
    reconciliation_df = reconcile_lake(
        Lake(spark, options.root), window, cleansing_config
    )
    _output_result(reconciliation_df.filter("NOT in_balance").orderBy("dt"), options)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    compact(
        Lake(spark, options.root).fact_earthquake,
        "time",
        options.file_bytes,
        options.day,
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    extract_inputs(Lake(spark, options.root), options.data_dir)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_lake(Lake(spark, options.root), options.database)
    spark.catalog.setCurrentDatabase(options.database)
    _output_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(discover_queries()[options.name](spark, options.data_dir), options)


def _read_responses(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    if options.responses:
        return spark.read.schema(to_ddl(RESPONSES_SCHEMA)).parquet(options.responses)
    if not options.snapshots:
        return None
    snapshot_dfs = (
        read_snapshot_files(spark, path, dataset) for dataset, path in options.snapshots
    )
    return reduce(DataFrame.unionByName, snapshot_dfs)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    lake_args = argparse.ArgumentParser(add_help=False)
    lake_args.add_argument("root", help="the folder of the lake")

    source_args = argparse.ArgumentParser(add_help=False, parents=[lake_args])
    source_group = source_args.add_mutually_exclusive_group()
    source_group.add_argument(
        "--responses", metavar="PATH", help="a Parquet table of source responses"
    )
    source_group.add_argument(
        "--snapshots",
        nargs=2,
        action="append",
        metavar=("DATASET", "PATH"),
        help="a folder of JSON files with the run date in their names; repeatable",
    )

    load_args = argparse.ArgumentParser(add_help=False, parents=[source_args])
    load_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        action="append",
        help="repeatable; default: the runs that are new or have changed",
    )

    window_args = argparse.ArgumentParser(add_help=False)
    now = datetime.now(UTC).isoformat()
    window_args.add_argument(
        "--as-of", type=_utc_time, default=now, help="UTC; default: now"
    )
    window_args.add_argument(
        "--days", type=int, default=30, help="length of the mart's window"
    )

    cleansing_args = argparse.ArgumentParser(add_help=False)
    cleansing_args.add_argument("--min-magnitude", type=float, help="default: keep all")
    cleansing_args.add_argument(
        "--event-type", action="append", help="repeatable; default: keep all"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", metavar="PATH", help="write Parquet to this new folder"
    )
    output_args.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="stratalake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "quakes",
        _quakes,
        "load events and publish their mart",
        load_args,
        window_args,
        cleansing_args,
    )

    indicators_parser = add_command(
        "indicators", _indicators, "load indicators and publish their mart", load_args
    )
    indicators_parser.add_argument(
        "--keep-absent-metrics", action="store_true", help="keep all columns"
    )

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "load all due runs, in steps",
        source_args,
        cleansing_args,
    )
    backfill_parser.add_argument(
        "--runs-per-step", type=int, default=30, help="runs loaded in one pass"
    )
    backfill_parser.add_argument(
        "--retry-delay", type=float, default=120, metavar="SECONDS"
    )

    import_parser = add_command(
        "import", _import, "land an archive of dated JSON files", lake_args
    )
    import_parser.add_argument(
        "archive", help="a folder, with one like feed_id=7 for each feed"
    )
    import_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        action="append",
        help="repeatable; default: all",
    )

    add_command(
        "release",
        _release,
        "load quarantined records whose codes came later",
        lake_args,
    )
    reconcile_parents = (lake_args, window_args, cleansing_args, output_args)
    add_command(
        "reconcile",
        _reconcile,
        "list the event days that differ from bronze",
        *reconcile_parents,
    )

    compact_parser = add_command(
        "compact", _compact, "compact the daily event facts", lake_args
    )
    compact_parser.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target file size"
    )
    compact_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="repeatable; default: all",
    )

    extract_parser = add_command(
        "extract", _extract, "write the lake as input tables for queries", lake_args
    )
    extract_parser.add_argument("data_dir", help="a new folder")

    sql_parser = add_command(
        "sql", _sql, "run SQL on the lake's tables", lake_args, output_args
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--database", default="stratalake", help="where to register the tables"
    )

    query_parser = add_command(
        "query", _query, "run a query on a folder of input tables", output_args
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("data_dir")

    add_command("queries", None, "list the queries")
    return parser
