"""Data quality checks to run on source responses before loading any table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import getitem, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.documents import (
    EVENT_DATASET,
    parse_document_header,
    parse_document_records,
    record_count,
)
from stratalake.operators.dedupe import last_per_key
from stratalake.runtime import materialize
from stratalake.sources.bronze import (
    DOCUMENT_KEY,
    FETCH_ORDER,
    has_failed,
    is_valid_response,
)
from stratalake.sources.inputs import read_input
from stratalake.sources.lake import Lake
from stratalake.sources.schemas import CATALOG_DATASET

# Fields required by the downstream loads.
EVENT_FIELDS = (
    "properties.mag",
    "properties.place",
    "properties.time",
    "geometry.coordinates",
)
CATALOG_FIELDS = ("id", "name")
OBSERVATION_FIELDS = ("country.id", "indicator.id", "date", "value")

# All required fields. Any non-null JSON value parses as a string, so only presence is checked.
FIELD_PRESENCE_SCHEMA = (
    "struct<properties:struct<mag:string, place:string, time:string>,"
    " geometry:struct<coordinates:string>, id:string, name:string,"
    " country:struct<id:string>, indicator:struct<id:string>, date:string, value:string>"
)

FEED_KEY = ("dataset", "run_date", "feed_id")
PAGES_PER_CHUNK = 4096


def validate_documents(documents: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the ``records`` and ``incomplete_records`` counts to each document.

    The verdict is 'no_records' if the record array is absent, 'empty' if it is empty,
    'field_missing' if every record lacks the same required field (likely schema drift), else 'ok'.
    """
    dataset = F.col("dataset")
    parsed = F.col("_parsed")
    missing_stats = (
        F.when(dataset == EVENT_DATASET, _gaps(parsed, EVENT_FIELDS))
        .when(dataset == CATALOG_DATASET, _gaps(parsed, CATALOG_FIELDS))
        .otherwise(_gaps(parsed, OBSERVATION_FIELDS))
    )
    verdict = (
        F.when(F.col("records").isNull(), "no_records")
        .when(F.col("records") == 0, "empty")
        .when(F.col("_gaps.everywhere"), "field_missing")
        .otherwise("ok")
    )
    return (
        documents.withColumn("_parsed", parse_document_records(FIELD_PRESENCE_SCHEMA))
        .withColumns(
            {"records": F.array_size(parsed).cast("bigint"), "_gaps": missing_stats}
        )
        .withColumns(
            {"verdict": verdict, "incomplete_records": F.col("_gaps.incomplete")}
        )
        .drop("_parsed", "_gaps")
    )


def _gaps(records: Column, required_fields: Sequence[str]) -> Column:
    def make_null_check(field: str):
        return lambda record: reduce(getitem, field.split("."), record).isNull()

    checks = [make_null_check(field) for field in required_fields]
    incomplete = F.filter(
        records, lambda record: reduce(or_, (check(record) for check in checks))
    )
    return F.struct(
        F.array_size(incomplete).cast("bigint").alias("incomplete"),
        reduce(or_, (F.forall(records, check) for check in checks)).alias("everywhere"),
    )


def validate_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Validate the documents that ``responses`` would land and quarantine the invalid ones."""
    is_invalid = F.col("verdict").isin("no_records", "field_missing")
    validated = validate_documents(responses.filter(is_valid_response()))
    # Validate before deduplicating so that only the bodies of invalid documents are shuffled.
    validated = validated.withColumn("body", F.when(is_invalid, F.col("body")))
    results = materialize(last_per_key(validated, DOCUMENT_KEY, FETCH_ORDER))
    lake.quarantine(
        "invalid_documents", results.filter(is_invalid), "dataset", "run_date"
    )
    return results.select(*DOCUMENT_KEY, "verdict", "records", "incomplete_records")


def check_page_completeness(responses: DataFrame) -> DataFrame:
    """Compare received and declared counts per dataset, run and feed, and list pages to refetch."""
    page_summary = F.struct(
        *FETCH_ORDER,
        record_count().alias("records"),
        parse_document_header().alias("header"),
    )
    summaries = responses.withColumn(
        "contents", F.when(is_valid_response(), page_summary)
    )
    pages = materialize(
        summaries.groupBy(*DOCUMENT_KEY).agg(
            F.count("*").alias("responses"),
            F.count_if(has_failed()).alias("failures"),
            F.max("contents").alias("landed"),
        )
    )
    is_usable = F.col("landed.records").isNotNull()
    feeds = pages.groupBy(*FEED_KEY).agg(
        F.sum("responses").alias("responses"),
        F.sum("failures").alias("failures"),
        F.count_if(is_usable).alias("usable_pages"),
        F.coalesce(F.sum("landed.records"), F.lit(0)).alias("records"),
        F.max(F.when(is_usable, F.col("landed.header.pages"))).alias("declared_pages"),
        F.max(F.when(is_usable, F.col("landed.header.total"))).alias(
            "declared_records"
        ),
    )
    empty_if_declared = F.when(
        F.col("declared_pages").isNotNull(), F.array().cast("array<int>")
    )
    is_complete = F.expr("array_size(missing_pages) = 0 AND records = declared_records")
    return (
        feeds.join(
            _find_missing_pages(feeds, pages.filter(is_usable)), list(FEED_KEY), "left"
        )
        .withColumn("missing_pages", F.coalesce("missing_pages", empty_if_declared))
        .withColumn("complete", is_complete.eqNullSafe(True))
    )


def _find_missing_pages(feeds: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """Return each feed's declared pages that are absent from ``usable_pages``.

    Pages are compared in chunks, so only a large feed's missing pages are collected into one row.
    """
    last_page = F.col("declared_pages").cast("int")
    chunk_starts = F.sequence(F.lit(1), last_page, F.lit(PAGES_PER_CHUNK))
    expected = feeds.filter(last_page >= 1).withColumn(
        "chunk_start", F.explode(chunk_starts)
    )
    chunk_start = F.col("page") - F.pmod(F.col("page") - 1, F.lit(PAGES_PER_CHUNK))
    received = usable_pages.groupBy(*FEED_KEY, chunk_start.alias("chunk_start")).agg(
        F.collect_list("page").alias("arrived")
    )
    chunk_pages = F.sequence(
        "chunk_start", F.least(F.col("chunk_start") + PAGES_PER_CHUNK - 1, last_page)
    )
    missing = F.coalesce(F.array_except(chunk_pages, "arrived"), chunk_pages)
    return (
        expected.join(received, [*FEED_KEY, "chunk_start"], "left")
        .select(*FEED_KEY, F.explode(missing).alias("page"))
        .groupBy(*FEED_KEY)
        .agg(F.sort_array(F.collect_list("page")).alias("missing_pages"))
    )


def validate_bronze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every landed document has a record array and the required fields."""
    return validate_responses(
        Lake.scratch(spark), read_input(spark, data_dir, "feed_responses")
    )


def page_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all pages were received for each feed and run, and which to refetch."""
    return check_page_completeness(read_input(spark, data_dir, "feed_responses"))
