"""Tests for bronze ingestion, snapshot selection and record export."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stratalake import cli
from stratalake.plans.ingest import landing, raw_records, validation
from stratalake.sources import archive, bronze, records
from stratalake.streaming.replay import Replay
from tests.builders import (
    RUN_DATE,
    list_data_files,
    make_response_body,
    feature,
    response,
    responses,
)
from tests.comparison import assert_rows

PREVIOUS_RUN_DATE = date(2024, 1, 30)


def test_rerun_replaces_only_matching_documents(spark, lake):
    initial_df = responses(
        spark,
        [
            response("gdp", "1"),
            response("gdp", "[\r\n2 ]", page=2),
            response("gdp", "3", PREVIOUS_RUN_DATE),
        ],
    )
    # The truncated body is synthetic test data.
    rerun = [response("gdp", "4", hour=5), response("gdp", "[5", page=2, hour=5)]
    files = []
    for batch_df in (
        initial_df,
        *[responses(spark, rerun, first_id=10)] * 2,
        initial_df,
    ):
        bronze.land_responses(lake, batch_df)
        files.append(list_data_files(lake.root))
    assert len(files[0] & files[1]) == 1 and files[1] == files[2] == files[3]
    landed_df = lake.documents.read().select("run_date", "page", "body")
    assert_rows(
        landed_df,
        [(RUN_DATE, 1, "4"), (RUN_DATE, 2, "[\r\n2 ]"), (PREVIOUS_RUN_DATE, 1, "3")],
    )
    assert_rows(
        lake.rejected_responses.read().select("response_id", "outcome"),
        [(11, "malformed")],
    )


def test_fetch_timestamps_keep_microsecond_precision(spark, lake):
    for body, microsecond, response_id in (("1", 2, 1), ("2", 1, 2)):
        response_row = {
            **response("gdp", body),
            "fetched_at": datetime(2024, 1, 31, 0, 0, 0, microsecond),
        }
        bronze.land_responses(lake, responses(spark, [response_row], response_id))
    assert_rows(lake.documents.read().select("body"), [("1",)])


def test_select_snapshot_returns_latest_or_requested_run_date(spark, lake):
    assert bronze.select_snapshot(lake, "gdp").isEmpty()
    bronze.land_responses(
        lake,
        responses(
            spark, [response("gdp", "1", PREVIOUS_RUN_DATE), response("gdp", "2")]
        ),
    )
    assert_rows(bronze.select_snapshot(lake, "gdp").select("body"), [("2",)])
    assert_rows(
        bronze.select_snapshot(lake, "gdp", PREVIOUS_RUN_DATE).select("body"), [("1",)]
    )
    with pytest.raises(FileNotFoundError, match="2020-01-01"):
        bronze.select_snapshot(lake, "gdp", date(2020, 1, 1))


def test_documents_without_records_are_quarantined(spark, lake):
    bodies = [[feature("a")], [], '{"features": null}']
    responses_df = responses(
        spark, [response("earthquake", body, page=n) for n, body in enumerate(bodies)]
    )
    parsed_df = records.parse_features(
        bronze.get_latest_valid_responses(responses_df),
        records.make_quarantine_handler(lake, "event"),
    )
    assert_rows(parsed_df.select("page", "pos", "id"), [(0, 0, "a")])
    quarantined_df = spark.read.parquet(f"{lake.root}/quarantine/event_documents")
    assert_rows(quarantined_df.select("page", "body"), [(2, bodies[2])])


def test_validation_quarantines_invalid_documents_with_verdict(spark, lake):
    bodies = [
        [{"id": "a", "name": ""}, {"id": "b"}],
        [],
        [{"id": "a", "name": None}],
        "[{}]",
    ]
    response_rows = [
        response("indicator_metadata", body, page=n) for n, body in enumerate(bodies)
    ]
    verdicts_df = validation.validate_responses(lake, responses(spark, response_rows))
    assert_rows(
        verdicts_df.select("verdict", "records", "incomplete_records"),
        [
            ("ok", 2, 1),
            ("empty", 0, 0),
            ("field_missing", 1, 1),
            ("no_records", None, None),
        ],
    )
    quarantined_df = spark.read.parquet(f"{lake.root}/quarantine/invalid_documents")
    assert_rows(
        quarantined_df.select("verdict", "body"),
        [("field_missing", response_rows[2]["body"]), ("no_records", "[{}]")],
    )


def test_detects_missing_pages_across_chunks(spark):
    page_count = 2 * validation.PAGES_PER_CHUNK + 2
    received_pages = {1, 4096, 4097, 8194}
    body = make_response_body("gdp", [], {"pages": page_count, "total": 0})
    responses_df = responses(
        spark, [response("gdp", body, page=page) for page in received_pages]
    )
    audit = validation.check_page_completeness(responses_df).first()
    assert (
        audit.missing_pages == sorted(set(range(1, page_count + 1)) - received_pages)
        and not audit.complete
    )


def test_json_lines_export_round_trips_records(spark, lake):
    source_records = [
        {
            "a": None,
            "A": {"deep": [1, None, {"x": 0.1}], "": {}},
            "text": 'line\n"two" \N{VOLCANO}',
        },
        {
            "big": 12345678901234567890123,
            "tiny": 1e-300,
            "long": 0.30000000000000004,
            "on": True,
        },
        {},
        {},
    ]
    response_rows = [
        response(name, make_response_body(name, source_records, indent=2))
        for name in ("earthquake", "gdp")
    ]
    export_table = raw_records.export_records(
        lake, bronze.get_latest_valid_responses(responses(spark, response_rows))
    )
    exported_rows = (
        export_table.read()
        .orderBy("dataset", "pos")
        .select(F.to_json("record"))
        .collect()
    )
    assert [json.loads(text) for (text,) in exported_rows] == source_records * 2
    lines = [
        line
        for path in list_data_files(export_table.path)
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["record"] for line in lines] == source_records * 2


def test_new_page_is_appended_without_rewriting_existing_files(spark, lake):
    bronze.land_responses(lake, responses(spark, [response("gdp", "1")]))
    files = list_data_files(lake.documents.path)
    both_pages_df = responses(
        spark, [response("gdp", "1"), response("gdp", "2", page=2)]
    )
    bronze.land_responses(lake, both_pages_df.union(both_pages_df))
    assert files < list_data_files(lake.documents.path)
    assert_rows(lake.documents.read().select("body"), [("1",), ("2",)])


def test_25_mb_documents_can_be_landed_read_and_refetched(spark, lake):
    datasets = ("earthquake", "gdp", "indicator_metadata")
    responses_df = responses(
        spark, [response(name, [{"id": "x", "note": "?"}] * 500) for name in datasets]
    )
    padded_body = F.replace("body", F.lit("?"), F.repeat(F.lit("n"), 50_000))
    bronze.land_responses(lake, responses_df.withColumn("body", padded_body))
    assert archive.list_bronze_records(lake).count() == 1500

    sizes = []

    def build_size_writers(_, stream):
        writer = stream.select(F.length("body")).writeStream
        return {
            "sizes": writer.foreachBatch(
                lambda batch_df, _: sizes.extend(batch_df.collect())
            )
        }

    Replay(lake, "documents", lake.documents.read(), ["dataset"], 1, "json").feed(
        build_size_writers
    )
    assert [size > 25_000_000 for (size,) in sizes] == [True] * 3

    refetched = [response(name, [{"id": "y"}], hour=1) for name in datasets]
    bronze.land_responses(lake, responses(spark, refetched, first_id=10))
    assert archive.list_bronze_records(lake).count() == 3


def test_duplicate_json_keys_drop_no_records_regardless_of_session_config(
    spark, lake, configure
):
    configure("spark.sql.variant.allowDuplicateKeys", False)
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    duplicate_key_json = (
        '[{"id": "a", "name": "b", "unit": 1, "unit": "kg"}, {"id": "c"}]'
    )
    bodies = {
        "earthquake": f'{{"features": {duplicate_key_json}}}',
        "gdp": f"[{{}}, {duplicate_key_json}]",
    }
    bodies["indicator_metadata"] = bodies["gdp"]
    responses_df = responses(spark, [response(*body) for body in bodies.items()])
    bronze.land_responses(lake, responses_df)

    assert archive.list_bronze_records(lake).count() == 6
    assert_rows(
        landing.build_landing_report(lake, responses_df).select("records"), [(2,)] * 3
    )
    assert_rows(
        validation.validate_responses(lake, responses_df).select("records"), [(2,)] * 3
    )
    assert_rows(
        validation.check_page_completeness(responses_df).select("usable_pages"),
        [(1,)] * 3,
    )
    assert raw_records.export_records(lake, lake.documents.read()).read().count() == 6
    unit_schema_df = raw_records.infer_record_schemas(lake.documents.read()).filter(
        "path = 'unit'"
    )
    assert_rows(unit_schema_df.select("json_type", "records"), [("string", 1)] * 3)


def test_archive_import_keeps_same_named_files_from_different_feeds(lake, tmp_path):
    # The last two files are deliberately invalid.
    files = {
        f"feed_id=1/earthquake_data_{RUN_DATE}.json": make_response_body(
            "earthquake", [feature("a")], indent=1
        ),
        f"feed-2/earthquake_data_{RUN_DATE}.json": make_response_body(
            "earthquake", [feature("b", mag=5)]
        ),
        f"feed-2/wb_indicator_metadata_data_{RUN_DATE}.json": make_response_body(
            "gdp", [{"id": "c"}]
        ),
        f"feed-2/wb_gdp_data_{PREVIOUS_RUN_DATE}.json": make_response_body(
            "gdp", [{"date": "2020"}]
        ),
        f"feed-2/wb_gdp_data_{RUN_DATE}.json": "[{}]",
        f"feed-2/wb_population_data_{RUN_DATE}.json": "[{}, [",
    }
    for name, body in files.items():
        (tmp_path / "archive" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "archive" / name).write_text(body)
    file_listings = []
    for _ in range(2):
        cli.main(
            [
                "import",
                lake.root,
                str(tmp_path / "archive"),
                "--run-date",
                str(RUN_DATE),
            ]
        )
        file_listings.append(list_data_files(lake.root))
    assert file_listings[0] == file_listings[1]
    assert_rows(
        archive.list_bronze_records(lake).select("feed_id", "dataset", "code", "value"),
        [
            (1, "earthquake", "a", None),
            (2, "earthquake", "b", 5.0),
            (2, "indicator_metadata", "c", None),
        ],
    )
    assert_rows(
        lake.rejected_responses.read().select("outcome"),
        zip(["malformed", "no_records"]),
    )
