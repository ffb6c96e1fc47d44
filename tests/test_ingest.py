"""Tests for adding document metadata, batch loading and retries. Response bodies and failures are synthetic."""

import json
from datetime import timedelta

import pytest

from skyledger.ingest import retries
from skyledger.ingest.batches import BATCH_LOG, INVALID_DOCUMENTS, load_batches
from skyledger.ingest.landed import (
    REJECTED_RESPONSES,
    ingest_responses,
    write_documents,
)
from skyledger.ingest.queries import extract_documents
from skyledger.sources.tables import read_table
from skyledger.warehouse.catalog import Table
from skyledger.warehouse.raw import RAW_WEATHER, import_history, raw_table
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import START_TIME, time_at, document, reading, response, table


def test_extract_documents_adds_metadata_to_response_body(spark, awkward_dir):
    responses = {
        row.arrival_seq: row
        for row in read_table(spark, awkward_dir, "api_responses").collect()
    }
    for row in extract_documents(spark, awkward_dir).collect():
        source_row = responses[row.arrival_seq]
        timestamps = dict.fromkeys(
            ("api_call_timestamp", "ingestion_timestamp"),
            source_row.called_at.isoformat(),
        )
        metadata = {
            "city_name": source_row.city_name,
            **timestamps,
            "status_code": source_row.status_code,
        }
        assert json.loads(row.document_json) == json.loads(source_row.body) | {
            "_metadata": metadata
        }
        assert row.document_json.count('"_metadata"') == 1


def test_extraction_succeeds_when_every_call_failed(spark, tmp_path):
    responses_df = table(
        spark, "api_responses", [response(1, "Ash", START_TIME, status=500)]
    )
    assert write_documents(responses_df, str(tmp_path / "documents")).count() == 0


def test_ingest_keeps_first_valid_response_and_logs_rejections_once(spark, warehouse):
    import_history(
        warehouse, table(spark, "raw_weather", [reading(70, "Ash", START_TIME)])
    )
    responses = [
        response(1, "Ash", START_TIME),
        response(2, "Elm", START_TIME, status=503),
        response(4, "Elm", START_TIME, '{"n":4}'),
        response(3, "Elm", START_TIME, '{"n":3}'),
        response(3, "Elm", START_TIME, '{"n":3}'),
        response(5, "x" * 101, START_TIME),
    ]
    for _ in range(2):
        ingest_responses(warehouse, table(spark, "api_responses", responses))
        (inserted,) = raw_table(warehouse).read().filter("id <> 70").collect()
        assert (
            inserted.id,
            inserted.city_name,
            json.loads(inserted.api_response)["n"],
        ) == (71, "Elm", 3)
        rejected_df = (
            warehouse.table(REJECTED_RESPONSES).read().select("arrival_seq", "reason")
        )
        assert_same_rows(rejected_df, [(2, "http"), (5, "name_too_long")])


def make_document_queue(spark):
    """Build a queue of 40 documents whose batch ids decrease as their sequence numbers increase."""
    return table(
        spark,
        "load_documents",
        [document(seq, -(seq // 4), "Ash", time_at(hours=seq)) for seq in range(40)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_ids_increment_from_existing_max_in_insertion_order(spark, warehouse):
    import_history(
        warehouse, table(spark, "raw_weather", [reading(2**40, "Elm", None)])
    )
    ids = [
        row.id
        for row in load_batches(warehouse, make_document_queue(spark))
        .inserted.sort("batch_id", "document_seq")
        .collect()
    ]
    assert ids == list(range(2**40 + 1, 2**40 + 41))


def test_reload_inserts_nothing_and_logs_every_batch(spark, warehouse):
    rows = [
        document(1, 1, "Ash", START_TIME),
        document(2, 2, "Elm", START_TIME),
        document(3, 2, "Fir", "2024-02-30T00:00:00"),
    ]
    for _ in range(2):
        load_batches(warehouse, table(spark, "load_documents", rows))
    assert_same_rows(
        raw_table(warehouse).read().select("id", "city_name"), [(1, "Ash")]
    )
    assert_same_rows(
        warehouse.table(BATCH_LOG).read().drop("loaded_at"),
        [
            (1, "loaded", 1, 0, 1, 0),
            (1, "loaded", 1, 0, 0, 1),
            *[(2, "refused", 2, 1, 0, 0)] * 2,
        ],
    )
    assert_same_rows(
        warehouse.table(INVALID_DOCUMENTS).read().drop("loaded_at"),
        [(3, 2, "no_api_call_timestamp")] * 2,
    )


def test_empty_queue_writes_nothing(spark, warehouse):
    load_batches(warehouse, table(spark, "load_documents", []))
    assert raw_table(warehouse).read().inputFiles() == []


def test_retry_completes_partial_load(spark, warehouse, monkeypatch):
    original_append = Table.append
    rows_before_failure = []

    def flaky_append(self, rows):
        if self.spec is not RAW_WEATHER or rows_before_failure:
            return original_append(self, rows)
        original_append(self, rows.filter("id IN (3, 17, 40)"))
        rows_before_failure.extend(collect_rows(self.read()))
        raise OSError("Disk gone")

    monkeypatch.setattr(Table, "append", flaky_append)
    retries.with_retries(
        warehouse,
        "load",
        lambda: load_batches(warehouse, make_document_queue(spark)),
        delay=timedelta(0),
    )

    stored_df = raw_table(warehouse).read()
    assert_same_rows(
        stored_df.select("api_response"),
        make_document_queue(spark).select("document_json"),
    )
    assert stored_df.select("id").distinct().count() == 40
    assert len(rows_before_failure) == 3 and set(rows_before_failure) <= set(
        collect_rows(stored_df)
    )
    attempts_df = warehouse.table(retries.FAILED_ATTEMPTS).read().drop("failed_at")
    assert_same_rows(attempts_df, [("load", 1, "OSError: Disk gone")])


def test_step_is_retried_three_times_with_five_minute_delay(warehouse, monkeypatch):
    delays = []
    monkeypatch.setattr(retries, "sleep", delays.append)
    with pytest.raises(ZeroDivisionError):
        retries.with_retries(warehouse, "load", lambda: 1 / 0)
    assert delays == [300] * 3
    assert_same_rows(
        warehouse.table(retries.FAILED_ATTEMPTS).read().select("attempt"),
        [(1,), (2,), (3,), (4,)],
    )
