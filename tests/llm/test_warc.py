"""Tests for WARC round trips and corruption detection. The corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from skyledger.llm import queries
from skyledger.llm.warc import find_archives, read_archives, write_archives
from skyledger.llm.warc_records import (
    CorruptArchiveError,
    serialize_record,
    read_records,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, stored_rows, table

FIELDS = {"WARC-Type": "resource"}
RECORD = serialize_record(FIELDS, b"hello")


def modify_record(old, new):
    return gzip.compress(gzip.decompress(RECORD).replace(old, new))


def test_archived_pages_reports_response_and_revisit_records(spark, corpus_dir):
    pages = [
        (page_id, (html or "").encode())
        for page_id, _, html in stored_rows(corpus_dir, "pages")
    ]
    expected = []
    for page_id, payload in pages:
        first_id = min(
            other_id
            for other_id, other_payload in pages
            if other_payload == payload and other_id is not None
        )
        stored_as = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *stored_as)
        )
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)


def test_payloads_round_trip_across_archives_ignoring_orphan_files(spark, tmp_path):
    rng = random.Random(16)
    output_dir = tmp_path / "a crawl 100%"
    bodies = [f"{generate_text(rng, 300)}\r\n\r\nWARC/1.1\r\n" for _ in range(40)]
    pages = [
        (page_id, f"https://example.org/{page_id}", bodies[page_id % 40])
        for page_id in range(90)
    ]
    archives_df = write_archives(
        table(spark, "pages", pages), str(output_dir), archive_bytes=4_000
    )
    discovered_df = find_archives(spark, str(output_dir))
    assert_same_rows(
        read_archives(discovered_df).drop("archive"),
        read_archives(archives_df).drop("archive"),
    )
    (output_dir / "archives" / "from-a-lost-task.warc.gz").write_bytes(RECORD[:-3])

    records = read_archives(archives_df).collect()
    payloads = {record.record_id: record.payload for record in records}
    actual = [
        (row.page_id, row.url, payloads[row.refers_to_record or row.record_id].decode())
        for row in records
    ]
    assert archives_df.count() > 6 and sorted(actual) == pages
    for record in records:
        decompressed = gzip.decompress(
            Path(record.archive).read_bytes()[record.offset :]
        )
        assert decompressed.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )


def test_reads_consecutive_records_larger_and_smaller_than_read_buffer():
    blocks = [
        b"",
        random.Random(17).randbytes(200_000),
        b"\r\n\r\n",
        bytes(3_000_000),
        b"x",
    ]
    stream = io.BytesIO(b"".join(serialize_record(FIELDS, block) for block in blocks))
    assert [record.block for record in read_records(stream)] == blocks


def test_accepts_base32_digest_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    (record,) = read_records(
        io.BytesIO(
            serialize_record({"WARC-Payload-Digest": f"sha1:{digest}"}, b"hello")
        )
    )
    assert record.http_message() == ({}, b"hello")


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (RECORD[:-5], "ends inside"),
        (RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"no gzip at all", "incorrect header"),
        (modify_record(b"hello", b"jello"), "does not match its digest"),
        (modify_record(b"Length: 5", b"Length: 4"), "does not end after 4"),
        (modify_record(b"Length: 5", b"Length: 6"), "does not end after 6"),
        (modify_record(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (
            serialize_record({"WARC-Payload-Digest": "sha256:00"}, b"hello"),
            "does not match its digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corruption_error_includes_byte_offset(damaged, message):
    with pytest.raises(CorruptArchiveError, match=f"byte {len(RECORD)} .*{message}"):
        list(read_records(io.BytesIO(RECORD + damaged)))


def test_job_error_includes_corrupt_file_name(spark, tmp_path):
    (tmp_path / "torn.warc.gz").write_bytes(RECORD[:-5])
    with pytest.raises(PythonException, match="torn.warc.gz"):
        read_archives(find_archives(spark, str(tmp_path))).collect()
