"""Write web pages to WARC archives with payload deduplication, and read archives as a DataFrame.

Tasks stream archives through Arrow's file systems, so a directory may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import itertools
import posixpath
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.tasks import sanitize_text, slice_text_batches
from skyledger.llm.warc_records import (
    BLANK_LINE,
    CorruptArchiveError,
    WarcRecord,
    serialize_record,
    read_records,
)
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)

RECORDS_SCHEMA = (
    "archive string, offset bigint, record_id string, record_type string, url string, page_id bigint, "
    "payload_digest string, payload_bytes bigint, refers_to_record string, refers_to bigint, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES, _BYTES_PER_ROW = 8 * 2**20, 1024
_MAX_READ_TASKS = 100_000


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 128 * 2**20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``pages`` under ``path``, and return the ``archive`` paths with their sizes.

    The payload is ``html`` encoded as UTF-8, or empty if it is null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, rows with the smallest ``page_id`` (one, unless that row is duplicated) become response
    records and the rest become revisit records; null ids sort last. A null or empty ``url`` becomes ``about:blank``.

    Each task attempt writes uniquely named files. Only files from committed attempts are listed in the manifest,
    ``<path>/manifest``, so failed or speculative attempts never produce duplicate or partial records.
    """
    warc_date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = sanitize_text("html").cast("binary").alias("payload")
    page_payloads = pages.select(
        col("page_id").cast("bigint"), sanitize_text("url").alias("url"), payload
    )
    page_payloads = page_payloads.withColumn("digest", sha2("payload", 256))
    digests = materialize(
        page_payloads.select("page_id", "digest", length("payload").alias("bytes"))
    )
    originals = (
        digests.where(col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
    )
    originals = materialize(originals.where("copies > 1").drop("copies"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            _build_page_record(warc_date, **row)
            for batch in slice_text_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_member in gzip_members:
            archive_path = f"{path}/archives/{uuid.uuid4().hex}.warc.gz"
            record_count, bytes_written = _write_archive(
                archive_path,
                itertools.chain([first_member], gzip_members),
                archive_bytes,
            )
            yield pa.record_batch(
                {
                    "archive": [archive_path],
                    "records": [record_count],
                    "bytes": [bytes_written],
                }
            )

    page_payloads = broadcast_or_salted_join(
        page_payloads, originals, ["digest"], "left", keys_from=digests
    )
    page_payloads.mapInArrow(
        write_partition, "archive string, records bigint, bytes bigint"
    ).write.parquet(f"{path}/manifest")
    return pages.sparkSession.read.parquet(f"{path}/manifest")


def find_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``archive`` path of every ``.warc.gz`` file under ``directory``, for crawls without a manifest."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.selectExpr("path AS archive")


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read each ``archive`` as one ``RECORDS_SCHEMA`` row per record. Corrupt archives raise ``CorruptArchiveError``.

    A revisit record has the digest and size of the full payload, but a null ``payload``. Payloads are verified even
    when ``with_payloads`` is false.
    """
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    schema = schema if with_payloads else StructType(schema.fields[:-1])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_path in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for record in _read_archive_records(archive_path):
                rows.append(_record_to_row(archive_path, record))
                buffered_bytes += len(record.block) + _BYTES_PER_ROW
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    num_partitions = min(archives.count(), _MAX_READ_TASKS) or 1
    return (
        archives.select("archive")
        .repartitionByRange(num_partitions, "archive")
        .mapInArrow(read_partition, schema)
    )


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        # Percent-encode the URL so that a line break in it cannot inject a header field.
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    if original in (None, page_id):
        return serialize_record(fields, http_header + BLANK_LINE + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "Refers-To-Page-ID": original,
    }
    return serialize_record(fields | revisit_fields, http_header + BLANK_LINE)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{digest}').urn}>"


def _write_archive(
    archive_path: str, gzip_members: Iterator[bytes], target_bytes: int
) -> tuple[int, int]:
    """Write gzip members until ``target_bytes`` is reached, and return the record count and bytes written.

    The file is written under a temporary name and renamed once it is complete.
    """
    filesystem, fs_path = _resolve_path(archive_path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    record_count = bytes_written = 0
    with filesystem.open_output_stream(
        f"{fs_path}.open", compression=None, buffer_size=2**20
    ) as stream:
        for member in gzip_members:
            record_count, bytes_written = (
                record_count + 1,
                bytes_written + stream.write(member),
            )
            if bytes_written >= target_bytes:
                break
    filesystem.move(f"{fs_path}.open", fs_path)
    return record_count, bytes_written


def _read_archive_records(archive_path: str) -> Iterator[WarcRecord]:
    filesystem, fs_path = _resolve_path(archive_path)
    with filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=2**20
    ) as stream:
        try:
            yield from read_records(stream)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{archive_path}: {error}") from error


def _record_to_row(archive_path: str, record: WarcRecord) -> dict[str, Any]:
    fields, (http_fields, payload) = record.fields, record.http_message()
    is_revisit = fields.get("warc-type") == "revisit"
    return {
        "archive": archive_path,
        "offset": record.offset,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_int(http_fields.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload": None if is_revisit else payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Spark paths are unescaped, but Arrow expects URIs to be percent-encoded."""
    return FileSystem.from_uri(
        quote(path, safe="/:@") if ":/" in path else posixpath.abspath(path)
    )
