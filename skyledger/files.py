"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import date
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A lock that has not been renewed for this long is treated as stale, left behind by a crashed process.
LOCK_SECONDS = 120


class LockHeldError(RuntimeError):
    """Raised when another job holds the write lock on the same tables."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same file system. ``target`` must not already exist."""
    file_system, hadoop_path = _resolve_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_metadata(spark: SparkSession, path: str, **entries: Any) -> None:
    """Write ``entries`` to a small JSON metadata file, serializing dates in ISO format."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(entries, default=date.isoformat).encode())


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON metadata file. Return an empty dict if it is missing or was truncated by a crash mid-write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    with closing(file_system.open(hadoop_path)) as stream:
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return {}


@contextmanager
def sole_writer(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold ``<folder>.lock`` or raise ``LockHeldError``. A heartbeat renews the lock, which expires after a crash."""
    lock_path = f"{folder}.lock"
    stop_event = threading.Event()
    file_system, hadoop_path = _resolve_path(spark, lock_path)
    if not file_system.createNewFile(hadoop_path):
        if (
            time.time()
            - file_system.getFileStatus(hadoop_path).getModificationTime() / 1000
            < LOCK_SECONDS
        ):
            raise LockHeldError(f"Another job is writing {folder}.")
        write_metadata(spark, lock_path)

    def renew_lock() -> None:
        while not stop_event.wait(LOCK_SECONDS / 4):
            write_metadata(spark, lock_path)

    heartbeat_thread = threading.Thread(target=renew_lock, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        file_system.delete(hadoop_path, False)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
