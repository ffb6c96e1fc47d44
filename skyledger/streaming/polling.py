"""Hourly polling of the weather API for all cities on the poll list."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.files import path_exists
from skyledger.functions.times import utc_now
from skyledger.ingest.retries import RETRY_DELAY
from skyledger.monitoring.coverage import get_active_city_names
from skyledger.operators.ordered import number_rows
from skyledger.session import scratch_folder
from skyledger.sources.http import WeatherService, fetch

log = logging.getLogger(__name__)

# A poll's sequence offset is its start time in epoch seconds times this value, so polls never share a number.
_CALLS_PER_POLL = 10**9


def poll_once(
    poll_list: DataFrame,
    service: WeatherService,
    landing: str,
    now: datetime | None = None,
) -> str:
    """Poll every city that is active at the start of the current hour and land all results, including failures.

    Returns the hour's directory under ``landing``. An hour that has already landed is skipped, so a
    restart uses no API quota.
    """
    now = now or utc_now()
    hour = now.replace(minute=0, second=0, microsecond=0)
    return land_poll(
        get_active_city_names(poll_list, hour), service, landing, hour, now
    )


def land_poll(
    city_names: DataFrame,
    service: WeatherService,
    landing: str,
    hour: datetime,
    now: datetime,
) -> str:
    """Call the API once per row of ``city_names`` unless ``hour`` has already landed, and return its directory."""
    output_path = f"{landing}/{hour:%Y-%m-%d/%H}"
    if path_exists(city_names.sparkSession, f"{output_path}/_SUCCESS"):
        log.info("The hour %s has been polled already", hour)
        return output_path
    seq_offset = int(now.replace(tzinfo=UTC).timestamp()) * _CALLS_PER_POLL
    requests = number_rows(
        city_names, city_names.columns, "arrival_seq", after=seq_offset
    ).rows
    fetch(requests, service).write.parquet(output_path, mode="append")
    return output_path


def start_polling(
    spark: SparkSession,
    read_poll_list: Callable[[], DataFrame],
    service: WeatherService,
    landing: str,
    interval: timedelta = RETRY_DELAY,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Start a query that polls immediately and then hourly until stopped, reloading the poll list each time.

    The query checks every ``interval`` whether the current hour has landed, so a failed poll is logged and retried
    on the next trigger. The API only serves current weather, so missed hours are not backfilled.
    """

    def poll(_batch: DataFrame, _batch_id: int) -> None:
        try:
            poll_once(read_poll_list(), service, landing, clock())
        except Exception:
            log.exception("The poll failed, and is tried again in %s", interval)

    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .writeStream.option("checkpointLocation", scratch_folder(spark))
        .trigger(processingTime=f"{interval.total_seconds()} seconds")
        .foreachBatch(poll)
        .start()
    )
