"""Hourly polling and ingestion, with retries on failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from skyledger.functions.times import timestamp_literal
from skyledger.ingest.landed import ingest_responses
from skyledger.ingest.retries import RETRIES, RETRY_DELAY, Clock, with_retries
from skyledger.session import create_small_dataframe
from skyledger.sources.http import WeatherService
from skyledger.sources.tables import read_landed, read_table
from skyledger.streaming.polling import land_poll
from skyledger.warehouse.catalog import TableSpec, Warehouse, distinct_dates
from skyledger.warehouse.raw import NATURAL_KEY, raw_history

log = logging.getLogger(__name__)

POLL_LOG = TableSpec(
    "raw",
    "poll_log",
    "poll_hour timestamp_ntz, attempts int, called_at timestamp_ntz, folder string, loaded boolean",
)


class Poll(NamedTuple):
    """A row of ``POLL_LOG``. ``called_at`` and ``folder`` come from the successful attempt, if any."""

    hour: datetime
    attempts: int
    called_at: datetime | None
    folder: str | None
    loaded: bool


def run_hourly_polls(
    warehouse: Warehouse,
    read_poll_list: Callable[[], DataFrame],
    service_factory: Callable[[], WeatherService],
    landing: str,
    hours: Iterable[datetime],
    retries: int = RETRIES,
    delay: timedelta = RETRY_DELAY,
    clock: Clock = Clock(),
) -> list[Poll]:
    """At the top of each of ``hours``, call the API once per active entry, land the responses and load the valid ones.

    Every attempt calls ``service_factory`` again, so a previously missing API key is picked up. An attempt that fails
    as a whole is recorded and retried; an individual failed call is landed as a result and not retried. The load is
    retried separately, without repeating any API calls. An hour that exhausts its retries is logged and skipped.
    """
    run_with_retries = partial(
        with_retries, warehouse, retries=retries, delay=delay, clock=clock
    )

    def run_poll(hour: datetime) -> Poll:
        attempt_times, folder, loaded = [], None, False

        def fetch() -> str:
            attempt_times.append(clock.now())
            return land_poll(
                _active_entries_at(read_poll_list(), hour),
                service_factory(),
                landing,
                hour,
                attempt_times[-1],
            )

        clock.wait(max(hour - clock.now(), timedelta(0)))
        try:
            folder = run_with_retries(f"fetch {hour}", fetch)
            run_with_retries(
                f"load {hour}",
                lambda: ingest_responses(
                    warehouse, read_landed(warehouse.spark, folder)
                ),
            )
            loaded = True
        except Exception as error:
            log.error("Gave up the hour %s: %s", hour, error)
        poll = Poll(
            hour,
            len(attempt_times),
            attempt_times[-1] if folder else None,
            folder,
            loaded,
        )
        warehouse.table(POLL_LOG).append(
            create_small_dataframe(warehouse.spark, [poll], POLL_LOG.schema)
        )
        return poll

    return [run_poll(hour) for hour in hours]


def poll_outcomes(
    warehouse: Warehouse, poll_list: DataFrame, polls: Sequence[Poll]
) -> DataFrame:
    """Count landed ``responses`` and the resulting raw rows per poll and active city. ``polls`` must not be empty."""

    def summarize_poll(poll: Poll) -> DataFrame:
        counts = _active_entries_at(poll_list, poll.hour).selectExpr(
            "city_name", "0 AS responses", "0 AS stored_rows"
        )
        if poll.folder:
            landed = read_table(
                warehouse.spark, {"api_responses": poll.folder}, "api_responses"
            )
            call_keys = (
                landed.select("city_name", "called_at").distinct().toDF(*NATURAL_KEY)
            )
            stored = (
                raw_history(warehouse)
                .read_days(distinct_dates(landed, "called_at"))
                .join(call_keys, NATURAL_KEY, "semi")
            )
            counts = counts.union(landed.selectExpr("city_name", "1", "0")).union(
                stored.selectExpr("city_name", "0", "1")
            )
        totals = counts.groupBy("city_name").agg(
            *[F.sum(name).alias(name) for name in ("responses", "stored_rows")]
        )
        return totals.select(
            timestamp_literal(poll.hour).alias("poll_hour"),
            "city_name",
            lit(poll.attempts).alias("attempts"),
            (
                timestamp_literal(poll.called_at)
                if poll.called_at
                else lit(None).cast("timestamp_ntz")
            ).alias("called_at"),
            "responses",
            "stored_rows",
        )

    return reduce(DataFrame.union, map(summarize_poll, polls))


def _active_entries_at(poll_list: DataFrame, hour: datetime) -> DataFrame:
    not_expired = isnull("listed_until") | (
        col("listed_until") > timestamp_literal(hour)
    )
    return poll_list.filter(
        (col("listed_from") <= timestamp_literal(hour)) & not_expired
    ).select("request_id", "city_name")
