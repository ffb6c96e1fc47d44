"""Retry helpers for pipeline steps. Steps in this library resume from where the previous attempt stopped."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from time import sleep
from typing import TypeVar

from skyledger.functions.times import utc_now
from skyledger.session import create_small_dataframe
from skyledger.warehouse.catalog import TableSpec, Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

RETRIES = 3
RETRY_DELAY = timedelta(minutes=5)

FAILED_ATTEMPTS = TableSpec(
    "raw",
    "failed_attempts",
    "step string, attempt int, failed_at timestamp_ntz, error string",
)


class Clock:
    """System clock in UTC. Subclass it to inject a different time source."""

    def now(self) -> datetime:
        return utc_now()

    def wait(self, duration: timedelta) -> None:
        sleep(duration.total_seconds())


def with_retries(
    warehouse: Warehouse,
    step: str,
    action: Callable[[], Result],
    retries: int = RETRIES,
    delay: timedelta = RETRY_DELAY,
    clock: Clock = Clock(),
) -> Result:
    """Call ``action``, retrying up to ``retries`` times. Record each failure and re-raise once retries are exhausted."""
    return retry(
        step,
        action,
        retries,
        delay,
        partial(_record_failure, warehouse, step, clock),
        clock,
    )


def retry(
    step: str,
    action: Callable[[], Result],
    retries: int = RETRIES,
    delay: timedelta = RETRY_DELAY,
    on_failure: Callable[[int, Exception], None] = lambda attempt, error: None,
    clock: Clock = Clock(),
) -> Result:
    """Retry like ``with_retries``, but without a warehouse. Failures are logged and passed to ``on_failure``."""
    for attempt in itertools.count(1):
        try:
            return action()
        except Exception as error:
            log.warning("Attempt %d of %s failed: %s", attempt, step, error)
            on_failure(attempt, error)
            if attempt > retries:
                raise
        clock.wait(delay)


def _record_failure(
    warehouse: Warehouse, step: str, clock: Clock, attempt: int, error: Exception
) -> None:
    """Record a failed attempt, best effort: the same fault may break this write, which must not abort the retries."""
    row = (step, attempt, clock.now(), f"{type(error).__name__}: {error}")
    try:
        warehouse.create_namespaces()
        warehouse.table(FAILED_ATTEMPTS).append(
            create_small_dataframe(warehouse.spark, [row], FAILED_ATTEMPTS.schema)
        )
    except Exception:
        log.exception("Could not record the failed attempt")
