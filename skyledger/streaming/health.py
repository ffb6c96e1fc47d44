"""Streaming jobs that monitor feed health: null counts, freshness sessions, and late or missing loads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, min_by, when

from skyledger.functions.times import interval_literal, time_bucket_index, start_of_hour
from skyledger.ingest.responses import accepted
from skyledger.models.staging import HAS_CITY_AND_TIMESTAMP, call_time, build_staging
from skyledger.monitoring.coverage import MAX_AGE
from skyledger.operators.grouping import join_aggregates
from skyledger.session import checkpoint, run_concurrently
from skyledger.streaming.job import StreamJob
from skyledger.warehouse.catalog import Day, TableSpec, Warehouse, is_in_dates
from skyledger.warehouse.rewrite import TableRewrite

_CALL_KEY = ["city_name", "called_at"]

_NULL_COUNTS = {
    "null_city_name": "city_name",
    "null_call_time": "api_call_timestamp",
    "null_temperature": "temperature",
    "null_humidity": "humidity",
}

HOURLY_QUALITY = TableSpec(
    "analytics",
    "hourly_quality",
    """ingestion_hour timestamp_ntz, readings bigint, null_city_name bigint, null_call_time bigint,
       null_temperature bigint, null_humidity bigint, passed boolean""",
)

FEED_SESSIONS = TableSpec(
    "analytics",
    "feed_sessions",
    "city_name string, first_call timestamp_ntz, last_call timestamp_ntz, stale_at timestamp_ntz, readings bigint",
    day=Day("stale_date", "stale_at"),
)

LOAD_CONFIRMATIONS = TableSpec(
    "analytics",
    "load_confirmations",
    "arrival_seq bigint, city_name string, called_at timestamp_ntz, raw_id bigint, status string",
    day=Day("call_date", "called_at"),
)

# Raw rows seen so far, without payloads, kept to match responses that land later. Duplicates are harmless.
LOADED_CALLS = TableSpec(
    "staging",
    "loaded_calls",
    "city_name string, called_at timestamp_ntz, raw_id bigint, ingested_at timestamp_ntz",
    day=Day("call_date", "called_at"),
)


def quality_monitor_job(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Build a job that counts staging not-null failures per ingestion hour. State is one small row per hour."""
    counts = (
        build_staging(raw, ["temperature", "humidity"])
        .groupBy(start_of_hour(col("ingestion_timestamp")).alias("ingestion_hour"))
        .agg(
            count("*").alias("readings"),
            *[
                count_if(col(column).isNull()).alias(name)
                for name, column in _NULL_COUNTS.items()
            ],
        )
        .withColumn("passed", greatest(*_NULL_COUNTS) == 0)
    )

    def overwrite(hourly_counts: DataFrame, _: int) -> None:
        warehouse.table(HOURLY_QUALITY).replace(hourly_counts)

    return StreamJob(
        warehouse,
        HOURLY_QUALITY.name,
        counts,
        overwrite,
        output_mode="complete",
        caches_batch=False,
    )


def feed_sessions_job(
    warehouse: Warehouse, raw: DataFrame, max_age: timedelta = MAX_AGE
) -> StreamJob:
    """Build a job that groups each city's calls into sessions with gaps shorter than ``max_age``.

    Late rows can extend or merge sessions. Sessions that went stale before a batch's earliest call cannot change,
    so earlier partitions are pruned. Only partitions with an old or new version of a changed session are rewritten.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        (earliest_call,) = batch.agg(F.min(call_time())).first()
        rewrite = TableRewrite(warehouse, FEED_SESSIONS, batch_id)
        table = warehouse.table(FEED_SESSIONS)
        if earliest_call is None or rewrite.resume():
            return
        batch_cities = batch.select("city_name").distinct()
        columns = FEED_SESSIONS.columns
        partition = FEED_SESSIONS.day
        candidates = table.read().filter(col(partition.name) >= earliest_call.date())
        existing = candidates.join(batch_cities, "city_name", "left_semi").select(
            columns
        )
        merged = checkpoint(merge_sessions(existing, batch, max_age))
        changed = existing.union(merged).groupBy(columns).count().filter("count = 1")
        days = {
            day for (day,) in changed.select(partition.value()).distinct().collect()
        }

        unaffected = table.read_days(days).join(batch_cities, "city_name", "left_anti")
        updates = merged.withColumn(partition.name, partition.value()).filter(
            is_in_dates(partition.name, days)
        )
        rewrite.run(lambda: updates.unionByName(unaffected), days)

    calls = raw.filter(HAS_CITY_AND_TIMESTAMP).select("city_name", "api_call_timestamp")
    return StreamJob(warehouse, FEED_SESSIONS.name, calls, process_batch)


def merge_sessions(
    sessions: DataFrame, calls: DataFrame, max_age: timedelta
) -> DataFrame:
    """Merge new calls into existing sessions and return the resulting sessions.

    Calls in the same time bucket of length ``max_age`` always share a session, so they are pre-aggregated. The
    window functions then process only a few rows per city and bucket, regardless of call volume.
    """
    buckets = calls.groupBy(
        "city_name", time_bucket_index(call_time(), max_age).alias("slot")
    ).agg(
        F.min(call_time()).alias("first_call"),
        F.max(call_time()).alias("last_call"),
        count("*").alias("readings"),
    )
    columns = ["city_name", "first_call", "last_call", "readings"]
    city_window = Window.partitionBy("city_name").orderBy("first_call")
    fresh_until = F.max("last_call").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval_literal(max_age)
    return (
        buckets.select(columns)
        .union(sessions.select(columns))
        .withColumn("starts", when(col("first_call") < fresh_until, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(city_window))
        .groupBy("city_name", "session")
        .agg(
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            F.sum("readings").alias("readings"),
        )
        .withColumn("stale_at", col("last_call") + interval_literal(max_age))
        .select(FEED_SESSIONS.columns)
    )


def load_confirmation_job(
    warehouse: Warehouse,
    responses: DataFrame,
    raw: DataFrame,
    max_delay: timedelta = MAX_AGE,
) -> StreamJob:
    """Build a job that tracks each accepted response's load status: ``on_time``, ``late`` or ``missing``.

    A response and its raw row may arrive in either order, with any delay. Each batch reconciles all responses in
    the affected day partitions again.
    """
    accepted_responses = accepted(responses).select("arrival_seq", *_CALL_KEY)
    loads = raw.filter(HAS_CITY_AND_TIMESTAMP).selectExpr(
        "city_name",
        "api_call_timestamp AS called_at",
        "id AS raw_id",
        "ingestion_timestamp AS ingested_at",
    )
    is_response = col("arrival_seq").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        confirmations = warehouse.table(LOAD_CONFIRMATIONS)
        loaded_calls = warehouse.table(LOADED_CALLS)
        day_flags = batch.groupBy(col("called_at").cast("date")).agg(
            bool_or(is_response)
        )
        batch_days, _ = run_concurrently(
            warehouse.spark,
            day_flags.collect,
            lambda: loaded_calls.append(batch.filter(~is_response)),
        )
        days_with_responses = confirmations.days()
        days = {
            day
            for day, has_responses in batch_days
            if has_responses or day in days_with_responses
        }

        def reconcile() -> DataFrame:
            existing = confirmations.read_days(days).select(accepted_responses.columns)
            calls = (
                batch.filter(is_response)
                .select(accepted_responses.columns)
                .union(existing)
                .distinct()
            )
            return confirm_loads(calls, loaded_calls.read_days(days), max_delay)

        if days:
            TableRewrite(warehouse, LOAD_CONFIRMATIONS, batch_id).run(reconcile, days)

    events = accepted_responses.unionByName(loads, allowMissingColumns=True)
    return StreamJob(warehouse, LOAD_CONFIRMATIONS.name, events, process_batch)


def confirm_loads(
    responses: DataFrame, loads: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each response to the first raw row written for its call, adding ``raw_id`` and ``status``."""
    first_loads = loads.groupBy(_CALL_KEY).agg(
        F.min("raw_id").alias("raw_id"),
        min_by("ingested_at", "raw_id").alias("ingested_at"),
    )
    status = (
        when(col("raw_id").isNull(), "missing")
        .when(
            col("ingested_at") < col("called_at") + interval_literal(max_delay),
            "on_time",
        )
        .otherwise("late")
    )
    return (
        join_aggregates(responses, first_loads, _CALL_KEY, "left")
        .withColumn("status", status)
        .drop("ingested_at")
    )
