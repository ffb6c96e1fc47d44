"""Replay stored tables through a streaming job to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.files import make_folder, move_folder, path_exists
from skyledger.session import run_concurrently, scratch_folder
from skyledger.streaming.job import StreamJob, read_landing

RUNS = 3


class Feed(NamedTuple):
    """Rows to replay and the non-null integer column that defines their arrival order."""

    rows: DataFrame
    order: str


def replay_feeds(
    job_factory: Callable[..., StreamJob], *feeds: Feed, runs: int = RUNS
) -> None:
    """Land the feeds in ``runs`` batches, running the job on all available data after each batch.

    ``job_factory`` takes one stream per feed. Each run restarts the job from its checkpoint.
    """
    spark = feeds[0].rows.sparkSession
    feeds_by_dir = {scratch_folder(spark): feed for feed in feeds}

    def stage_batches(feed_dir: str) -> None:
        with_delivery_number(feeds_by_dir[feed_dir], runs).write.partitionBy(
            "delivery"
        ).parquet(f"{feed_dir}/waiting")
        make_folder(spark, f"{feed_dir}/landed")

    run_concurrently(
        spark, *[partial(stage_batches, feed_dir) for feed_dir in feeds_by_dir]
    )
    for run in range(runs):
        for feed_dir in feeds_by_dir:
            if path_exists(spark, batch_path := f"{feed_dir}/waiting/delivery={run}"):
                move_folder(spark, batch_path, f"{feed_dir}/landed/{run}")
        streams = [
            read_landing(spark, f"{feed_dir}/landed", feed.rows.schema)
            for feed_dir, feed in feeds_by_dir.items()
        ]
        job_factory(*streams).catch_up()


def with_delivery_number(feed: Feed, num_batches: int) -> DataFrame:
    """Add a zero-based ``delivery`` column by splitting the feed's order column into ``num_batches`` ranges."""
    min_order, max_order = (
        bound or 0
        for bound in feed.rows.agg(F.min(feed.order), F.max(feed.order)).first()
    )
    splits = [
        min_order + (max_order - min_order) * i // num_batches
        for i in range(1, num_batches)
    ]
    return feed.rows.withColumn(
        "delivery",
        sum(((col(feed.order) > split).cast("int") for split in splits), lit(0)),
    )
