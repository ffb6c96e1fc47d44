"""Monitor failed API calls. They do not fail the hourly job, so they would otherwise go unnoticed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, month, year

from skyledger.functions.times import start_of_hour
from skyledger.ingest.responses import reject_reason
from skyledger.operators.runs import find_runs

_FAILURE_COLUMNS = {
    "transport": "transport_failures",
    "http": "http_failures",
    "unparsable": "unparsable",
    "api_error": "api_errors",
}


def hourly_error_rates(responses: DataFrame) -> DataFrame:
    """Return hourly call counts, failures by type, and the month-to-date call count that the API quota applies to."""
    reason = col("reason")
    calls = responses.select(
        "arrival_seq", "called_at", reject_reason().alias("reason")
    ).distinct()
    hourly_counts = calls.groupBy(
        start_of_hour(col("called_at")).alias("call_hour")
    ).agg(
        count("*").alias("calls"),
        count_if(reason.isNull()).alias("accepted"),
        *[
            count_if(reason == failure_type).alias(name)
            for failure_type, name in _FAILURE_COLUMNS.items()
        ],
    )
    month_window = Window.partitionBy(year("call_hour"), month("call_hour")).orderBy(
        "call_hour"
    )
    return hourly_counts.withColumns(
        {
            "failure_rate": expr("(calls - accepted) / calls"),
            "calls_month_to_date": F.sum("calls").over(month_window),
        }
    )


def outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find each city's runs of at least ``min_failures`` consecutive failed calls, with the time of the next success."""
    is_failed = reject_reason().isNotNull().alias("failed")
    runs = find_runs(
        responses.select("city_name", "called_at", "arrival_seq", is_failed).distinct(),
        keys=["city_name"],
        order=["called_at", "arrival_seq"],
        continues=lambda previous, current: previous["failed"] == current["failed"],
        keep=col("first.failed") & (col("length") >= min_failures),
    )
    return runs.selectExpr(
        "first.arrival_seq AS first_arrival_seq",
        "city_name",
        "first.called_at AS started_at",
        "last.called_at AS last_failed_at",
        "length AS failures",
        "following.called_at AS recovered_at",
    )
