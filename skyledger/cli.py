"""The command line: ``python -m skyledger COMMAND``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

import skyledger
from skyledger import schemas
from skyledger.functions.times import HOUR, utc_now
from skyledger.ingest.batches import load_batches
from skyledger.ingest.retries import RETRIES, RETRY_DELAY, retry, with_retries
from skyledger.models.star import MARTS
from skyledger.plans.collecting import run_hourly_polls
from skyledger.plans.hourly import run_gated_rebuild, run_hourly_job
from skyledger.plans.opening import open_warehouse
from skyledger.plans.validation import HEALTHY_OUTCOMES, validate
from skyledger.quality.reconciliation import reconcile_facts
from skyledger.registry import discover_queries, parse_parameters, get_parameter_parsers
from skyledger.reports.export import export_wide, wide_from_marts
from skyledger.reports.last_day import report_from_marts
from skyledger.session import build_session, checkpoint, materialize
from skyledger.sources.city_csv import load_city_editions
from skyledger.sources.http import WeatherService
from skyledger.sources.tables import MissingInput, table_path
from skyledger.streaming import conditions, health, loading
from skyledger.streaming.job import read_landing
from skyledger.streaming.polling import poll_once, start_polling
from skyledger.warehouse.archive import archive_history
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.compaction import compact_raw_table
from skyledger.warehouse.dictionary import publish_dictionary
from skyledger.warehouse.lineage import publish_lineage
from skyledger.warehouse.marts import CITY_LIST, FACT_WEATHER
from skyledger.warehouse.raw import RAW_WEATHER, bootstrap, import_history, raw_history
from skyledger.warehouse.recovery import recover_readings, exclude_recovered_facts
from skyledger.warehouse.strict import quarantine_malformed

ACCESS_KEY_VARIABLE = "SKYLEDGER_ACCESS_KEY"
# The exit code of a command that ran to its end and found failed checks. A crash gives 1, and wrong usage 2.
EXIT_CHECKS_FAILED = 3

# Each streaming job, and the inputs that it takes after the warehouse.
STREAM_JOBS = {
    "ingest": (loading.ingest_job, ["responses"]),
    "star-schema": (loading.star_schema_job, ["cities", "raw"]),
    "latest-conditions": (conditions.latest_conditions_job, ["raw"]),
    "temperature-windows": (conditions.temperature_windows_job, ["cities", "raw"]),
    "quality-monitor": (health.quality_monitor_job, ["raw"]),
    "feed-sessions": (health.feed_sessions_job, ["raw"]),
    "load-confirmation": (health.load_confirmation_job, ["responses", "raw"]),
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    return (
        EXIT_CHECKS_FAILED
        if arguments.command(spark or build_session(), arguments) is False
        else 0
    )


def _setup(spark: SparkSession, arguments: Arguments) -> None:
    """Create the namespaces and the raw table, and optionally import earlier raw rows."""
    warehouse = _open_or_create(spark, arguments)
    if arguments.history:
        import_history(
            warehouse, spark.read.schema(schemas.RAW_WEATHER).parquet(arguments.history)
        )


def _poll(spark: SparkSession, arguments: Arguments) -> None:
    """Ask the service about every listed city and land the answers. Prints the hour's folder."""
    service = _service(arguments)
    read_poll_list = partial(
        spark.read.schema(schemas.POLL_LIST).parquet, arguments.poll_list
    )
    if arguments.forever:
        start_polling(
            spark, read_poll_list, service, arguments.landing, arguments.retry_delay
        ).awaitTermination()
    else:
        job = partial(poll_once, service=service, landing=arguments.landing)
        print(
            retry(
                "poll",
                lambda: job(read_poll_list()),
                arguments.retries,
                arguments.retry_delay,
            )
        )


def _collect(spark: SparkSession, arguments: Arguments) -> bool:
    """Fetch and load hour after hour, giving up an hour whose retries all fail."""
    first = utc_now().replace(minute=0, second=0, microsecond=0)
    polls = run_hourly_polls(
        _open_or_create(spark, arguments),
        partial(spark.read.schema(schemas.POLL_LIST).parquet, arguments.poll_list),
        partial(_service, arguments),
        arguments.landing,
        [first + number * HOUR for number in range(arguments.hours)],
        arguments.retries,
        arguments.retry_delay,
    )
    return all(poll.loaded for poll in polls)


def _hourly(spark: SparkSession, arguments: Arguments) -> bool:
    """Load landed responses and the city list, rebuild the models, and check them."""
    warehouse = _open_or_create(spark, arguments)
    inputs = arguments.landing, arguments.cities
    job = partial(
        run_hourly_job,
        warehouse,
        *inputs,
        changed_days_only=arguments.changed_days,
        strict=arguments.strict,
    )
    return with_retries(
        warehouse, "hourly", job, arguments.retries, arguments.retry_delay
    )


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Append queued batches of documents to the raw table."""
    warehouse = _open_or_create(spark, arguments)
    job = partial(
        load_batches,
        warehouse,
        spark.read.schema(schemas.LOAD_DOCUMENTS).parquet(arguments.documents),
    )
    _write_or_show(
        with_retries(
            warehouse, "load", job, arguments.retries, arguments.retry_delay
        ).batches,
        arguments,
    )


def _seed(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the city list by its newest sound edition."""
    load_city_editions(_open_or_create(spark, arguments), arguments.editions)


def _release(spark: SparkSession, arguments: Arguments) -> bool:
    """Rebuild the marts, and publish them only if they pass all checks."""
    outcome = run_gated_rebuild(
        _open_or_create(spark, arguments),
        screened=arguments.screened,
        strict=arguments.strict,
    )
    _write_or_show(outcome, arguments)
    return outcome.first().published


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job until it has caught up, or for good."""
    job_for, inputs = STREAM_JOBS[arguments.job]
    warehouse = _open_or_create(spark, arguments)

    def source(name: str) -> DataFrame:
        if name == "cities":
            # A copy, because another job may replace the list's files while the stream runs.
            return materialize(warehouse.table(CITY_LIST).read())
        if not getattr(arguments, name):
            raise SystemExit(f"The job {arguments.job} needs --{name}.")
        schema = schemas.RAW_WEATHER if name == "raw" else schemas.API_RESPONSES
        return read_landing(
            spark, getattr(arguments, name), schema, arguments.max_batch_bytes
        )

    job_for(warehouse, *map(source, inputs)).start(arguments.every).awaitTermination()


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Move duplicate and invalid rows out of the raw table."""
    compact_raw_table(_open_existing(spark, arguments))


def _archive(spark: SparkSession, arguments: Arguments) -> None:
    """Move old raw rows to the archive."""
    archive_history(
        _open_existing(spark, arguments), arguments.before, arguments.location
    )


def _quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Move the raw rows that fail a strict build to quarantine."""
    quarantine_malformed(_open_existing(spark, arguments))


def _recover(spark: SparkSession, arguments: Arguments) -> None:
    """Add the facts of dropped readings whose payload has the missing time or a known name."""
    _write_or_show(recover_readings(_open_existing(spark, arguments)), arguments)


def _lineage(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the table of what each published object is built from and needed for."""
    _write_or_show(publish_lineage(_open_existing(spark, arguments)), arguments)


def _validate(spark: SparkSession, arguments: Arguments) -> bool:
    """Check that the warehouse's objects exist, its data is fresh and the report returns rows."""
    findings = validate(_open_warehouse(spark, arguments), arguments.as_of)
    _write_or_show(findings, arguments)
    return findings.filter(~findings.outcome.isin(*HEALTHY_OUTCOMES)).isEmpty()


def _reconcile(spark: SparkSession, arguments: Arguments) -> bool:
    """Account for each day's raw rows in the fact table."""
    warehouse = _open_existing(spark, arguments)
    cities, fact = (
        warehouse.read(spec.layer, spec.name) for spec in (CITY_LIST, FACT_WEATHER)
    )
    days = checkpoint(
        reconcile_facts(
            raw_history(warehouse, settle=False).read(),
            cities,
            exclude_recovered_facts(fact),
        )
    )
    _write_or_show(days.orderBy("balanced", "call_date"), arguments)
    return days.filter("NOT balanced").isEmpty()


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Report each city's temperatures over the last 24 hours."""
    warehouse = _open_existing(spark, arguments)
    _write_or_show(
        report_from_marts(
            *[warehouse.read("analytics", mart) for mart in MARTS], arguments.as_of
        ),
        arguments,
    )


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the wide table for dashboards."""
    warehouse = _open_existing(spark, arguments)
    export_wide(warehouse, wide_from_marts(warehouse))


def _document(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the data dictionary of the published models."""
    _write_or_show(
        publish_dictionary(_open_existing(spark, arguments)).orderBy(
            "model", "position"
        ),
        arguments,
    )


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL statement over the warehouse's tables and views."""
    _open_existing(spark, arguments)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a snapshot of the input tables, or on a warehouse."""
    query = discover_queries()[arguments.name]
    inputs = {}
    texts = dict(arguments.set)
    if arguments.data:
        inputs |= {
            name: table_path(arguments.data, name) for name in schemas.INPUT_TABLES
        }
    if arguments.warehouse:
        inputs |= {
            spec.name: Warehouse(spark, arguments.warehouse).path(spec)
            for spec in (RAW_WEATHER, CITY_LIST)
        }
        if "as_of" in get_parameter_parsers(query):
            texts.setdefault("as_of", utc_now().isoformat())
    try:
        parameters = parse_parameters(query, texts)
    except ValueError as error:
        raise SystemExit(f"--set: {error}") from error
    try:
        _write_or_show(
            query(spark, inputs | dict(arguments.table), **parameters), arguments
        )
    except MissingInput as error:
        raise SystemExit(f"{error} Add --data or --table.") from error


def _service(arguments: Arguments) -> WeatherService:
    return WeatherService(
        arguments.url,
        os.environ.get(ACCESS_KEY_VARIABLE),
        max_simultaneous_requests=arguments.simultaneous,
        max_requests_per_second=arguments.per_second,
    )


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return open_warehouse(
        spark, arguments.warehouse, arguments.prefix, arguments.marts_namespace
    )


def _open_existing(spark: SparkSession, arguments: Arguments) -> Warehouse:
    warehouse = _open_warehouse(spark, arguments)
    if not warehouse.holds(RAW_WEATHER):
        raise SystemExit(f"There is no warehouse in {warehouse.location}.")
    return warehouse


def _open_or_create(spark: SparkSession, arguments: Arguments) -> Warehouse:
    warehouse = _open_warehouse(spark, arguments)
    bootstrap(warehouse)
    return warehouse


def _write_or_show(rows: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.show, truncate=60)


def _location(text: str) -> str:
    """Spark would resolve a relative table location against its own warehouse folder, not the current one."""
    return text if urlparse(text).scheme else os.path.abspath(text)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    stored, shown, clocked, retried, typed, polled = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    stored.add_argument(
        "--warehouse", type=_location, required=True, help="folder of the warehouse"
    )
    stored.add_argument(
        "--prefix", default="", help="put before the namespaces' names in the catalog"
    )
    stored.add_argument("--marts-namespace", default="analytics")
    shown.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    shown.add_argument(
        "--show", type=int, default=50, help="without --output, print this many rows"
    )
    clocked.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the clock, by default the current UTC time",
    )
    retried.add_argument("--retries", type=int, default=RETRIES)
    retried.add_argument(
        "--retry-delay", type=_seconds, default=RETRY_DELAY, metavar="SECONDS"
    )
    typed.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed number instead of staging a null",
    )
    polled.add_argument(
        "--url",
        required=True,
        help=f"the service; its key is read from ${ACCESS_KEY_VARIABLE}",
    )
    polled.add_argument(
        "--poll-list", required=True, help="Parquet table of the names to request"
    )
    polled.add_argument("--landing", required=True, help="folder for the responses")
    polled.add_argument(
        "--simultaneous", type=int, default=8, help="most requests at a time"
    )
    polled.add_argument("--per-second", type=float, help="most requests per second")

    parser = argparse.ArgumentParser("skyledger", description=skyledger.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(command=run)
        return added

    command(_setup, stored).add_argument(
        "--history", help="Parquet rows of an earlier raw table"
    )

    poll = command(_poll, polled, retried)
    poll.add_argument(
        "--forever", action="store_true", help="poll again at every full hour"
    )
    command(_collect, stored, polled, retried).add_argument(
        "--hours", type=int, default=1, help="from the current one"
    )

    hourly = command(_hourly, stored, retried, typed)
    hourly.add_argument("--landing", required=True, help="folder of landed responses")
    hourly.add_argument("--cities", required=True, help="the city list as headed CSV")
    hourly.add_argument(
        "--changed-days", action="store_true", help="rebuild only the days that changed"
    )

    command(_load, stored, retried, shown).add_argument(
        "--documents", required=True, help="Parquet queue"
    )
    command(_seed, stored).add_argument(
        "--editions", required=True, help="folder of edition=N folders of CSV files"
    )
    release = command(_release, stored, shown, typed)
    release.add_argument(
        "--screened", action="store_true", help="quarantine failing rows"
    )

    stream = command(_stream, stored)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--responses", help="folder in which responses land")
    stream.add_argument("--raw", help="folder in which raw rows land")
    stream.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, and look this often",
    )
    stream.add_argument(
        "--max-batch-bytes",
        type=int,
        help="cut a backlog into batches of about this size",
    )

    archive = command(_archive, stored)
    archive.add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="the cut-off call time, in UTC",
    )
    archive.add_argument(
        "--location",
        type=_location,
        help="folder of the archive; the first run decides",
    )

    command(_compact, stored)
    command(_quarantine, stored)
    command(_recover, stored, shown)
    command(_lineage, stored, shown)
    command(_validate, stored, clocked, shown)
    command(_reconcile, stored, shown)
    command(_report, stored, clocked, shown)
    command(_export, stored)
    command(_document, stored, shown)
    command(_sql, stored, shown).add_argument("statement")

    query = command(_query, shown)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--data", help="folder that holds each input table as NAME.parquet"
    )
    query.add_argument(
        "--warehouse",
        type=_location,
        help="take raw_weather and cities from here; the clock is now",
    )
    repeatable = {"type": _assignment, "action": "append", "default": []}
    query.add_argument(
        "--table", metavar="NAME=PATH", help="where one input table is", **repeatable
    )
    query.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the query, such as as_of",
        **repeatable,
    )
    return parser
