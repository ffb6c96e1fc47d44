"""Weather API client that runs on the executors and sends one GET request per requested city."""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.ingest.responses import is_http_error
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Takes a URL, query parameters and a timeout in seconds. Returns the status code and body, or raises.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]

_RESPONSE_SCHEMA = (
    "called_at timestamp_ntz, status_code int, body string, transport_error string"
)


def http_get(
    url: str, parameters: Mapping[str, str], timeout: float
) -> tuple[int, str]:
    """Send a GET request and return the status code and body, even for HTTP errors. This is the default transport."""
    request_url = (
        url + ("&" if "?" in url else "?") + urllib.parse.urlencode(parameters)
    )
    try:
        response = urllib.request.urlopen(request_url, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class WeatherService:
    """Weather API client and its settings, including the cluster-wide concurrency and rate limits."""

    url: str
    access_key: str | None = field(repr=False)
    timeout_seconds: float = 10
    max_simultaneous_requests: int = 8
    max_requests_per_second: float | None = None
    transport: Transport = http_get
    now: Callable[[], datetime] = _utc_now

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError("The weather service needs an access key.")

    def call(self, city_name: str) -> dict:
        """Request one city's weather and return the response or transport error, with the access key redacted."""
        result = {"called_at": self.now()}
        parameters = {"access_key": self.access_key, "query": city_name}
        try:
            status_code, body = self.transport(
                self.url, parameters, self.timeout_seconds
            )
        except Exception as error:
            return result | {
                "transport_error": self._without_key(f"{type(error).__name__}: {error}")
            }
        return result | {"status_code": status_code, "body": self._without_key(body)}

    def _without_key(self, text: str) -> str:
        return text.replace(self.access_key, "***").replace(
            urllib.parse.quote_plus(self.access_key), "***"
        )


def fetch(requests: DataFrame, service: WeatherService) -> DataFrame:
    """Call the API for each row's ``city_name``, adding ``called_at``, ``status_code``, ``body`` and ``transport_error``.

    Each of the ``max_simultaneous_requests`` tasks sends requests sequentially, throttled to its share of the rate
    limit. Every action on the result calls the API again, so write it once and read it back.
    """
    num_tasks = service.max_simultaneous_requests
    min_interval = (
        num_tasks / service.max_requests_per_second
        if service.max_requests_per_second
        else 0.0
    )
    response_schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(response_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_call_at = time.monotonic()
        for batch in batches:
            results = []
            for city_name in batch["city_name"].to_pylist():
                if (wait_seconds := next_call_at - time.monotonic()) > 0:
                    time.sleep(wait_seconds)
                next_call_at = time.monotonic() + min_interval
                results.append(service.call(city_name))
            responses = pa.RecordBatch.from_pylist(results, arrow_schema)
            yield pa.RecordBatch.from_arrays(
                batch.columns + responses.columns,
                batch.column_names + responses.column_names,
            )

    return requests.repartition(num_tasks).mapInArrow(
        fetch_partition, StructType([*requests.schema, *response_schema])
    )


def land_responses(
    requests: DataFrame, service: WeatherService, path: str
) -> DataFrame:
    """Fetch responses into a new directory and read them back, flagging error or missing statuses as ``failed``."""
    responses = fetch(requests, service)
    responses.write.parquet(path)
    landed = requests.sparkSession.read.schema(responses.schema).parquet(path)
    return landed.withColumn(
        "failed", coalesce(is_http_error(col("status_code")), lit(True))
    )
