"""Remote service calls from Spark tasks, subject to a job-wide rate limit.

Tasks cannot share a counter, so the input is hashed into partitions (*lanes*), and the rate limit
is divided equally among the non-empty ones. The overall limit holds however the tasks are
scheduled, provided that speculative execution is disabled (the default).
"""

import json
import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from itertools import batched
from typing import Any, NamedTuple
from urllib import error, parse, request

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airtally.functions.times import utc_now
from airtally.scratch import checkpoint
from airtally.sources.tables import Table

_ROWS_PER_BATCH = 500


@dataclass(frozen=True)
class RequestPolicy:
    """Rate limit, retry and backoff settings for a service."""

    requests_per_second: float = 10
    burst: int = 30
    attempts: int = 3
    backoff_seconds: float = 1

    def __post_init__(self):
        if self.requests_per_second <= 0 or self.burst < 1 or self.attempts < 1:
            raise ValueError(f"no request could ever be sent under {self}")


class Request(NamedTuple):
    """A service request. `attempt` is 1-based; `context` is the value added by `Service.prepare`."""

    params: Mapping[str, str | int]
    attempt: int = 1
    context: Any = None


class Response(NamedTuple):
    """A service response. Both fields are None if no response was received."""

    http_status: int | None = None
    body: str | None = None

    def envelope(self) -> dict | None:
        """Return the parsed JSON object of a successful response, or None on failure."""
        if self.http_status != 200 or self.body is None:
            return None
        try:
            # `int` rejects NaN and Infinity, which are not valid JSON.
            parsed = json.loads(self.body, parse_constant=int)
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None


class Attempt(NamedTuple):
    response: Response
    fetched_at: datetime
    envelope: dict | None


SendFn = Callable[[Request], Response]


@dataclass(frozen=True)
class Service:
    """Configuration for calling a remote service.

    `send` runs on the executors. `prepare` can first add a `context` column to the input, for
    `send` implementations that need extra data to build their responses.
    """

    send: SendFn
    policy: RequestPolicy = RequestPolicy()
    prepare: Callable[[DataFrame], DataFrame] | None = None


class KeepAliveOpener:
    """A `urlopen` replacement that reuses one persistent connection per host within a task.

    Falls back to `urlopen` for proxies and redirects.
    """

    def __init__(
        self,
        connection_factories: Mapping[str, Callable[..., HTTPConnection]] | None = None,
    ):
        self._kinds = connection_factories or {
            "http": HTTPConnection,
            "https": HTTPSConnection,
        }
        self._idle = {}

    def __call__(self, http_request: request.Request, timeout: float) -> HTTPResponse:
        if (
            http_request.type in request.getproxies()
            or http_request.type not in self._kinds
        ):
            return request.urlopen(http_request, timeout=timeout)
        origin = http_request.type, http_request.host
        idle_connection = self._idle.pop(origin, None)
        connection = idle_connection or self._kinds[http_request.type](
            http_request.host, timeout=timeout
        )
        try:
            connection.request(
                "GET", http_request.selector, headers=dict(http_request.header_items())
            )
            response = connection.getresponse()
        except (OSError, HTTPException) as exc:
            connection.close()
            # The server may have closed the idle connection, so reconnect instead of failing.
            if idle_connection and not isinstance(exc, TimeoutError):
                return self(http_request, timeout)
            raise
        if 300 <= response.status < 400:
            connection.close()
            return request.urlopen(http_request, timeout=timeout)
        self._idle[origin] = connection
        return response


@dataclass(frozen=True)
class HttpGet:
    """A `SendFn` using HTTP GET. Credentials in `headers` never appear in rows, plans or logs."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    opener: Callable = field(default_factory=KeepAliveOpener, repr=False)

    def __call__(self, asked: Request) -> Response:
        separator = "&" if "?" in self.url else "?"
        http_request = request.Request(
            self.url + separator + parse.urlencode(asked.params)
        )
        for name, value in self.headers.items():
            http_request.add_unredirected_header(name, value)
        try:
            try:
                response = self.opener(http_request, timeout=self.timeout_seconds)
            except error.HTTPError as http_error:
                response = http_error
            with response:
                return Response(
                    response.status, response.read().decode("utf-8", "replace")
                )
        except (OSError, HTTPException):
            return Response()


class RateLimitedClient:
    """A per-task client that retries failed requests and uses `1 / lanes` of the rate limit.

    Earlier requests may have used up the burst capacity, so the client starts with only the
    capacity refilled during the `idle_seconds` since the last request.
    """

    def __init__(
        self,
        send: SendFn,
        policy: RequestPolicy,
        lanes: int,
        idle_seconds: float,
        clock: Callable[[], float] = time.monotonic,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self._send = send
        self._policy = policy
        self._clock = clock
        self._sleep = sleep
        self._interval = lanes / policy.requests_per_second
        self._lead = (policy.burst // lanes - 1) * self._interval
        self._due = clock() + max(0, self._lead + self._interval - max(0, idle_seconds))

    def ask(
        self, params: Mapping[str, str | int], context: Any = None
    ) -> list[Attempt]:
        """Send a request, retrying with exponential backoff until it succeeds or attempts run out."""
        attempts = []
        for attempt_number in range(1, self._policy.attempts + 1):
            if attempts:
                self._sleep(self._policy.backoff_seconds * 2 ** (attempt_number - 2))
            self._wait_for_turn()
            response = self._send(Request(params, attempt_number, context))
            attempts.append(Attempt(response, utc_now(), response.envelope()))
            if attempts[-1].envelope is not None:
                break
        return attempts

    def _wait_for_turn(self) -> None:
        """Throttle requests to a fixed interval, letting them run ahead by the burst capacity."""
        wait_seconds = self._due - self._lead - self._clock()
        if wait_seconds > 0:
            self._sleep(wait_seconds)
        self._due = max(self._due, self._clock()) + self._interval


def call_service(
    df: DataFrame,
    partition_key: str,
    service: Service,
    handler: Callable[[dict, RateLimitedClient], Iterable[dict]],
    response_table: Table,
) -> int:
    """Run `handler` on each row, append its output to `response_table` and return the rows written.

    `df` is hash-partitioned by `partition_key`. The latest `fetched_at` in `response_table`
    determines how much burst capacity remains after earlier calls.
    """
    send, policy = service.send, service.policy
    num_lanes = min(policy.burst, df.sparkSession.sparkContext.defaultParallelism)
    lane_id = F.pmod(F.xxhash64(partition_key), F.lit(num_lanes)).cast("int")
    metrics = Observation()
    df = checkpoint(df.observe(metrics, F.size(F.collect_set(lane_id)).alias("lanes")))
    if not (active_lanes := metrics.get["lanes"]):
        return 0
    last_sent = _get_last_request_time(response_table)
    arrow_schema = to_arrow_schema(response_table.schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        idle_seconds = (
            (utc_now() - last_sent).total_seconds() if last_sent else math.inf
        )
        client = RateLimitedClient(
            send,
            policy,
            active_lanes,
            0 if TaskContext.get().attemptNumber() else idle_seconds,
        )
        records = (record for batch in batches for record in batch.to_pylist())
        results = (result for record in records for result in handler(record, client))
        for rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    prepared_df = service.prepare(df) if service.prepare else df
    partitioned_df = prepared_df.repartitionById(num_lanes, lane_id)
    return response_table.append(
        partitioned_df.mapInArrow(process_partition, response_table.schema)
    )


def _get_last_request_time(response_table: Table) -> datetime | None:
    if batch_ids := response_table.numbers():
        return (
            response_table.read_batch(batch_ids[-1]).agg(F.max("fetched_at")).first()[0]
        )
    return None
