"""Request profiles from the user service, one id per request, within its rate limit."""

import math
import uuid
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.times import (
    parse_run_id,
    time_bucket,
    seconds_between,
    time_literal,
    utc_now,
)
from airtally.operators.sliced import SlicedWindow, hash_slice
from airtally.plans.feed import run_id
from airtally.plans.lookups import decode_lookups
from airtally.scratch import checkpoint
from airtally.sources.service import (
    RateLimitedClient,
    RequestPolicy,
    Service,
    call_service,
)
from airtally.sources.tables import Table

# Responses are persisted in batches (waves) of about this many seconds of quota, which limits the
# work lost to an interruption.
SECONDS_PER_WAVE = 600


def build_request_plan(
    ids: DataFrame, url: str, policy: RequestPolicy = RequestPolicy()
) -> DataFrame:
    """Assign each of the distinct `ids` a request number, a URL and an earliest send time."""
    ids = checkpoint(ids.toDF("requested_id"))
    hash_window = SlicedWindow([], hash_slice("requested_id"), ["requested_id"])
    requests_after_burst = F.greatest(F.col("request_no") - policy.burst, F.lit(0))
    return hash_window.row_number(ids, "request_no").select(
        "requested_id",
        F.concat(F.lit(f"{url}?id="), F.url_encode("requested_id")).alias("url"),
        "request_no",
        F.ceil(requests_after_burst * 1000 / policy.requests_per_second).alias(
            "not_before_ms"
        ),
    )


def request_profiles(
    ids: DataFrame,
    service: Service,
    responses: Table,
    run_started_at: datetime | None = None,
    seconds_per_wave: float = SECONDS_PER_WAVE,
) -> DataFrame:
    """Request each of the distinct `ids` and return this run's responses, read from `responses`.

    Actions on the result never resend a request. To resume an interrupted run, pass the same
    `run_started_at`: ids that already have a stored response for that run are skipped.
    """
    run_start = time_literal(run_started_at or utc_now())

    def read_run_responses() -> DataFrame:
        return responses.read().filter(F.col("run_started_at") == run_start)

    pending = ids.toDF("requested_id").join(
        read_run_responses(), "requested_id", "anti"
    )
    pending = checkpoint(pending.withColumn("run_started_at", run_start))
    num_batches = math.ceil(
        pending.count() / (service.policy.requests_per_second * seconds_per_wave)
    )
    for batch_index in range(num_batches):
        batch = pending.filter(
            F.pmod(F.xxhash64("requested_id"), F.lit(num_batches)) == batch_index
        )
        call_service(batch, "requested_id", service, _fetch_profile, responses)
    return read_run_responses()


def summarize_request_outcomes(responses: DataFrame) -> DataFrame:
    """Return the `attempts` and `outcome` (`hit`, `miss` or `failed`) for each id in one run."""
    return (
        decode_lookups(responses)
        .groupBy("requested_id")
        .agg(
            F.count("*").cast("int").alias("attempts"),
            F.expr(
                "CASE WHEN any(is_hit) THEN 'hit' WHEN any(is_good) THEN 'miss' ELSE 'failed' END"
            ).alias("outcome"),
            F.expr("max(IF(is_hit, login, NULL))").alias("login"),
        )
    )


def audit_quota(
    responses: DataFrame, policy: RequestPolicy = RequestPolicy()
) -> DataFrame:
    """Check whether each lookup run stayed within the rate limit, based on response timestamps.

    A request's required burst is the largest excess over the steady rate of any consecutive
    sequence of requests ending with it. The request is `over_quota` if that exceeds `policy.burst`.
    """
    requests = responses.select(run_id(), "fetched_at", "lookup_id").distinct()
    fetched_at = F.col("fetched_at")
    window = SlicedWindow(
        ["run_id"], time_bucket(fetched_at, 60), ["fetched_at", "lookup_id"]
    )
    elapsed = seconds_between(parse_run_id(F.col("run_id")), fetched_at)
    rate = F.lit(policy.requests_per_second).cast("decimal(12, 3)")
    unused_quota = F.col("unused")
    numbered = window.row_number(requests, "sent")
    with_unused_quota = numbered.withColumn("unused", rate * elapsed - F.col("sent"))
    required_burst = F.greatest("most_unused", unused_quota) - unused_quota + 1
    return (
        window.max_before(checkpoint(with_unused_quota), unused_quota, "most_unused")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("requests"),
            F.max(required_burst).cast("double").alias("peak_burst"),
            F.count_if(required_burst > policy.burst).alias("over_quota"),
            F.min(F.when(required_burst > policy.burst, fetched_at)).alias(
                "first_over_quota_at"
            ),
        )
    )


def _fetch_profile(work: dict, lane: RateLimitedClient) -> Iterator[dict]:
    for attempt in lane.ask({"id": work["requested_id"]}, work.get("context")):
        yield {
            "lookup_id": uuid.uuid4().int >> 65,
            "run_started_at": work["run_started_at"],
            "requested_id": work["requested_id"],
            "fetched_at": attempt.fetched_at,
            **attempt.response._asdict(),
        }
