"""Paginate the live feed and store every response, including failures.

Cursor pagination is sequential, so each run is fetched by one client at a time and runs are fetched
in parallel. Each run tracks its visited cursors across passes and stops if one repeats.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.times import parse_run_id, time_literal
from airtally.plans import feed
from airtally.scratch import checkpoint, materialize
from airtally.sources.service import RateLimitedClient, Service, call_service
from airtally.sources.tables import Table

PAGE_SIZE = 100

# Responses are saved after this many pages per run, which bounds the work lost to an interruption.
PAGES_PER_PASS = 500


def scan_feed(
    runs: DataFrame,
    service: Service,
    pages: Table,
    page_size: int = PAGE_SIZE,
    pages_per_pass: int = PAGES_PER_PASS,
) -> int:
    """Fetch the runs identified by `run_started_at` into `pages`, and return the request count.

    Each run resumes after its last stored page, and complete or looped runs send no requests.
    A run whose request exhausts its retries is left broken, for a later call to resume.
    """
    paginate = partial(_paginate_feed, page_size=page_size, page_budget=pages_per_pass)
    pending_runs = materialize(_get_resume_points(runs, pages))
    total_requests = 0
    while True:
        batch_number = pages.next_number()
        batch_requests = call_service(pending_runs, "run_id", service, paginate, pages)
        total_requests += batch_requests
        # With fewer requests than the page limit, no run can have reached the limit in this pass.
        if batch_requests < pages_per_pass:
            return total_requests
        pending_runs = materialize(
            _find_paused_runs(pending_runs, pages.read_batch(batch_number))
        )


def resume_runs(resume_list: DataFrame, service: Service, pages: Table) -> int:
    """Resume the runs in the collector's resume list, and return the request count."""
    runs = resume_list.select(parse_run_id(F.col("run_id")).alias("run_started_at"))
    return scan_feed(runs, service, pages)


def read_stored_pages(pages: Table, first_run_id: str, last_run_id: str) -> DataFrame:
    """Read the responses for an inclusive range of run ids, using predicate pushdown."""
    first_start, last_start = (
        datetime.strptime(run_id, "%Y%m%d%H%M%S")
        for run_id in (first_run_id, last_run_id)
    )
    started_at = F.col("run_started_at")
    upper_bound = time_literal(last_start + timedelta(seconds=1))
    return pages.read().filter(
        (started_at >= time_literal(first_start)) & (started_at < upper_bound)
    )


def _get_resume_points(runs: DataFrame, pages: Table) -> DataFrame:
    """Return the new or resumable `runs` with their `resume_cursor` and visited cursors (`followed`)."""
    runs = runs.groupBy(feed.run_id()).agg(
        F.min("run_started_at").alias("run_started_at")
    )
    initial_state = {
        "resume_cursor": F.lit(""),
        "followed": F.array().cast("array<string>"),
    }
    if not pages.location.exists():
        return runs.withColumns(initial_state)
    runs = materialize(runs)
    first_run_id, last_run_id = runs.agg(F.min("run_id"), F.max("run_id")).first()
    if first_run_id is None:
        return runs.withColumns(initial_state)
    stored_pages = read_stored_pages(pages, first_run_id, last_run_id).withColumn(
        "run_id", feed.run_id()
    )
    links = feed.read_links(stored_pages.join(runs, "run_id", "semi"))
    chain = checkpoint(feed.build_page_chain(links))
    run_states = feed.compute_run_states(links, chain).select(
        "run_id", "run_state", "resume_cursor"
    )
    visited_cursors = chain.groupBy("run_id").agg(
        F.collect_list("cursor").alias("followed")
    )
    return (
        runs.join(run_states, "run_id", "left")
        .join(visited_cursors, "run_id", "left")
        .filter("run_state IS NULL OR run_state = 'broken'")
        .drop("run_state")
        .withColumns(
            {name: F.coalesce(name, default) for name, default in initial_state.items()}
        )
    )


def _find_paused_runs(pending_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the `pending_runs` whose `responses` end at a cursor that has not been visited yet."""
    progress = (
        feed.decode_pages(responses)
        .groupBy(feed.run_id())
        .agg(
            F.expr("collect_set(after_cursor) asked"),
            F.expr("collect_set(next_cursor) named"),
        )
    )
    return (
        pending_runs.join(progress, "run_id")
        .withColumn("followed", F.concat("followed", "asked"))
        .withColumn("resume_cursor", F.explode(F.array_except("named", "followed")))
        .select(pending_runs.columns)
    )


def _paginate_feed(
    run: dict, lane: RateLimitedClient, page_size: int, page_budget: int
) -> Iterator[dict]:
    cursor = run["resume_cursor"]
    visited_cursors = set(run["followed"])
    for _ in range(page_budget):
        visited_cursors.add(cursor)
        params = (
            {"first": page_size, "after": cursor} if cursor else {"first": page_size}
        )
        attempts = lane.ask(params, run.get("context"))
        for attempt in attempts:
            yield {
                "fetch_id": uuid.uuid4().int >> 65,
                "run_started_at": run["run_started_at"],
                "after_cursor": cursor,
                "fetched_at": attempt.fetched_at,
                **attempt.response._asdict(),
            }
        cursor = _get_next_cursor(attempts[-1].envelope)
        if not cursor or cursor in visited_cursors:
            return


def _get_next_cursor(envelope: dict | None) -> str:
    pagination = (envelope or {}).get("pagination")
    cursor = pagination.get("cursor") if isinstance(pagination, dict) else None
    return "" if cursor is None else str(cursor)
