"""Refresh the append-only user table with the profiles of newly observed streamers."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from airtally.operators.joins import semi_join_keys
from airtally.plans.lookups import extract_found_profiles
from airtally.plans.profile_requests import request_profiles
from airtally.plans.reconcile import ReconciliationResult, reconcile
from airtally.sources.service import Service
from airtally.sources.tables import Table

log = logging.getLogger(__name__)

# Takes a DataFrame of distinct `user_id` values and returns a user table row for each id found.
LookupSource = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RefreshReport:
    """The pre-refresh reconciliation result and the `added` profiles, read back from the table."""

    before: ReconciliationResult
    users_saved: int
    users_per_second: float
    added: DataFrame = field(repr=False)


def stored_lookup_source(lookups: DataFrame) -> LookupSource:
    """Return a source backed by stored responses. It decodes only those for the requested ids."""
    return lambda ids: extract_found_profiles(
        semi_join_keys(lookups, ids.toDF("requested_id"))
    )


def live_lookup_source(
    service: Service, responses: Table, run_started_at: datetime | None = None
) -> LookupSource:
    """Return a source that calls the service and persists every response to `responses`."""
    return lambda ids: extract_found_profiles(
        request_profiles(ids, service, responses, run_started_at)
    )


def refresh(
    observations: DataFrame, users: Table, lookup_source: LookupSource
) -> RefreshReport:
    """Look up the streamers in `observations` that are missing from `users` and append those found.

    Existing profiles are never updated, and the table is created if it does not exist. Progress is
    tracked only by the table itself, so a rerun requests just the ids that are still missing.
    """
    start_time = time.monotonic()
    batch_number = users.next_number()
    reconciliation = reconcile(
        observations.select("streamer_user_id"), users.read().select("user_id")
    )
    users_saved = 0
    if reconciliation.missing_ids:
        users_saved = users.append(
            lookup_source(reconciliation.missing.toDF("user_id"))
        )
    users_per_second = users_saved / (time.monotonic() - start_time)
    report = RefreshReport(
        reconciliation, users_saved, users_per_second, users.read_batch(batch_number)
    )
    log.info("%s", report)
    return report
