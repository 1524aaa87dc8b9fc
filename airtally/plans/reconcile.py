"""Reconcile observed streamers against the user table to find missing profiles."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airtally.operators.joins import join_dimension
from airtally.operators.keys import (
    key_count_aggregates,
    compare_keys,
    select_key_columns,
    missing_keys,
)
from airtally.schemas import OBSERVATION_SCHEMA, PROFILE_SCHEMA, USER_HEADER
from airtally.scratch import checkpoint, materialize
from airtally.sources.files import LocationLike
from airtally.sources.tables import TsvTable
from airtally.sources.tsv import Header, OnMalformed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReconciliationResult:
    """Exact distinct key counts and a DataFrame of the `missing` keys."""

    known_ids: int
    seen_ids: int
    missing_ids: int
    missing: DataFrame = field(repr=False)


def get_streamer_status(observations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every `streamer_user_id` in either table, with `is_seen` and `is_known` flags."""
    return compare_keys(
        observations.select("streamer_user_id"), profiles.select("user_id")
    )


def reconcile(seen_keys: DataFrame, known_keys: DataFrame) -> ReconciliationResult:
    """Count both key sets and materialize the missing keys in a single pass."""
    observer = Observation()
    missing = materialize(
        missing_keys(
            compare_keys(seen_keys, known_keys).observe(
                observer, *key_count_aggregates()
            )
        )
    )
    result = ReconciliationResult(**observer.get, missing=missing)
    log.info("%s", result)
    return result


def reconcile_files(
    spark: SparkSession,
    streams: LocationLike,
    users: LocationLike,
    stream_key: Sequence[int] = (2,),
    user_key: Sequence[int] = (0,),
    *,
    stream_header: Header = None,
    user_header: Header = USER_HEADER,
    malformed: OnMalformed = "fail",
) -> ReconciliationResult:
    """Reconcile TSV observations and profiles on the key columns at the given positions.

    The defaults match the collector's history (no header) and the user table (with a header).
    """
    observations = TsvTable(
        spark, streams, OBSERVATION_SCHEMA, header=stream_header, malformed=malformed
    )
    profiles = TsvTable(
        spark, users, PROFILE_SCHEMA, header=user_header, malformed=malformed
    )
    return reconcile(
        select_key_columns(observations.read(), stream_key),
        select_key_columns(profiles.read(), user_key),
    )


def find_missing_logins(observations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (id, login) pairs with no matching profile. `id_known` flags a stale stored login."""
    missing_pairs = missing_keys(
        compare_keys(
            select_key_columns(observations, [2, 3]),
            select_key_columns(profiles, [0, 1]),
        )
    )
    known_ids = profiles.select(F.col("user_id").alias("streamer_user_id")).distinct()
    known_flags = known_ids.withColumn("id_known", F.lit(True))
    return join_dimension(
        checkpoint(missing_pairs), known_flags, "streamer_user_id"
    ).fillna(False)
