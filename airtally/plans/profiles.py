"""User table maintenance: deduplication, upserts, duplicate audits and version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import null_to_empty
from airtally.functions.times import time_bucket
from airtally.operators.keys import max_row_per_key
from airtally.operators.sliced import SlicedWindow
from airtally.plans.lookups import extract_found_profiles, hits
from airtally.schemas import PROFILE_SCHEMA, PROFILE_FIELDS, text_struct
from airtally.scratch import checkpoint
from airtally.sources.tables import VersionedTable

MERGED_PROFILE_SCHEMA = text_struct([*PROFILE_SCHEMA.names, "merge_action"])

# A change in any of these columns creates a new profile version.
VERSIONED_COLUMNS = ("login", "display_name", "broadcaster_type", "description")


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Keep the lexicographically greatest row per `user_id`, since rows have no timestamp."""
    return max_row_per_key(
        profiles.select(PROFILE_SCHEMA.names).fillna(""), ["user_id"]
    )


def get_broadcaster_types(profiles: DataFrame) -> DataFrame:
    """Return the maximum stored `broadcaster_type` for each `streamer_user_id` with a profile."""
    return profiles.groupBy(F.col("user_id").alias("streamer_user_id")).agg(
        F.max(null_to_empty("broadcaster_type")).alias("broadcaster_type")
    )


def upsert_profiles(users: VersionedTable, lookups: DataFrame) -> None:
    """Upsert the latest hits into a new version of `users`, a table with `MERGED_PROFILE_SCHEMA`.

    `merge_action` records whether a row was `inserted`, `updated` or `unchanged`. Rows are
    deduplicated by id. Misses and failures never delete a row.
    """
    profile = F.struct(*PROFILE_FIELDS)
    existing = deduplicate_profiles(users.read()).select(
        "user_id", profile.alias("stored")
    )
    updates = extract_found_profiles(lookups).select(
        "user_id", profile.alias("answered")
    )
    merged = existing.join(updates, "user_id", "full").selectExpr(
        "user_id",
        "coalesce(answered, stored) AS profile",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN answered != stored THEN 'updated'
                ELSE 'unchanged' END AS merge_action""",
    )
    users.replace(merged.select("user_id", "profile.*", "merge_action"))


def audit_duplicates(profiles: DataFrame) -> DataFrame:
    """Return duplicate ids and the columns in which their rows differ."""
    diff_exprs = [
        f"IF(min({name}) != max({name}), '{name}', NULL)" for name in PROFILE_FIELDS
    ]
    variants = (
        profiles.fillna("")
        .groupBy(PROFILE_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
    )
    return (
        variants.groupBy("user_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variants"),
            F.concat_ws(",", *map(F.expr, diff_exprs)).alias("differing_columns"),
        )
        .filter("row_count > 1")
    )


def versions(lookups: DataFrame) -> DataFrame:
    """Build the SCD Type 2 profile history. Each version is valid until a hit shows a change."""
    minute_bucket = time_bucket(F.col("fetched_at"), 60)
    window = SlicedWindow(["user_id"], minute_bucket, ["fetched_at", "lookup_id"])
    lagged = window.lag(
        hits(lookups, VERSIONED_COLUMNS).distinct(), VERSIONED_COLUMNS, "before"
    )
    is_change = ~F.struct(*VERSIONED_COLUMNS).eqNullSafe(F.col("before"))
    changes = checkpoint(lagged.filter(is_change).drop("before"))
    numbered = window.row_number(changes, "version_no")
    return window.lead(numbered, ["fetched_at"], "after").select(
        "user_id",
        F.col("version_no").cast("int"),
        *VERSIONED_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        F.col("after.fetched_at").alias("valid_to"),
    )
