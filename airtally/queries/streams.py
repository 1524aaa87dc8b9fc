"""Queries that replay tables through the streaming jobs, in out-of-order batches with restarts."""

from pyspark.sql import DataFrame, SparkSession

from airtally import replay
from airtally.plans.observations import VALIDATED_COLUMNS
from airtally.plans.refresh import stored_lookup_source
from airtally.scratch import new_scratch_dir
from airtally.sources.dataset import (
    feed_pages,
    landing_files,
    stream_history,
    user_lookups,
    user_profiles,
)
from airtally.streaming.feed import ProfileRefresh, RunStatus
from airtally.streaming.landing import LandingLoad
from airtally.streaming.late_profiles import LateProfileJoin
from airtally.streaming.observations import (
    HourlyDeduplication,
    LanguageAudience,
    StreamerState,
    UnknownStreamers,
)
from airtally.streaming.sessions import StreamerSessions


def _read_observations(
    spark: SparkSession, folder: str, *other_columns: str
) -> DataFrame:
    """Read the full stream history, selecting only the columns that a job needs."""
    return stream_history(spark, folder).select(*VALIDATED_COLUMNS, *other_columns)


def streaming_landing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each snapshot into staging on its arrival notification and return the load ledger."""
    work_dir = new_scratch_dir(spark, "landing-load")
    files_df = landing_files(spark, folder)
    landing_dir = replay.restore_files(files_df, work_dir / "landing")
    job = LandingLoad(
        landing_dir, replay.create_staging_table(spark, work_dir), work_dir / "job"
    )
    ledger_df = replay.replay_as_stream(job, files_df.select(replay.encode_file_name()))
    return ledger_df.withColumn("file_name", replay.decode_file_name())


def streaming_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state of each run after all its responses have arrived."""
    job = RunStatus(spark, new_scratch_dir(spark, "run-status"))
    return replay.replay_as_stream(job, feed_pages(spark, folder))


def streaming_profile_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profiles appended to a copy of the user table as feed pages arrive."""
    work_dir = new_scratch_dir(spark, "profile-refresh")
    user_table = replay.create_working_copy(
        user_profiles(spark, folder), work_dir / "users"
    )
    job = ProfileRefresh(
        user_table, stored_lookup_source(user_lookups(spark, folder)), work_dir / "job"
    )
    replay.replay_as_stream(job, feed_pages(spark, folder))
    return user_table.read_since(1)


def streaming_unknown_streamers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backlog of streamers that have no profile."""
    parallelism = spark.sparkContext.defaultParallelism
    job = UnknownStreamers(
        user_profiles(spark, folder), new_scratch_dir(spark, "unknown"), parallelism
    )
    return replay.replay_as_stream(job, _read_observations(spark, folder))


def streaming_dedup_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate observations to one per broadcast and hour."""
    job = HourlyDeduplication(spark, new_scratch_dir(spark, "dedup"))
    return replay.replay_as_stream(job, _read_observations(spark, folder, "game_id"))


def streaming_streamer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest observation for each streamer."""
    job = StreamerState(spark, new_scratch_dir(spark, "state"))
    return replay.replay_as_stream(
        job, _read_observations(spark, folder, "game_id", "streamer_title")
    )


def streaming_language_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return audience metrics per language over six-hour sliding windows."""
    job = LanguageAudience(spark, new_scratch_dir(spark, "languages"))
    return replay.replay_as_stream(
        job, _read_observations(spark, folder, "stream_language")
    )


def streaming_streamer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each streamer's observations into on-air sessions."""
    job = StreamerSessions(spark, new_scratch_dir(spark, "sessions"))
    return replay.replay_as_stream(job, _read_observations(spark, folder))


def streaming_late_profile_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each broadcast to the profiles fetched up to 24 hours after it was observed."""
    job = LateProfileJoin(spark, new_scratch_dir(spark, "late-profiles"))
    return replay.replay_as_stream(
        job, _read_observations(spark, folder), user_lookups(spark, folder)
    )
