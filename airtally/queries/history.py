"""Queries that maintain and validate the stream history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import replay
from airtally.plans import history, history_reports, observations
from airtally.schemas import OBSERVATION_SCHEMA
from airtally.scratch import new_scratch_dir
from airtally.sources.dataset import landing_files, stream_history
from airtally.sources.tables import TsvTable


def history_tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full history to headerless TSV files in two appends and read it back."""
    history_df = stream_history(spark, folder)
    export_table = TsvTable(
        spark, new_scratch_dir(spark, "export"), OBSERVATION_SCHEMA, header=None
    )
    in_first_batch = F.xxhash64("captured_at") < 0
    export_table.append(history_df.filter(in_first_batch))
    export_table.append(history_df.filter(~in_first_batch))
    return export_table.read()


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the history from the landing files and return the appended records."""
    work_dir = new_scratch_dir(spark, "repair")
    return history.repair(
        replay.create_working_copy(stream_history(spark, folder), work_dir / "history"),
        replay.restore_files(landing_files(spark, folder), work_dir / "landing"),
    )


def landing_history_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per hour found in both the history and the landing files, or in only one."""
    landing_dir = replay.restore_files(
        landing_files(spark, folder), new_scratch_dir(spark, "balance")
    )
    return history.reconcile_landing_with_history(
        stream_history(spark, folder), landing_dir
    )


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the history partitioned by capture date, deduplicated with a count of copies."""
    return history.compact(
        stream_history(spark, folder), new_scratch_dir(spark, "compact")
    )


def promote_typed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid observations to a typed table partitioned by capture date; quarantine others."""
    work_dir = new_scratch_dir(spark, "promote")
    return history.promote(
        stream_history(spark, folder), work_dir / "typed", work_dir / "quarantine"
    )


def observation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid history rows with all the validation rules each one fails."""
    return observations.rejects(stream_history(spark, folder)).fillna("")


def history_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each history column: blank, malformed and distinct counts, and maximum length."""
    return history_reports.profile_data_quality(stream_history(spark, folder))


def capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive hours with no captured data."""
    return history_reports.capture_gaps(stream_history(spark, folder))


def hourly_broadcast_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count the broadcasts that appeared, continued and disappeared in each hour."""
    return history_reports.compute_hourly_churn(stream_history(spark, folder))
