"""Queries that migrate a legacy installation or erase accounts from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally import replay
from airtally.plans import adoption, erasure
from airtally.plans.plain_staging import measure_parsing_errors
from airtally.schemas import OBSERVATION_SCHEMA, PROFILE_SCHEMA, USER_HEADER
from airtally.scratch import new_scratch_dir
from airtally.sources.dataset import (
    landing_files,
    stream_history,
    user_lookups,
    user_profiles,
)
from airtally.sources.tables import TsvTable


def adopt_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate two flat files and a text staging directory to tables and count their rows per id."""
    work_dir = new_scratch_dir(spark, "adopt")
    legacy = adoption.LegacyInstallation(
        replay.write_single_tsv(
            stream_history(spark, folder), work_dir / "old" / "history.tsv"
        ),
        replay.write_single_tsv(
            user_profiles(spark, folder), work_dir / "old" / "users.tsv"
        ),
        replay.restore_files(
            landing_files(spark, folder), work_dir / "old" / "staging"
        ),
    )
    history_table = TsvTable(
        spark, work_dir / "history", OBSERVATION_SCHEMA, header=None
    )
    user_table = TsvTable(spark, work_dir / "users", PROFILE_SCHEMA, header=USER_HEADER)
    staging_table = replay.create_staging_table(spark, work_dir)
    adoption.adopt(legacy, history_table, user_table, staging_table)
    return adoption.count_rows_per_id(
        history_table.read(), staging_table.read(), user_table.read()
    )


def plain_staging_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each snapshot's row and viewer counts with and without quote-aware parsing."""
    staging_dir = replay.restore_files(
        landing_files(spark, folder), new_scratch_dir(spark, "damage")
    )
    return measure_parsing_errors(spark, staging_dir).withColumn(
        "file_name", replay.decode_file_name()
    )


def erase_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase closed accounts from copies of the history and user tables and return the ledger."""
    work_dir = new_scratch_dir(spark, "erase")
    erasure.erase(
        replay.create_working_copy(stream_history(spark, folder), work_dir / "history"),
        replay.create_working_copy(user_profiles(spark, folder), work_dir / "users"),
        user_lookups(spark, folder),
        work_dir / "ledger",
    )
    return erasure.read_ledger(spark, work_dir / "ledger")
