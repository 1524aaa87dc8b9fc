"""Migrate a legacy installation that stores its history and its users in one file each.

The legacy files are never modified. Their rows become one batch in each new table, alongside the
batches added by collections, loads and refreshes. No batch is committed until all have been read
back and their row counts verified. Tables that already have their batch are skipped, so a rerun
resumes an interrupted migration.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtally.plans.loader import ADOPTED, REJECT_SCHEMA, StagingTable
from airtally.schemas import (
    OBSERVATION_SCHEMA,
    PROFILE_SCHEMA,
    SNAPSHOT_HEADER,
    USER_HEADER,
)
from airtally.scratch import released_afterwards
from airtally.sources.files import LocationLike
from airtally.sources.landing import read_in_place
from airtally.sources.tables import Table
from airtally.sources.tsv import TsvFiles

log = logging.getLogger(__name__)

_TOTALS = "_TOTALS"


@dataclass(frozen=True)
class LegacyInstallation:
    """Locations of the legacy files. Every file in the `staging` directory has a header row."""

    history: LocationLike
    users: LocationLike
    staging: LocationLike
    history_has_header: bool = False
    users_have_header: bool = False


@dataclass(frozen=True)
class MigrationTotals:
    rows: int = 0
    rejected: int = 0


@dataclass(frozen=True)
class MigrationReport:
    """Row counts migrated into each table, in this run or an earlier one."""

    history: MigrationTotals
    users: MigrationTotals
    staging: MigrationTotals


def adopt(
    legacy: LegacyInstallation, history: Table, users: Table, staging: StagingTable
) -> MigrationReport:
    """Copy every record from `legacy` into the new tables verbatim.

    Duplicates and unexpected header rows are kept as data, and a missing or empty file yields no
    rows. Records with the wrong field count go to `<location>_quarantine` next to their table. No
    batch is committed for a source with no records, so a mistyped path can be fixed by rerunning.
    """
    spark = staging.spark
    history_header = SNAPSHOT_HEADER if legacy.history_has_header else None
    users_header = USER_HEADER if legacy.users_have_header else None
    readers: dict[Table, Callable[[], DataFrame]] = {
        history: lambda: TsvFiles(
            spark, legacy.history, OBSERVATION_SCHEMA, header=history_header
        ).records(),
        users: lambda: TsvFiles(
            spark, legacy.users, PROFILE_SCHEMA, header=users_header
        ).records(),
        staging.loads: lambda: read_in_place(spark, legacy.staging, TsvFiles.records),
    }
    readers = {
        table.with_label(ADOPTED): read_records
        for table, read_records in readers.items()
    }
    staging.ensure()
    with released_afterwards(), ExitStack() as pending_batches:
        for table, read_records in readers.items():
            if not table.numbers():
                pending_batches.enter_context(_stage_batch(read_records(), table))
    spark.catalog.refreshTable(staging.name)
    report = MigrationReport(*map(_read_totals, readers))
    log.info("%s", report)
    return report


def count_rows_per_id(
    history_df: DataFrame, staged_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Count the rows per user ID in each of the three tables, with one shuffle of partial counts."""
    ids_df = (
        history_df.selectExpr(
            "streamer_user_id AS user_id", "'history_rows' AS counted_as"
        )
        .union(staged_df.selectExpr("streamer_user_id", "'staged_rows'"))
        .union(profiles_df.selectExpr("user_id", "'profile_rows'"))
    )
    count_cols = ("history_rows", "staged_rows", "profile_rows")
    return ids_df.groupBy("user_id").agg(
        *[F.count_if(F.col("counted_as") == name).alias(name) for name in count_cols]
    )


def _read_totals(table: Table) -> MigrationTotals:
    totals_file = table.folder(0) / _TOTALS
    return (
        MigrationTotals(**json.loads(totals_file.read_bytes()))
        if totals_file.exists()
        else MigrationTotals()
    )


@contextmanager
def _stage_batch(records: DataFrame, table: Table) -> Iterator[None]:
    """Write and validate the table's batch and its quarantine batch, and commit them on exit."""
    quarantine = Table(
        table.spark, table.location.sibling("_quarantine"), REJECT_SCHEMA, ADOPTED
    )
    metrics = Observation()
    observed_df = records.observe(
        metrics,
        F.expr("count_if(malformed IS NULL) AS rows"),
        F.expr("count(malformed) AS rejected"),
    )
    with table.location.draft_folder() as batch_dir, ExitStack() as quarantine_stack:
        table.write_to(observed_df.filter("malformed IS NULL"), batch_dir)
        totals = MigrationTotals(**metrics.get)
        table.expect_rows(batch_dir, totals.rows)
        (batch_dir / _TOTALS).write_once(json.dumps(asdict(totals)).encode())
        if totals.rejected and not quarantine.has(0):
            quarantine_dir = quarantine_stack.enter_context(quarantine.new_batch(0))
            malformed_df = records.withColumnRenamed("malformed", "record").filter(
                "record IS NOT NULL"
            )
            quarantine.write_to(malformed_df, quarantine_dir)
            quarantine.expect_rows(quarantine_dir, totals.rejected)
        yield
        quarantine_stack.close()
        if totals != MigrationTotals():
            batch_dir.move_to(table.folder(0))
