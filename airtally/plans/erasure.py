"""Erase streamers whose accounts no longer exist in the user service.

Only files that contain such a streamer are rewritten. A run first stages all of its changes: the
retained rows, validated against the expected row counts, and the new ledger entries. One atomic
rename marks that plan as *pending*. The remaining steps are renames, which the next run completes
if this one is interrupted.

Replaced files are moved out of the table to `<location>_replaced`. They still contain the erased
rows, and the data owner must delete them: like every job here, this one never deletes its input.
"""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.joins import leave_out, semi_join_keys
from airtally.plans.lookups import find_closed_accounts
from airtally.schemas import STREAMER_ID_COLUMN
from airtally.scratch import checkpoint
from airtally.sources.files import LocationLike
from airtally.sources.tables import FileReplacement, Table

log = logging.getLogger(__name__)

LEDGER = """user_id string, confirmed_at timestamp_ntz,
            observations_removed bigint, profiles_removed bigint"""

_KEYS = {"observations_removed": STREAMER_ID_COLUMN, "profiles_removed": "user_id"}
_PENDING = "_pending"
_PLAN = "_PLAN"


@dataclass(frozen=True)
class ErasureReport:
    """Counts of the rows removed by one call, and the folders the replaced files were moved to."""

    observations_removed: int = 0
    profiles_removed: int = 0
    replaced_files: tuple[str, ...] = ()

    def __add__(self, other: "ErasureReport") -> "ErasureReport":
        return ErasureReport(
            *(value + getattr(other, name) for name, value in vars(self).items())
        )


def erase(
    history: Table, users: Table, lookups: DataFrame, ledger: LocationLike
) -> ErasureReport:
    """Remove all rows of the accounts that `lookups` shows as closed, and record this in `ledger`.

    All other rows are retained, including duplicates. Each table is updated atomically, even if
    the job is interrupted. A call that finds nothing new is a no-op.
    """
    tables = dict(zip(_KEYS, (history, users)))
    ledger_table = Table(history.spark, ledger, LEDGER)
    resumed_report = _carry_out(tables, ledger_table)
    _prepare_erasure_plan(
        tables, checkpoint(find_closed_accounts(lookups)), ledger_table
    )
    report = resumed_report + _carry_out(tables, ledger_table)
    log.info("%s", report)
    return report


def read_ledger(spark: SparkSession, ledger: LocationLike) -> DataFrame:
    """Return each closed account's latest confirmation time and total rows removed across runs."""
    return _aggregate_by_user_id(Table(spark, ledger, LEDGER).read())


def _aggregate_by_user_id(entries: DataFrame) -> DataFrame:
    return entries.groupBy("user_id").agg(
        F.max("confirmed_at").alias("confirmed_at"),
        *[F.zeroifnull(F.sum(count_col)).alias(count_col) for count_col in _KEYS],
    )


def _prepare_erasure_plan(
    tables: dict[str, Table], closed_accounts: DataFrame, ledger: Table
) -> None:
    """Stage a pending plan if a confirmation is missing from the ledger or a table has a closed id."""
    entries = closed_accounts.join(ledger.read(), ["user_id", "confirmed_at"], "anti")
    plan = {}
    for count_col, table in tables.items():
        table.set_drafts_aside()
        key = _KEYS[count_col]
        closed_ids = closed_accounts.select(F.col("user_id").alias(key))
        matched_rows = semi_join_keys(
            table.read_with_paths().select(key, "file_path"), closed_ids
        )
        match_counts = checkpoint(
            matched_rows.groupBy(key, "file_path").agg(F.count("*").alias(count_col))
        )
        removals = match_counts.select(F.col(key).alias("user_id"), count_col)
        entries = entries.unionByName(removals, allowMissingColumns=True)
        if counts_by_file := dict(
            match_counts.groupBy("file_path").sum(count_col).collect()
        ):
            files = list(map(table.file_at, counts_by_file))
            removed_count = sum(counts_by_file.values())
            rows = table.read_files(files)
            replacement = table.prepare_replacement(
                files, leave_out(rows, closed_ids), rows.count() - removed_count
            )
            plan[count_col] = {"removed": removed_count, "replacement": replacement}
    if plan or not entries.isEmpty():
        with ledger.location.draft_folder() as staging_dir:
            ledger.write_to(_aggregate_by_user_id(entries), staging_dir)
            (staging_dir / _PLAN).write_once(json.dumps(plan).encode())
            staging_dir.move_to(ledger.location / _PENDING)


def _carry_out(tables: dict[str, Table], ledger: Table) -> ErasureReport:
    """Apply the pending plan. Its ledger entries are committed last, after the rows are removed."""
    pending_dir = ledger.location / _PENDING
    if not pending_dir.exists():
        return ErasureReport()
    report = ErasureReport()
    for count_col, step in json.loads((pending_dir / _PLAN).read_bytes()).items():
        replaced_dir = tables[count_col].replace_files(
            FileReplacement(*step["replacement"])
        )
        report += ErasureReport(
            **{count_col: step["removed"]}, replaced_files=(replaced_dir.uri,)
        )
    pending_dir.move_to(ledger.folder(ledger.next_number()))
    return report
