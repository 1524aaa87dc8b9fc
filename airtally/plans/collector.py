"""Write complete runs of stored feed pages to snapshots, the history table and the landing folder.

Each of the three writes is atomic and its completion can be detected from storage, so rerunning
the job after an interruption performs only the remaining work. The snapshots created by one call
form one batch. A second copy of each is staged in the batch's outbox, and publishing moves that
copy to landing.

A snapshot of any size is a `stream_<run_id>.tsv` folder of part files, so it can be written in
parallel and published with one rename. A ledger of processed runs limits each call to new or
changed runs.
"""

import logging
import re
import time
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.tab_format import RECORD_TERMINATOR, format_record
from airtally.operators.joins import broadcast_if_small, shuffle_partitions
from airtally.plans import feed
from airtally.schemas import OBSERVATION_SCHEMA, SNAPSHOT_HEADER, text_struct
from airtally.scratch import checkpoint
from airtally.sources.files import Location, LocationLike, write_lines
from airtally.sources.frames import from_rows
from airtally.sources.landing import open_snapshot_files
from airtally.sources.merged_tables import KeyedTable
from airtally.sources.tables import BatchDirectory, TsvTable, save_version

log = logging.getLogger(__name__)

PAGES_PER_PART = 500

_SNAPSHOT_NAME = r"^stream_(\d{14})\.tsv(?:/|$)"
_OUTBOX = "_outbox"
_WITHHELD = "_withheld"
_FINISHED = "_FINISHED"


class PublishError(RuntimeError):
    """Some snapshots could not be moved to the landing folder. The next call retries them."""


@dataclass(frozen=True)
class CollectionReport:
    """Summary of one `collect` call. A run is withheld if its file name already exists in landing."""

    rows_saved: int
    rows_per_second: float
    runs_published: int
    runs_withheld: tuple[str, ...]


def collect(
    pages: DataFrame,
    snapshots: LocationLike,
    history: LocationLike,
    landing: LocationLike,
    pages_per_part: int = PAGES_PER_PART,
) -> CollectionReport:
    """Save every complete run in `pages` that has no snapshot yet.

    Writes `stream_<run_id>.tsv` to `snapshots`, with a header even if the run is empty, and appends
    the same rows to `history` without a header. Only then is the snapshot published to `landing`,
    which must be on the same file system as `snapshots`. Broken and looped runs are skipped.
    """
    start_time = time.monotonic()
    batches = BatchDirectory(snapshots)
    _save_snapshots(pages.withColumn("run_id", feed.run_id()), batches, pages_per_part)
    pending_folders = _unfinished(batches)
    rows_saved = _append_to_history(pages.sparkSession, pending_folders, history)
    published_count, withheld_runs = _publish_pending_runs(
        pending_folders, Location.of(landing)
    )
    for folder in pending_folders:
        (folder / _FINISHED).write_once(b"")
    rows_per_second = rows_saved / (time.monotonic() - start_time)
    report = CollectionReport(
        rows_saved, rows_per_second, published_count, tuple(withheld_runs)
    )
    log.info("%s", report)
    return report


def read_published(spark: SparkSession, landing: LocationLike) -> DataFrame:
    """Read the observations from the snapshots in `landing`, with `run_id` as the first column."""
    records = open_snapshot_files(spark, landing).records().filter("malformed IS NULL")
    run_id = F.regexp_extract("file_name", _SNAPSHOT_NAME, 1)
    return records.select(run_id.alias("run_id"), *OBSERVATION_SCHEMA.names)


def read_runs(spark: SparkSession, snapshots: LocationLike) -> DataFrame:
    """Return the state of each run as last recorded by the collector."""
    return _ledger(spark, BatchDirectory(snapshots)).read().drop("responses")


def write_resume_list(pages: DataFrame, resume_list: LocationLike) -> DataFrame:
    """Save and return the incomplete runs with their page counts, row counts and resume cursors.

    A looped run has no resume cursor, because resuming would only fetch the same pages again.
    """
    runs = feed.compute_run_states(feed.read_links(pages))
    incomplete_runs = runs.filter("run_state != 'complete'").selectExpr(
        "run_id",
        "run_state",
        "page_count AS pages_kept",
        "item_count AS rows_kept",
        "resume_cursor",
    )
    return save_version(incomplete_runs, resume_list)


def _list_snapshots(folder: Location) -> dict[str, str]:
    """Map each run id in `folder` to its snapshot name."""
    matches = (re.match(_SNAPSHOT_NAME, entry.name) for entry in folder.entries())
    return {match[1]: match[0] for match in matches if match}


def _save_snapshots(
    pages: DataFrame, batches: BatchDirectory, pages_per_part: int
) -> None:
    """Write complete runs without a snapshot as one batch, and upsert all processed runs' states."""
    ledger = _ledger(pages.sparkSession, batches)
    _backfill_ledger(ledger, batches)
    changed_runs = broadcast_if_small(
        pages.groupBy("run_id")
        .agg(F.sum(F.hash("fetch_id")).alias("current"))
        .join(ledger.read(), "run_id", "left")
        .filter("run_state IS NULL OR run_state != 'complete' AND responses != current")
        .selectExpr("run_id", "current AS responses")
    )
    if changed_runs.isEmpty():
        return
    pages = pages.join(changed_runs, "run_id", "semi")
    links = feed.read_links(pages)
    chain = checkpoint(feed.build_page_chain(links))
    runs = broadcast_if_small(
        feed.compute_run_states(links, chain).join(changed_runs, "run_id")
    )
    complete_runs = runs.filter("run_state = 'complete'")
    page_keys = chain.join(complete_runs, "run_id", "semi").select(
        "run_id", "fetch_id", "page_no"
    )
    lines = _build_snapshot_lines(
        pages.join(page_keys, ["run_id", "fetch_id"]), pages_per_part
    )
    with batches.new_batch() as folder:
        write_lines(lines, folder)
    ledger.upsert(runs, ledger.next_number())


def _ledger(spark: SparkSession, batches: BatchDirectory) -> KeyedTable:
    """Open the table of run states and `responses` checksums. Runs marked complete have a snapshot."""
    return KeyedTable(
        spark,
        batches.location / "_ledger" / "runs",
        """run_id string, run_state string, requests bigint, failures bigint, page_count bigint,
           item_count bigint, resume_cursor string, responses bigint""",
        keys=["run_id"],
    )


def _backfill_ledger(ledger: KeyedTable, batches: BatchDirectory) -> None:
    """Backfill, without counts, runs saved before the ledger existed or just before an interruption."""
    batch_number = ledger.next_number()
    folders_to_check = (
        _unfinished(batches) if batch_number else map(batches.folder, batches.numbers())
    )
    if rows := [
        (run_id, "complete")
        for folder in folders_to_check
        for run_id in _list_snapshots(folder)
    ]:
        saved_runs = from_rows(ledger.spark, rows, text_struct(["run_id", "run_state"]))
        ledger.upsert(
            saved_runs.join(ledger.read(), saved_runs.columns, "left"), batch_number
        )


def _build_snapshot_lines(pages: DataFrame, pages_per_part: int) -> DataFrame:
    """Build each output `line` with its `file_path`, in feed order, including the outbox copies."""
    part_keys = ["run_id", "part"]
    parts = pages.withColumn("part", F.ceil(F.col("page_no") / pages_per_part))
    # Write cost depends on the file count, so small partitions must not be coalesced.
    parts = parts.repartition(shuffle_partitions(pages), *part_keys)
    # Keep empty pages so that a part file with no items still gets a header.
    items = feed.flatten(parts, [*part_keys, "page_no"], outer=True)
    is_first_row = F.expr(
        f"(page_no - 1) % {pages_per_part} = 0 AND coalesce(item_no, 0) = 0"
    )
    header = F.when(F.col("opens"), "\t".join(SNAPSHOT_HEADER))
    record = F.when(F.isnotnull("item_no"), format_record(OBSERVATION_SCHEMA.names))
    path = F.format_string("stream_%s.tsv/part-%05d.tsv", *part_keys)
    return (
        items.withColumn("opens", is_first_row)
        .filter("opens OR item_no IS NOT NULL")
        .withColumn("line", F.concat_ws(RECORD_TERMINATOR, header, record))
        .withColumn(
            "file_path", F.explode(F.array(path, F.concat(F.lit(f"{_OUTBOX}/"), path)))
        )
        .sortWithinPartitions("file_path", "page_no", "item_no")
    )


def _unfinished(batches: BatchDirectory) -> list[Location]:
    """Return the snapshot batch folders after the last fully processed one, oldest first."""
    newest_first = map(batches.folder, reversed(batches.numbers()))
    return list(
        takewhile(lambda folder: not (folder / _FINISHED).exists(), newest_first)
    )[::-1]


def _append_to_history(
    spark: SparkSession, folders: list[Location], history: LocationLike
) -> int:
    """Append the snapshot batches missing from the history, each identified by its first run id."""
    table = TsvTable(spark, history, OBSERVATION_SCHEMA, header=None, label="runs_from")
    return sum(
        table.append(
            open_snapshot_files(spark, folder).rows(), int(min(_list_snapshots(folder)))
        )
        for folder in folders
    )


def _publish_pending_runs(
    folders: list[Location], landing: Location
) -> tuple[int, list[str]]:
    """Try to publish every pending run, and return the published count and the withheld run ids."""
    published_count = 0
    withheld_runs = []
    failures = {}
    for folder in folders:
        for run_id, name in _list_snapshots(folder / _OUTBOX).items():
            try:
                if _publish_run(folder, name, landing):
                    published_count += 1
                else:
                    log.warning(
                        "run %s is in %s already and was not published",
                        run_id,
                        landing.uri,
                    )
                    withheld_runs.append(run_id)
            except OSError as error:
                failures[run_id] = error
    if failures:
        run_id = min(failures)
        message = f"{len(failures)} runs were not published to {landing.uri}, the first being {run_id}"
        raise PublishError(message) from failures[run_id]
    return published_count, withheld_runs


def _publish_run(folder: Location, name: str, landing: Location) -> bool:
    """Move a snapshot out of the outbox so it is published at most once. Return False if withheld."""
    can_publish = not (landing / name).exists()
    (folder / _OUTBOX / name).move_to(
        (landing if can_publish else folder / _WITHHELD) / name
    )
    return can_publish
