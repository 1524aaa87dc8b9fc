"""Load landed snapshots into the staging table exactly once.

A load first *claims* its files by moving them from landing into an archive directory named after
its batch number. It then parses that directory into a Parquet batch with the same number. A file is
therefore always in exactly one state: pending, claimed or staged. An interrupted load resumes from
the claimed directory that has no batch. Unreadable files are moved out so they do not block others.
"""

import json
import logging
import re
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from airtally.schemas import OBSERVATION_SCHEMA, text_struct
from airtally.sources.files import Location, LocationLike
from airtally.sources.frames import from_rows
from airtally.sources.landing import (
    entry_name,
    release_files,
    open_snapshot_files,
    claim_files,
    list_pending_names,
)
from airtally.sources.tables import BatchDirectory, Table
from airtally.sources.tsv import percent_decode

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
REJECT_SCHEMA = "file_name string, record_no bigint, field_count int, record string"

# Label of the batch migrated from a previous installation.
ADOPTED = "adopted"

_STAGED = "_STAGED"
_READ_FAILURE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S*\] .*? file \S*/batch=\d+/([^/\s]*\.tsv)[/.]"
)


class MalformedRecordsError(ValueError):
    """Raised when a strict load finds records that do not match the observation schema."""


@dataclass(frozen=True)
class LoadCounts:
    """File and row counts for a load. Files listed in `unreadable` are excluded from `files`."""

    files: int = 0
    rows: int = 0
    rejected: int = 0
    unreadable: tuple[str, ...] = ()

    def __add__(self, other: "LoadCounts") -> "LoadCounts":
        return LoadCounts(
            **{name: value + getattr(other, name) for name, value in vars(self).items()}
        )


@dataclass(frozen=True)
class LoadReport:
    counts: LoadCounts
    preview: list[Row] = field(repr=False)

    @property
    def skipped(self) -> bool:
        return self.counts.files == 0


class StagingTable:
    """An external catalog table with 14 string columns, named `database.table`.

    It uses three sibling directories: `<location>_archive` for loaded files,
    `<location>_quarantine` for malformed records, and `<location>_unreadable` for unreadable files.
    A missing database is created at `database_location`, which defaults to the session's warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: LocationLike,
        database_location: LocationLike | None = None,
    ):
        location = Location.of(location)
        self.spark = spark
        self.name = name
        self.database_location = database_location
        # The data files also store each row's source file, which the catalog table does not expose.
        self.loads = Table(
            spark, location, text_struct([*OBSERVATION_SCHEMA.names, "file_name"])
        )
        self.archive = BatchDirectory(location.sibling("_archive"))
        self.quarantine = Table(spark, location.sibling("_quarantine"), REJECT_SCHEMA)
        self.unreadable = BatchDirectory(location.sibling("_unreadable"))

    def ensure(self) -> None:
        """Create the database and table if they do not exist."""
        if not self.spark.catalog.tableExists(self.name):
            self._create()
            return
        describe_sql = "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON"
        actual_location = json.loads(
            self.spark.sql(describe_sql, {"name": self.name}).first()[0]
        )["location"]
        if unquote(Location.of(actual_location).path) != unquote(
            self.loads.location.path
        ):
            raise ValueError(
                f"{self.name} exists with another location: {actual_location}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _create(self) -> None:
        if database := self.name.rpartition(".")[0]:
            statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
            params = {"database": database}
            if self.database_location:
                statement += " LOCATION :location"
                params["location"] = Location.of(self.database_location).uri
            self.spark.sql(statement, params)
        self.loads.location.make_folder()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({OBSERVATION_SCHEMA.toDDL()})
                USING parquet OPTIONS (recursiveFileLookup true) LOCATION :location""",
            {"name": self.name, "location": self.loads.location.uri},
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def preview(self) -> DataFrame:
        return self.read().limit(PREVIEW_ROWS)

    def next_load(self) -> int:
        """Return the batch number of the interrupted load, if any, or else a new batch number.

        The `_STAGED` markers are stored in the archive, so truncating the table causes no reload.
        """
        batch_number = max(self.archive.next_number() - 1, self.loads.next_number())
        return (
            batch_number + 1
            if (self.archive.folder(batch_number) / _STAGED).exists()
            else batch_number
        )

    def claimed(self) -> Location:
        """Return the archive directory for the next load's claimed files."""
        return self.archive.folder(self.next_load())

    def stage_claimed(self, strict: bool = False) -> LoadCounts:
        """Append the claimed files to the table, after quarantining their malformed records."""
        batch_number = self.next_load()
        counts = LoadCounts()
        while file_count := len(list_pending_names(self.archive.folder(batch_number))):
            try:
                return counts + self._stage(batch_number, file_count, strict)
            except Py4JJavaError as error:
                if not (match := _READ_FAILURE_PATTERN.search(str(error))):
                    raise
                unreadable_file = self.archive.folder(batch_number) / unquote(match[1])
                counts += self._set_aside(unreadable_file, error)
        return counts

    def _set_aside(self, file: Location, error: Exception) -> LoadCounts:
        target_dir = self.unreadable.folder(self.unreadable.next_number())
        (target_dir / "reason.txt").write_once(str(error).encode())
        file.move_to(target_dir / unquote(file.name))
        log.warning(
            "%s could not be read and was moved to %s",
            unquote(file.name),
            target_dir.uri,
        )
        return LoadCounts(unreadable=(unquote(file.name),))

    def _stage(self, batch_number: int, file_count: int, strict: bool) -> LoadCounts:
        archive_dir = self.archive.folder(batch_number)
        decoded_file_name = {"file_name": percent_decode(F.col("file_name"))}
        # A single pass writes the valid rows and collects the files to re-read for rejects.
        observer = Observation()
        records = open_snapshot_files(self.spark, archive_dir).records()
        records = records.observe(
            observer,
            F.expr("count_if(malformed IS NULL) AS rows"),
            F.expr("count(malformed) AS rejected"),
            F.collect_set(F.when(F.isnotnull("malformed"), entry_name())).alias(
                "flawed_files"
            ),
        )
        with self.loads.new_batch(batch_number) as batch:
            valid_rows = records.filter("malformed IS NULL").withColumns(
                decoded_file_name
            )
            valid_rows.select(self.loads.schema.names).write.parquet(batch.uri)
            metrics = observer.get
            if malformed_files := set(metrics["flawed_files"]):
                if strict:
                    raise MalformedRecordsError(
                        f"{metrics['rejected']} malformed records, the first in {min(malformed_files)}"
                    )
                rejects = open_snapshot_files(
                    self.spark, archive_dir, malformed_files
                ).rejects()
                self.quarantine.append(
                    rejects.withColumns(decoded_file_name), batch_number
                )
        counts = LoadCounts(file_count, metrics["rows"], metrics["rejected"])
        (archive_dir / _STAGED).write_once(json.dumps(asdict(counts)).encode())
        self.spark.catalog.refreshTable(self.name)
        return counts

    def counts_of(self, batch_number: int) -> LoadCounts:
        """Return a load's counts from its marker file, or recount if it is missing or empty."""
        archive_dir = self.archive.folder(batch_number)
        if (archive_dir / _STAGED).exists() and (
            marker_json := (archive_dir / _STAGED).read_bytes()
        ):
            return LoadCounts(**json.loads(marker_json) | {"unreadable": ()})
        row_counts = (
            table.read_batch(batch_number).count()
            for table in (self.loads, self.quarantine)
        )
        return LoadCounts(len(list_pending_names(archive_dir)), *row_counts)

    def file_ledger(self, batch_number: int) -> DataFrame:
        """Return a load's loaded, rejected and streamer counts per file, including empty files."""
        file_names = [
            (unquote(name),)
            for name in list_pending_names(self.archive.folder(batch_number))
        ]
        loaded = self.loads.read_batch(batch_number).select(
            "file_name", "streamer_user_id"
        )
        rejected = self.quarantine.read_batch(batch_number).select(
            "file_name", "record_no"
        )
        entries = (
            from_rows(self.spark, file_names, text_struct(["file_name"]))
            .unionByName(loaded, allowMissingColumns=True)
            .unionByName(rejected, allowMissingColumns=True)
        )
        return entries.groupBy(entry_name()).agg(
            F.count("streamer_user_id").alias("loaded_rows"),
            F.count("record_no").alias("rejected_rows"),
            F.count_distinct("streamer_user_id").alias("streamers"),
        )


def load_pending_files(
    landing: LocationLike, staging: StagingTable, strict: bool = False
) -> LoadCounts:
    """Resume any interrupted load, then stage the `.tsv` files in `landing`, ignoring other files.

    In `strict` mode, a malformed record aborts the whole load and returns its files to `landing`.
    """
    landing = Location.of(landing)
    try:
        resumed_counts = staging.stage_claimed(strict)
        claim_files(list_pending_names(landing), landing, staging.claimed())
        return resumed_counts + staging.stage_claimed(strict)
    except MalformedRecordsError:
        release_files(staging.claimed(), landing)
        raise


def load(
    landing: LocationLike, staging: StagingTable, strict: bool = False
) -> LoadReport:
    """Run the loader job: create the table if needed, load pending files, and log a preview."""
    staging.ensure()
    counts = load_pending_files(landing, staging, strict)
    report = LoadReport(counts, staging.read().take(PREVIEW_ROWS))
    log.info(
        "%s: %s",
        staging.name,
        "no file waits, load skipped" if report.skipped else counts,
    )
    for row in report.preview:
        log.info("%s", row)
    return report


class DailyLoadLog:
    """An audit log of scheduled loads, stored as one small JSON file per load.

    Each entry sums the marker file counts of all loads since the previous entry. This avoids a
    table scan and includes any load that was interrupted before its own entry was written.
    """

    SCHEMA = (
        "load_date date, files_loaded bigint, rows_loaded bigint, staged_rows bigint"
    )

    def __init__(self, staging: StagingTable, location: LocationLike):
        self.staging = staging
        self.location = Location.of(location)

    def load(self, landing: LocationLike, load_date: date) -> None:
        """Run the load for `load_date` and write its log entry."""
        self.staging.ensure()
        load_pending_files(landing, self.staging)
        log_files = self.location.files()
        previous_entry = {"loads": 0, "staged_rows": 0}
        if log_files:
            previous_entry = json.loads(
                (self.location / log_files[-1].name).read_bytes()
            )
        elif (adopted := self.staging.loads.with_label(ADOPTED)).has(0):
            previous_entry["staged_rows"] = adopted.read_batch(0).count()
        load_count = self.staging.next_load()
        added = sum(
            map(self.staging.counts_of, range(previous_entry["loads"], load_count)),
            LoadCounts(),
        )
        entry = {
            "load_date": load_date.isoformat(),
            "loads": load_count,
            "files_loaded": added.files,
            "rows_loaded": added.rows,
            "staged_rows": previous_entry["staged_rows"] + added.rows,
        }
        (self.location / f"{len(log_files):010d}.json").write_once(
            json.dumps(entry).encode()
        )

    def read(self) -> DataFrame:
        """Return one row per date, aggregating multiple loads of the same date."""
        self.location.make_folder()
        entries = self.staging.spark.read.schema(self.SCHEMA).json(self.location.uri)
        return entries.groupBy("load_date").agg(
            F.sum("files_loaded").alias("files_loaded"),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.max("staged_rows").alias("staged_rows"),
            (F.sum("files_loaded") == 0).alias("skipped"),
        )
