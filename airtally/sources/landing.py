"""Access to the landing directory, which holds snapshots pending ingestion.

A snapshot is any entry whose name ends in `.tsv`: a single file or a directory of part files.
"""

import re
from collections.abc import Callable, Collection, Iterable
from datetime import UTC, datetime
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from airtally.schemas import OBSERVATION_SCHEMA, SNAPSHOT_HEADER, TEXT, TIME, struct
from airtally.scratch import new_scratch_dir
from airtally.sources.files import Location, LocationLike, parallel_for_each
from airtally.sources.frames import from_rows
from airtally.sources.tsv import (
    TSV_SUFFIX,
    TsvFiles,
    file_name,
    percent_decode,
    is_spark_readable,
)

LISTING_SCHEMA = struct(file_name=TEXT, size_bytes=LongType(), landed_at=TIME)

_NAMES_PER_BATCH = 1000


def is_loadable(name: Column) -> Column:
    return name.endswith(TSV_SUFFIX)


def entry_name() -> Column:
    """Return the top-level landing entry (file or directory) that `file_name` belongs to."""
    return F.substring_index("file_name", "/", 1).alias("file_name")


def list_pending_names(landing_dir: Location) -> list[str]:
    return [
        entry.name
        for entry in landing_dir.entries(hidden=True)
        if entry.name.endswith(TSV_SUFFIX)
    ]


def list_folder(spark: SparkSession, landing_dir: LocationLike) -> DataFrame:
    """List the name, size and arrival time of each file and snapshot, if the directory exists."""
    landing_dir = Location.of(landing_dir)
    listing = []
    for entry in landing_dir.entries(hidden=True):
        if entry.is_file or entry.name.endswith(TSV_SUFFIX):
            parts = [entry] if entry.is_file else (landing_dir / entry.name).files()
            landed_at = datetime.fromtimestamp(entry.modified, UTC).replace(tzinfo=None)
            listing.append((entry.name, sum(part.size for part in parts), landed_at))
    return from_rows(spark, listing, LISTING_SCHEMA)


def read_file_texts(spark: SparkSession, landing_dir: LocationLike) -> DataFrame:
    """Read the name, arrival time and full text of each non-empty loadable file or part file."""
    reader = spark.read.options(
        pathGlobFilter=f"*{TSV_SUFFIX}", recursiveFileLookup=True
    )
    since_epoch = "unix_micros(modificationTime) * INTERVAL 1 MICROSECOND"
    return reader.load(Location.of(landing_dir).uri, "binaryFile").select(
        file_name(),
        F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}").alias("landed_at"),
        F.col("content").cast(TEXT).alias("file_text"),
    )


def listing_from_table(files_df: DataFrame) -> DataFrame:
    """Build the file listing for a landing directory that was copied into a table."""
    size = F.octet_length("file_text").cast("long").alias("size_bytes")
    return files_df.select("file_name", size, "landed_at")


def open_snapshot_files(
    spark: SparkSession, directory: LocationLike, names: Collection[str] | None = None
) -> TsvFiles:
    """Open the snapshots in a directory as TSV files of observations with a header."""
    return TsvFiles(
        spark, directory, OBSERVATION_SCHEMA, header=SNAPSHOT_HEADER, names=names
    )


def read_in_place(
    spark: SparkSession,
    directory: LocationLike,
    read_fn: Callable[[TsvFiles], DataFrame],
) -> DataFrame:
    """Apply `read_fn` to all snapshots in a directory without modifying the directory.

    In the rare case that Spark cannot open a snapshot's name, it is read from a copy in the shared
    scratch directory. `read_fn` must preserve the `file_name` column.
    """
    directory = Location.of(directory)
    names = set(list_pending_names(directory))
    unreadable_names = {name for name in names if not is_spark_readable(name)}
    if not unreadable_names:
        return read_fn(open_snapshot_files(spark, directory))
    scratch_dir = new_scratch_dir(spark, "renamed")
    for name in unreadable_names:
        _copy_recursive(directory / name, scratch_dir / _escape_file_name(name))
    copied_df = read_fn(open_snapshot_files(spark, scratch_dir))
    return read_fn(
        open_snapshot_files(spark, directory, names - unreadable_names)
    ).union(copied_df.withColumn("file_name", percent_decode(F.col("file_name"))))


def read_pending_observations(
    spark: SparkSession, landing_dir: LocationLike
) -> DataFrame:
    """Return the rows that loading `landing_dir` would stage."""
    records_df = read_in_place(spark, landing_dir, TsvFiles.records)
    return records_df.filter("malformed IS NULL").select(OBSERVATION_SCHEMA.names)


def _copy_recursive(source: Location, target: Location) -> None:
    if source.entry().is_file:
        target.write_once(source.read_bytes())
    else:
        for part in source.entries():
            _copy_recursive(source / part.name, target / _escape_file_name(part.name))


def _escape_file_name(name: str) -> str:
    return re.sub(r"\A[._]|[:%]", lambda match: f"%{ord(match[0]):X}", name)


def claim_files(
    names: Iterable[str], landing_dir: Location, target_dir: Location
) -> None:
    """Move the loadable entries in `names` from `landing_dir` to `target_dir`.

    Characters that would prevent Spark from opening an entry are percent-encoded. Missing entries
    are treated as already claimed. Entries that already exist in `target_dir` are left for later.
    """

    def claim_file(name: str) -> None:
        if name.endswith(TSV_SUFFIX) and (landing_dir / name).exists():
            destination = target_dir / _escape_file_name(name)
            if not destination.exists():
                (landing_dir / name).move_to(destination)

    for batch in batched(names, _NAMES_PER_BATCH):
        parallel_for_each(claim_file, set(batch))


def release_files(claimed_dir: Location, landing_dir: Location) -> None:
    """Undo `claim_files`, skipping names that have since reappeared in `landing_dir`."""

    def release_file(name: str) -> None:
        if not (landing_dir / unquote(name)).exists():
            (claimed_dir / name).move_to(landing_dir / unquote(name))

    parallel_for_each(release_file, list_pending_names(claimed_dir))
