"""File-based tables with atomic writes, so an interrupted job cannot expose partial output.

Every write is staged in a hidden directory and committed with a single rename. The result is a
plain directory of Parquet or TSV files. Each table supports one writer at a time. Committed data
is never deleted: retention of superseded directories is left to the operator.
"""

import copy
import json
import posixpath
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import reduce
from itertools import product
from typing import NamedTuple, Self
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.sources import tsv
from airtally.sources.files import (
    DRAFT_PREFIX,
    Location,
    LocationLike,
    parallel_for_each,
)
from airtally.sources.frames import empty

_REPLACING = "_REPLACING"


class RowCountMismatchError(RuntimeError):
    """Raised when written data does not read back with the expected row count."""


class FileReplacement(NamedTuple):
    """A staged rewrite, identified by `name`, that replaces `files` (table-relative paths)."""

    name: str
    files: list[str]


class BatchDirectory:
    """A directory of numbered batch subdirectories, starting at `batch=0000000000`.

    Jobs that append to the same directory use different `label`s to keep their batch IDs separate.
    """

    def __init__(self, location: LocationLike, label: str = "batch"):
        self.location = Location.of(location)
        self.label = label

    def with_label(self, label: str) -> Self:
        """Return a view of the same directory that uses the batch ID sequence of `label`."""
        relabeled = copy.copy(self)
        relabeled.label = label
        return relabeled

    def require_folder(self) -> None:
        if (status := self.location.entry()) and status.is_file:
            raise NotADirectoryError(
                f"{self.location.uri} is one file, which can be read but not changed; "
                "adopt it, or move it into a folder of its own and name that folder"
            )

    def numbers(self) -> list[int]:
        self.require_folder()
        split_names = (name.partition("=") for name in self.location.folder_names())
        return sorted(
            int(batch_id) for label, _, batch_id in split_names if label == self.label
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def folder(self, batch_id: int) -> Location:
        return self.location / f"{self.label}={batch_id:010d}"

    def has(self, batch_id: int) -> bool:
        return self.folder(batch_id).exists()

    @contextmanager
    def new_batch(self, batch_id: int | None = None) -> Iterator[Location]:
        """Yield a staging path and commit it as a batch if the block creates it without raising."""
        target = self.folder(self.next_number() if batch_id is None else batch_id)
        with self.location.draft_folder() as staging_dir:
            yield staging_dir
            if staging_dir.exists():
                staging_dir.move_to(target)


class Table(BatchDirectory):
    """A Parquet table appended to in batches. It includes any files already in the directory."""

    def __init__(
        self,
        spark: SparkSession,
        location: LocationLike,
        schema: StructType | str,
        label: str = "batch",
    ):
        super().__init__(location, label)
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._read(self._current())

    def read_with_paths(self) -> DataFrame:
        """Read all rows with a `file_path` column whose values can be passed to `file_at`."""
        return self._read(self._current(), with_paths=True)

    def file_at(self, file_path: str) -> Location:
        return self.location.below(self._relative(unquote(urlsplit(file_path).path)))

    def read_files(self, files: list[Location]) -> DataFrame:
        return self._read(files)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read(self.folder(batch_id))

    def read_since(self, first_batch_id: int) -> DataFrame:
        """Read batch `first_batch_id` and all later batches."""
        later_dfs = [
            self.read_batch(batch_id)
            for batch_id in self.numbers()
            if batch_id > first_batch_id
        ]
        return reduce(DataFrame.union, later_dfs, self.read_batch(first_batch_id))

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Append `df` as one batch and return the number of rows written.

        Pass a `batch_id` to make the call idempotent: an existing batch is not written again.
        Without one, an empty DataFrame creates no batch.
        """
        if batch_id is not None and self.has(batch_id):
            return 0
        target = self.folder(self.next_number() if batch_id is None else batch_id)
        metrics = Observation()
        observed_df = df.select(self.schema.names).observe(
            metrics, F.count("*").alias("rows")
        )
        with self.location.draft_folder() as staging_dir:
            self._write(observed_df, staging_dir)
            if batch_id is not None or metrics.get["rows"]:
                staging_dir.move_to(target)
        return metrics.get["rows"]

    def write_to(self, df: DataFrame, output_dir: Location) -> None:
        """Write `df` to a new directory in the table's format."""
        self._write(df.select(self.schema.names), output_dir)

    def expect_rows(self, directory: Location, expected_count: int) -> None:
        if (actual_count := self._read(directory).count()) != expected_count:
            raise RowCountMismatchError(
                f"{directory.uri} has {actual_count} rows instead of {expected_count}"
            )

    def prepare_replacement(
        self, files: list[Location], df: DataFrame, expected_count: int
    ) -> FileReplacement:
        """Stage `df` as the replacement for `files` and verify its row count."""
        staging_dir = self.location.unused_draft()
        self.write_to(df, staging_dir / "data")
        self.expect_rows(staging_dir / "data", expected_count)
        paths = sorted(self._relative(file.path) for file in files)
        return FileReplacement(staging_dir.name.removeprefix(DRAFT_PREFIX), paths)

    def replace_files(self, replacement: FileReplacement) -> Location:
        """Commit the staged rows and archive the old files in the returned directory. Idempotent.

        While the old files are being moved, a manifest in the table tells `read` to skip them.
        """
        staging_dir = self.location / (DRAFT_PREFIX + replacement.name)
        manifest = self.location / _REPLACING
        archive_dir = self.location.sibling("_replaced") / replacement.name

        def archive_file(path: str) -> None:
            if self.location.below(path).exists():
                self.location.below(path).move_to(archive_dir.below(path))

        if staging_dir.exists():
            manifest.write_once(json.dumps(replacement).encode())
            staging_dir.move_to(self._rewritten(replacement))
        if manifest.exists():
            parallel_for_each(archive_file, replacement.files)
            manifest.move_to(archive_dir / manifest.name)
        return archive_dir

    def set_drafts_aside(self) -> None:
        """Move uncommitted output left by killed writers to `<location>_replaced`."""
        self.require_folder()
        archive_dir = self.location.sibling("_replaced")
        for entry in self.location.entries(hidden=True):
            if entry.name.startswith(DRAFT_PREFIX):
                (self.location / entry.name).move_to(archive_dir / entry.name)

    def _rewritten(self, replacement: FileReplacement) -> Location:
        return self.location / f"rewritten={replacement.name}"

    def _relative(self, path: str) -> str:
        return posixpath.relpath(path, self.location.path)

    def _current(self) -> Location | list[Location]:
        """Return the table directory or, during a replacement, the files not being replaced."""
        if (manifest := self.location / _REPLACING).exists():
            replacement = FileReplacement(*json.loads(manifest.read_bytes()))
            if self._rewritten(replacement).exists():
                replaced_files = set(map(self.location.below, replacement.files))
                return [
                    file for file in self.location.walk() if file not in replaced_files
                ]
        return self.location

    def _write(self, df: DataFrame, output_dir: Location) -> None:
        df.to(self.schema).write.parquet(output_dir.uri)

    def _read(
        self, source: Location | list[Location], with_paths: bool = False
    ) -> DataFrame:
        if isinstance(source, Location):
            source = [source] if source.exists() else []
        df = empty(self.spark, self.schema)
        path_col = F.lit("")
        if source:
            reader = self.spark.read.schema(self.schema).option(
                "recursiveFileLookup", True
            )
            df = reader.parquet(*map(tsv.literal_path, source))
            path_col = F.col("_metadata.file_path")
        return df.withColumn("file_path", path_col) if with_paths else df


class TsvTable(Table):
    """A `Table` stored as tab-separated files."""

    def __init__(
        self,
        spark: SparkSession,
        location: LocationLike,
        schema: StructType,
        *,
        header: tsv.Header,
        malformed: tsv.OnMalformed = "fail",
        label: str = "batch",
    ):
        super().__init__(spark, location, schema, label)
        self.header = header
        self.malformed = malformed

    def read_with_paths(self) -> DataFrame:
        if self.malformed == "skip":
            raise ValueError(
                "a job that rewrites files must see their torn records, not skip them"
            )
        return super().read_with_paths()

    def _write(self, df: DataFrame, output_dir: Location) -> None:
        tsv.write(df, output_dir, self.header)

    def _read(
        self, source: Location | list[Location], with_paths: bool = False
    ) -> DataFrame:
        files = tsv.TsvFiles(
            self.spark, source, self.schema, header=self.header, recursive=True
        )
        return files.rows(self.malformed, with_paths)


class VersionedTable(BatchDirectory):
    """A Parquet table that is atomically overwritten. Readers see the old or the new version."""

    def __init__(self, spark: SparkSession, location: LocationLike, schema: StructType):
        super().__init__(location)
        self.spark = spark
        self.schema = schema

    def read(self) -> DataFrame:
        if versions := self.numbers():
            return self.read_from(self.folder(versions[-1]))
        return empty(self.spark, self.schema)

    def read_from(self, version_dir: Location) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(version_dir.uri)
            .select(self.schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        with self.new_batch() as staging_dir:
            df.select(self.schema.names).write.parquet(staging_dir.uri)


def save_version(df: DataFrame, location: LocationLike) -> DataFrame:
    """Write `df` as the latest version of the table at `location` and read it back."""
    table = VersionedTable(df.sparkSession, location, df.schema)
    table.replace(df)
    return table.read()


def replace_dates(
    outputs: Mapping[LocationLike, DataFrame], column: str, dates: Collection[date] = ()
) -> None:
    """Overwrite partitions, by date `column`, across tables that each hold part of one dataset.

    Any date that appears in one of the `outputs` or in `dates` is overwritten in all the tables.
    Other partitions are unchanged. The old partitions are archived in the hidden `_replaced`
    directory, so a bad rerun can be rolled back.
    """
    partition_names = {f"{column}={day}" for day in dates}
    with ExitStack() as stack:
        staging_dirs = {}
        for location, df in outputs.items():
            table_dir = Location.of(location)
            staging_dirs[table_dir] = stack.enter_context(table_dir.draft_folder())
            df.write.partitionBy(column).parquet(staging_dirs[table_dir].uri)
            partition_names.update(staging_dirs[table_dir].folder_names())
        run_id = uuid.uuid4().hex
        for name, (table_dir, staging_dir) in product(
            sorted(partition_names), staging_dirs.items()
        ):
            if (table_dir / name).exists():
                (table_dir / name).move_to(table_dir / "_replaced" / run_id / name)
            if (staging_dir / name).exists():
                (staging_dir / name).move_to(table_dir / name)
