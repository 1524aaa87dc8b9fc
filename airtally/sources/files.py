"""File and directory operations on any file system that Spark supports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import accumulate, batched
from operator import truediv
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.tab_format import RECORD_TERMINATOR
from airtally.sources.file_systems import (
    FileStatus,
    HadoopFileSystem,
    MountedFileSystem,
)

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)"
)

DRAFT_PREFIX = "_draft-"

_MAX_IO_THREADS = 16
_IO_BATCH_SIZE = 1000
_LINES_PER_BATCH = 4096


def _qualify_path(path: str) -> str:
    """Resolve a path to a fully qualified URI, as Spark would."""
    if _URI_PATTERN.fullmatch(path):
        return path
    default_fs = SparkSession.active().sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"expected an absolute path or a URI, got {path!r}")
    return default_fs.rstrip("/") + path


@dataclass(frozen=True)
class Location:
    """A file or directory at `path` on the file system identified by the URI `root`."""

    root: str
    path: str
    system: HadoopFileSystem | MountedFileSystem = field(repr=False, compare=False)

    @classmethod
    def of(cls, location: LocationLike) -> Location:
        if isinstance(location, Location):
            return location
        scheme, authority, path = _URI_PATTERN.fullmatch(
            _qualify_path(os.fspath(location))
        ).groups("")
        root = f"{scheme}://{authority}"
        fs = (
            MountedFileSystem()
            if scheme == "file"
            else HadoopFileSystem(SparkSession.active(), root)
        )
        return cls(root, path.rstrip("/"), fs)

    def __truediv__(self, name: str) -> Location:
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"not a file name: {name!r}")
        return replace(self, path=f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        return self.root + self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return replace(self, path=self.path.rpartition("/")[0])

    def sibling(self, suffix: str) -> Location:
        return self.parent / (self.name + suffix)

    def below(self, relative_path: str) -> Location:
        return reduce(truediv, relative_path.split("/"), self)

    def entry(self) -> FileStatus | None:
        return self.system.entry(self.path)

    def exists(self) -> bool:
        return self.entry() is not None

    def entries(self, hidden: bool = False) -> list[FileStatus]:
        """List this directory's entries sorted by name, or return an empty list if it is missing.

        Set `hidden` to include names that Spark's readers skip, which writers use for temporary output.
        """
        entries = self.system.entries(self.path) if self.exists() else []
        return sorted(entry for entry in entries if hidden or not is_hidden(entry.name))

    def files(self, recursive: bool = False) -> list[FileStatus]:
        statuses = []
        for entry in self.entries():
            if entry.is_file:
                statuses.append(entry)
            elif recursive:
                statuses += (self / entry.name).files(recursive)
        return statuses

    def walk(self) -> Iterator[Location]:
        """Recursively yield the non-hidden files in this directory."""
        for entry in self.entries():
            yield from (
                [self / entry.name] if entry.is_file else (self / entry.name).walk()
            )

    def folder_names(self) -> list[str]:
        return [entry.name for entry in self.entries() if not entry.is_file]

    def make_folder(self) -> None:
        self.system.make_folder(self.path)

    def move_to(self, target: Location) -> None:
        """Rename to `target` without overwriting. Raises `OSError` on any failure."""
        if self.root != target.root:
            raise OSError(f"{self.uri} and {target.uri} are on different file systems")
        try:
            if target.exists():
                raise FileExistsError(target.uri)
            target.parent.make_folder()
            self.system.rename(self.path, target.path)
        except Py4JJavaError as exc:
            raise OSError(f"could not move {self.uri} to {target.uri}") from exc

    def read_bytes(self) -> bytes:
        return self.system.read(self.path)

    def write_once(self, content: bytes) -> None:
        """Create this file atomically. An existing file is left unchanged, so retries are safe."""
        if self.exists():
            return
        self.parent.make_folder()
        temp_file = self.parent.unused_draft()
        self.system.write(temp_file.path, content)
        self.system.rename(temp_file.path, self.path)

    def unused_draft(self) -> Location:
        return self / (DRAFT_PREFIX + uuid.uuid4().hex)

    @contextmanager
    def draft_folder(self) -> Iterator[Location]:
        """Yield a hidden staging path in this directory. Anything left there is deleted on exit."""
        staging_root = self.unused_draft()
        staging_root.make_folder()
        try:
            yield staging_root / "data"
        finally:
            self.system.remove_folder(staging_root.path)


LocationLike = str | os.PathLike | Location


def is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def parallel_for_each[T](action: Callable[[T], None], items: Iterable[T]) -> None:
    """Apply an I/O-bound action, such as a rename, to each item using a thread pool."""
    with ThreadPoolExecutor(_MAX_IO_THREADS) as pool:
        for batch in batched(items, _IO_BATCH_SIZE):
            list(pool.map(action, batch))


def write_lines(lines_df: DataFrame, output_dir: Location) -> None:
    """Write each `line`, terminated by CRLF, to its `file_path` relative to `output_dir`.

    Spark's writers generate their own file names, but these names are significant. All lines of a
    file must be in the same partition, sorted by `file_path` and then by line order.
    """
    with output_dir.parent.draft_folder() as staging_dir:

        def commit_partition(partition: str) -> None:
            (part_file,) = (staging_dir / partition).files()
            path = unquote(partition.removeprefix("file_path="))
            (staging_dir / partition / part_file.name).move_to(output_dir.below(path))

        writer = lines_df.select("file_path", "line").write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("file_path").text(staging_dir.uri, "none", RECORD_TERMINATOR)
        parallel_for_each(commit_partition, staging_dir.folder_names())


def write_files(files_df: DataFrame, output_dir: Location) -> None:
    """Write each row's `file_text` to its `file_path` relative to `output_dir`, on the executors.

    On file systems accessed through Hadoop, a trailing CRLF is added if the text lacks one.
    """
    if isinstance(output_dir.system, MountedFileSystem):
        _write_to_mount(files_df.select("file_path", "file_text"), output_dir)
    else:
        line = F.regexp_replace("file_text", rf"{RECORD_TERMINATOR}\z", "")
        write_lines(files_df.withColumn("line", line), output_dir)


def write_single_file(lines_df: DataFrame, target: Location) -> None:
    """Write each `line`, terminated by CRLF, to a single new file at `target`.

    On a mounted file system, the lines are staged as compressed part files, which tasks decompress
    to their offsets in the output. Hadoop allows only one writer per file, so there uncompressed
    part files are concatenated sequentially.
    """
    with (
        target.parent.draft_folder() as parts_dir,
        target.parent.draft_folder() as temp_file,
    ):
        if isinstance(target.system, MountedFileSystem):
            line_bytes = F.concat("line", F.lit(RECORD_TERMINATOR)).cast("binary")
            sized_df = lines_df.select(
                line_bytes.alias("line"), F.length(line_bytes).alias("size")
            )
            sized_df.write.parquet(parts_dir.uri, compression="zstd")
            temp_file.write_once(b"")
            _decompress_to_offsets(lines_df.sparkSession, parts_dir, temp_file.path)
        else:
            lines_df.select("line").write.text(parts_dir.uri, "none", RECORD_TERMINATOR)
            paths = [(parts_dir / file.name).path for file in parts_dir.files()]
            target.system.concatenate(paths, temp_file.path)
        temp_file.move_to(target)


def _decompress_to_offsets(
    spark: SparkSession, parts_dir: Location, target_path: str
) -> None:
    def iter_column_batches(path: str, column: str) -> Iterator[list]:
        with pq.ParquetFile(path) as part_file:
            for batch in part_file.iter_batches(
                _LINES_PER_BATCH, columns=[column], use_threads=False
            ):
                yield batch[column].to_numpy(zero_copy_only=False).tolist()

    def compute_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [
                sum(map(sum, iter_column_batches(path, "size")))
                for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("size", pa.array(sizes, pa.int64()))

    def decompress_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(target_path, "r+b") as output_file:
                    output_file.seek(part["offset"])
                    output_file.writelines(
                        map(b"".join, iter_column_batches(part["path"], "line"))
                    )
            yield batch

    paths = [(parts_dir / file.name).path for file in parts_dir.files()]
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    sizes = dict(
        paths_df.mapInArrow(compute_sizes, "path string, size bigint").collect()
    )
    offsets = list(accumulate(map(sizes.get, paths), initial=0))
    offsets_df = spark.createDataFrame(
        pa.table({"path": paths, "offset": offsets[:-1]})
    )
    offsets_df.mapInArrow(decompress_parts, offsets_df.schema).write.format(
        "noop"
    ).mode("append").save()


def _write_to_mount(files_df: DataFrame, output_dir: Location) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = []
        for batch in batches:
            for path, text in zip(*batch.columns):
                output_dir.below(path.as_py()).write_once(text.as_buffer())
            sample = [batch.select(["file_path"])[:1]]
        yield from sample

    # Check one file per task to verify that its executor shares the directory with the driver.
    for (path,) in files_df.mapInArrow(write_partition, "file_path string").collect():
        if not output_dir.below(path).exists():
            raise OSError(f"{output_dir.uri} is not shared with all executors")
