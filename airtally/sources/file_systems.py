"""File system operations that Spark's readers and writers do not provide."""

import os
import shutil
import stat
from contextlib import closing
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """Metadata for a file or directory. `modified` is in seconds since the epoch."""

    name: str
    is_file: bool
    size: int
    modified: float


class HadoopFileSystem:
    """Access to any file system the session can read, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._streams = spark._jvm.org.apache.hadoop.io.IOUtils
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(f"{root}/").getFileSystem(hadoop_conf)

    def entry(self, path: str) -> FileStatus | None:
        if not self._system.exists(self._path(path)):
            return None
        return self._entry(self._system.getFileStatus(self._path(path)))

    def entries(self, folder: str) -> list[FileStatus]:
        return [
            self._entry(status)
            for status in self._system.listStatus(self._path(folder))
        ]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove_folder(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read(self, path: str) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(content)

    def concatenate(self, sources: list[str], target: str) -> None:
        with closing(self._system.create(self._path(target))) as output_stream:
            for source in sources:
                with closing(self._system.open(self._path(source))) as input_stream:
                    self._streams.copyBytes(input_stream, output_stream, 1 << 20)

    @staticmethod
    def _entry(status) -> FileStatus:
        modified = status.getModificationTime() / 1000
        return FileStatus(
            status.getPath().getName(), status.isFile(), status.getLen(), modified
        )


class MountedFileSystem:
    """Direct access to `file:` locations. Much faster per file than Hadoop, and usable in tasks."""

    def entry(self, path: str) -> FileStatus | None:
        try:
            stat_result = os.stat(path)
        except (FileNotFoundError, NotADirectoryError):
            return None
        is_file = stat.S_ISREG(stat_result.st_mode)
        return FileStatus(
            os.path.basename(path), is_file, stat_result.st_size, stat_result.st_mtime
        )

    def entries(self, folder: str) -> list[FileStatus]:
        return [
            entry
            for name in os.listdir(folder)
            if (entry := self.entry(f"{folder}/{name}"))
        ]

    def make_folder(self, path: str) -> None:
        os.makedirs(path, exist_ok=True)

    def rename(self, source: str, target: str) -> None:
        os.rename(source, target)

    def remove_folder(self, path: str) -> None:
        shutil.rmtree(path, ignore_errors=True)

    def read(self, path: str) -> bytes:
        return Path(path).read_bytes()

    def write(self, path: str, content: bytes) -> None:
        Path(path).write_bytes(content)
