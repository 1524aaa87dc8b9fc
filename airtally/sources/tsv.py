"""Read and write files in the quoted TSV format defined in `functions.tab_format`."""

import logging
import re
from collections.abc import Collection, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.tab_format import (
    RECORD_TERMINATOR,
    format_header,
    format_record,
    split_fields,
    split_records,
)
from airtally.sources.files import Location, LocationLike, parallel_for_each, is_hidden
from airtally.sources.frames import empty
from airtally.sources.tsv_blocks import assemble_records

log = logging.getLogger(__name__)

# Column names in the header record, or None if the file has no header.
Header = Sequence[str] | None

OnMalformed = Literal["fail", "skip", "keep"]

TSV_SUFFIX = ".tsv"

# Files up to this size are read whole and then split into records. Larger files are read in blocks,
# which requires materializing a compressed copy. Both paths produce the same records and share one
# expression to split them into fields.
SPLIT_THRESHOLD_BYTES = 64 << 20
RECORDS_PER_FILE = 100_000

_RECORD_SCHEMA = "file_path string, file_name string, record_no bigint, record string"


def write(df: DataFrame, folder: LocationLike, header: Header) -> None:
    """Write string columns to `.tsv` files in a new folder, starting each with `header` if given.

    Spark's CSV writer cannot terminate records with CRLF without also changing the line breaks
    inside fields, so records are formatted as a single column and written as text.
    """
    folder = Location.of(folder)
    lines = df.select(format_record(df.columns).alias("line"))
    if header:
        # The low 33 bits of this ID are the row index within the partition.
        is_first_in_file = (
            F.monotonically_increasing_id() % (1 << 33) % RECORDS_PER_FILE == 0
        )
        header_prefix = F.when(is_first_in_file, format_header(header)).otherwise("")
        lines = lines.select(F.concat(header_prefix, "line"))
    writer = lines.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(folder.uri, compression="none", lineSep=RECORD_TERMINATOR)

    def rename_to_tsv(name: str) -> None:
        (folder / name).move_to(folder / (name.removesuffix(".txt") + TSV_SUFFIX))

    parallel_for_each(rename_to_tsv, [part.name for part in folder.files()])


def is_spark_readable(name: str) -> bool:
    return not is_hidden(name) and ":" not in name


def percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def file_name(path: str = "_metadata.file_path") -> Column:
    """Return a row's source file name, prefixed with its `.tsv` folder if it is a part file."""
    name = F.regexp_extract(path, rf"/((?:[^/]*\{TSV_SUFFIX}/)?[^/]*)\z", 1)
    return percent_decode(name).alias("file_name")


class TsvFiles:
    """Reader for a TSV file, file list or folder that maps fields to a string schema by position.

    Missing paths, empty files and header-only files yield no rows, and reading never creates the
    path. Empty fields are read as ''. A subfolder with a `.tsv` suffix holds the part files of one
    logical file. For a folder, use either `recursive` to include all subfolders or `names` to
    select specific files.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: LocationLike | list[Location],
        schema: StructType,
        *,
        header: Header,
        recursive: bool = False,
        names: Collection[str] | None = None,
        split_above_bytes: int = SPLIT_THRESHOLD_BYTES,
    ):
        self._spark = spark
        self._columns = schema.names
        self._header = header
        self._split_above_bytes = split_above_bytes
        self._paths, self._pattern, self._sizes = _resolve_input_paths(
            place, recursive, names
        )

    def lines(self) -> DataFrame:
        """Return `file_name` and `line` for each line, split on CRLF, CR or LF even in quotes."""
        if not self._sizes:
            return empty(
                self._spark, StructType.fromDDL("file_name string, line string")
            )
        return (
            self._reader()
            .text(self._paths)
            .select(file_name(), F.col("value").alias("line"))
        )

    def records(self, with_paths: bool = False) -> DataFrame:
        """Return all data records, including malformed ones.

        The output has `file_name`, `record_no`, `field_count`, the schema columns and `malformed`.
        `record_no` is the 1-based index among a file's data records. `malformed` holds the raw
        record if its field count does not match the schema, and is null otherwise. `with_paths`
        adds `file_path`.
        """
        record_dfs = [empty(self._spark, StructType.fromDDL(_RECORD_SCHEMA))]
        if any(size <= self._split_above_bytes for size in self._sizes):
            record_dfs.append(_split_into_records(self._scan(large=False)))
        if any(size > self._split_above_bytes for size in self._sizes):
            record_dfs.append(
                assemble_records(self._scan(large=True), file_name("file_path"))
            )
        return (
            reduce(DataFrame.unionByName, record_dfs)
            .withColumn("record_no", F.col("record_no") - (1 if self._header else 0))
            .filter("record_no > 0")
            # Use a generator so the split runs once, not once per filter and column that uses it.
            .withColumn("fields", F.explode(F.array(split_fields(F.col("record")))))
            .selectExpr(
                "file_name",
                "record_no",
                "size(fields) AS field_count",
                *[
                    f"nvl(get(fields, {i}), '') AS `{name}`"
                    for i, name in enumerate(self._columns)
                ],
                f"IF(size(fields) = {len(self._columns)}, NULL, record) AS malformed",
                *(["file_path"] if with_paths else []),
            )
        )

    def rows(
        self, malformed: OnMalformed = "fail", with_paths: bool = False
    ) -> DataFrame:
        """Return the schema columns, plus `file_path` if `with_paths` is set.

        `malformed` controls how records with the wrong field count are handled: `fail` raises an
        error, `skip` drops them, and `keep` truncates or pads them to match the schema.
        """
        is_valid = F.col("malformed").isNull()
        message = F.concat(
            "file_name", F.lit(": a record has the wrong number of fields")
        )
        filter_by_mode = {
            "fail": F.when(is_valid, True).otherwise(F.raise_error(message)),
            "skip": is_valid,
            "keep": F.lit(True),
        }
        columns = [*self._columns, "file_path"] if with_paths else self._columns
        return (
            self.records(with_paths).filter(filter_by_mode[malformed]).select(columns)
        )

    def rejects(self) -> DataFrame:
        """Return malformed records as `file_name`, `record_no`, `field_count` and `record`."""
        rejected = self.records().filter("malformed IS NOT NULL")
        return rejected.selectExpr(
            "file_name", "record_no", "field_count", "malformed AS record"
        )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.options(
            pathGlobFilter=self._pattern, recursiveFileLookup=True
        )

    def _scan(self, large: bool) -> DataFrame:
        """Read either the large files line by line or the small files whole, into `value`."""
        df = self._reader().text(
            self._paths, wholetext=not large, lineSep=RECORD_TERMINATOR
        )
        is_large = F.col("_metadata.file_size") > self._split_above_bytes
        return df.filter(is_large == large).select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start",
            file_name(),
            "value",
        )


def _resolve_input_paths(
    place: LocationLike | list[Location], recursive: bool, names: Collection[str] | None
) -> tuple[list[str], str, list[int]]:
    """Return the input paths and glob filter to pass to Spark, and the matching files' sizes."""
    if isinstance(place, list):
        return (
            list(map(literal_path, place)),
            f"*{TSV_SUFFIX}",
            [file.entry().size for file in place],
        )
    place = Location.of(place)
    if (root_entry := place.entry()) and root_entry.is_file:
        if not is_spark_readable(place.name):
            raise ValueError(f"Spark cannot open {place.uri} under that name")
        return [literal_path(place)], "*", [root_entry.size]
    paths = []
    sizes = []
    is_whole_folder = names is None
    for entry in place.entries(hidden=True):
        is_selected = entry.name.endswith(TSV_SUFFIX) and (
            names is None or entry.name in names
        )
        if is_selected and not is_spark_readable(entry.name):
            log.warning(
                "Spark cannot open %s under that name", (place / entry.name).uri
            )
            is_whole_folder = False
        elif is_hidden(entry.name):
            continue
        elif is_selected or (recursive and not entry.is_file):
            parts = (
                [entry] if entry.is_file else (place / entry.name).files(recursive=True)
            )
            sizes += [part.size for part in parts if part.name.endswith(TSV_SUFFIX)]
            paths.append(place / entry.name)
        elif not entry.is_file:
            is_whole_folder = False
    # Spark lists a folder much faster than it looks up each file individually.
    return (
        list(map(literal_path, [place] if is_whole_folder else paths)),
        f"*{TSV_SUFFIX}",
        sizes,
    )


def literal_path(place: Location) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", place.uri)


def _split_into_records(files: DataFrame) -> DataFrame:
    """Split files read with `wholetext` into numbered records."""
    records = F.posexplode(split_records(F.col("value"))).alias("earlier", "record")
    return files.select("file_path", "file_name", records).selectExpr(
        "file_path", "file_name", "earlier + 1L AS record_no", "record"
    )
