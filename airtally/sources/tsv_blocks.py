"""Find record boundaries in large TSV files, whose blocks are read in arbitrary order.

A task cannot know whether its block starts inside a quoted field, so it tracks the quote state for
both cases. One summary row per block then determines which case applies. Only the lines of records
that contain a quoted CRLF are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.tab_format import RECORD_TERMINATOR, ends_inside_quotes
from airtally.operators.joins import broadcast_if_small
from airtally.scratch import materialize

_BLOCK_KEY = ["file_path", "file_block_start"]

# Whether a line starts and ends inside quotes, and the running count of records started in its block.
_BLOCK_STATE_TYPE = (
    "struct<starts_inside: boolean, ends_inside: boolean, records: bigint>"
)
_LINE_STATE_SCHEMA = f"""file_path string, file_block_start bigint, file_size bigint, line binary,
    line_bytes int, line_no bigint, if_outside {_BLOCK_STATE_TYPE}, if_inside {_BLOCK_STATE_TYPE}"""


def assemble_records(lines: DataFrame, file_name: Column) -> DataFrame:
    """Assemble lines into numbered records, merging lines that were split at a quoted CRLF.

    `lines` is a text scan with `file_path`, `file_block_start`, `file_size` and `value` columns.
    `file_name` is an expression derived from `file_path`.
    """
    value = F.col("value")
    opens_quote = ends_inside_quotes(value)
    resets_state = value.contains('"') & (
        opens_quote == ends_inside_quotes(F.concat(F.lit('"'), value))
    )
    flagged_lines = lines.select(
        *_BLOCK_KEY,
        "file_size",
        value.cast("binary").alias("line"),
        F.octet_length(value).alias("line_bytes"),
        opens_quote.alias("opens"),
        resets_state.alias("settles"),
    )
    # Materialize to pin the block boundaries and line numbers, which could differ on a rescan.
    lines = materialize(
        flagged_lines.mapInArrow(_track_quote_state, _LINE_STATE_SCHEMA),
        compression="zstd",
    )
    line_state = F.expr("IF(begins_inside, if_inside, if_outside)")
    lines = lines.join(
        broadcast_if_small(_compute_block_start_states(lines, file_name)), _BLOCK_KEY
    )
    lines = lines.withColumn(
        "record_no", F.col("records_before") + line_state["records"]
    )
    is_fragment = line_state["starts_inside"] | line_state["ends_inside"]

    record_key = ["file_path", "file_name", "record_no"]
    text = F.col("line").cast("string")
    single_line_df = lines.filter(~is_fragment & (F.col("line_bytes") > 0)).select(
        *record_key, text.alias("record")
    )
    fragments = F.collect_list(
        F.struct("file_block_start", "line_no", text.alias("text"))
    )
    record = F.col("record")
    quoted_terminator = F.when(
        F.col("is_ended") & ends_inside_quotes(record), RECORD_TERMINATOR
    ).otherwise("")
    multiline_df = (
        lines.filter(is_fragment)
        .groupBy(*record_key, "is_ended")
        .agg(
            F.array_join(F.sort_array(fragments)["text"], RECORD_TERMINATOR).alias(
                "record"
            )
        )
        .select(*record_key, F.concat(record, quoted_terminator))
    )
    return single_line_df.union(multiline_df).withColumn(
        "record", F.make_valid_utf8(record)
    )


def _compute_block_start_states(lines: DataFrame, file_name: Column) -> DataFrame:
    """Compute whether each block starts inside quotes and how many records start before it.

    A block opens, resets or toggles the quote state in the same way as a single line.
    """
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("file_block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_preceding(agg_expr: str) -> Column:
        return F.coalesce(F.expr(agg_expr).over(preceding_window), F.lit(0))

    blocks = lines.groupBy(*_BLOCK_KEY, "file_size").agg(
        F.max_by("if_outside.ends_inside", "line_no").alias("opens"),
        F.max_by("if_inside.ends_inside", "line_no").alias("stays_open"),
        F.max("if_outside.records").alias("if_outside"),
        F.max("if_inside.records").alias("if_inside"),
        F.sum(F.col("line_bytes") + len(RECORD_TERMINATOR)).alias("bytes"),
    )
    # If the last line is also terminated, the only possible difference is a 3-byte byte order mark.
    size_diff = F.col("file_size") - F.sum("bytes").over(file_window)
    return (
        blocks.withColumn("flips", aggregate_preceding("count_if(opens)"))
        .withColumn(
            "settled_flips",
            aggregate_preceding("max(IF(opens = stays_open, flips, NULL))"),
        )
        .withColumn("begins_inside", F.expr("(flips - settled_flips) % 2 = 1"))
        .select(
            *_BLOCK_KEY,
            file_name,
            "begins_inside",
            aggregate_preceding("sum(IF(begins_inside, if_inside, if_outside))").alias(
                "records_before"
            ),
            size_diff.isin(0, 3).alias("is_ended"),
        )
    )


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's index within its block and its quote state for both block start states.

    A line flagged `settles` resets the state: it ends in the same state whether or not it started
    inside quotes. From the most recent reset onward, each line flagged `opens` toggles the state.
    """
    current_block = None
    for block, lines in _split_by_block(batches):
        if block != current_block:
            current_block, line_no = block, 0
            in_quotes = np.array([[False], [True]])
            record_offset = np.zeros((2, 1), np.int64)
        opens_quote, resets_state, line_bytes = map(
            np.asarray, lines.select(["opens", "settles", "line_bytes"])
        )
        toggles = np.cumsum(opens_quote)
        toggles_at_reset = np.maximum.accumulate(
            np.where(resets_state, toggles - opens_quote, -1)
        )
        ends_inside = (
            toggles - np.where(toggles_at_reset < 0, in_quotes, toggles_at_reset)
        ) % 2 == 1
        starts_inside = np.hstack([in_quotes, ends_inside[:, :-1]])
        record_counts = record_offset + np.cumsum(
            ~starts_inside & (line_bytes > 0), axis=1
        )
        lines = lines.drop_columns(["opens", "settles"])
        lines = lines.append_column(
            "line_no", pa.array(line_no + np.arange(len(lines)))
        )
        for name, *state_arrays in zip(
            ["if_outside", "if_inside"], starts_inside, ends_inside, record_counts
        ):
            state_struct = pa.StructArray.from_arrays(
                state_arrays, ["starts_inside", "ends_inside", "records"]
            )
            lines = lines.append_column(name, state_struct)
        line_no = line_no + len(lines)
        in_quotes = ends_inside[:, -1:]
        record_offset = record_counts[:, -1:]
        yield lines


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split Arrow batches at block boundaries, since one task may read several blocks."""
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEY)
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            yield [batch[name][start].as_py() for name in _BLOCK_KEY], batch[start:end]
