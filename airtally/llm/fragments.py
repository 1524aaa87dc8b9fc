"""Task-side operations on Arrow tables of fragments, run between the shuffles in `repeats`.

Each row is the byte range `start` to `end` of a document. `repeated` means the whole range is known
to be duplicated. `open` means it has yet to be compared with the other fragments of its `anchor`,
the shuffle key. `crowded` marks a hot anchor, one with too many distinct fragments. Rows that do
not need to be co-located with any other get a synthetic anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airtally.llm.anchors import cut
from airtally.llm.arrays import blocks, flatten_binary, run_start_mask
from airtally.llm.collection_bwt import WorkFiles, longest_match_lengths
from airtally.llm.rows import ROW_KEY
from airtally.llm.symbols import ByteSymbols, SymbolUnit, WordSymbols

# Limits on the distinct fragments that one batch shuffles per anchor, and that one
# Burrows-Wheeler transform (BWT) compares.
MAX_SHUFFLED_FRAGMENTS = 16
MAX_COMPARED_FRAGMENTS = 256

SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("anchor", "digest_a", "digest_b", *ROW_KEY)),
        *(
            (name, pa.int32())
            for name in ("start", "end", "anchor_at", "anchor_length")
        ),
        *((name, pa.bool_()) for name in ("repeated", "open", "crowded")),
        ("text", pa.binary()),
    ]
)

# Compact schema without the text, used to shuffle most fragments.
PACKED_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (*ROW_KEY, "anchor", "digest_a", "digest_b", "low", "high")
    ]
)

_POSITION_COLUMNS = [*ROW_KEY, "start"]
_FLAG_COLUMNS = ("repeated", "open", "crowded")


def build_fragments(
    texts: pa.Table,
    window_length: int,
    anchor_length: int,
    with_text: bool,
    unit: SymbolUnit = ByteSymbols,
) -> pa.Table:
    """Split each `text` into fragments and deduplicate them with `pool`.

    The input rows are either whole documents or existing fragments with a `start` offset.
    """
    data, offsets = flatten_binary(texts["text"].combine_chunks())
    symbols = unit(data, offsets)
    splits = cut(symbols.hashes, symbols.offsets, window_length, anchor_length)
    start, end = symbols.byte_ranges(splits.start, splits.end)
    hash_slices = _iter_slices(symbols.hashes, splits.start, splits.end)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, hash_slices)), np.int64
    )
    base_offsets = (
        _column_to_numpy(texts, "start") if "start" in texts.column_names else 0
    )
    shift = (base_offsets - offsets[:-1])[splits.source]
    rows = _replace_columns(
        _placeholder_rows(len(splits.source)),
        anchor=splits.anchor,
        digest_a=digests[0::2],
        digest_b=digests[1::2],
        id_hash=_column_to_numpy(texts, "id_hash")[splits.source],
        text_hash=_column_to_numpy(texts, "text_hash")[splits.source],
        start=start + shift,
        end=end + shift,
        anchor_at=splits.anchor_at,
        anchor_length=np.full(len(splits.source), anchor_length),
        open=np.ones(len(splits.source), bool),
    )
    if with_text:
        rows = _replace_columns(
            rows, text=list(map(bytes, _iter_slices(data, start, end)))
        )
    return pool(rows, MAX_SHUFFLED_FRAGMENTS if anchor_length < window_length else None)


def _iter_slices(
    values: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Iterator[memoryview]:
    return map(values.data.__getitem__, map(slice, start.tolist(), end.tolist()))


def pool(rows: pa.Table, max_variants: int | None, complete: bool = False) -> pa.Table:
    """Keep one open representative of each set of identical fragments, and flag hot anchors.

    Runs both before and after a shuffle. Before it, only one row of a hot anchor keeps that key, to
    propagate the `crowded` flag. After it, the anchor groups are `complete`, so a fragment with no
    other variant to compare against is closed.
    """
    rows = _sort_rows(rows, "anchor", "digest_a", "digest_b", *_POSITION_COLUMNS)
    anchor = _column_to_numpy(rows, "anchor")
    crowded = _column_to_numpy(rows, "crowded")
    is_group_start = run_start_mask(anchor)
    is_open = run_start_mask(
        anchor, _column_to_numpy(rows, "digest_a"), _column_to_numpy(rows, "digest_b")
    )
    group_ids = np.cumsum(is_group_start)
    variant_ids = np.cumsum(is_open)
    variant_counts = np.bincount(group_ids, is_open)[group_ids]
    repeated = _column_to_numpy(rows, "repeated") | (
        np.bincount(variant_ids)[variant_ids] > 1
    )
    if max_variants is not None:
        crowded = (np.bincount(group_ids, crowded)[group_ids] > 0) | (
            variant_counts > max_variants
        )
    if complete:
        is_open &= (
            (variant_counts > 1)
            | crowded
            | (_column_to_numpy(rows, "anchor_at") < 0) & ~repeated
        )
    keeps_anchor = is_open & (~crowded | is_group_start & (not complete))
    anchor = np.where(keeps_anchor, anchor, _synthetic_anchors(rows))
    rows = _replace_columns(
        rows, anchor=anchor, repeated=repeated, open=is_open, crowded=crowded
    )
    return rows.filter(is_open | repeated)


def merge_repeated_spans(rows: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent `repeated` spans and return them as closed rows."""
    rows = _sort_rows(
        rows.filter(rows["repeated"]).select([*_POSITION_COLUMNS, "end"]),
        *_POSITION_COLUMNS,
    )
    doc_offsets = (
        np.cumsum(
            run_start_mask(
                _column_to_numpy(rows, "id_hash"), _column_to_numpy(rows, "text_hash")
            )
        )
        << 32
    )
    start = doc_offsets + _column_to_numpy(rows, "start")
    end = doc_offsets + _column_to_numpy(rows, "end")
    first_indices = np.flatnonzero(
        start > np.maximum.accumulate(np.append(-1, end))[:-1]
    )
    merged_ends = np.maximum.reduceat(_column_to_numpy(rows, "end"), first_indices)
    return _build_span_rows(
        rows.take(first_indices),
        _column_to_numpy(rows, "start")[first_indices],
        merged_ends,
    )


def find_repeated_spans(
    rows: pa.Table, unit: SymbolUnit, window_length: int, work_files: WorkFiles
) -> pa.Table:
    """Find the spans covered by repeated windows in fragments sorted by anchor.

    An anchor that recurs within one of its fragments cannot be compressed. Such anchors are batched
    separately, because a BWT takes one pass per symbol of its longest string.
    """
    group_ids = np.cumsum(run_start_mask(_column_to_numpy(rows, "anchor")))
    anchor_positions = _column_to_numpy(rows, "anchor_at")
    anchor_recurs = np.bincount(group_ids, anchor_positions < 0)[group_ids] > 0
    rows = _replace_columns(
        rows, anchor_at=np.where(anchor_recurs, -1, anchor_positions)
    )
    span_tables = [_placeholder_rows(0)]
    for subset in (rows.filter(anchor_recurs), rows.filter(~anchor_recurs)):
        group_offsets = np.append(
            np.flatnonzero(run_start_mask(_column_to_numpy(subset, "anchor"))),
            len(subset),
        )
        for block in blocks(np.diff(group_offsets), MAX_COMPARED_FRAGMENTS):
            batch = subset[group_offsets[block.start] : group_offsets[block.stop]]
            span_tables.append(
                _compare_fragment_batch(batch, unit, window_length, work_files)
            )
    return pa.concat_tables(span_tables)


def _compare_fragment_batch(
    rows: pa.Table, unit: SymbolUnit, window_length: int, work_files: WorkFiles
) -> pa.Table:
    data, offsets = flatten_binary(rows["text"].combine_chunks())
    symbols = unit(data, offsets)
    strings = _compress_anchors(rows, symbols)
    min_match_lengths = window_length - (
        np.diff(symbols.offsets) - [len(string) for string in strings]
    )
    is_repeated = (
        longest_match_lengths(strings, work_files) >= min_match_lengths[:, None]
    )
    row_indices, from_end = np.nonzero(
        np.diff(is_repeated, append=False, prepend=False)
    )
    row_indices = row_indices[0::2]
    min_from_end = from_end[0::2]
    max_from_end = from_end[1::2] - 1
    last_end = (symbols.offsets[1:] + min_match_lengths)[row_indices]
    start, end = symbols.byte_ranges(
        last_end - max_from_end - window_length, last_end - min_from_end
    )
    shift = (_column_to_numpy(rows, "start") - offsets[:-1])[row_indices]
    return _build_span_rows(rows.take(row_indices), start + shift, end + shift)


def _compress_anchors(
    rows: pa.Table, symbols: ByteSymbols | WordSymbols
) -> list[np.ndarray]:
    """Return each fragment's symbols, with its anchor replaced by two out-of-alphabet symbols.

    Every window contains its whole anchor, so this encoding preserves which windows are equal while
    leaving the BWT far fewer columns to process.
    """
    anchor_starts = _column_to_numpy(rows, "anchor_at")
    anchor_ids, strings = {}, []
    anchor_ends = anchor_starts + _column_to_numpy(rows, "anchor_length")
    uncompressed = np.split(symbols.numbers, symbols.offsets[1:-1])
    for string, start, end in zip(
        uncompressed, anchor_starts.tolist(), anchor_ends.tolist()
    ):
        if start >= 0:
            high, low = divmod(
                anchor_ids.setdefault(string[start:end].tobytes(), len(anchor_ids)), 16
            )
            anchor_code = [symbols.alphabet + low, symbols.alphabet + 16 + high]
            string = np.concatenate([string[:start], anchor_code, string[end:]])
        strings.append(string)
    return strings


def attach_texts(rows: pa.Table, texts: pa.Array, doc_indices: np.ndarray) -> pa.Table:
    """Populate each fragment's `text` from its source document, `texts[doc_indices]`."""
    data, offsets = flatten_binary(texts)
    starts, ends = (
        offsets[doc_indices] + _column_to_numpy(rows, name) for name in ("start", "end")
    )
    return _replace_columns(
        rows, text=[data[start:end].tobytes() for start, end in zip(starts, ends)]
    )


def pack_fragments(rows: pa.Table) -> pa.Table:
    """Encode fragments without their text as `PACKED_SCHEMA` rows that compress well in a shuffle.

    Fragments of the same document are adjacent, as are the low bytes of each row's small integers.
    """
    rows = _sort_rows(rows, "text_hash")
    start = _column_to_numpy(rows, "start")
    end = _column_to_numpy(rows, "end")
    flags = sum(
        _column_to_numpy(rows, name) << bit for bit, name in enumerate(_FLAG_COLUMNS)
    )
    length_and_flags = (
        _column_to_numpy(rows, "anchor_length") << len(_FLAG_COLUMNS) | flags
    )
    int_fields = np.column_stack(
        [start, end - start, _column_to_numpy(rows, "anchor_at"), length_and_flags]
    )
    low, high = _transpose_bytes(int_fields.astype("<i4")).view("<i8").T
    return pa.table(
        [*rows.select(PACKED_SCHEMA.names[:-2]).columns, low, high],
        schema=PACKED_SCHEMA,
    )


def unpacked(rows: pa.RecordBatch | pa.Table) -> pa.Table:
    """Decode rows produced by `pack_fragments` back into fragments."""
    packed_fields = np.column_stack(
        [_column_to_numpy(rows, "low"), _column_to_numpy(rows, "high")]
    )
    start, size, anchor_at, length_and_flags = (
        _transpose_bytes(packed_fields.astype("<i8")).view("<i4").T
    )
    return _replace_columns(
        _placeholder_rows(len(rows)),
        **{name: rows[name] for name in PACKED_SCHEMA.names[:-2]},
        **{
            name: length_and_flags >> bit & 1 == 1
            for bit, name in enumerate(_FLAG_COLUMNS)
        },
        start=start,
        end=start + size,
        anchor_at=anchor_at,
        anchor_length=length_and_flags >> len(_FLAG_COLUMNS),
    )


def _transpose_bytes(values: np.ndarray) -> np.ndarray:
    """Transpose the 16 bytes of each row as a 4x4 matrix."""
    return values.view(np.uint8).reshape(-1, 4, 4).transpose(0, 2, 1).reshape(-1, 16)


def rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Rebatch anchor-sorted input so no anchor spans batches, yielding (open, closed) tables."""

    def split_open_closed(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
        return rows.filter(rows["open"]), rows.filter(pc.invert(rows["open"]))

    buffered = _placeholder_rows(0)
    for batch in batches:
        rows = pa.concat_tables([buffered, pa.table(batch).cast(SCHEMA)])
        anchor = _column_to_numpy(rows, "anchor")
        last_group_start = np.searchsorted(anchor, anchor[-1])
        yield split_open_closed(rows[:last_group_start])
        buffered = rows[last_group_start:]
    if len(buffered):
        yield split_open_closed(buffered)


def _build_span_rows(
    source_rows: pa.Table, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    rows = _replace_columns(
        _placeholder_rows(len(source_rows)),
        id_hash=_column_to_numpy(source_rows, "id_hash"),
        text_hash=_column_to_numpy(source_rows, "text_hash"),
        start=start,
        end=end,
        repeated=np.ones(len(source_rows), bool),
    )
    return _replace_columns(rows, anchor=_synthetic_anchors(rows))


def _synthetic_anchors(rows: pa.Table) -> np.ndarray:
    return (
        _column_to_numpy(rows, "id_hash")
        + _column_to_numpy(rows, "text_hash")
        + np.arange(len(rows))
    )


def _sort_rows(rows: pa.Table, *sort_keys: str) -> pa.Table:
    return rows.combine_chunks().sort_by([(name, "ascending") for name in sort_keys])


def _column_to_numpy(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].to_numpy()


def _placeholder_rows(num_rows: int) -> pa.Table:
    zeros = [
        np.zeros(num_rows, field.type.to_pandas_dtype()) for field in list(SCHEMA)[:-1]
    ]
    return pa.table([*zeros, pa.nulls(num_rows, pa.binary())], schema=SCHEMA)


def _replace_columns(rows: pa.Table, **columns: np.ndarray | list) -> pa.Table:
    return pa.table(
        [columns.get(name, rows[name]) for name in SCHEMA.names], schema=SCHEMA
    )
