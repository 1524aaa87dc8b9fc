"""Suffix-array deduplication: remove every passage that occurs more than once.

Building a single Burrows-Wheeler transform (BWT) column by column takes one pass over the corpus
per byte of its longest text. The corpus is therefore partitioned into small collections, with all
copies of a passage in the same collection, and a BWT is built for each:

1. Texts are split into fragments by anchor (`anchors`) and shuffled without their text. Fragments
   are deduplicated by 128-bit digest, and those whose anchor is unique are pruned.
2. The remaining fragments are joined to their text and regrouped by anchor. The BWT and longest
   common prefixes of each collection (`collection_bwt`) identify its repeated windows.
3. An anchor group with too many fragments is split again using longer anchors, and finally using
   whole windows.

Repeated word sequences are found the same way, with each word as one symbol (`symbols`). No stage
collects all copies of a hot passage in one task, and all stages reuse one shuffle of the documents.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airtally.llm.arrays import blocks, run_start_mask
from airtally.llm.collection_bwt import work_files
from airtally.llm.fragments import (
    MAX_COMPARED_FRAGMENTS,
    PACKED_SCHEMA,
    SCHEMA,
    find_repeated_spans,
    build_fragments,
    pack_fragments,
    pool,
    merge_repeated_spans,
    unpacked,
    rebatch_by_anchor,
    attach_texts,
)
from airtally.llm.rows import ROW_KEY, id_hash, text_hash
from airtally.llm.symbols import ByteSymbols, SymbolUnit, WordSymbols
from airtally.operators.joins import shuffle_partitions
from airtally.scratch import new_scratch_dir
from airtally.sources.file_systems import MountedFileSystem

MIN_REPEAT_BYTES = 400

_MAX_BLOCK_BYTES = 1 << 23
_REFRAGMENT_BATCH_SIZE = 1 << 11

Batches = Iterator[pa.RecordBatch]
Task = Callable[..., Iterator[pa.Table]]


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    min_words: int | None = None,
    words_apart: bool = False,
) -> DataFrame:
    """Find all bytes covered by a repeated substring of at least `min_bytes` UTF-8 bytes.

    Every occurrence is marked, including the first, whether the match is in another document, a
    duplicate row or the same text, and even if occurrences overlap. `text` is replaced by
    `n_bytes`, the maximal repeated `spans` (`start` and `end`), and the `kept_bytes` outside those
    spans; existing columns with these names are overwritten. A null text has zero bytes and null
    `kept_bytes`. With `whole_characters`, characters only partly covered by a span are kept, so
    that `kept_bytes` remains valid UTF-8.

    With `min_words`, repeated sequences of that many words are also matched, regardless of their
    byte length or the ASCII whitespace between words. With `words_apart`, these are reported
    separately in `word_spans`, and `spans` and `kept_bytes` depend only on `min_bytes`.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    if words_apart and min_words is None:
        raise ValueError("words_apart needs min_words")
    other_columns = F.struct(docs.colRegex("`(?!text$).*`")).alias("row")
    # Sort so that a retried task sees the same batches and partitions its output the same way.
    partitioned_docs = (
        docs.select(id_hash(), text_hash(), F.col("text").cast("binary"), other_columns)
        .repartition(shuffle_partitions(docs), *ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    span_dfs = {
        "spans": _find_repeated_byte_ranges(partitioned_docs, ByteSymbols, min_bytes)
    }
    if words_apart:
        span_dfs["word_spans"] = _find_repeated_byte_ranges(
            partitioned_docs, WordSymbols, min_words
        )
    elif min_words is not None:
        span_dfs["spans"] = span_dfs["spans"].union(
            _find_repeated_byte_ranges(partitioned_docs, WordSymbols, min_words)
        )
    joined = partitioned_docs
    for name, spans in span_dfs.items():
        joined = joined.join(_merge_overlapping_spans(spans, name), ROW_KEY, "left")
    annotated = joined.select(
        "row",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        *(F.coalesce(name, F.array()).alias(name) for name in span_dfs),
        "text",
    )
    trimmed = annotated.mapInArrow(
        partial(_remove_spans, whole_characters), annotated.schema
    )
    row = F.col("row")
    for name in ("n_bytes", *span_dfs):
        row = row.withField(name, F.col(name))
    return trimmed.select(
        row.withField("kept_bytes", F.col("text")).alias("row")
    ).select("row.*")


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove repeated passages from `text` and update `n_chars` if present.

    Documents that become empty are dropped. Those that were already null or empty are kept.
    """
    doc_without_text = F.struct("*").withField("text", F.lit("")).alias("document")
    texts = docs.select("doc_id", "text", doc_without_text)
    repeats = find_repeats(texts, min_bytes, whole_characters=True, min_words=min_words)
    text = F.col("kept_bytes").cast("string")
    document = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("spans") > 0, F.length(text)).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    retained = repeats.where("n_bytes = 0 OR length(kept_bytes) > 0")
    return retained.select(document.alias("document")).select("document.*")


def _find_repeated_byte_ranges(
    docs: DataFrame, unit: SymbolUnit, length: int
) -> DataFrame:
    """Return per-document byte ranges whose union is exactly the repeated windows."""
    num_partitions = shuffle_partitions(docs)
    folder = _resolve_work_folder(docs)
    anchor_choices = unit.anchor_choices(length)
    coarse_length = length - anchor_choices + 1
    fine_length = length - math.isqrt(anchor_choices) + 1

    def apply_task(
        df: DataFrame, task: Task, *args, schema: pa.Schema = SCHEMA
    ) -> DataFrame:
        def map_batches(batches: Batches) -> Batches:
            for table in task(batches, *args):
                yield from table.to_batches()

        return df.mapInArrow(map_batches, from_arrow_schema(schema))

    def partition_by_anchor(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "anchor").sortWithinPartitions("anchor")

    packed_fragments = apply_task(
        docs, _fragment_documents, unit, length, coarse_length, schema=PACKED_SCHEMA
    )
    doc_fragments = (
        apply_task(
            partition_by_anchor(packed_fragments),
            _screen_fragments,
            schema=PACKED_SCHEMA,
        )
        .repartition(num_partitions, *ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct(*PACKED_SCHEMA.names)).alias("fragments"))
    )
    fragments = apply_task(
        docs.join(doc_fragments.hint("merge"), ROW_KEY),
        _fetch_fragment_texts,
        unit,
        length,
        fine_length,
    )
    fragments = apply_task(
        partition_by_anchor(fragments), _compare_fragments, unit, length, folder, length
    )
    return apply_task(
        partition_by_anchor(fragments), _compare_fragments, unit, length, folder, None
    )


def _resolve_work_folder(df: DataFrame) -> str | None:
    """Return a shared scratch folder for BWT files, or None if its file system is not mounted."""
    folder = new_scratch_dir(df.sparkSession, "transforms")
    if not isinstance(folder.system, MountedFileSystem):
        return None
    folder.make_folder()
    return folder.path


def _fragment_documents(
    batches: Batches, unit: SymbolUnit, length: int, anchor_length: int
) -> Iterator[pa.Table]:
    for batch in batches:
        docs = pa.table(batch.select([*ROW_KEY, "text"])).drop_null()
        for block in blocks(
            pc.binary_length(docs["text"]).to_numpy(), unit.BYTES_AT_ONCE
        ):
            fragments = build_fragments(
                docs[block], length, anchor_length, with_text=False, unit=unit
            )
            yield pack_fragments(
                pa.concat_tables(
                    [
                        merge_repeated_spans(fragments),
                        fragments.filter(fragments["open"]),
                    ]
                )
            )


def _screen_fragments(batches: Batches) -> Iterator[pa.Table]:
    for candidates, resolved in rebatch_by_anchor(map(unpacked, batches)):
        pooled = pool(candidates, MAX_COMPARED_FRAGMENTS, complete=True)
        new_spans = merge_repeated_spans(pooled.filter(pc.invert(pooled["open"])))
        yield pack_fragments(
            pa.concat_tables([resolved, new_spans, pooled.filter(pooled["open"])])
        )


def _fetch_fragment_texts(
    batches: Batches, unit: SymbolUnit, length: int, finer: int
) -> Iterator[pa.Table]:
    for batch in batches:
        # Deduplicate by row key: the join gave each duplicate row the fragments of all its copies.
        docs = batch.filter(
            run_start_mask(*(batch[name].to_numpy() for name in ROW_KEY))
        )
        fragments = unpacked(pa.Table.from_struct_array(docs["fragments"].flatten()))
        doc_indices = (
            pc.list_parent_indices(docs["fragments"])
            .filter(fragments["open"])
            .to_numpy()
        )
        candidates = attach_texts(
            fragments.filter(fragments["open"]), docs["text"], doc_indices
        )
        yield merge_repeated_spans(fragments)
        yield candidates.filter(pc.invert(candidates["crowded"]))
        yield from _refragment(candidates, unit, length, finer)


def _compare_fragments(
    batches: Batches,
    unit: SymbolUnit,
    length: int,
    folder: str | None,
    finer: int | None,
) -> Iterator[pa.Table]:
    with work_files(folder) as files:
        for candidates, resolved in rebatch_by_anchor(batches):
            pooled = pool(candidates, finer and MAX_COMPARED_FRAGMENTS, complete=True)
            candidates = pooled.filter(pooled["open"])
            new_spans = find_repeated_spans(
                candidates.filter(pc.invert(candidates["crowded"])), unit, length, files
            )
            yield merge_repeated_spans(pa.concat_tables([resolved, pooled, new_spans]))
            yield from _refragment(candidates, unit, length, finer)


def _refragment(
    candidates: pa.Table, unit: SymbolUnit, length: int, anchor_length: int | None
) -> Iterator[pa.Table]:
    skewed = candidates.filter(candidates["crowded"])
    for offset in range(0, len(skewed), _REFRAGMENT_BATCH_SIZE):
        batch = skewed.slice(offset, _REFRAGMENT_BATCH_SIZE)
        fragments = build_fragments(
            batch, length, anchor_length, with_text=True, unit=unit
        )
        yield merge_repeated_spans(fragments)
        yield fragments.filter(fragments["open"])


def _merge_overlapping_spans(spans: DataFrame, output_col: str) -> DataFrame:
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*ROW_KEY, "start", "end")
        .repartition(shuffle_partitions(spans), *ROW_KEY)
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(span_window))
        .groupBy(*ROW_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias(output_col))
    )


def _remove_spans(whole_characters: bool, batches: Batches) -> Batches:
    for batch in batches:
        for block in blocks(batch["n_bytes"].to_numpy(), _MAX_BLOCK_BYTES):
            docs = batch[block]
            stripped_texts = [
                _strip_spans(text, spans, whole_characters) if spans else text
                for text, spans in zip(
                    docs["text"].to_pylist(), docs["spans"].to_pylist()
                )
            ]
            yield docs.drop_columns("text").append_column(
                "text", pa.array(stripped_texts, pa.binary())
            )


def _strip_spans(text: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    def splits_character(offset: int) -> bool:
        return whole_characters and offset < len(text) and text[offset] & 0xC0 == 0x80

    segments, prev_end = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        while start < end and splits_character(start):
            start += 1
        while start < end and splits_character(end):
            end -= 1
        segments.append(text[prev_end:start])
        prev_end = end
    return b"".join([*segments, text[prev_end:]])
