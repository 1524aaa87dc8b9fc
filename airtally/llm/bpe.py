"""Streaming BPE encoding and decoding of full texts with bounded state.

Words are encoded by the `MergeTransducer`. Each distinct word is encoded once per block of
documents, and a text longer than a block is processed in chunks, so memory usage scales with the
block size rather than the text length.
"""

import codecs
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.llm.arrays import blocks, to_binary_array, to_list_array, flatten_binary
from airtally.llm.rows import text_bytes
from airtally.llm.vocabulary import Vocabulary

BLOCK_BYTES = 1 << 23

_MERGE_BATCH_SIZE = 1 << 17
_DECODE_BATCH_SIZE = 1 << 16


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    keep_columns: Sequence[str] = ("doc_id",),
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text` and return `keep_columns` plus the token `ids`.

    `tokenizer_path` is a `tokenizers` library file, which only needs to be readable on the driver.
    The IDs match that library's output, with no special tokens added; null text yields no IDs. If
    `decoded` is true, a `decoded` column holds the result of `decode`. Other columns are dropped.
    """
    vocabulary = Vocabulary(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamingDecoder(vocabulary) if decoded else None
        for batch, ids in encode_blocks(batches, vocabulary):
            batch = batch.append_column("ids", ids)
            yield (
                batch.append_column("decoded", decoder.decode_all(ids))
                if decoded
                else batch
            )

    texts_df = docs_df.select(
        F.struct(*keep_columns).alias("kept"), text_bytes().alias("text")
    )
    result_fields = StructType.fromDDL("ids array<int>" + ", decoded string" * decoded)
    schema = StructType([texts_df.schema["kept"], *result_fields])
    return texts_df.mapInArrow(encode_batches, schema).select(
        "kept.*", *result_fields.names
    )


def decode(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Add or replace the `decoded` column with the text of each row's `ids`, including added tokens.

    Null and out-of-vocabulary IDs are skipped, and invalid UTF-8 sequences are replaced with
    U+FFFD. For `readable`, see `Vocabulary.spellings`.
    """
    decoder = StreamingDecoder(Vocabulary(tokenizer_path), readable)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return decoder.decode_all(ids)

    return df.withColumn(
        "decoded", decode_ids(F.coalesce(F.array_compact("ids"), F.array()))
    )


def encode_blocks(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield each block's rows, without the binary `text` column, and their token IDs. Runs in tasks."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for block in blocks(sizes, block_bytes):
            texts, streamed_ids = batch["text"][block], []
            if sizes[block][-1] > block_bytes:
                ids = StreamingEncoder(vocabulary).encode(texts[-1].as_buffer())
                texts = texts[:-1]
                streamed_ids = [to_list_array(ids, [0, len(ids)])]
            ids = pa.concat_arrays([_encode_block(texts, vocabulary), *streamed_ids])
            yield batch[block].drop_columns("text"), ids


def _encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split the texts at guaranteed word boundaries and encode each distinct segment once."""
    data, offsets = flatten_binary(texts)
    split_points = vocabulary.sure_cuts(data, offsets)
    segments = to_binary_array(data, split_points).dictionary_encode()
    segment_words = vocabulary.words_of_each(segments.dictionary.cast(pa.binary()))
    words = pa.concat_arrays(
        [vocabulary.added_words, segment_words.values]
    ).dictionary_encode()

    num_added = len(vocabulary.added_words)
    regular_words = words.dictionary[num_added:]
    ids_by_word = [to_list_array(vocabulary.added_ids, np.arange(num_added + 1))]
    for block in blocks(pc.binary_length(regular_words).to_numpy(), _MERGE_BATCH_SIZE):
        ids, id_offsets, _ = vocabulary.transducer.run(
            *flatten_binary(regular_words[block])
        )
        ids_by_word.append(to_list_array(ids, id_offsets))
    ids_by_segment = _joined(
        pa.concat_arrays(ids_by_word).take(words.indices[num_added:]),
        segment_words.offsets,
    )
    return _joined(
        ids_by_segment.take(segments.indices), np.searchsorted(split_points, offsets)
    )


def _joined(lists: pa.ListArray, group_offsets: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


class StreamingEncoder:
    """Incrementally encodes one text, emitting each token as soon as later input cannot change it.

    Buffers only the few characters since the last safe split point and the transducer's pending
    bytes. A span with no safe split point, such as combining marks that NFC may reorder, is
    buffered in full.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unsplit, self._unsettled = "", b""

    @property
    def held(self) -> int:
        return len(self._unsplit) + len(self._unsettled)

    def feed(self, text: str, final: bool = False) -> np.ndarray:
        text = self._unsplit + text
        split_point, is_mid_word = (
            (len(text), False) if final else self._vocabulary.last_cut(text)
        )
        self._unsplit = text[split_point:]
        words = pa.array(self._vocabulary.words(text[:split_point]), pa.binary())
        if not len(words):
            return np.empty(0, np.int32)
        added_indices = pc.index_in(words, self._vocabulary.added_words)
        data, offsets = flatten_binary(words.filter(added_indices.is_null()))
        offsets[1:] += len(self._unsettled)
        data = np.concatenate([np.frombuffer(self._unsettled, np.uint8), data])
        ids, id_offsets, self._unsettled = self._vocabulary.transducer.run(
            data, offsets, is_mid_word
        )
        added_positions = np.flatnonzero(added_indices.is_valid())
        added_ids = self._vocabulary.added_ids[added_indices.drop_null().to_numpy()]
        return np.insert(
            ids,
            id_offsets[added_positions - np.arange(len(added_positions))],
            added_ids,
        )

    def encode(self, text: bytes | pa.Buffer) -> np.ndarray:
        chunks = (
            bytes(text[start:][:_MERGE_BATCH_SIZE])
            for start in range(0, len(text), _MERGE_BATCH_SIZE)
        )
        id_chunks = [
            self.feed(chunk) for chunk in codecs.iterdecode(chunks, "utf-8", "replace")
        ]
        return np.concatenate([*id_chunks, self.feed("", final=True)])


class StreamingDecoder:
    """Incrementally decodes token IDs, buffering only the bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        token_bytes, self._separator = vocabulary.spellings(readable)
        prefixed_tokens = pc.binary_join_element_wise(self._separator, token_bytes, b"")
        self._spellings = prefixed_tokens.fill_null(b"")
        self._unfinished, self._has_begun = b"", False

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = flatten_binary(self._spellings.take(valid_ids))[0].tobytes()
        if data and not self._has_begun:
            data, self._has_begun = data.removeprefix(self._separator), True
        data = self._unfinished + data
        text, bytes_consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished, self._has_begun = (
            data[bytes_consumed:],
            self._has_begun and not final,
        )
        return text

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        def decode_sequence(ids: np.ndarray) -> str:
            starts = range(0, len(ids), _DECODE_BATCH_SIZE)
            chunks = (
                self.feed(ids[start:][:_DECODE_BATCH_SIZE], start == starts[-1])
                for start in starts
            )
            return "".join(chunks)

        return pa.array(
            map(decode_sequence, id_lists.to_numpy(zero_copy_only=False)), pa.string()
        )
