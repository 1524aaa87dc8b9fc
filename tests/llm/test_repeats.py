import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtally.llm import fragments, queries
from airtally.llm.anchors import cut
from airtally.llm.arrays import flatten_binary
from airtally.llm.collection_bwt import build_bwt_lcp, work_files
from airtally.llm.repeats import find_repeats, remove_repeats
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    get_final_plan,
    generate_text,
    load_sample_documents,
)


def brute_force_repeated_spans(docs, length):
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )


def collect_repeated_spans(spark, docs, length):
    rows = find_repeats(documents(spark, docs), length).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept_bytes or b"")
        for row in rows
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255, 300]), max_size=12), min_size=1, max_size=5
    )
)
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, strings):
    suffixes = sorted(
        (string[pos:], n, pos)
        for n, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    alphabet = sorted({symbol for string in strings for symbol in string})
    with work_files(str(tmp_path_factory.getbasetemp())) as files:
        bwt, lcp = build_bwt_lcp([np.array(string, int) for string in strings], files)
    assert list(bwt) == [
        pos and alphabet.index(strings[n][pos - 1]) + 1 for _, n, pos in suffixes
    ]
    assert list(lcp) == [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 9),
    st.integers(0, 6),
)
def test_each_window_is_in_one_fragment_and_equal_windows_share_anchor(
    texts, anchor_length, extra_length
):
    length, texts = anchor_length + extra_length, [text.encode() for text in texts]
    data, offsets = flatten_binary(pa.array(texts, pa.binary()))
    anchor_by_window, windows = {}, []
    for text_index, start, end, anchor, _ in zip(
        *cut(data, offsets, length, anchor_length)
    ):
        for pos in range(start, end - length + 1):
            windows.append((text_index, pos - offsets[text_index]))
            assert (
                anchor_by_window.setdefault(data[pos : pos + length].tobytes(), anchor)
                == anchor
            )
    assert windows == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]


@pytest.mark.parametrize("count", [0, 1, 200])
def test_fragment_serialization_round_trips(count):
    rng = random.Random(count)

    def make_fragment(index):
        hashes = [rng.randrange(-(2**63), 2**63) for _ in range(4)]
        bounds = sorted(rng.choices([0, 255, 256, 70_000, 2**31 - 1], k=2))
        anchor = rng.choice([-1, 0, 144, 70_000]), rng.choice([0, 256, 70_000])
        flags = rng.choices([False, True], k=3)
        return dict(
            zip(fragments.SCHEMA.names, [*hashes, index, *bounds, *anchor, *flags])
        )

    fragment_table = pa.Table.from_pylist(
        [make_fragment(n) for n in range(count)], fragments.SCHEMA
    )
    assert (
        fragments.unpacked(fragments.pack_fragments(fragment_table)) == fragment_table
    )


def test_sample_matches_brute_force_with_single_file_scan(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    report_df = queries.repeated_passages(spark, data_dir)
    assert get_final_plan(report_df).count("FileScan") == 1
    assert Counter(map(tuple, report_df.collect())) == Counter(
        expected_passage_report(load_sample_documents(data_dir))
    )


def test_edge_cases_and_boundary_lengths_match_brute_force(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=4000))
    below_threshold = letters[:399]
    at_threshold = letters[400:800]
    repeated_in_doc = letters[800:1250]
    texts = [
        *(
            f"{marker}{shared}{marker}"
            for shared in (below_threshold, at_threshold)
            for marker in "12"
        ),
        f"{repeated_in_doc} and {repeated_in_doc}",
        *(letters[2000:2600], letters[2000:2300], letters[2300:2600]),
        *("y" * 400, "z" * 401, letters[3000:3030] * 15),
    ]
    docs = EDGE_CASE_DOCS + list(enumerate(texts, 20))
    assert collect_repeated_spans(spark, docs, 400) == Counter(
        brute_force_repeated_spans(docs, 400)
    )


@pytest.mark.parametrize("length", [1, 12, 21])
def test_dense_short_repeats_match_brute_force(spark, length):
    rng = random.Random(length)
    docs = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randrange(90)))) for n in range(900)
    ]
    assert collect_repeated_spans(spark, docs, length) == Counter(
        brute_force_repeated_spans(docs, length)
    )


def test_frequent_passage_avoids_skew_and_matches_brute_force(spark, configure):
    passage = generate_text("hot", 75)
    docs = [
        (
            n,
            f"{generate_text(n, 30)} {passage[: 300 + n % 250]} {generate_text(-n, 30)}",
        )
        for n in range(1500)
    ]
    keys = range(len(docs))
    batch = pa.table(
        {
            "id_hash": keys,
            "text_hash": keys,
            "text": [text.encode() for _, text in docs],
        }
    )
    shuffle_keys = fragments.build_fragments(batch, 400, 256, with_text=False)[
        "anchor"
    ].to_pylist()
    assert max(Counter(shuffle_keys).values()) <= fragments.MAX_SHUFFLED_FRAGMENTS
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    assert collect_repeated_spans(spark, docs, 400) == Counter(
        brute_force_repeated_spans(docs, 400)
    )


def merge_byte_and_word_spans(docs, min_bytes, min_words):
    def iter_ngrams(text):
        word_matches = list(re.finditer(rb"\S+", (text or "").encode()))
        words = [match[0] for match in word_matches]
        for pos, last_match in enumerate(word_matches[min_words - 1 :]):
            yield b" ".join(words[pos : pos + min_words]), word_matches[
                pos
            ].start(), last_match.end()

    ngram_counts = Counter(
        ngram for _, text in docs for ngram, _, _ in iter_ngrams(text)
    )
    for (_, text), (doc_id, size, spans, _) in zip(
        docs, brute_force_repeated_spans(docs, min_bytes)
    ):
        mask = bytearray(size)
        for start, end in [
            *spans,
            *(span for ngram, *span in iter_ngrams(text) if ngram_counts[ngram] > 1),
        ]:
            mask[start:end] = b"x" * (end - start)
        yield doc_id, tuple(match.span() for match in re.finditer(b"x+", mask))


@pytest.mark.parametrize("min_words", [1, 12, 50])
def test_repeated_word_ngrams_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    shared_words = generate_text("hot", 60).split()

    def join_with_random_whitespace(words):
        return "".join(
            rng.choice([" ", " ", "\n", "\t\r\n"]) + word for word in words
        ).strip()

    texts = [
        *(
            join_with_random_whitespace(rng.choices(["a", "aä"], [5, 1], k=n % 90))
            for n in range(300)
        ),
        *(
            f"{generate_text(n, 20)} {join_with_random_whitespace(shared_words[: 45 + n % 16])} {generate_text(-n, n % 3)}"
            for n in range(600)
        ),
    ]
    docs = EDGE_CASE_DOCS + list(enumerate(texts, 20))
    rows = find_repeats(documents(spark, docs), min_words=min_words).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in rows
    ) == Counter(merge_byte_and_word_spans(docs, 400, min_words))


def word_spans(docs, min_words):
    unreachable_min_bytes = max(len((text or "").encode()) for _, text in docs) + 1
    return [
        spans
        for _, spans in merge_byte_and_word_spans(
            docs, unreachable_min_bytes, min_words
        )
    ]


def expected_passage_report(docs):
    for (doc_id, size, spans, kept_bytes), ngram_spans in zip(
        brute_force_repeated_spans(docs, 400), word_spans(docs, 50)
    ):
        removal_stats = (
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        yield doc_id, size, *removal_stats, sum(
            end - start for start, end in ngram_spans
        ), len(ngram_spans)


def test_fifty_word_repeat_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    at_threshold, below_threshold = (
        " ".join(f"{size}w{n}" for n in range(size)) for size in (50, 49)
    )
    texts = [
        f"{marker} {shared} {marker}"
        for shared in (at_threshold, below_threshold)
        for marker in "ab"
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )
    word_span_stats = [(len(at_threshold), 1)] * 2 + [(0, 0)] * 2
    assert to_multiset(queries.repeated_passages(spark, str(tmp_path))) == Counter(
        (
            n,
            len(text),
            0,
            0,
            hashlib.sha256(text.encode()).hexdigest(),
            *word_span_stats[n],
        )
        for n, text in enumerate(texts)
    )


def test_separate_word_spans_match_brute_force_on_edge_cases(spark):
    shared = generate_text("shared", 55)
    docs = [
        *EDGE_CASE_DOCS,
        (20, f"{shared} and {shared}"),
        (None, shared.replace(" ", "\n")),
    ]
    rows = find_repeats(
        documents(spark, docs), min_words=50, words_apart=True
    ).collect()
    assert Counter(
        (
            (
                row.doc_id,
                row.n_bytes,
                tuple(map(tuple, row.spans)),
                row.kept_bytes or b"",
            ),
            tuple(map(tuple, row.word_spans)),
        )
        for row in rows
    ) == Counter(zip(brute_force_repeated_spans(docs, 400), word_spans(docs, 50)))
    with pytest.raises(ValueError, match="min_words"):
        find_repeats(documents(spark, docs), words_apart=True)


def test_removes_all_text_from_heavily_duplicated_row(spark):
    text = generate_text(1, 600)
    size = len(text.encode())
    assert collect_repeated_spans(spark, [(None, text)] * 3000, 400) == {
        (None, size, ((0, size),), b""): 3000
    }


def test_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    # The multi-byte characters around the passage differ, but their bytes adjacent to it match.
    rows = [
        (1, "aä-passage-éb"),
        (2, "cŤ-passage-èd"),
        (3, "-passage-"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(13).cast("long"))
    deduplicated_df = remove_repeats(docs_df, 8)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "n_chars", "spans")
    ) == {
        (*row, "extra"): 1
        for row in [(1, "aäéb", 4), (2, "cŤèd", 4), (4, None, 13), (5, "", 13)]
    }


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_repeats(documents(spark, []))) == []
