import re

import duckdb
import pytest
from pyspark.sql import functions as F

from airtally.llm import queries
from airtally.llm.exact_dedup import (
    chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from airtally.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    get_final_plan,
    run_sql,
)

NEAR_DUPLICATE_DOCS = list(
    enumerate(["a b", " a b", "a b ", "a\x0b\x0cb", "a\u00a0b", "A b", "b a"], 20)
)


def test_sample_matches_reference_sql(spark, sample):
    actual = queries.exact_duplicate_groups(spark, sample).toArrow()
    expected = run_sql(sample, EXACT_DUPLICATE_GROUPS)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "chunk_hash",
    [F.xxhash64, lambda chunk: F.xxhash64(chunk) % 2],
    ids=["usual", "colliding"],
)
def test_edge_cases_match_reference_sql_despite_hash_collisions(spark, chunk_hash):
    docs_df = documents(spark, EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS)
    connection = duckdb.connect().register(
        "documents", docs_df.select("doc_id", "text").toArrow()
    )
    expected = connection.sql(EXACT_DUPLICATE_GROUPS).to_arrow_table()
    assert to_multiset(
        find_exact_duplicates(docs_df, chunk_hash).drop("text_hash")
    ) == to_multiset(expected)


def test_chunking_is_stable_under_insertion_and_avoids_udfs_and_shuffles(spark):
    chunks_df = chunks(
        documents(spark, [(1, LONG_TEXT), (2, f"Put first. {LONG_TEXT}")])
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_final_plan(chunks_df))
    rows = sorted(to_tuples(chunks_df.select("doc_id", "position", "chunk")))
    original, edited = (
        [chunk for chunk_doc_id, _, chunk in rows if chunk_doc_id == doc_id]
        for doc_id in (1, 2)
    )
    assert "".join(original) == LONG_TEXT
    assert len(original) > 100 and len(set(edited) - set(original)) <= 2


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a  b"),
        (2, "a b"),
        (2, "a b"),
        (2, "c"),
        (None, "c"),
        (None, "d"),
        (5, None),
    ]
    docs_df = documents(spark, [*rows, (6, "")])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(2, "a b"), (2, "c"), (None, "d"), (5, None)]
    assert to_multiset(deduplicated_df.select("doc_id", "text", "kept")) == {
        (*row, "extra"): 1 for row in expected
    }


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(drop_exact_duplicates(documents(spark, []))) == []
