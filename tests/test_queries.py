"""Check each exact query against its reference SQL on sample, edge-case, random and empty tables."""

import importlib
import importlib.util
import re
from pathlib import Path

import pytest

from airtally.queries.catalog import get_all_queries
from tests import odd_dataset, random_dataset
from tests.builders import to_multiset, run_sql, write_dataset


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), query.__name__.upper(), None
        )
    return None


@pytest.fixture(scope="module", params=["sample", "odd", "random", "empty"])
def folder(request, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    datasets = {
        "odd": odd_dataset.build_tables(),
        "random": random_dataset.generate_tables(seed=1),
        "empty": {},
    }
    return write_dataset(
        tmp_path_factory.mktemp(request.param), **datasets[request.param]
    )


QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in get_all_queries().items() if get_reference_sql(query)
]
QUERIES_WITHOUT_REFERENCE_SQL = [
    name for name in get_all_queries() if name not in QUERIES_WITH_REFERENCE_SQL
]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    query = get_all_queries()[name]
    actual = query(spark, folder).toArrow()
    expected = run_sql(folder, get_reference_sql(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_REFERENCE_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, tmp_path, name):
    actual = to_multiset(get_all_queries()[name](spark, write_dataset(tmp_path)))
    assert actual == ({(0, 0, 0): 1} if name == "approx_reconciliation_counts" else {})


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == sorted(
        get_all_queries()
    )
