"""Tests for URL filtering. All URLs defined here are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from airtally.llm import queries, rows
from airtally.llm.urls import (
    ALLOW,
    BLOCK,
    CALIBRATION_FOLDS,
    UrlRule,
    apply_rules,
    filter_urls,
)
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import table

EXPECTED_PARSED_URLS = {
    "https://Blog.EXAMPLE.com/en/1?x#y": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "ftp://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", BLOCK),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "://É.planet/es/\n🎮#": ("É.planet", "/es/\n🎮", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def fit_reference_scorer(training_urls, order):
    def extract_ngrams(url):
        padded = "\x02" * order + url + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    next_char_counts = defaultdict(Counter)
    for context, character in (
        ngram for url in training_urls for ngram in extract_ngrams(url)
    ):
        for start in range(order + 1):
            next_char_counts[context[start:]][character] += 1

    def probability(context, character):
        lower_order_prob = probability(context[1:], character) if context else 1 / 256
        if not (counts := next_char_counts[context]):
            return lower_order_prob
        return (counts[character] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: sum(
        math.log(probability(*ngram)) for ngram in extract_ngrams(url)
    ) / (len(url) + 1)


def test_applies_longest_matching_rule(spark):
    result_df = apply_rules(
        pages(spark, EXPECTED_PARSED_URLS), queries.URL_RULES
    ).orderBy("page_id")
    assert to_tuples(result_df.select("host", "path", "rule", "verdict")) == list(
        EXPECTED_PARSED_URLS.values()
    )


@pytest.mark.parametrize("max_broadcast", [rows.MAX_BROADCAST_ROWS, 0])
def test_models_match_reference_scorer_and_classify_unlisted_hosts(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(1)
    words = {
        ALLOW: "library museum science garden".split(),
        BLOCK: "casino pills w1n xxx".split(),
    }

    def generate_urls(verdict, tld, count):
        word_triples = (rng.choices(words[verdict], k=3) for _ in range(count))
        return {
            "http://{}-{}.{ending}/{}".format(*triple, ending=tld)
            for triple in word_triples
        }

    listed = {
        ALLOW: generate_urls(ALLOW, "aa", 200),
        BLOCK: generate_urls(BLOCK, "bb", 60),
    }
    unlisted = {
        url: verdict for verdict in words for url in generate_urls(verdict, "cc", 20)
    }
    urls = [*listed[ALLOW], *listed[BLOCK], *unlisted, *[min(listed[BLOCK])] * 50]
    result_df = filter_urls(
        pages(spark, urls), [UrlRule(ALLOW, "aa", "/"), UrlRule(BLOCK, "bb", "/")], 3
    )

    def is_training_url(url):
        digest = xxhash.xxh64_digest(url.encode(), 42)
        return int.from_bytes(digest, signed=True) % CALIBRATION_FOLDS

    allow_scorer, block_scorer = (
        fit_reference_scorer(filter(is_training_url, listed[v]), 3)
        for v in (ALLOW, BLOCK)
    )
    assert len(scored_rows := result_df.collect()) == len(urls)
    for row in scored_rows:
        assert row.log_ratio == pytest.approx(
            block_scorer(row.url) - allow_scorer(row.url), abs=1e-6
        )
        assert row.rule or row.verdict == unlisted[row.url]


def test_allows_edge_case_rows_when_no_block_rule_matches(spark):
    edge_cases = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "http://a.org/" + "x" * 50_000),
        (3, "ftp://a.com/"),
    ]
    result_df = filter_urls(
        table(spark, edge_cases, "page_id long, url string"), queries.URL_RULES
    )
    assert to_multiset(result_df.select("verdict", "block_probability")) == {
        (ALLOW, 0.5): len(edge_cases)
    }


def test_empty_input_returns_no_verdicts(spark):
    assert to_tuples(filter_urls(pages(spark, []), [])) == []


def test_models_agree_with_rules_on_sample_data(spark, data_root):
    results = queries.url_verdicts(spark, str(data_root / "sf0.1")).collect()
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK)
        for row in results
        if row.rule
    ]
    assert sum(agreements) >= 0.85 * len(agreements)
    assert {row.verdict for row in results if not row.rule} == {ALLOW, BLOCK}
