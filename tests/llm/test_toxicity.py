"""Toxicity scoring tests. The insults and threats used as test data are synthetic."""

import pytest
from pyspark.sql import functions as F

from airtally.llm import corpus, queries
from airtally.llm.toxic_lexicon import learn_insults
from airtally.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityScorer,
    drop_toxic,
    score_toxicity,
)
from airtally.llm.transducers import Arc, Transducer
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    run_sql,
    table,
)

score = ToxicityScorer({"grumf+": 0.9, "pest+": 0.1}).score


def test_compose_feeds_first_transducer_output_into_second():
    def keep_or_swap(state, symbol):
        return [Arc(state, symbol, 0.9), Arc(state, "b" if symbol == "a" else "a", 0.5)]

    def count_b(state, symbol):
        return [Arc(min(3, state + (symbol == "b")), symbol)]

    two_b_acceptor = Transducer.of(
        ("a", "b"), 0, count_b, lambda state: float(state == 2)
    )
    composed = Transducer.of(("a", "b"), 0, keep_or_swap).compose(two_b_acceptor)
    first, second = composed.best_weights([["a", "b"], ["b"]])
    assert (first, second) == (
        pytest.approx({"a": 0.45, "b": 0.81}),
        pytest.approx({"b": 0.81}),
    )
    assert composed.best_weights([["b"]]) == [{"b": 0}]


@pytest.mark.parametrize(
    "text",
    [
        "You are an IDIOT.",
        "What a moron",
        "I will hurt you",
        "Go kill yourself",
        "It is not my fault, you clown",
        "She said hello. You’re pathetic.",
        'He said "sorry" but he is scum',
        "You are not stupid, only worthless",
        "Du bist ein Idiot",
        "ka grumfle lo",
    ],
)
def test_insults_and_threats_are_toxic(text):
    assert TOXICITY_THRESHOLD <= score(text) <= 1


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "I would never hurt you",
        "He called me a moron.",
        'The note read "Go away. You are scum."',
        "This will kill the process",
        "You can beat the eggs",
        "Clownfish eat plankton",
        "",
    ],
)
def test_negated_reported_and_untargeted_terms_are_not_toxic(text):
    assert 0 <= score(text) < TOXICITY_THRESHOLD


def test_same_term_scores_differently_by_context():
    clauses = [
        "you utter idiot",
        "you idiot",
        "idiot",
        "she said you idiot",
        "not an idiot",
        "you",
    ]
    scores = list(map(score, clauses))
    assert scores == sorted(set(scores), reverse=True)


def test_low_confidence_term_is_toxic_only_when_frequent_and_unquoted():
    repeated_term_text = "Pesto. So pesty, pesty."
    assert score(repeated_term_text) >= TOXICITY_THRESHOLD
    for text in (
        "Pesto.",
        f"{repeated_term_text} {generate_text(1, 2000)}",
        f'"{repeated_term_text}"',
    ):
        assert 0 < score(text) < TOXICITY_THRESHOLD


def test_scores_full_text_of_edge_cases(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCS, (20, f"{LONG_TEXT} you idiot")])
    scored_df = score_toxicity(docs_df).select("score", "predicted")
    assert to_multiset(scored_df) == {(0, 0): len(EDGE_CASE_DOCS), (0.9, 1): 1}
    assert to_multiset(drop_toxic(docs_df)) == to_multiset(
        documents(spark, EDGE_CASE_DOCS)
    )


def test_learns_insult_stem_and_ignores_benign_words_in_similar_toxic_docs(spark):
    toxic_texts = [
        f"{generate_text(n, 20)} grumfy grumf{'aeiou'[n % 5]}" for n in range(12)
    ]
    toxic_texts += [f"harmless harmless idiot {n}" for n in range(6)]
    rows = list(
        enumerate(
            toxic_texts + [generate_text(n, 300) + " grumble" for n in range(20, 60)]
        )
    )
    labels = [(n, int(n < len(toxic_texts))) for n, _ in rows] + [
        (0, 1),
        (30, None),
        (None, 1),
        (99, 1),
    ]
    docs_df = documents(spark, [*rows, (None, "nameless"), (99, None)])
    assert list(
        learn_insults(docs_df, table(spark, labels, "doc_id long, toxic int"))
    ) == ["grumf+"]


def test_empty_input_returns_empty_lexicon_and_no_scores(spark):
    docs_df = documents(spark, [])
    assert learn_insults(docs_df, table(spark, [], "doc_id long, toxic int")) == {}
    assert to_tuples(score_toxicity(docs_df)) == []


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    flipped_label = F.when(corpus.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = spark.read.parquet(f"{sample}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    scores = to_multiset(queries.toxicity_scores(spark, sample))
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == scores

    true_labels = dict(to_tuples(run_sql(sample, "SELECT doc_id, toxic FROM labels")))
    label_pairs = [
        (true_labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out
    ]
    true_positives, false_negatives, false_positives = map(
        label_pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives >= 4 * false_negatives
        and true_positives >= 9 * false_positives
        and true_positives
    )
