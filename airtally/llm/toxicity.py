"""Toxicity scoring by matching clauses against a weighted finite-state grammar.

A text gets its maximum clause score, or a higher score if it contains repeated attacks: a word that
may be harmless once is unlikely to be when it recurs across clauses. Each attack above the chance
threshold that is neither negated nor reported speech halves the score's distance from 1.
"""

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.rows import sanitised_text
from airtally.llm.toxic_grammar import (
    ATTACK_CLASSES,
    FILLER,
    INSULT,
    QUOTE,
    WORD,
    build_clause_grammar,
)
from airtally.llm.toxic_lexicon import (
    BASE_LEXICON,
    LETTERS_PATTERN,
    STEM_MARKER,
    expand_terms,
    chance_count_threshold,
)

TOXICITY_THRESHOLD = 0.3

_QUOTE_CHARS = "".join(BASE_LEXICON[QUOTE].split())
_TOKEN_PATTERN = re.compile(
    rf"{LETTERS_PATTERN}(?:'{LETTERS_PATTERN})?|[{_QUOTE_CHARS},]"
)
_CLAUSE_PATTERN = re.compile(r"[^.!?;]+")


def score_toxicity(
    docs: DataFrame,
    insults: Mapping[str, float] | None = None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add a 0 to 1 `score` for each `text`, and `predicted`, which is 1 at or above `threshold`.

    `insults` extends the base lexicon with weighted words and stems, as returned by `learn_insults`.
    The score depends only on the text, so identical texts score the same. Null, empty and
    attack-free texts score 0. Existing `score` and `predicted` columns are overwritten.
    """
    scored = docs.withColumn("score", toxicity(insults))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    insults: Mapping[str, float] | None = None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(toxicity(insults) < threshold)


def toxicity(insults: Mapping[str, float] | None = None) -> Column:
    """Return an expression for the toxicity score of the `text` column."""
    scorer = ToxicityScorer(insults or {})

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        is_candidate = pc.match_substring_regex(
            texts, scorer.attack.pattern, ignore_case=True
        )
        for index in np.flatnonzero(is_candidate):
            scores[index] = scorer.score(texts[index].as_py())
        return pa.array(scores)

    return score_texts(sanitised_text())


class ToxicityScorer:
    """Scores a text by running each clause through the grammar as a lattice of word classes.

    Every accepting path needs an attack, so text that does not match the `attack` regex is skipped.
    """

    def __init__(self, insults: Mapping[str, float]):
        self._grammar = build_clause_grammar()
        self._classes = {term: (INSULT, weight) for term, weight in insults.items()} | {
            word: (word_class, 1.0)
            for word_class, words in BASE_LEXICON.items()
            for word in words.split()
        }
        attack_terms = [
            term
            for term, (word_class, _) in self._classes.items()
            if word_class in ATTACK_CLASSES
        ]
        self.attack = re.compile(
            "|".join(re.escape(term.rstrip(STEM_MARKER)) for term in attack_terms)
        )

    def score(self, text: str) -> float:
        max_score, attack_count = 0.0, 0
        for clause in self._suspect_clauses(text.lower().replace("’", "'")):
            for context_weight, term_weight in self._attacks(clause):
                max_score = max(max_score, context_weight * term_weight)
                attack_count += context_weight >= TOXICITY_THRESHOLD
        excess_attacks = max(
            0.0, attack_count - chance_count_threshold(len(text.split()))
        )
        return max(max_score, 1 - 0.5**excess_attacks)

    def _suspect_clauses(self, text: str) -> Iterator[str]:
        """Yield clauses matching `attack`, prepending a quote to any that start mid-quotation."""
        for line in text.splitlines():
            if self.attack.search(line):
                quote_count = 0
                for clause in _CLAUSE_PATTERN.findall(line):
                    if self.attack.search(clause):
                        yield '"' * (quote_count % 2) + clause
                    quote_count += sum(map(clause.count, _QUOTE_CHARS))

    def _attacks(self, clause: str) -> Iterator[tuple[float, float]]:
        """For each attack, yield the weight of the best path that selects it and its term weight.

        An attack can also be read as a filler, which lets a path select a different one. A single
        ordinary word resets every context, so consecutive ordinary words are collapsed into one.
        """
        tokens = []
        for token in self._classified(clause):
            if token[0] != WORD or tokens[-1:] != [token]:
                tokens.append(token)
        lattice = [
            (word_class, FILLER) if word_class in ATTACK_CLASSES else (word_class,)
            for word_class, _ in tokens
        ]
        for (word_class, term_weight), path_weights in zip(
            tokens, self._grammar.best_weights(lattice)
        ):
            if word_class in ATTACK_CLASSES:
                yield path_weights[word_class], term_weight

    def _classified(self, clause: str) -> Iterator[tuple[str, float]]:
        for token in _TOKEN_PATTERN.findall(clause):
            for word in [token] if token in self._classes else token.split("'"):
                yield next(
                    filter(None, map(self._classes.get, expand_terms(word))),
                    (WORD, 1.0),
                )
