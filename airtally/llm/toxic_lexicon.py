"""Lexicon for the toxicity grammar: a base word list plus insults learned from labelled data."""

import heapq
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.rows import sanitised_text
from airtally.llm.toxic_grammar import (
    FILLER,
    INSULT,
    INTENSIFIER,
    INTENT,
    NEGATION,
    QUOTE,
    REPORT,
    TARGET,
    THREAT,
)
from airtally.scratch import materialize
from airtally.sources.frames import from_rows

# Common words for each word class, in English, German, French and Spanish.
BASE_LEXICON = {
    INSULT: """asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid trash worthless
        abschaum arschloch dummkopf vollidiot abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil pendejo""",
    THREAT: """beat choke destroy hurt kill murder punch shoot stab strangle
        töten umbringen frapper tuer golpear matar""",
    TARGET: """you you're your yourself yourselves he he's him she she's her they they're them
        du dich dir euch tu toi te vous tú usted eres""",
    INTENSIFIER: "absolute complete fucking really so such total totally utter utterly very",
    INTENT: "will i'll we'll shall going gonna werde werden vais allons voy vamos",
    NEGATION: """not no never neither nor aren't isn't wasn't weren't don't doesn't didn't won't
        wouldn't can't cannot nicht kein keine nie pas jamais nunca""",
    REPORT: """said says called calls wrote writes claimed shouted yelled quoted told according
        sagte nannte schrieb dit écrit selon dijo llamó según""",
    FILLER: """a an the am is are was were be being to all just little
        ein eine bist ist sind un une es est êtes una son""",
    QUOTE: '" “ ” „ « »',
}

LETTERS_PATTERN = r"[^\W\d_]+"

# A learned term is a whole word, or a stem ending in this marker that matches any longer word.
STEM_MARKER = "+"
STEM_LENGTHS = range(3, 11)

# A harmless word that looks like an insult may occur by chance once per text, plus once per this
# many words.
WORDS_PER_CHANCE_OCCURRENCE = 250

MAX_EXAMPLES = 10_000
MAX_CANDIDATES = 20_000
MAX_TERMS = 1_000

# A term needs a gain of at least `_MIN_GAIN` from the texts where it occurs above chance. A toxic
# text gives a full reward for its first term and half for its second; a clean text incurs a cost.
# The gain achievable by chance grows with the square root of the number of toxic texts, so the
# threshold does too.
_MIN_GAIN = 1
_CHANCE_GAIN = 0.15
_COVERAGE_REWARDS = (1.0, 0.5, 0.0)
_FALSE_POSITIVE_COST = 2

# Few texts use a term only incidentally, so smooth with pseudocounts: this fraction of all toxic
# texts containing the term, and this many clean texts.
_TOXIC_PSEUDOCOUNT = 0.05
_CLEAN_PSEUDOCOUNT = 2


def expand_terms(word: str) -> list[str]:
    return [
        word,
        *[word[:length] + STEM_MARKER for length in STEM_LENGTHS if length < len(word)],
    ]


def chance_count_threshold(word_count: int) -> float:
    return 1 + word_count / WORDS_PER_CHANCE_OCCURRENCE


def learn_insults(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> dict[str, float]:
    """Learn weights for the words and stems that occur above chance in `toxic` texts.

    A term's weight is the smoothed fraction of toxic texts among those that use it incidentally and
    have no other toxicity signal. Terms used at least as often in clean texts as in toxic ones are
    excluded.

    Trains on at most `max_examples` labelled ids, sampled by hash. Labels with a null id or value
    are skipped, an id with conflicting labels is treated as toxic, and texts are deduplicated.
    Without toxic examples the result is empty, and the grammar uses only the base lexicon.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(sanitised_text().alias("text"))
        .agg(F.max("is_toxic").alias("is_toxic"))
        .withColumn("example", F.xxhash64("text"))
    )
    is_toxic = F.col("is_toxic")
    base_insults = set(BASE_LEXICON[INSULT].split())
    candidates = (
        _count_terms_per_example(
            examples, lambda term, above_chance: above_chance or term in base_insults
        )
        .groupBy("term")
        .agg(
            F.sum(F.when(is_toxic, F.col("uses"))).alias("uses"),
            F.count_if(~is_toxic).alias("clean"),
            F.collect_list(F.when(is_toxic, F.col("example"))).alias("examples"),
        )
        .withColumn("is_common", F.col("term").isin(base_insults))
        .filter(
            f"is_common OR size(examples) - {_FALSE_POSITIVE_COST} * clean >= {_MIN_GAIN}"
        )
        .orderBy(F.desc("is_common"), F.desc(F.size("examples")), "term")
    )
    top_candidates = candidates.take(MAX_CANDIDATES)
    if not (learned_terms := _greedy_set_cover(top_candidates)):
        return {}
    insult_terms = learned_terms | base_insults
    covered = {
        (example_id,)
        for row in top_candidates
        if row.term in insult_terms
        for example_id in row.examples
    }
    covered = from_rows(docs.sparkSession, covered, examples.select("example").schema)
    is_incidental = F.isnull("is_caught")
    toxic_count = F.count_if(
        is_incidental & is_toxic
    ) + _TOXIC_PSEUDOCOUNT * F.count_if(is_toxic)
    clean_count = F.count_if(is_incidental & ~is_toxic) + _CLEAN_PSEUDOCOUNT
    weights = (
        _count_terms_per_example(
            examples, lambda term, above_chance: term in learned_terms
        )
        .join(
            F.broadcast(covered.withColumn("is_caught", F.lit(True))), "example", "left"
        )
        .groupBy("term")
        .agg(
            toxic_count / (toxic_count + clean_count),
            F.expr("sum(IF(is_toxic, uses, -uses)) AS lead"),
        )
    )
    return dict(sorted(weights.filter("lead > 0").drop("lead").collect()))


def _count_terms_per_example(
    examples: DataFrame, term_filter: Callable[[str, bool], bool]
) -> DataFrame:
    """Count the `uses` of each `term` per `example`, where `term_filter(term, above_chance)` holds."""

    @F.arrow_udf("map<string, int>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        counts = (_count_terms(text.as_py(), term_filter) for text in texts)
        return pa.array(counts, pa.map_(pa.string(), pa.int32()))

    return examples.select(
        "example", "is_toxic", F.explode(count_terms_udf("text")).alias("term", "uses")
    )


def _count_terms(
    text: str, term_filter: Callable[[str, bool], bool]
) -> list[tuple[str, int]]:
    words = re.findall(LETTERS_PATTERN, text.lower())
    counts = Counter(words)
    threshold = chance_count_threshold(len(words))
    for length in STEM_LENGTHS:
        counts.update(
            [word[:length] + STEM_MARKER for word in words if length < len(word)]
        )
    return [
        (term, count)
        for term, count in counts.items()
        if term_filter(term, count > threshold)
    ]


def _greedy_set_cover(candidates: list) -> set[str]:
    """Greedily select the terms with the highest marginal gain in coverage of toxic examples.

    A harmless word that happens to occur only in toxic texts, such as a cluster of near-duplicates,
    has no gain once the real insults in those texts have been selected.
    """
    example_ids = np.unique(
        [example_id for row in candidates for example_id in row.examples]
    )
    coverage = np.zeros(len(example_ids), int)
    rewards = np.array(_COVERAGE_REWARDS)
    heap, selected = [], set()
    for row in candidates:
        indices = np.searchsorted(example_ids, row.examples)
        if row.is_common:
            coverage[indices] = len(rewards)
        else:
            heap.append(
                (-len(indices), -row.uses, -len(row.term), row.term, row.clean, indices)
            )
    heapq.heapify(heap)
    gain_threshold = max(_MIN_GAIN, _CHANCE_GAIN * len(example_ids) ** 0.5)
    while heap and len(selected) < MAX_TERMS:
        neg_gain_bound, *tie_breakers, term, clean_count, indices = heapq.heappop(heap)
        gain = (
            rewards.take(coverage[indices], mode="clip").sum()
            - _FALSE_POSITIVE_COST * clean_count
        )
        if gain < gain_threshold:
            continue
        if gain < -neg_gain_bound:
            heapq.heappush(heap, (-gain, *tie_breakers, term, clean_count, indices))
        elif not any(_has_stem_overlap(term, other) for other in selected):
            selected.add(term)
            coverage[indices] += 1
    return selected


def _has_stem_overlap(*terms: str) -> bool:
    """Return whether either of two terms is a stem of the other."""
    return any(
        stem.endswith(STEM_MARKER) and other.startswith(stem[:-1])
        for stem, other in (terms, terms[::-1])
    )
