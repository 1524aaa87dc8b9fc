"""Licence detection by sentence matching, using only built-in Spark functions and no shuffle.

See German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010). Each sentence containing a legal keyword is normalised and mapped to the
id of the sentence pattern it matches. Rules are then applied in order to the sequence of ids. Each
rule consumes its match, so a licence is not also reported as a shorter licence that it contains.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import null_to_empty

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

UNKNOWN = "Unknown"


class LicenseRule(NamedTuple):
    """`sentences` lists ids that must appear consecutively; a trailing `?` makes one optional."""

    license: str
    category: str
    sentences: str


_LICENSED_UNDER = r"(?:licensed|released|distributed|published|available|modify it) under (?:\w+ ){0,4}?"
_LICENSE_NAME_PREFIX = rf"(?:{_LICENSED_UNDER}|spdx license identifier )(?:gnu )?"
_GPL = r"(?:general public license|gpl)"
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_CC = rf"{_LICENSE_NAME_PREFIX}(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w+)"
_SA = r" (?:sa|share ?alike)"

# Distinctive phrases from standard licence texts and notices, normalised. The first match wins.
SENTENCE_PATTERNS = {
    "Denial": rf"(?:not|never|no longer) {_LICENSED_UNDER}\w+",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"this permission notice shall be included in all copies or substantial portions",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "AsIs": r"software is provided (?:by .{0,80})?as is",
    "Unlicense": r"free and unencumbered software released into the public domain",
    "Mit": rf"{_LICENSE_NAME_PREFIX}mit",
    "Apache2": rf"{_LICENSE_NAME_PREFIX}apache(?: software)?(?: license)?{_VERSION}2",
    "Bsd3": rf"{_LICENSE_NAME_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "Bsd2": rf"{_LICENSE_NAME_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Mpl2": rf"(?:mozilla public license|spdx license identifier mpl){_VERSION}2",
    "Agpl": rf"{_LICENSE_NAME_PREFIX}(?:affero {_GPL}|agpl\w*)",
    "Lgpl": rf"{_LICENSE_NAME_PREFIX}(?:(?:lesser|library) {_GPL}|lgpl\w*)",
    "Gpl3": rf"{_LICENSE_NAME_PREFIX}{_GPL}{_VERSION}3",
    "Gpl2": rf"{_LICENSE_NAME_PREFIX}{_GPL}{_VERSION}2",
    "Gpl": rf"{_LICENSE_NAME_PREFIX}{_GPL}",
    "Cc0": rf"{_LICENSE_NAME_PREFIX}cc0|dedicated to the public domain",
    "CcByNcNd": _CC + _NC + _ND,
    "CcByNcSa": _CC + _NC + _SA,
    "CcByNc": _CC + _NC,
    "CcByNd": _CC + _ND,
    "CcBySa": _CC + _SA,
    "CcBy": _CC,
    "Reserved": r"all rights reserved|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados",
    "Copyright": r"copyright (?:c )?\d{4}",
}

LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "Reserved? BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "Reserved? BsdGrant BsdSource BsdBinary BsdEndorsement AsIs?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "Reserved? BsdGrant BsdSource BsdBinary AsIs?"
    ),
    LicenseRule("MIT", "permissive", "Reserved? MitGrant MitNotice AsIs?"),
    LicenseRule("ISC", "permissive", "Reserved? IscGrant AsIs"),
    LicenseRule("Unlicense", "public-domain", "Unlicense"),
    LicenseRule("CC0-1.0", "public-domain", "Cc0"),
    LicenseRule("MIT", "permissive", "Mit"),
    LicenseRule("Apache-2.0", "permissive", "Apache2"),
    LicenseRule("BSD-3-Clause", "permissive", "Bsd3"),
    LicenseRule("BSD-2-Clause", "permissive", "Bsd2"),
    LicenseRule("CC-BY", "permissive", "CcBy"),
    LicenseRule("MPL-2.0", "copyleft", "Mpl2"),
    LicenseRule("AGPL", "copyleft", "Agpl"),
    LicenseRule("LGPL", "copyleft", "Lgpl"),
    LicenseRule("GPL-3.0", "copyleft", "Gpl3"),
    LicenseRule("GPL-2.0", "copyleft", "Gpl2"),
    LicenseRule("GPL", "copyleft", "Gpl"),
    LicenseRule("CC-BY-SA", "copyleft", "CcBySa"),
    LicenseRule("CC-BY-NC-ND", "restricted", "CcByNcNd"),
    LicenseRule("CC-BY-NC-SA", "restricted", "CcByNcSa"),
    LicenseRule("CC-BY-NC", "restricted", "CcByNc"),
    LicenseRule("CC-BY-ND", "restricted", "CcByNd"),
    LicenseRule("All-Rights-Reserved", "proprietary", "Reserved"),
)

# Prefilter: every known sentence contains one of these, so other sentences can skip normalisation.
LEGAL_KEYWORDS = "licen right permission distribut software domain under vorbehalten droits derechos".split()

# A sentence ends at terminal punctuation followed by whitespace, at a blank line, or where a list
# of conditions begins. A single line break does not end it, because licence texts are hard-wrapped.
_SENTENCE_END = r"[.!?]\s|\n\s*\n|(?<=met):"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    legal_keywords: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Detect licences, returning `doc_id`, `sentence_ids`, `licenses` and `category` for each row.

    `licenses` is sorted, and `category` is the most restrictive category among them. If no rule
    matches, it is `unknown` for text that mentions a licence and `none` otherwise, including for
    null and empty text. Other columns are ignored.
    """

    def has_legal_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in legal_keywords))

    def normalise_sentence(sentence: Column) -> Column:
        cleaned = F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")
        return F.replace(cleaned, F.lit("licence"), F.lit("license"))

    def classify_sentence(sentence: Column) -> Column:
        pattern_matches = [
            F.when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
            for name, pattern in sentence_patterns.items()
        ]
        return F.coalesce(
            *pattern_matches, F.when(sentence.rlike(r"\blicense[ds]?\b"), UNKNOWN)
        )

    lowercased_df = docs.select("doc_id", F.lower(null_to_empty("text")).alias("text"))
    text = F.col("text")
    legal_sentences = F.filter(
        F.split(F.when(has_legal_keyword(text), text), _SENTENCE_END), has_legal_keyword
    )
    sentence_ids = F.array_compact(
        F.transform(F.transform(legal_sentences, normalise_sentence), classify_sentence)
    )
    classified_df = lowercased_df.select(
        "doc_id", F.coalesce(sentence_ids, F.array()).alias("sentence_ids")
    )
    strictest_category = F.get(
        F.lit(list(CATEGORIES)), F.array_max("matched.strictness")
    )
    fallback_category = F.when(
        F.size(F.array_remove("sentence_ids", "Copyright")) > 0, "unknown"
    )
    return classified_df.withColumn(
        "matched", _match_rules("sentence_ids", rules)
    ).select(
        "doc_id",
        "sentence_ids",
        F.array_sort(F.array_distinct("matched.license")).alias("licenses"),
        F.coalesce(strictest_category, fallback_category, F.lit("none")).alias(
            "category"
        ),
    )


def _match_rules(sentence_ids_col: str, rules: Sequence[LicenseRule]) -> Column:
    def build_pattern(rule: LicenseRule) -> str:
        terms = rule.sentences.split()
        return "".join(
            f"(?:<{term.rstrip('?')}>){'?' * term.endswith('?')}" for term in terms
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state.unread, rule.pattern, F.lit("-")).alias(
            "unread"
        )
        next_state = F.struct(
            remaining, F.array_append(state.matched, rule).alias("matched")
        )
        return F.when(F.regexp_like(state.unread, rule.pattern), next_state).otherwise(
            state
        )

    rule_array = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
                F.lit(build_pattern(rule)).alias("pattern"),
            )
            for rule in rules
        )
    )
    id_sequence = F.concat(F.lit("<"), F.array_join(sentence_ids_col, "><"), F.lit(">"))
    initial_state = F.struct(
        id_sequence.alias("unread"), F.slice(rule_array, 1, 0).alias("matched")
    )
    matched_rules = F.aggregate(rule_array, initial_state, apply_rule).matched
    return F.when(F.size(sentence_ids_col) > 0, matched_rules).otherwise(F.array())
