"""Toxic clause grammar, built from five weighted finite-state transducers over word classes.

Each path through the composed transducer selects one word of the clause as the attack and weights
it by its context. Fillers ("are", "a", "such") preserve the context and any other word resets it.
"""

from collections.abc import Iterator
from functools import reduce

from airtally.llm.transducers import Arc, Transducer

# Word classes assigned by the lexicon.
WORD = "word"
FILLER = "filler"
INSULT = "insult"
INTENSIFIER = "intensifier"
THREAT = "threat"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
WORD_CLASSES = (
    WORD,
    FILLER,
    INSULT,
    INTENSIFIER,
    THREAT,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
)

ATTACK_CLASSES = (INSULT, THREAT)

# Multipliers applied to an attack's weight in each context.
PLAIN_INSULT_WEIGHT = 0.9
NO_INTENT_THREAT_WEIGHT = 0.6
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.25
UNTARGETED_WEIGHTS = {INSULT: 0.6, THREAT: 0.1}


def build_clause_grammar() -> Transducer:
    stages = [
        Transducer.of(WORD_CLASSES, False, _insult_arcs),
        Transducer.of(WORD_CLASSES, False, _threat_arcs),
        Transducer.of(WORD_CLASSES, (False, False), _reported_speech_arcs),
        Transducer.of(WORD_CLASSES, False, _negation_arcs),
        Transducer.of(WORD_CLASSES, (None, "apart"), _target_arcs, _target_weight),
    ]
    return reduce(Transducer.compose, stages)


def _insult_arcs(intensified: bool, symbol: str) -> Iterator[Arc]:
    """Down-weight insults without an intensifier, so `idiot` scores below `utter idiot`."""
    if symbol == INTENSIFIER:
        yield Arc(True, FILLER)
    else:
        weight = PLAIN_INSULT_WEIGHT if symbol == INSULT and not intensified else 1.0
        yield Arc(intensified and symbol == FILLER, symbol, weight)


def _threat_arcs(declared: bool, symbol: str) -> Iterator[Arc]:
    """Down-weight threats without declared intent, so `hurt` scores below `will hurt`."""
    if symbol == INTENT:
        yield Arc(True, FILLER)
    else:
        weight = NO_INTENT_THREAT_WEIGHT if symbol == THREAT and not declared else 1.0
        yield Arc(declared and symbol in (FILLER, TARGET, NEGATION), symbol, weight)


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Down-weight attacks inside quotes or after a reporting verb such as `said`."""
    quoted, reported = state
    if symbol == QUOTE:
        yield Arc((not quoted, reported and not quoted), FILLER)
    elif symbol == REPORT:
        yield Arc((quoted, True), WORD)
    else:
        yield Arc(
            state,
            symbol,
            REPORTED_SPEECH_WEIGHT if symbol in ATTACK_CLASSES and any(state) else 1.0,
        )


def _negation_arcs(negated: bool, symbol: str) -> Iterator[Arc]:
    """Down-weight negated attacks, such as `not an idiot` and `never hurt you`."""
    if symbol == NEGATION:
        yield Arc(True, FILLER)
    else:
        weight = NEGATION_WEIGHT if symbol in ATTACK_CLASSES and negated else 1.0
        yield Arc(negated and symbol in (FILLER, TARGET), symbol, weight)


def _target_arcs(state: tuple[str | None, str], symbol: str) -> Iterator[Arc]:
    """Accept exactly one attack and track whether a target is adjacent to it on either side."""
    attack, target_status = state
    if symbol in ATTACK_CLASSES:
        if attack is None:
            yield Arc(
                (symbol, "aimed" if target_status == "adjacent" else "adjacent"), symbol
            )
    elif symbol == FILLER or target_status == "aimed":
        yield Arc(state, symbol)
    elif symbol == TARGET and attack is None:
        yield Arc((None, "adjacent"), symbol)
    else:
        yield Arc(
            (
                attack,
                (
                    "aimed"
                    if symbol == TARGET and target_status == "adjacent"
                    else "apart"
                ),
            ),
            symbol,
        )


def _target_weight(state: tuple[str | None, str]) -> float:
    attack, target_status = state
    return 1.0 if target_status == "aimed" else UNTARGETED_WEIGHTS.get(attack, 0.0)
