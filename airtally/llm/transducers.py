"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are between 0 and 1. They are multiplied along a path, and the maximum is taken across paths
(the Viterbi semiring).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

State = Hashable


class Arc(NamedTuple):
    target: State
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    alphabet: tuple[str, ...]
    start: State
    arcs: Mapping[tuple[State, str], list[Arc]]
    final_weights: Mapping[State, float]

    @classmethod
    def of(
        cls,
        alphabet: tuple[str, ...],
        start: State,
        arcs_from: Callable[[State, str], Iterable[Arc]],
        final_weight: Callable[[State], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer by enumerating the states reachable from `start`."""
        arcs, final_weights, stack = {}, {}, [start]
        while stack:
            if (state := stack.pop()) in final_weights:
                continue
            final_weights[state] = final_weight(state)
            for symbol in alphabet:
                arcs[state, symbol] = list(arcs_from(state, symbol))
                stack += [arc.target for arc in arcs[state, symbol]]
        return cls(alphabet, start, arcs, final_weights)

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def arcs_from(state: State, symbol: str) -> Iterable[Arc]:
            return (
                Arc(
                    (first.target, second.target),
                    second.output,
                    first.weight * second.weight,
                )
                for first in self.arcs[state[0], symbol]
                for second in other.arcs[state[1], first.output]
            )

        def final_weight(state: State) -> float:
            return self.final_weights[state[0]] * other.final_weights[state[1]]

        return Transducer.of(
            self.alphabet, (self.start, other.start), arcs_from, final_weight
        )

    def best_weights(self, lattice: Sequence[Sequence[str]]) -> list[dict[str, float]]:
        """Return the weight of the best path through each symbol at each position of `lattice`."""
        forward = [{self.start: 1.0}]
        for symbols in lattice:
            state_weights = {}
            for state, _, arc in self._steps(forward[-1], symbols):
                prefix_weight = forward[-1][state] * arc.weight
                state_weights[arc.target] = max(
                    prefix_weight, state_weights.get(arc.target, 0.0)
                )
            forward.append(state_weights)

        max_marginals, backward = [], self.final_weights
        for symbols, state_weights in zip(reversed(lattice), reversed(forward[:-1])):
            best = dict.fromkeys(symbols, 0.0)
            prev_backward = dict.fromkeys(state_weights, 0.0)
            for state, symbol, arc in self._steps(state_weights, symbols):
                suffix_weight = arc.weight * backward[arc.target]
                prev_backward[state] = max(prev_backward[state], suffix_weight)
                best[symbol] = max(best[symbol], state_weights[state] * suffix_weight)
            max_marginals.append(best)
            backward = prev_backward
        return max_marginals[::-1]

    def _steps(self, states: Iterable[State], symbols: Sequence[str]) -> list[tuple]:
        return [
            (state, symbol, arc)
            for state in states
            for symbol in symbols
            for arc in self.arcs[state, symbol]
        ]
