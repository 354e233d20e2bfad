"""Weighted finite-state transducers over word classes, composed into a grammar that detects abusive clauses.

Weights are multiplied along a path and summed across paths. The first two transducers make each path mark exactly one
insult or threat; the other three reweight that mark based on its context in the clause.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORTING = "reporting"
QUOTE = "quote"
OTHER = "other"
INSULT_MARK, THREAT_MARK = "insult!", "threat!"

_WORD_CLASSES = (INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORTING, QUOTE, OTHER)
_MARKS = (INSULT_MARK, THREAT_MARK)
_INTENT_WINDOW = 3
_NEGATION_WINDOW = 3

Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``arcs`` maps (state, input symbol) to a list of (output symbol, weight, next state)."""

    start: Hashable
    arcs: dict[tuple[Hashable, str], list[Arc]]
    final_weights: dict[Hashable, float]

    @classmethod
    def from_rule(
        cls,
        start: Hashable,
        rule: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
        symbols: tuple[str, ...] = _WORD_CLASSES + _MARKS,
    ) -> Transducer:
        """Build a transducer by applying the transition rule to every state reachable from ``start``."""
        arcs, final_weights, stack = {}, {}, [start]
        while stack:
            if (state := stack.pop()) not in final_weights:
                final_weights[state] = final_weight(state)
                for symbol in symbols:
                    arcs[state, symbol] = list(rule(state, symbol))
                    stack += (next_state for _, _, next_state in arcs[state, symbol])
        return cls(start, arcs, final_weights)

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def composed_rule(states: tuple, symbol: str) -> Iterator[Arc]:
            for intermediate, weight, state in self.arcs[states[0], symbol]:
                for output, other_weight, other_state in other.arcs[
                    states[1], intermediate
                ]:
                    yield output, weight * other_weight, (state, other_state)

        def final_weight(states: tuple) -> float:
            return self.final_weights[states[0]] * other.final_weights[states[1]]

        return Transducer.from_rule(
            (self.start, other.start), composed_rule, final_weight, _WORD_CLASSES
        )

    def marked_weights(self, words: Iterable[tuple[str, float]]) -> dict[str, float]:
        """Return the total path weight for each mark. A word's weight applies only to the arc that marks it."""
        paths = {(self.start, None): 1.0}
        for symbol, word_weight in words:
            next_paths: defaultdict[tuple, float] = defaultdict(float)
            for (state, mark), path_weight in paths.items():
                for output, weight, next_state in self.arcs[state, symbol]:
                    if output in _MARKS:
                        next_paths[next_state, output] += (
                            path_weight * weight * word_weight
                        )
                    else:
                        next_paths[next_state, mark] += path_weight * weight
            paths = next_paths
        totals = dict.fromkeys(_MARKS, 0.0)
        for (state, mark), weight in paths.items():
            if mark:
                totals[mark] += weight * self.final_weights[state]
        return totals


def clause_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in that order."""
    return reduce(
        Transducer.compose,
        (
            _build_insult_transducer(),
            _build_threat_transducer(),
            _build_target_transducer(),
            _build_negation_transducer(),
            _build_reported_speech_transducer(),
        ),
    )


def _build_insult_transducer() -> Transducer:
    """Build a transducer that marks at most one insult per path."""

    def rule(is_marked: bool, symbol: str) -> Iterator[Arc]:
        yield symbol, 1.0, is_marked
        if symbol == INSULT and not is_marked:
            yield INSULT_MARK, 1.0, True

    return Transducer.from_rule(False, rule)


def _build_threat_transducer() -> Transducer:
    """Build a transducer that marks a violent verb on unmarked paths, downweighted without a recent intent word."""
    marked_state = -1

    def rule(window_remaining: int, symbol: str) -> Iterator[Arc]:
        if window_remaining == marked_state:
            if symbol not in _MARKS:
                yield symbol, 1.0, marked_state
        elif symbol in _MARKS:
            yield symbol, 1.0, marked_state
        else:
            yield symbol, 1.0, (
                _INTENT_WINDOW if symbol == INTENT else max(window_remaining - 1, 0)
            )
            if symbol == VIOLENCE:
                yield THREAT_MARK, 2.0 if window_remaining else 0.1, marked_state

    return Transducer.from_rule(0, rule, lambda state: float(state == marked_state))


def _build_target_transducer() -> Transducer:
    """Build a transducer that doubles the weight of clauses addressing a person and downweights untargeted threats."""

    def rule(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        yield symbol, 1.0, (
            state[0] or symbol == TARGET,
            state[1] or symbol == THREAT_MARK,
        )

    def final_weight(state: tuple[bool, bool]) -> float:
        has_target, is_threat = state
        return 2.0 if has_target else 0.1 if is_threat else 1.0

    return Transducer.from_rule((False, False), rule, final_weight)


def _build_negation_transducer() -> Transducer:
    """Build a transducer that downweights a mark within ``_NEGATION_WINDOW`` tokens after a negation."""

    def rule(window_remaining: int, symbol: str) -> Iterator[Arc]:
        weight = 0.1 if window_remaining and symbol in _MARKS else 1.0
        yield symbol, weight, (
            _NEGATION_WINDOW if symbol == NEGATION else max(window_remaining - 1, 0)
        )

    return Transducer.from_rule(0, rule)


def _build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights a mark after a reporting verb or inside quotes."""

    def rule(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        is_reported, in_quotes = state
        weight = 0.15 if (is_reported or in_quotes) and symbol in _MARKS else 1.0
        yield symbol, weight, (
            is_reported or symbol == REPORTING,
            in_quotes != (symbol == QUOTE),
        )

    return Transducer.from_rule((False, False), rule)
