"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its destination state, output symbol and multiplicative weight."""

    state: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with transition table ``arcs[state][symbol]`` and initial state 0."""

    arcs: Sequence[dict[int, Arc]]

    @classmethod
    def from_rule(
        cls,
        rule: Callable[[Hashable, int], Arc],
        start: Hashable,
        symbols: Sequence[int],
    ) -> Transducer:
        """Build a transducer by enumerating the states reachable from ``start`` under ``rule``."""
        states, state_ids, arcs = [start], {start: 0}, []
        while len(arcs) < len(states):
            outgoing = {symbol: rule(states[len(arcs)], symbol) for symbol in symbols}
            for arc in outgoing.values():
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            arcs.append(
                {
                    s: arc._replace(state=state_ids[arc.state])
                    for s, arc in outgoing.items()
                }
            )
        return cls(arcs)

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which reads this transducer's output. Weights are multiplied."""

        def compose_arcs(states: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.from_rule(compose_arcs, (0, 0), list(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
