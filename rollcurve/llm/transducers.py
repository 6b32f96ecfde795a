"""Deterministic weighted finite-state transducers over word classes, and their composition."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition, with its destination state and output symbol.

    The weight is the product of the named ``factors``, so that it can be fitted after composition.
    """

    state: Hashable
    output: str
    factors: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A transition table, ``arcs[state][symbol]``, over integer states. State 0 is initial and every state is final."""

    arcs: tuple[Mapping[str, Arc], ...]

    @classmethod
    def build(
        cls,
        symbols: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Arc],
    ) -> "Transducer":
        """Build the transition table by evaluating ``transition`` on every state reachable from ``start``."""
        symbols, states, state_ids, arcs = list(symbols), [start], {start: 0}, []
        for state in states:
            outgoing = {symbol: transition(state, symbol) for symbol in symbols}
            for arc in outgoing.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in outgoing.items()
                }
            )
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that applies ``other`` to this transducer's output, multiplying their weights."""

        def transition(states: tuple[int, int], symbol: str) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state),
                second.output,
                first.factors + second.factors,
            )

        return Transducer.build(self.arcs[0], (0, 0), transition)

    def run(self, symbols: Iterable[str]) -> Iterator[Arc]:
        """Yield the arcs traversed while consuming ``symbols``."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
