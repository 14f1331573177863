"""Weighted finite-state transducers over the tropical semiring: costs sum along a path and the minimum is selected.

Every arc consumes one symbol and emits one. There are no final states: input ends with a dedicated
end-of-input symbol, and a path is accepted if it can consume that symbol.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition that emits ``output`` and moves to ``target``. Its ``tags`` identify what it matched."""

    output: str
    target: Hashable
    cost: float = 0.0
    tags: tuple[str, ...] = ()


# Transition table: the outgoing arcs by state id and input symbol. State 0 is the start state.
Transducer = list[dict[str, list[Arc]]]


def build_transducer(
    start: Hashable,
    alphabet: Sequence[str],
    get_arcs: Callable[[Hashable, str], Iterable[Arc]],
) -> Transducer:
    """Build the transition table for all states reachable from ``start``."""
    states, state_ids, table = [start], {start: 0}, []
    for state in states:
        table.append({symbol: [] for symbol in alphabet})
        for symbol in alphabet:
            for arc in get_arcs(state, symbol):
                if arc.target not in state_ids:
                    state_ids[arc.target] = len(states)
                    states.append(arc.target)
                table[-1][symbol].append(arc._replace(target=state_ids[arc.target]))
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and summing their costs."""

    def get_arcs(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
        for arc1 in first[state[0]][symbol]:
            for arc2 in second[state[1]][arc1.output]:
                yield Arc(
                    arc2.output,
                    (arc1.target, arc2.target),
                    arc1.cost + arc2.cost,
                    arc1.tags + arc2.tags,
                )

    return build_transducer((0, 0), list(first[0]), get_arcs)


def find_shortest_path(
    transducer: Transducer, lattice: Iterable[Sequence[tuple[str, float]]]
) -> tuple[float, tuple[str, ...]] | None:
    """Return the shortest path's cost and tags, or None. Each position has one or more (symbol, cost) alternatives."""
    best_paths = {0: (0.0, ())}
    for alternatives in lattice:
        next_paths = {}
        for state, (cost, tags) in best_paths.items():
            for symbol, symbol_cost in alternatives:
                for _, target, arc_cost, arc_tags in transducer[state][symbol]:
                    path = cost + symbol_cost + arc_cost, tags + arc_tags
                    if target not in next_paths or path < next_paths[target]:
                        next_paths[target] = path
        best_paths = next_paths
    return min(best_paths.values(), default=None)
