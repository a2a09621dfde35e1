"""A linear-size suffix automaton that accepts every substring of a set of sequences."""

from collections.abc import Hashable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Appended to each sequence so that matches cannot cross sequence boundaries.
SEPARATOR = -1


class SuffixAutomaton(NamedTuple):
    """Parallel lists indexed by state: transitions, suffix link, longest string length and earliest origin."""

    edges: list[dict[Hashable, int]]
    link: list[int]
    length: list[int]
    origin: list[int]

    @classmethod
    def of(
        cls, sequences: Iterable[tuple[int, Iterable[Hashable]]]
    ) -> "SuffixAutomaton":
        """Build an automaton from (origin, symbols) pairs sorted by ascending origin (Blumer et al., 1985)."""
        edges, link, length, origin = automaton = cls([{}], [-1], [0], [0])
        last = 0
        for source_id, symbols in sequences:
            for symbol in chain(symbols, [SEPARATOR]):
                state = last
                last = automaton._add({}, 0, length[last] + 1, source_id)
                while state >= 0 and symbol not in edges[state]:
                    edges[state][symbol] = last
                    state = link[state]
                if state < 0:
                    continue
                target = edges[state][symbol]
                if length[target] == length[state] + 1:
                    link[last] = target
                    continue
                clone = automaton._add(
                    edges[target].copy(),
                    link[target],
                    length[state] + 1,
                    origin[target],
                )
                link[last] = link[target] = clone
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = clone
                    state = link[state]
        return automaton

    def matching_statistics(
        self, symbols: Iterable[Hashable], before: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each symbol, considering only origins less than `before`."""
        edges, link, length, origin = self
        state = match_length = 0
        for symbol in symbols:
            while True:
                target = edges[state].get(symbol)
                if target and origin[target] < before:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def _add(
        self, edges: dict[Hashable, int], link: int, length: int, origin: int
    ) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.origin.append(origin)
        return len(self.link) - 1
