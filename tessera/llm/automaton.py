"""Suffix automaton over tokens of many texts, with occurrence counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every run of tokens of the texts added, and knows how often it occurs."""

    def __init__(self) -> None:
        self._next: list[dict] = [{}]
        self._link, self._length, self._count = [-1], [0], [0]

    def _state(self, moves: dict, link: int, length: int) -> int:
        self._next.append(moves)
        self._link.append(link)
        self._length.append(length)
        self._count.append(0)
        return len(self._link) - 1

    def _split(self, state: int, token, target: int) -> int:
        """The state of the longest run of ``state`` followed by ``token``, apart from longer ones."""
        moves, link, length = self._next, self._link, self._length
        if length[target] == length[state] + 1:
            return target
        short = self._state(moves[target].copy(), link[target], length[state] + 1)
        link[target] = short
        while state >= 0 and moves[state].get(token) == target:
            moves[state][token] = short
            state = link[state]
        return short

    def add(self, tokens: Iterable, times: int = 1) -> None:
        """Add a text that occurs ``times`` times."""
        moves, link, length, last = self._next, self._link, self._length, 0
        for token in tokens:
            if token in moves[last]:
                last = self._split(last, token, moves[last][token])
            else:
                new, state = self._state({}, 0, length[last] + 1), last
                while state >= 0 and token not in moves[state]:
                    moves[state][token] = new
                    state = link[state]
                if state >= 0:
                    link[new] = self._split(state, token, moves[state][token])
                last = new
            self._count[last] += times

    def finish(self) -> None:
        """Pass occurrences on from longer to shorter runs; to be called once, after the last text."""
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__, reverse=True):
            self._count[self._link[state]] += self._count[state]

    def repeated(self, tokens: Sequence, span: int) -> Iterator[int]:
        """Stream a text and yield the start of each of its windows of ``span`` tokens that occurs at least
        twice. The matching statistic, the longest match that ends at a token, is kept up to ``span``."""
        moves, link, length, count = self._next, self._link, self._length, self._count
        state = matched = 0
        for at, token in enumerate(tokens):
            while state and token not in moves[state]:
                state = link[state]
                matched = length[state]
            state = moves[state].get(token, 0)
            matched = matched + 1 if state else 0
            if matched >= span:
                while length[link[state]] >= span:
                    state = link[state]
                matched = span
                if count[state] > 1:
                    yield at - span + 1
