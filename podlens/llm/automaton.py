"""A suffix automaton over word sequences: the longest match ending at each word of a stream."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Recognises every contiguous part of the sequences added to it.

    ``length[s]`` is the longest match that state s stands for, ``link[s]``
    the state of its longest shorter ending.  Time and memory are linear in
    the number of words added.
    """

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: Iterable[Hashable]) -> list[int]:
        """Add a sequence; returns the state of each of its prefixes."""
        last, states = 0, []
        for word in sequence:
            last = self._extend(last, word)
            states.append(last)
        return states

    def _new(self, length: int, link: int, edges: dict[Hashable, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, source: int, word: Hashable, target: int) -> int:
        """Give the part of target that is reached in one step from source a state of its own."""
        clone = self._new(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = clone
            source = self.link[source]
        return clone

    def _extend(self, last: int, word: Hashable) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            same = self.length[target] == self.length[last] + 1
            self.link[state] = target if same else self._split(last, word, target)
        return state

    def matches(self, stream: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """For each word of a stream, the state and length of the longest match ending there."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for word in stream:
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = following[state].get(word)
            if target is not None:
                state = target
                matched += 1
            yield state, matched
