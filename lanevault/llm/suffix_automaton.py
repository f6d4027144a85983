"""An automaton of all stretches of words in a set of texts, each with its earliest place."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Reads a text word by word and knows at each one how long a stretch ending there is known.

    A state stands for the stretches that end at the same places. ``places`` are
    numbers that order the ends of stretches.
    """

    def __init__(self, texts: Iterable[tuple[Iterable[Hashable], int]]):
        """``texts`` are word sequences, each with the place of its first word; later words follow one by one."""
        self._next: list[dict] = [{}]
        self._shorter = [-1]
        self._length = [0]
        self._first: list[float] = [float("inf")]
        for words, place in texts:
            state = 0
            for at, word in enumerate(words, place):
                state = self._follow(state, word)
                self._first[state] = min(self._first[state], at)
        # a shorter stretch also ends wherever a longer one that it closes does
        for state in sorted(range(1, len(self._length)), key=self._length.__getitem__, reverse=True):
            shorter = self._shorter[state]
            self._first[shorter] = min(self._first[shorter], self._first[state])

    def _state(self, following: dict, shorter: int, length: int) -> int:
        self._next.append(following)
        self._shorter.append(shorter)
        self._length.append(length)
        self._first.append(float("inf"))
        return len(self._length) - 1

    def _exact(self, before: int, word: Hashable) -> int:
        """The state whose longest stretch is that of ``before`` and ``word``; parted from a longer one if need be."""
        found = self._next[before][word]
        if self._length[found] == self._length[before] + 1:
            return found
        own = self._state(dict(self._next[found]), self._shorter[found], self._length[before] + 1)
        self._shorter[found] = own
        while before >= 0 and self._next[before].get(word) == found:
            self._next[before][word] = own
            before = self._shorter[before]
        return own

    def _follow(self, before: int, word: Hashable) -> int:
        """The state after ``word``, made if the text is new from here on."""
        if word in self._next[before]:
            return self._exact(before, word)
        state = self._state({}, 0, self._length[before] + 1)
        while before >= 0 and word not in self._next[before]:
            self._next[before][word] = state
            before = self._shorter[before]
        if before >= 0:
            self._shorter[state] = self._exact(before, word)
        return state

    def earliest_ends(self, words: Iterable[Hashable], least: int) -> Iterator[float | None]:
        """For each word, the earliest place where the ``least`` words up to it end; ``None`` if they occur nowhere."""
        state = matched = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._shorter[state]
                matched = self._length[state]
            if word in self._next[state]:
                state = self._next[state][word]
                matched += 1
            while self._length[self._shorter[state]] >= least and state:
                state = self._shorter[state]
                matched = self._length[state]
            yield self._first[state] if matched >= least else None
