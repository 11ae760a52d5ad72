"""Token ids of words, found once per worker and looked up from then on."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count, islice

import numpy as np

# Memory that a table takes before it starts anew, and that of a word's place in it besides its text and ids.
MOST_BYTES, WORD_BYTES = 200_000_000, 110


def _room(array: np.ndarray, need: int) -> np.ndarray:
    """The array, doubled until it has ``need`` rows."""
    while need > len(array):
        array = np.concatenate([array, np.zeros_like(array)])
    return array


class WordTable:
    """Numbers words and holds up to ``choices`` scored id sequences of each in flat arrays."""

    def __init__(self, find: Callable[[str], Iterable[tuple[float, Iterable[int]]]], choices: int = 1, most_bytes: int = MOST_BYTES):
        self.find, self.choices, self.most_bytes = find, choices, most_bytes
        self._start()

    def _start(self) -> None:
        # Numbers a new word when it is looked up.
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = self.text_bytes = 0
        self.begin = np.zeros((1 << 14, self.choices), np.int64)
        self.length = np.zeros((1 << 14, self.choices), np.int32)
        self.score = np.zeros((1 << 14, self.choices))

    def _learn(self, first: int) -> None:
        """Find the ids of all words numbered ``first`` or higher."""
        words = list(islice(reversed(self.number), len(self.number) - first))[::-1]
        self.text_bytes += sum(map(sys.getsizeof, words)) + WORD_BYTES * len(words)
        places, scores, ends, flat = [], [], [self.used], []
        for row, word in enumerate(words, first):
            for place, (score, ids) in enumerate(self.find(word), row * self.choices):
                flat += ids
                places.append(place)
                scores.append(score)
                ends.append(self.used + len(flat))
        self.begin, self.length, self.score = (_room(a, len(self.number)) for a in (self.begin, self.length, self.score))
        self.score[first : len(self.number)] = -np.inf
        self.score.reshape(-1)[places] = scores
        self.begin.reshape(-1)[places] = ends[:-1]
        self.length.reshape(-1)[places] = np.diff(ends)
        self.ids = _room(self.ids, ends[-1])
        self.ids[self.used : ends[-1]] = flat
        self.used = ends[-1]

    def numbers(self, words: list[str]) -> np.ndarray:
        """The words' numbers, valid until the next call."""
        if self.text_bytes + sum(a.nbytes for a in (self.ids, self.begin, self.length, self.score)) > self.most_bytes:
            self._start()
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if len(self.number) > known:
            self._learn(known)
        return numbers

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The first choice's ids of all these words, one word after another."""
        if not len(numbers):
            return np.zeros(0, np.uint32)
        lengths = self.length[numbers, 0]
        ends = np.cumsum(lengths)
        at = np.arange(int(ends[-1]), dtype=np.int64)
        at += np.repeat(self.begin[numbers, 0] - (ends - lengths), lengths)
        return self.ids[at]

    def choice(self, number: int, k: int) -> np.ndarray:
        """The ids of one word's choice ``k``."""
        begin = self.begin[number, k]
        return self.ids[begin : begin + self.length[number, k]]
