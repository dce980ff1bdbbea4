"""Per-word numbers, worked out once for each distinct word and summed per text.

Natural text repeats its words, so an expensive look at a word (an automaton
walk, a lexicon search) is done once and then found again in a dictionary.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence

import numpy as np


class WordCache(dict):
    """Maps a white-space separated word to the row number of its measured values."""

    def __init__(self, measure: Callable[[str], Sequence[float]], width: int, limit: int = 250_000):
        super().__init__()
        self.measure, self.width, self.limit = measure, width, limit
        self.values = array("d")

    def __missing__(self, word: str) -> int:
        row = len(self)
        self.values.extend(self.measure(word))
        self[word] = row
        return row

    def rows(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The values of every word of every text, in order, and where each text ends."""
        if len(self) > self.limit:
            self.clear()
            self.values = array("d")
        found, ends, total = [], np.zeros(len(texts), np.int64), 0
        for i, text in enumerate(texts):
            words = text.split() if text else ()
            found.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            total += len(words)
            ends[i] = total
        table = np.array(self.values, dtype=np.float64).reshape(-1, self.width)
        ids = np.concatenate(found) if found else np.zeros(0, np.int64)
        return table[ids], ends

    def sums(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row per text: the values summed over its words."""
        rows, ends = self.rows(texts)
        running = np.vstack([np.zeros((1, self.width)), np.cumsum(rows, axis=0)])
        return running[ends] - running[np.concatenate([[0], ends[:-1]]).astype(np.int64)] if len(ends) else running[:0]
