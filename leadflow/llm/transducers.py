"""Count transducers: acyclic automata that map phrases to how often they occur.

A state stands for a phrase and holds its count; an edge adds a word. Phrases with the same beginning share
states. Edges are kept level by level as arrays, sorted by state and word, so that a transducer is built from
sorted phrases in one pass, and the states that begin with a range of words are a slice of each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _level(state: np.ndarray, word: np.ndarray, weight: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """The edges of a level (state before, word, summed weight) and the number of each given edge."""
    edge = state.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64)
    edges, group, count = np.unique(edge, return_inverse=True, return_counts=True)
    if weight is not None:
        count = np.zeros(len(edges), np.int64)
        np.add.at(count, group, weight)
    return (edges >> np.uint64(32)).astype(np.int32), (edges & np.uint64(2**32 - 1)).astype(np.int32), count, group


@dataclass
class Transducer:
    """For each length of phrases: the state that each is reached from, its last word, and its count."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, words: np.ndarray, linked: np.ndarray, longest: int) -> "Transducer":
        """Count all phrases of up to ``longest`` words. A phrase goes on to the next word where ``linked`` is true."""
        levels, at, state = [], np.arange(len(words)), np.zeros(len(words), np.int64)
        for length in range(longest):
            before, word, count, group = _level(state, words[at + length], None)
            levels.append((before, word, count))
            goes_on = linked[at + length]
            at, state = at[goes_on], group[goes_on]
        return cls(levels)

    @classmethod
    def union(cls, parts: list["Transducer"]) -> "Transducer":
        """The transducer whose counts are the sums of those of ``parts``."""
        levels, places = [], [np.zeros(1, np.int64)] * len(parts)
        for length in range(max((len(p.levels) for p in parts), default=0)):
            given = [p.levels[length] for p in parts]
            state = np.concatenate([place[before] for place, (before, _, _) in zip(places, given)])
            before, word, count, group = _level(state, np.concatenate([g[1] for g in given]), np.concatenate([g[2] for g in given]))
            levels.append((before, word, count))
            places = np.split(group, np.cumsum([len(g[0]) for g in given])[:-1])
        return cls(levels)

    def cut(self, edges: np.ndarray) -> Iterator["Transducer"]:
        """The transducers of the phrases that begin with words ``edges[i]`` to ``edges[i + 1]``."""
        borders = [np.searchsorted(self.levels[0][1], edges)]
        for before, _, _ in self.levels[1:]:
            borders.append(np.searchsorted(before, borders[-1]))
        for i in range(len(edges) - 1):
            levels, base = [], 0
            for (before, word, count), border in zip(self.levels, borders):
                own = slice(border[i], border[i + 1])
                levels.append((before[own] - base, word[own], count[own]))
                base = border[i]
            yield Transducer(levels)

    def renamed(self, words: np.ndarray) -> "Transducer":
        """The same with ``words[i]`` in the place of word ``i``; the edges are no longer sorted."""
        return Transducer([(before, words[word], count) for before, word, count in self.levels])

    def phrases(self, least: int) -> Iterator[tuple[list[int], list[int]]]:
        """The words of each phrase with that count or more, and the counts of its beginnings and of itself."""
        words, counts = np.zeros((1, 0), np.int64), np.zeros((1, 0), np.int64)
        for before, word, count in self.levels:
            words, counts = np.column_stack([words[before], word]), np.column_stack([counts[before], count])
            for i in np.flatnonzero(count >= least):
                yield words[i].tolist(), counts[i].tolist()
