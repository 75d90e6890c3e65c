"""A minimal acyclic transducer from byte strings to lists of token ids.

Words share their prefixes and their suffixes: states with equal arcs are one
state.  Each arc carries the number of words that sort before those behind
it, so the arcs' numbers along a word add up to the word's position, which
leads to its ids.  The whole automaton is one array of bytes that a reader
maps into memory, so that all workers of a machine share one copy.
"""

from __future__ import annotations

import numpy as np

STOP = 256


def _layout(data: np.ndarray) -> list[np.ndarray]:
    """The four header counts cut the rest into arc keys, targets, skips, starts and ids."""
    arcs, words, ids = data[:24].view(np.int64)
    sizes = [arcs * 8, arcs * 8, arcs * 8, (words + 1) * 8, ids * 8]
    ends = np.cumsum([24, *sizes])
    return [data[lo:hi].view(np.int64) for lo, hi in zip(ends, ends[1:])]


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The automaton for ``words``; its keys may be in any order."""
    known: dict[tuple, int] = {}
    sizes: list[int] = []

    def freeze(arcs: list) -> int:
        state = known.setdefault(tuple(arcs), len(known))
        if state == len(sizes):
            sizes.append(sum(1 if label == STOP else sizes[target] for label, target in arcs))
        return state

    # path[i] holds the arcs so far of the state behind the first i bytes; words
    # come sorted, so a state is complete once a word leaves its prefix.
    path: list[list] = [[]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            path[-1].append((last[len(path) - 1], freeze(arcs)))

    ordered = sorted(words)
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path += [[] for _ in word[shared:]]
        path[-1].append((STOP, -1))
        last = word
    close(0)
    root = freeze(path[0])

    keys, targets, skips = [], [], []
    for arcs, state in known.items():
        # A word that ends here sorts before those that go on.
        before = 0
        for label, target in sorted(arcs, key=lambda arc: (arc[0] != STOP, arc[0])):
            keys.append((0 if state == root else state + 1) * 257 + label)
            targets.append(target + 1 if target != root else 0)
            skips.append(before)
            before += 1 if label == STOP else sizes[target]
    order = np.argsort(np.array(keys, np.int64))
    ids = [words[word] for word in ordered]
    starts = np.cumsum([0, *map(len, ids)])
    parts = [[len(keys), len(ordered), starts[-1]], np.array(keys, np.int64)[order], np.array(targets, np.int64)[order],
             np.array(skips, np.int64)[order], starts, [i for word in ids for i in word]]
    return b"".join(np.asarray(part, np.int64).tobytes() for part in parts)


class Lexicon:
    """Looks up many words at once in a compiled automaton."""

    def __init__(self, data: np.ndarray):
        self.keys, self.targets, self.skips, self.starts, self.ids = _layout(data)

    def _follow(self, state: np.ndarray, label: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        key = state * 257 + label
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, self.keys[at] == key

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, None for words that the automaton lacks."""
        found: list[np.ndarray | None] = [None] * len(words)
        if not len(self.keys) or not words:
            return found
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state, position = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive, depth = np.arange(len(words)), 0
        while len(alive):
            ended = alive[lengths[alive] == depth]
            at, ok = self._follow(state[ended], STOP)
            for word, place in zip(ended[ok], position[ended[ok]] + self.skips[at[ok]]):
                found[word] = self.ids[self.starts[place]:self.starts[place + 1]]
            alive = alive[lengths[alive] > depth]
            at, ok = self._follow(state[alive], text[begins[alive] + depth].astype(np.int64))
            alive, at, depth = alive[ok], at[ok], depth + 1
            state[alive] = self.targets[at]
            position[alive] += self.skips[at]
        return found
