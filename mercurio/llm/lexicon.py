"""A minimal acyclic transducer from words to token ids, in one memory-mappable block.

Words with equal endings share their last states. Each arc carries the number of words
that sort before the ones it leads to, so the sum along a path is the word's position,
and the position selects its ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mercurio.llm.ragged import IntMap, offsets_of


def compile_lexicon(words: dict[bytes, np.ndarray]) -> np.ndarray:
    """The automaton of ``words`` (word to ids) as one int64 array."""
    keys = sorted(words)
    register: dict[tuple, int] = {}
    arcs: list[dict[int, int]] = []
    final: list[bool] = []
    size: list[int] = []  # words accepted from a state on

    def freeze(node: tuple[dict, bool]) -> int:
        """The shared state with these arcs and this ending."""
        key = (node[1], *node[0].items())
        if key not in register:
            register[key] = len(arcs)
            arcs.append(node[0])
            final.append(node[1])
            size.append(node[1] + sum(size[t] for t in node[0].values()))
        return register[key]

    # Words come sorted, so a branch is complete once the next word leaves it.
    path: list[list] = [[{}, False]]
    last = b""
    for word in [*keys, b""]:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        while len(path) > common + 1:
            node = path.pop()
            path[-1][0][last[len(path) - 1]] = freeze(tuple(node))
        path += [[{}, False] for _ in word[common:]]
        path[-1][1] = path[-1][1] or word in words
        last = word
    root = freeze(tuple(path[0]))

    arc_keys, target, before = [], [], []
    for state, out in enumerate(arcs):
        passed = int(final[state])
        for byte, to in out.items():
            arc_keys.append(state << 8 | byte)
            target.append(to)
            before.append(passed)
            passed += size[to]
    table = IntMap.build(np.array(arc_keys, np.int64), np.arange(len(arc_keys)))
    ids = [np.asarray(words[k], np.int64) for k in keys]
    parts = [np.array([root]), table.keys, table.values, target, before, final,
             offsets_of(np.array([len(i) for i in ids], np.int64)), np.concatenate([np.zeros(0, np.int64), *ids])]
    parts = [np.asarray(p, np.int64) for p in parts]
    return np.concatenate([[len(parts)], [len(p) for p in parts], *parts])


class Lexicon:
    """Reads a compiled block, usually a memory-mapped file."""

    def __init__(self, block: np.ndarray):
        ends = 1 + int(block[0]) + offsets_of(block[1:1 + int(block[0])])
        root, keys, values, self.target, self.before, self.final, self.offsets, self.ids = (
            block[a:b] for a, b in zip(ends[:-1], ends[1:]))
        self.root, self.table = int(root[0]), IntMap(keys, values)

    def find(self, words: pa.Array) -> np.ndarray:
        """Position of each word in the lexicon, -1 if it is not there; all words step together."""
        words = words.cast(pa.large_binary())
        bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        length = np.diff(bounds)
        found = np.full(len(words), -1, np.int64)
        alive = np.arange(len(words))
        state, position = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        step = 0
        while len(alive):
            ended = length[alive] == step
            done = alive[ended & (self.final[state] == 1)]
            found[done] = position[ended & (self.final[state] == 1)]
            alive, state, position = alive[~ended], state[~ended], position[~ended]
            arc = self.table.get(state << 8 | data[bounds[alive] + step])
            on = arc >= 0
            alive, arc, position = alive[on], arc[on], position[on]
            state, position = self.target[arc], position + self.before[arc]
            step += 1
        return found
