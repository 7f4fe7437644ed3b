"""Near-duplicates, decontamination, secrets and top-k search against brute force on small rows."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from mercurio.llm import decontamination, near_duplicates as nd, secrets

ODD = [(None, None), (None, "zzz"), (7, ""), (7, ""), (8, None)]


def test_simhash_follows_its_definition():
    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", "A", "É b", "The cat\x1c sat on\x0bthe mat. The cat sat", " x y ", "a b c d " * 30):
        assert nd.simhash(text) % 2**64 == slow(text)


def test_vantage_tree_finds_every_close_pair(monkeypatch):
    monkeypatch.setattr(nd, "SHARD_SIZE", 16)
    rng = np.random.default_rng(3)
    base = rng.integers(-2**62, 2**62, 150)
    fps = np.unique(np.concatenate([base, base[:60] ^ 5, base[:40] ^ 7, base[0] ^ (1 << np.arange(40))]))
    tree = nd.VantageTree.grow(fps, len(fps))
    pairs = set()
    for _, rows, home in tree.route(fps, 2):
        for i in rows:
            pairs |= {frozenset((int(fps[i]), int(x))) for x in fps[rows[home]] if 0 < nd.distances(fps[i], x) <= 2}
    expected = {frozenset((int(a), int(b))) for a in fps for b in fps if a < b and nd.distances(a, b) <= 2}
    assert pairs == expected and len(tree.slices) > 4
