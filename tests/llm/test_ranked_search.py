"""Ranked search against a plain version that scores every document."""

from collections import Counter
from math import floor, log
import random
import re

import pytest

from mercurio.llm import ranked_search as RS


def ranked(docs, queries, k):
    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, c, sum(c.values())) for doc, c in counted if c]
    total, length = len(counted), sum(n for _, _, n in counted)
    out = []
    for item, text in set(queries):
        scored = []
        for doc, counts, n in counted:
            norm, score = 10 + 90 * n * total // length, 0
            for term in set(terms(text)) & set(counts):
                df = sum(term in c for _, c, _ in counted)
                weight = floor(1000 * log((2 * total + 2) / (2 * df + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored, key=lambda x: x[:3])[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture
def corpus():
    rng = random.Random(5)
    words = [f"word{i}" for i in range(150)] + ["Éclair", "naïve", "42"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 400])))) for i in range(300)]
    docs += [(i + 1000, docs[7][1]) for i in range(20)]  # copies tie
    docs += [(None, docs[9][1]), (3, "word5 WORD5 other"), (3, docs[3][1]), (5000, None), (5001, ""), (5002, "?! ...")]
    queries = [(str(i), " ".join(rng.choices(words, k=12))) for i in range(30)]
    queries += [("7", docs[7][1]), ("9", docs[9][1]), queries[0], ("none", None), ("empty", ""), ("unknown", "zzz"), ("rare", "Éclair, 42")]
    return docs, queries


def test_bounds_never_fall_below_the_score(corpus):
    import pyarrow as pa

    docs, queries = corpus
    buffer = RS._Buffer(pa.int64())
    buffer.add(pa.array([d for d, _ in docs]), [t for _, t in docs])
    texts = [t for _, t in queries if t]
    counts = [Counter(RS.terms_of(t)) for _, t in docs if RS.terms_of(t)]
    known = {w: sum(w in c for c in counts) for t in texts for w in RS.terms_of(t)}
    asked = RS.Queries(list(range(len(texts))), texts, known, len(counts), sum(c.total() for c in counts))
    by_id = {(d, len(RS.terms_of(t))): Counter(RS.terms_of(t)) for d, t in docs}
    spare = 0
    for block in buffer.blocks():
        ids, lengths = block["ids"][0].as_py(), block["lengths"][0].as_py()
        import numpy as np
        bounds = asked.bounds(np.array(lengths), block["height"][0].as_py(), block["bits"][0].as_py())
        for column, (doc, n) in enumerate(zip(ids, lengths)):
            for query in range(len(texts)):
                true = asked.score(query, by_id[doc, n], n)
                assert bounds[query, column] >= true
                spare += bounds[query, column] == true
    assert spare > 1000  # the bounds are often the score itself


def test_signing_needs_little_memory_beside_the_terms():
    import tracemalloc

    import pyarrow as pa

    texts = [" ".join(f"w{doc * 7 + i}" for i in range(1500)) for doc in range(400)]
    tracemalloc.start()
    buffer = RS._Buffer(pa.int64())
    for start in range(0, len(texts), 50):
        buffer.add(pa.array(range(start, start + 50)), texts[start:start + 50])
    tracemalloc.reset_peak()
    held = tracemalloc.get_traced_memory()[0]
    signed = sum(len(block["ids"][0]) for block in buffer.blocks())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # 600,000 terms: their rows alone would take 24 MB at once, and several times that while they are computed.
    assert signed == len(texts) and peak - held < 60e6
