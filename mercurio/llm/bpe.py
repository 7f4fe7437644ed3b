"""Byte-pair merges over batches of pre-tokens, from a tokenizers JSON file.

All pre-tokens of a batch are held as one ragged array of symbol ids. In each step
every sequence applies its own lowest-ranked pair, all sequences at once; sequences
without a mergeable pair are finished and leave the array.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from mercurio.llm.ragged import IntMap, offsets_of

# Largest tokenizer file that is sent to every executor.
MAX_TOKENIZER_BYTES = 64 << 20
_NO_RANK = np.int32(2**31 - 1)


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as f:
        data = f.read(MAX_TOKENIZER_BYTES + 1)
    if len(data) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return data


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class Merges:
    """Vocabulary and merge ranks of a byte-level BPE model."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.first = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + self.suffix] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.ranks = IntMap.build(left << 32 | right, np.arange(len(pairs)))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.tokens: list[str] = [""] * size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every word as a ragged array: (flat ids, lengths)."""
        words = words.cast(pa.large_binary())
        bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        lengths = np.diff(bounds)
        symbols = self.first[data]
        if self.suffix and len(data):
            ends = (bounds[1:] - bounds[0])[lengths > 0] - 1
            symbols[ends] = self.last[data[ends]]
        return self._merge(symbols, lengths)

    def _rank(self, symbols, owner, at):
        """Merge rank of the pairs that start at ``at``; none across two sequences."""
        inside = at + 1 < len(symbols)
        after = np.where(inside, at + 1, at)
        key = symbols[at].astype(np.int64) << 32 | symbols[after]
        rank = self.ranks.get(key)
        return np.where(inside & (owner[at] == owner[after]) & (rank >= 0), rank, _NO_RANK)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(lengths)
        owner = np.repeat(np.arange(count, dtype=np.int32), lengths)
        rank = self._rank(symbols, owner, np.arange(len(symbols)))
        done_ids, done_owner = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(rank, starts)
            open_ = np.repeat(lowest < _NO_RANK, sizes)
            if not open_.all():
                done_ids.append(symbols[~open_])
                done_owner.append(owner[~open_])
                symbols, owner, rank = symbols[open_], owner[open_], rank[open_]
                if not len(symbols):
                    break
                sizes, lowest = sizes[lowest < _NO_RANK], lowest[lowest < _NO_RANK]
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run such as "aaa" the pair overlaps itself: take every second start.
            run_start = np.r_[True, np.diff(at) != 1]
            in_run = np.arange(len(at)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
            at = at[in_run % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            at = at - np.arange(len(at))
            touched = np.concatenate([at, at[at > 0] - 1])
            rank[touched] = self._rank(symbols, owner, touched)
        if not done_ids:
            return symbols, np.zeros(count, np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=count).astype(np.int64)


@lru_cache(maxsize=4)
def load_merges(data: bytes) -> Merges:
    """The parsed model, kept for later batches of the same worker."""
    return Merges(json.loads(data))


def split_special(text: str, special: dict[str, int]) -> list[tuple[str, int]]:
    """``text`` cut at special strings: (piece, -1) for plain text, ("", id) for a special one."""
    import regex

    pattern = "|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True))
    return [("", special[p]) if p in special else (p, -1) for p in regex.split(f"({pattern})", text) if p]


__all__ = ["Merges", "byte_letters", "load_merges", "offsets_of", "read_tokenizer", "split_special"]
