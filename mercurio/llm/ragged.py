"""Ragged numpy arrays and an integer hash table: the vector helpers of the tokenizing steps."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = -1


class IntMap:
    """Maps non-negative 64-bit keys to 32-bit values; both arrays can be memory-mapped.

    Open addressing with linear probing, built and read for whole arrays at a time.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self._shift = np.uint64(64 - (len(keys) - 1).bit_length())

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> "IntMap":
        size = 1 << max(4, (4 * max(len(keys), 1) - 1).bit_length())
        table = cls(np.full(size, _EMPTY, np.int64), np.zeros(size, np.int32))
        keys, values = np.asarray(keys, np.int64), np.asarray(values, np.int32)
        slot = table._slots(keys)
        while len(keys):
            free = table.keys[slot] == _EMPTY
            table.keys[slot[free]] = keys[free]
            placed = table.keys[slot] == keys
            table.values[slot[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slot = (slot[~placed] + 1) & (size - 1)
        return table

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> self._shift).astype(np.int64)

    def get(self, keys: np.ndarray, missing: int = -1) -> np.ndarray:
        slot = self._slots(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], np.int32(missing))
        left = np.flatnonzero((found != keys) & (found != _EMPTY))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[left]]
            hit = found == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (found != _EMPTY)]
        return out


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start offsets of consecutive runs, with the total at the end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``rows`` of a ragged array, in that order, as (flat, lengths)."""
    starts = offsets[rows]
    lengths = offsets[rows + 1] - starts
    out = offsets_of(lengths)
    index = np.arange(out[-1]) + np.repeat(starts - out[:-1], lengths)
    return flat[index], lengths


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; zero for an empty run."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
