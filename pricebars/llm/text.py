"""Vectorised reading of text columns: byte buffers, words and span hashes.

The functions work on the UTF-8 bytes of a slice of rows at once, so that tasks
spend their time in numpy and need memory for one slice only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Each byte of a slice takes some fifty in memory.
SLICE_BYTES = 1_000_000

#: Odd, and 5 modulo 8: its powers modulo 2**64 have the longest possible period.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """Some rows' texts: row i holds ``data[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches of (id, text) into slices of about ``limit`` bytes, never cutting a text.

    A null text counts as an empty one; a longer text forms a slice by itself.
    """
    for batch in batches:
        column = batch.column(1)
        if column.null_count:
            column = column.fill_null("")
        if not pa.types.is_large_string(column.type):
            column = column.cast(pa.large_string())
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(ids) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield Texts(ids[at:to], raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n, _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


class SpanHashes:
    """Hashes of any spans of a sequence of small codes, after one pass over it.

    Equal spans have equal hashes wherever they stand. ``seed`` gives independent
    hash functions.
    """

    def __init__(self, codes: np.ndarray, seed: int = 0):
        table = np.random.default_rng(seed).integers(0, 2**64, 256, np.uint64)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(table[codes] * _power("up", len(codes) + 1)[: len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _power("down", len(self.sums))[starts])

    def fixed(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` codes, by its start."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * _power("down", len(self.sums))[:n])


@dataclass
class Words:
    """The words of some texts, ``[^\\x20\\x09-\\x0D]+``: row i has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words by first word, and whether a run lies within one text."""
        size = max(len(self.codes) - n + 1, 0)
        total = np.zeros(size, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.codes[k : k + size]
        inside = np.ones(size, bool)
        for k in range(1, n):
            cut = self.first[1:-1] - k
            inside[cut[(cut >= 0) & (cut < size)]] = False
        return mixed(total), inside

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each run of words ``starts[i]:ends[i]``, counted over all texts."""
        n = len(self.codes) + 1
        sums = np.zeros(n, np.uint64)
        np.cumsum(self.codes * _power("up", n)[: n - 1], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * _power("down", n)[starts])


def words(texts: Texts, lower: bool = False, seed: int = 0) -> Words:
    """Find and hash the words of a slice; ``lower`` folds A-Z first."""
    word = ~_SPACE[texts.data]
    edge = np.zeros(len(word) + 1, bool)
    edge[texts.offsets] = True
    before, after = np.zeros(len(word), bool), np.zeros(len(word), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    hashes = SpanHashes(LOWER[texts.data] if lower else texts.data, seed)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), hashes.of(starts, ends))


def as_long(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit values that Spark columns hold."""
    return x.astype(np.uint64, copy=False).view(np.int64)
