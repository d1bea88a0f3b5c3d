"""Words of many texts at once, as flat numpy arrays over Arrow's text buffer.

A word is a run of characters other than blank and the ASCII controls tab to
carriage return.  Texts are read whole; memory stays bounded because a batch
is worked through in slices of about ``SLICE_BYTES``."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

GAP = np.zeros(256, dtype=bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True

_STRIDE = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(_BASE, _STRIDE)
#: A random value for each byte; 0 for gaps, so they add nothing to a word.
_BYTES = np.where(GAP, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64)))
#: The same with A-Z as a-z.
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


@dataclass
class Words:
    """Words of a slice of texts: ``data[starts[i]:ends[i]]`` is word i, and
    text t has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def codes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
        table, out = _FOLDED if fold_case else _BYTES, np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            to = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + SLICE_BYTES)))
            lo, hi, begins = self.starts[at], self.ends[to - 1], self.starts[at:to]
            within = np.arange(lo, hi) - np.repeat(begins, np.diff(begins, append=hi))
            terms = table[self.data[lo:hi]] * _POWERS[within % _STRIDE]
            if within.max() >= _STRIDE:
                terms *= mix((within // _STRIDE).astype(np.uint64) + np.uint64(1)) | np.uint64(1)
            out[at:to] = np.add.reduceat(terms, begins - lo)
            at = to
        return mix(out + (self.ends - self.starts).astype(np.uint64))


def words_of(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    word = ~GAP[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    ends = word
    ends[:-1] &= ~word[1:] | begins[1:]
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array and the offset of each text in them; a
    null text has none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most_rows: int = 4096) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text array into slices of about ``SLICE_BYTES`` or one long text,
    each with the index of its first text."""
    ends, at = np.cumsum(text_lengths(texts)), 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = min(max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right"))), at + most_rows)
        yield at, texts.slice(at, to - at)
        at = to


def text_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; 0 for null."""
    return np.diff(text_bytes(texts)[1]) if len(texts) else np.empty(0, dtype=np.int64)


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, by first word.
    Windows that run over the end of a text are not told apart; see
    ``window_starts``."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = codes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += codes[k:k + n]
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Word numbers at which a window of ``size`` words lies in one text."""
    inside = np.maximum(np.diff(first) - size + 1, 0)
    return ragged(first[:-1], inside)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start ... start + length - 1`` of each pair, in a row."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, dtype=np.int64)
    return np.arange(total) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal neighbouring rows."""
    n = len(keys[0])
    change = np.ones(n, dtype=bool)
    if n:
        change[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(change)
    return starts, np.diff(starts, append=n)
