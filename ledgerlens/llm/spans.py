"""Hashes of words, lines and fixed-length strings, computed for whole Arrow batches.

All functions work on the UTF-8 bytes of a batch laid end to end. One running polynomial
hash modulo 2**64 gives the hash of any span from two of its values, so every word, line
or window of a batch is hashed by a handful of NumPy operations, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_rng = np.random.Generator(np.random.PCG64(20240611))
_EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[:1] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def running_sums(terms: np.ndarray) -> np.ndarray:
    """Running hash of a series of terms, for ``span_hashes``; overwrites ``terms``."""
    out = np.zeros(len(terms) + 1, np.uint64)
    terms *= _power(len(terms) + 1)[0][:-1]
    np.cumsum(terms, out=out[1:])
    return out


class Texts:
    """The bytes of several texts end to end; ``bounds[i]:bounds[i+1]`` is text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Null counts as the empty text."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
        return cls(data, bounds - bounds[0])

    def running_hash(self, fold_case: bool = False) -> np.ndarray:
        """Value ``i`` covers the first ``i`` bytes; ``fold_case`` lets A-Z equal a-z."""
        return running_sums((_FOLDED if fold_case else _EXACT)[self.data])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word (a run of bytes other than white space)."""
        return self._runs(~_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line; a text of k line feeds has k + 1 lines."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.bounds[:-1], feeds + 1])
        ends = np.concatenate([self.bounds[1:], feeds])
        starts.sort()
        ends.sort()
        # An empty text has an empty line at the place where its neighbour begins; sorting keeps them in order.
        number = np.repeat(np.arange(len(self)), 1 + np.diff(np.searchsorted(feeds, self.bounds)))
        return starts, ends, number

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(inside)
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        first = self.bounds[:-1][self.bounds[:-1] < n]
        opens[first] = inside[first]
        closes = np.zeros(n + 1, bool)
        closes[1:] = inside
        closes[:-1] &= ~inside
        last = self.bounds[1:]
        closes[last[last > 0]] |= inside[last[last > 0] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they stand."""
    return mix((running[ends] - running[starts]) * _power(len(running))[1][starts] + np.uint64(1))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def shingles(words: np.ndarray, number: np.ndarray, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with their text; a shorter text is one run, without words none."""
    counts = np.bincount(number, minlength=n_texts)
    short = (counts > 0) & (counts < width)
    if len(words) >= width:
        joined = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            joined = mix(joined * np.uint64(3) + words[k:len(words) - width + 1 + k])
        whole = number[:len(joined)] == number[width - 1:]
        joined, owner = joined[whole], number[:len(whole)][whole]
    else:
        joined, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    extra, firsts = [], np.concatenate([[0], np.cumsum(counts)])
    for i in np.flatnonzero(short):
        h = np.zeros(1, np.uint64)
        for w in words[firsts[i]:firsts[i + 1]]:
            h = mix(h * np.uint64(3) + w)
        extra.append((mix(h + np.uint64(counts[i])))[0])
    if extra:
        joined = np.concatenate([joined, np.array(extra, np.uint64)])
        owner = np.concatenate([owner, np.flatnonzero(short)])
    return joined, owner
