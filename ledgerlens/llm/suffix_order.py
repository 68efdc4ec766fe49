"""Suffix order by the difference cover modulo 3, for arrays of bytes or names."""

from __future__ import annotations

import numpy as np


def _names(*columns: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of the tuples that the columns form."""
    code = columns[0].astype(np.int64)
    for c in columns[1:]:
        code = np.unique(code * (int(c.max(initial=0)) + 1) + c, return_inverse=True)[1]
    return np.unique(code, return_inverse=True)[1] + 1 if len(columns) == 1 else code + 1


def suffix_positions(s: np.ndarray, depth: int) -> np.ndarray:
    """Place of every suffix of ``s`` in the order of their first ``depth`` symbols at least.

    Suffixes that agree that far may stand in any order, but always side by side. Symbols are
    1 or more. Suffixes at positions 1 and 2 modulo 3 are sampled: their triples are sorted
    and named, and the string of names is ordered by the same method, to a third of the depth.
    The remaining suffixes are sorted by their first symbol and the place of what follows, and
    merged with the sampled ones.
    """
    n = len(s)
    if n < 3 or depth <= 1:
        out = np.empty(n, np.int64)
        out[np.lexsort([np.append(s[k:], np.zeros(k, s.dtype)) for k in range(min(n, 2), -1, -1)] if n else [s])] = \
            np.arange(n)
        return out
    t = np.concatenate([s.astype(np.int64), np.zeros(4, np.int64)])
    ones, twos, rest = (np.arange(k, n, 3) for k in (1, 2, 0))
    sample = np.concatenate([ones, twos])
    names = _names(t[sample], t[sample + 1], t[sample + 2])
    if depth > 3 and names.max() < len(sample):
        inner = suffix_positions(np.concatenate([names[:len(ones)] + 1, [1], names[len(ones):] + 1]), -(-depth // 3))
        order = np.argsort(np.delete(inner, len(ones)))
    else:
        order = np.argsort(names, kind="stable")
    place = np.zeros(n + 4, np.int64)
    place[sample[order]] = np.arange(1, len(sample) + 1)

    width = len(sample) + 2
    by_one = lambda i: t[i] * width + place[i + 1]
    pair = _names(t[:-1], t[1:])
    by_two = lambda i: pair[i] * width + place[i + 2]
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    before = (np.searchsorted(np.sort(by_one(ones)), by_one(rest), "right")
              + np.searchsorted(np.sort(by_two(twos)), by_two(rest), "right"))
    merged = np.maximum.accumulate(before) + np.arange(len(rest))
    out, free = np.empty(n, np.int64), np.ones(n, bool)
    free[merged] = False
    out[rest] = merged
    out[sample[order]] = np.flatnonzero(free)
    return out


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether the ``length`` bytes there also begin at another of the starts."""
    place = suffix_positions(data.astype(np.int64) + 1, length)
    order = np.argsort(place[starts])
    ordered = starts[order]
    same = np.arange(len(ordered) - 1)
    for k in range(length - 1, -1, -1):  # neighbours in the order; most that differ do so near the end
        if not len(same):
            break
        same = same[data[ordered[same] + k] == data[ordered[same + 1] + k]]
    out = np.zeros(len(starts), bool)
    out[order[same]] = True
    out[order[same + 1]] = True
    return out
