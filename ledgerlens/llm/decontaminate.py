"""Benchmark passages in documents, found by SimHash windows and verified on shingles.

Every benchmark item has a fingerprint of 64 bits over its five-word shingles. A document is
compared through windows of the item's own length; a shorter document is one window. Three
tests follow each other, and none of the first two can lose a window that passes the last:

1. A window with the required similarity shares most of its shingles with the benchmark, so
   windows with fewer shared shingles are skipped. This leaves few windows of few documents.
2. Fingerprints are looked up in blocks of bits: two that differ in at most ``RADIUS`` bits
   agree in one of ``RADIUS + 1`` blocks. At a similarity of 0.8 a larger distance has a
   probability below one in a million. The one window of a shorter document is compared with
   the items that share enough shingles instead.
3. The weighted Jaccard similarity of the two bags of shingles is computed exactly.

The benchmark is read in parts of bounded size, each sent to all tasks for one pass.

Defined results: A-Z equals a-z; null or blank texts and items match nothing; an item of fewer
than five words is one shingle; repeated documents and items are reported one by one; only the
id and text columns are read, so other columns may have any names.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import Texts, mix, span_hashes
from ledgerlens.llm.stages import map_texts

WIDTH, THRESHOLD, RADIUS = 5, 0.8, 24
PART_BYTES = 4 << 20  # benchmark text that goes to the tasks at a time

_BITS = np.arange(64, dtype=np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on."""
    n = max(len(words) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(3) + words[k:k + n])
    return out


def fingerprints(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash of the ``count`` shingles from each start on; a shingle weighs as often as it occurs."""
    ones = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum((shingles[:, None] >> _BITS) & np.uint64(1), axis=0, out=ones[1:])
    return (((ones[starts + count] - ones[starts]) * 2 > count).astype(np.uint64) << _BITS).sum(1, dtype=np.uint64)


class HammingIndex:
    """Fingerprints by the values of their blocks of bits."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = []
        for a, b in zip(edges[:-1], edges[1:]):
            table = np.zeros((1 << (b - a), len(prints)), bool)
            table[self._value(prints, a, b), np.arange(len(prints))] = True
            self.blocks.append((a, b, table))

    @staticmethod
    def _value(prints: np.ndarray, a: int, b: int) -> np.ndarray:
        return ((prints >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1)).astype(np.int64)

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, print) at most ``radius`` bits apart."""
        near = np.zeros((len(queries), len(self.prints)), bool)
        for a, b, table in self.blocks:
            near |= table[self._value(queries, a, b)]
        q, p = np.nonzero(near)
        close = np.bitwise_count(queries[q] ^ self.prints[p]) <= self.radius
        return q[close], p[close]


class Benchmark:
    """Items grouped by length, with their shingles and an index of their fingerprints."""

    def __init__(self, items: list[tuple[object, str]]):
        self.groups: dict[int, dict[int, tuple]] = defaultdict(dict)
        texts = Texts.of(pa.array([t for _, t in items], pa.string()))
        starts, ends, number = texts.words()
        words = np.split(span_hashes(texts.running_hash(True), starts, ends),
                         np.searchsorted(number, np.arange(1, len(items))))
        by_length = defaultdict(list)
        for (item, _), own in zip(items, words):
            if len(own):
                by_length[len(own)].append((item, own))
        for length, group in by_length.items():
            width = min(WIDTH, length)
            bags = [window_hashes(own, width) for _, own in group]
            prints = np.array([fingerprints(b, np.array([0]), len(b))[0] for b in bags], np.uint64)
            self.groups[width][length] = ([i for i, _ in group], bags, HammingIndex(prints))
        self.known = {w: np.unique(np.concatenate([b for _, bags, _ in g.values() for b in bags]))
                      for w, g in self.groups.items()}

    def search(self, words: np.ndarray, number: np.ndarray, threshold: float) -> list[tuple]:
        """(text number, item, first word, last word, similarity) of every passage; words count from 0 in their text."""
        out = []
        for width, lengths in self.groups.items():
            known, shingles = self.known[width], window_hashes(words, width)
            hit = known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles
            fewest = threshold * (min(lengths) - width + 1) - 1e-9
            texts = np.flatnonzero(np.bincount(number[:len(hit)], hit) >= fewest)
            bounds = np.searchsorted(number, [texts, texts + 1])
            for text, a, b in zip(texts.tolist(), *bounds.tolist()):
                end = max(a, b - width + 1)
                own, hits = shingles[a:end], np.concatenate([[0], np.cumsum(hit[a:end])])
                for length, group in lengths.items():
                    count = length - width + 1
                    size = min(count, len(own))
                    if size and size >= threshold * count - 1e-9:
                        starts = np.flatnonzero(hits[size:] - hits[:-size] >= self._needed(size, count, threshold))
                        if len(starts):
                            out += [(text, *x) for x in self._verify(own, starts, size, size + width - 1, group, threshold)]
        return out

    @staticmethod
    def _needed(size: int, count: int, threshold: float) -> float:
        """Shingles that a window of ``size`` and an item of ``count`` share at the threshold."""
        return threshold / (1 + threshold) * (size + count) - 1e-9

    @classmethod
    def _verify(cls, own, starts, size, length, group, threshold):
        items, bags, index = group
        low, count = starts[0], len(bags[0])
        if size < count:
            found = np.flatnonzero(np.isin(np.array(bags), own).sum(1) >= cls._needed(size, count, threshold))
            queries = np.zeros(len(found), np.int64)
        else:
            queries, found = index.within(fingerprints(own[low:starts[-1] + size], starts - low, size))
        best: dict[int, list] = defaultdict(list)
        for q, k in zip(queries.tolist(), found.tolist()):
            start = int(starts[q])
            _, code = np.unique(np.concatenate([own[start:start + size], bags[k]]), return_inverse=True)
            one, two = np.bincount(code[:size], minlength=code.max() + 1), np.bincount(code[size:], minlength=code.max() + 1)
            similarity = float(np.minimum(one, two).sum() / np.maximum(one, two).sum())
            if similarity >= threshold - 1e-9:
                runs = best[k]
                if runs and start < runs[-1][0] + length:  # windows that overlap are one passage
                    if similarity > runs[-1][1]:
                        runs[-1] = (start, similarity)
                else:
                    runs.append((start, similarity))
        for k, runs in best.items():
            for start, similarity in runs:
                yield items[k], start, start + length - 1, similarity


def benchmark_parts(benchmark: DataFrame, item_id: str, text: str) -> list[list[tuple]]:
    """The items in lists of about ``PART_BYTES`` of text."""
    parts, size = [[]], 0
    for item, words in benchmark.where(F.col(text).isNotNull()).select(item_id, text).toLocalIterator():
        if size + len(words) > PART_BYTES and parts[-1]:
            parts.append([])
            size = 0
        parts[-1].append((item, words))
        size += len(words)
    return parts


def find_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``last_word`` and ``similarity`` of every benchmark passage in ``docs``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema[item_id].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, first_word int, last_word int, similarity double"

    def search(items: list[tuple]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def start():
            index = Benchmark(shared.value)

            def step(batch: pa.RecordBatch) -> pa.RecordBatch | None:
                texts = Texts.of(batch.column(1))
                starts, ends, number = texts.words()
                found = index.search(span_hashes(texts.running_hash(True), starts, ends), number, threshold)
                if not found:
                    return None
                text_number, *columns = zip(*found)
                kinds = (None, pa.int32(), pa.int32(), pa.float64())
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text_number)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "item_id", "first_word", "last_word", "similarity"])

            return step

        return map_texts(rows, "text", schema, start)

    return reduce(DataFrame.union, [search(p) for p in benchmark_parts(benchmark, item_id, item_text)])
