"""Quality classifier: regularised quadratic discriminant over statistics of the text.

Each text becomes a short vector of transformed statistics. Per class the mean and the
covariance are summed up over all labelled texts in one aggregate; the covariance is shrunk
towards the pooled one and that towards a multiple of the identity, so a class with few or
uniform texts still has a usable one. A score compares the two log densities, whose
Mahalanobis distances come from Cholesky factors computed once.

Defined results: a null, empty or blank text has zero statistics and gets a score like any
other; repeated rows are scored one by one; labels that are null are ignored; of several
labels of one id each counts; with fewer than two classes every text scores the share of
label 1 (0.5 without labels). Labels and other columns never enter a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ledgerlens.llm.quality_rules import STOP_WORDS
from ledgerlens.llm.spans import Texts, shingles, slices, span_hashes

SHRINK_TO_POOLED = 0.1
SHRINK_TO_IDENTITY = 0.01
FEATURES = ("log words", "word length", "capitals", "digits", "symbols", "punctuation", "stop words",
            "distinct words", "distinct triples", "distinct lines", "line length")

_KINDS = np.zeros(256, np.uint8)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[ord(c) for c in "#*$%&|<>{}[]@^~_=+\\/"]] = 3
_KINDS[[ord(c) for c in ".,;:!?'\"()-"]] = 4


def _hashes(words: list[str]) -> np.ndarray:
    texts = Texts.of(pa.array(words))
    return np.sort(span_hashes(texts.running_hash(True), texts.bounds[:-1], texts.bounds[1:]))


_STOPS = _hashes(list(STOP_WORDS))


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Share of distinct hashes per text; 0 for a text without any."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o, new, n) / np.maximum(np.bincount(o, minlength=n), 1)


def statistics(texts: Texts) -> np.ndarray:
    """One row of transformed statistics for every text."""
    n, running = len(texts), texts.running_hash(fold_case=True)
    starts, ends, number = texts.words()
    words = span_hashes(running, starts, ends)
    n_words = np.bincount(number, minlength=n)
    chars = np.maximum(np.bincount(number, ends - starts, n), 1)
    place = np.zeros((n + 1, 4), np.int64)
    kinds = _KINDS[texts.data]
    for k in range(4):
        at = np.flatnonzero(kinds == k + 1)
        place[:, k] = np.searchsorted(at, texts.bounds)
    shares = np.sqrt(np.diff(place, axis=0) / chars[:, None])
    stops = _STOPS[np.minimum(np.searchsorted(_STOPS, words), len(_STOPS) - 1)] == words
    triples, owner = shingles(words, number, n, 3)
    first, last, line_number = texts.lines()
    full = last > first
    lines, line_number = span_hashes(running, first[full], last[full]), line_number[full]
    return np.column_stack([
        np.log1p(n_words), np.log(chars / np.maximum(n_words, 1)), shares,
        np.sqrt(np.bincount(number, stops, n) / np.maximum(n_words, 1)), _distinct(words, number, n),
        _distinct(triples, owner, n), _distinct(lines, line_number, n),
        np.log1p(n_words / np.maximum(np.bincount(line_number, minlength=n), 1))])


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log priors; factors are computed once, when fitted."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    share: float

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> "Discriminant":
        """From the number, sum and sum of outer products of each class's rows."""
        total = counts.sum()
        share = float(counts[1] / total) if total else 0.5
        if counts.min() < 2:
            return cls(np.zeros(0), np.zeros(0), np.zeros(0), share)
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = (own * counts[:, None, None]).sum(0) / total
        scale = np.diag(np.diag(pooled) + 1e-6)  # the identity in units of each statistic
        mixed = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
        mixed = (1 - SHRINK_TO_IDENTITY) * mixed + SHRINK_TO_IDENTITY * scale
        lower = np.linalg.cholesky(mixed)
        offsets = np.log(counts / total) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
        return cls(means, np.linalg.inv(lower), offsets, share)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        if not len(self.means):
            return np.full(len(rows), self.share)
        density = [b - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, b in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def with_statistics(docs: DataFrame, name: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the statistics of each text as an array column ``name``."""
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    schema = StructType([*kept, StructField(name, ArrayType(DoubleType()))])

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                rows = statistics(Texts.of(part.column(text)))
                values = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), values],
                                                 [*(f.name for f in kept), name])

    return docs.mapInArrow(run, schema)


def fit(rows: DataFrame, statistic: str = "statistics", label: str = "label") -> Discriminant:
    """Fit on all rows whose label is 0 or 1; only sums leave the tasks."""
    d = len(FEATURES)

    def sums(batches):
        for batch in batches:
            y = np.array(batch.column(1).to_pylist())
            x = np.array(batch.column(0).to_pylist(), float).reshape(-1, d)
            for k in (0, 1):
                own = x[y == k]
                flat = np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(flat), k, np.int32)), pa.array(np.arange(len(flat), dtype=np.int32)),
                     pa.array(flat)], ["label", "at", "value"])

    parts = rows.where(F.col(label).isin(0, 1)).select(statistic, F.col(label).cast("int")).mapInArrow(
        sums, "label int, at int, value double")
    total = np.zeros((2, 1 + d + d * d))
    for r in parts.groupBy("label", "at").agg(F.sum("value").alias("value")).collect():  # 2 (1 + d + d^2) numbers
        total[r["label"], r["at"]] = r["value"]
    return Discriminant.fit(total[:, 0], total[:, 1:1 + d], total[:, 1 + d:].reshape(2, d, d))


def score(rows: DataFrame, model: Discriminant, statistic: str = "statistics", name: str = "score") -> DataFrame:
    """``rows`` with the probability of label 1 as ``name`` in place of the statistics."""
    kept = [f for f in rows.schema.fields if f.name != statistic]

    def run(batches):
        for batch in batches:
            x = np.array(batch.column(statistic).to_pylist(), float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(model.score(x))],
                                             [*(f.name for f in kept), name])

    return rows.mapInArrow(run, StructType([*kept, StructField(name, DoubleType())]))
