"""Near-duplicate groups from SetSketch registers, verified on full shingle sets.

1. Each text becomes the set of its word shingles, its SetSketch (for every register the
   smallest of the shingles' hashes, on an exponential grid and cut off at its ends) and a
   digest of the set. Texts with equal sets are one class from here on.
2. Registers are compared in bands. Classes that share a band are linked to the smallest of
   them; the components of these links are neighbourhoods that hold all candidates.
3. Inside a neighbourhood the joint likelihood of two sketches estimates the similarity, and
   what may reach the threshold is verified on the full sets. A neighbourhood too large for
   one task is dealt out as pairs of blocks, so no candidate is dropped and memory is bounded.

The number of bands is chosen so that a pair at the threshold is missed with a probability
below ``miss``; more similar pairs are missed less often.

Defined results: a null, empty or blank text has no shingles and is a group of its own;
rows that share an id are one document with several texts; a null id is never linked (its
component is null, it is kept); only the id and the text column are read.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.spans import Texts, shingles, span_hashes
from ledgerlens.llm.stages import map_texts, store

ROWS = 3  # registers in a band
BASE = 1.001  # ratio of neighbouring grid points
RATE = 20.0
TOP = 2**16 - 2
# Shingles that one task compares; larger neighbourhoods are split into blocks of half that.
GROUP_SHINGLES = 1_000_000

_rng = np.random.Generator(np.random.PCG64(77))
_FACTORS = _rng.integers(1, 2**63, 3000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(threshold: float, miss: float = 1e-6) -> int:
    """Bands needed so that two sets at the threshold share none with a probability of ``miss``."""
    return max(1, math.ceil(math.log(miss) / math.log(1 - threshold**ROWS)))


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; A-Z equals a-z."""
    starts, ends, number = texts.words()
    words = span_hashes(texts.running_hash(fold_case=True), starts, ends)
    hashes, owner = shingles(words, number, len(texts), width)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(1, len(texts)))
    return [np.unique(x) for x in np.split(hashes[order], cuts)]


def registers(sets: list[np.ndarray], m: int) -> np.ndarray:
    """SetSketch registers of every non-empty set (one row each)."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    lowest = np.empty((len(sets), m))
    for k in range(m):
        lowest[:, k] = np.minimum.reduceat(flat * _FACTORS[k] + _FACTORS[-k - 1], starts)
    waiting = -np.log1p(-np.minimum(lowest / 2.0**64, 1 - 1e-16)) / RATE  # exponential minima
    grid = np.floor(1 - np.log(np.maximum(waiting, 1e-300)) / math.log(BASE))
    return np.clip(grid, 0, TOP + 1).astype("<u2")


def joint_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity given which registers are larger, smaller and equal.

    With the shares u and v of the two set sizes, a register is larger with probability
    u - vJ, smaller with v - uJ and equal with J; the maximum solves a quadratic equation.
    """
    m = len(one)
    equal, larger = (others == one).sum(1), (others < one).sum(1)
    u, v = size / (size + sizes), sizes / (size + sizes)
    half = (equal * (u * u + v * v) + larger * v * v + (m - equal - larger) * u * u) / 2
    root = np.sqrt(np.maximum(half * half - (u * v) ** 2 * m * equal, 0))
    return (half - root) / (u * v * m)


def linked(sets: list[np.ndarray], sketches: np.ndarray, threshold: float) -> np.ndarray:
    """Component number (its first member) of every set under the links at the threshold.

    Sets that can't reach the threshold with any other are settled at once: their overlap is
    at most what they share with the first set plus the shingles they share with anybody.
    """
    n = len(sets)
    label, sizes = np.arange(n), np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    spread = np.bincount(codes, minlength=len(values))
    common = np.zeros(len(values), bool)
    common[codes[:sizes[0]]] = True
    reach = np.add.reduceat((common[codes] | (spread[codes] > 1)).astype(np.int64), starts)
    need = threshold / (1 + threshold)
    ordered = np.sort(sizes)
    fits = (np.searchsorted(ordered, np.floor(reach / need - sizes + 1e-9), "right")
            - np.searchsorted(ordered, np.ceil(threshold * sizes - 1e-9), "left"))
    itself = 2 * sizes * need <= reach + 1e-9
    open_ = fits - itself > 0
    slack = threshold - 6 * math.sqrt(threshold * (1 - threshold) / sketches.shape[1])
    mark = np.zeros(len(values), bool)
    for p in np.flatnonzero(open_):
        rest = np.flatnonzero(open_[p + 1:] & (label[p + 1:] != label[p])) + p + 1
        rest = rest[np.minimum(sizes[rest], sizes[p]) >= threshold * np.maximum(sizes[rest], sizes[p]) - 1e-9]
        rest = rest[joint_similarity(sketches[p], sizes[p], sketches[rest], sizes[rest]) >= slack] if len(rest) else rest
        if not len(rest):
            continue
        own = codes[starts[p]:starts[p] + sizes[p]]
        mark[own] = True
        counts = sizes[rest]
        first = np.cumsum(counts) - counts
        picked = codes[np.repeat(starts[rest] - first, counts) + np.arange(counts.sum())]
        shared = np.add.reduceat(mark[picked].astype(np.int64), first)
        mark[own] = False
        near = rest[shared >= threshold * (sizes[p] + counts - shared) - 1e-9]
        for old in np.unique(label[near]):
            low, high = sorted((old, label[p]))
            label[label == high] = low
    return label


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, miss: float = 1e-6,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (it is that id) per row."""
    m = ROWS * bands_for(threshold, miss)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sketch():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(Texts.of(batch.column(1)), width)
            full = [s for s in sets if len(s)]
            found = iter(registers(full, m) if full else ())
            return pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"])

        return step

    sketches = store(map_texts(rows, "text", f"doc_id {kind}, n_shingles long, digest binary, sketch binary", sketch),
                     "sketches")
    named = sketches.where("digest is not null and doc_id is not null")
    classes = store(named.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                                F.first("sketch").alias("sketch")), "classes")
    bands = store(classes.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(m // ROWS - 1)),
        lambda k: F.col("sketch").substr(k * (2 * ROWS) + 1, F.lit(2 * ROWS)))).alias("band", "part")).select(
        "id", F.xxhash64("band", "part").alias("bucket")), "bands")
    heads = bands.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    near = connected_components(bands.join(heads.select("bucket", "head"), "bucket").where("id != head").select(
        F.col("head").alias("a"), F.col("id").alias("b")))
    places = store(near.union(near.select(F.col("component"), F.col("component")).distinct()), "neighbourhoods")

    placed = places.join(classes.select(F.col("id").alias("node"), "n"), "node")
    total = placed.groupBy("component").agg(F.sum("n").alias("total"))
    blocks = F.when(F.col("total") <= GROUP_SHINGLES, 1).otherwise(F.ceil(F.col("total") * 2 / GROUP_SHINGLES))
    placed = placed.join(total, "component").select("node", "component", blocks.cast("int").alias("blocks"))
    texts = rows.where("doc_id is not null").join(placed, F.col("doc_id") == F.col("node"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pairs = texts.select("doc_id", "text", "component", block.alias("block"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "doc_id", "text", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", kind="stable", ignore_index=True)
        sets = shingle_sets(Texts.of(pa.array(group["text"], pa.string())), width)
        keep = [i for i, s in enumerate(sets) if len(s)]
        if len(keep) < 2:
            return pd.DataFrame({"a": group["doc_id"][:0], "b": group["doc_id"][:0]})
        sets, ids = [sets[i] for i in keep], group["doc_id"].to_numpy()[keep]
        label = linked(sets, registers(sets, m), threshold)
        return pd.DataFrame({"a": ids[label], "b": ids}).loc[label != np.arange(len(label))]

    links = pairs.groupBy("component", "low", "high").applyInPandas(verify, f"a {kind}, b {kind}")
    groups = connected_components(links)
    final = classes.select("digest", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    out = sketches.join(store(final, "groups"), "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
