"""Corpus scoring by a hierarchical Pitman-Yor model, seated by Gibbs sampling.

A token's context is the word before it; a text's first token follows an end token. Contexts are
hashed to restaurants, whose number grows with the cube root of the corpus, so frequent words
have one nearly to themselves and rare ones share. All restaurants share one parent, whose own
base gives a fixed share to words never seen and spreads the rest over the known ones. Customers
are the training tokens; every table of a context sends one customer to the parent.

1. Texts are read in blocks. A block sends its distinct (word, context) pairs with their
   training counts to buckets by word hash, so a frequent word travels once per block.
2. Each bucket adds up the counts and remembers which of them each block asked for.
3. In every sweep all buckets reseat their customers, given the totals per restaurant after
   the last sweep; only these totals pass through the driver: two numbers for each of
   32,768 restaurants for a GB of text, of about two million for 100 TB. The seating follows from a seed, so it is replayed
   instead of stored.
4. The predictive probabilities of the later sweeps are averaged and sent back to the blocks.

Defined results: a null, empty or blank text consists of the end token alone; repeated rows
count and are scored one by one; without training texts every token has the base's share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import Texts, mix, slices, span_hashes
from ledgerlens.llm.stages import store

LEAST_CONTEXTS = 1024  # also the number for the first 32 KB of text
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20  # bytes of text for each bucket
STRENGTH = 10.0
UNSEEN = 0.9  # the base's share for words outside the training texts
SWEEPS, BURN_IN = 4, 2
_END = mix(np.array([20240707], np.uint64))[0]


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes of the values before all second ones, which compresses better."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    """The array of ``kind`` that ``pack`` made ``data`` from."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _rows(batches) -> Iterator[dict]:
    """Rows one by one, since each holds large arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def restaurants(size: int) -> int:
    """Number of context restaurants for ``size`` bytes of text: a power of two near 32 times its cube root."""
    return max(LEAST_CONTEXTS, 1 << round(5 + math.log2(max(size, 1)) / 3))


def tokens_of(texts: Texts, contexts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and context of every token, and the number of tokens of each text; each text ends with a token."""
    starts, ends, number = texts.words()
    counts = np.bincount(number, minlength=len(texts)) + 1
    words = np.full(counts.sum(), _END, np.uint64)
    inner = np.ones(len(words), bool)
    inner[np.cumsum(counts) - 1] = False
    words[inner] = span_hashes(texts.running_hash(fold_case=True), starts, ends)
    # Texts lie end to end, so what stands before a text's first token is an end token.
    before = np.concatenate([[_END], words[:-1]])
    return words, (before % np.uint64(contexts)).astype(np.int64), counts


def _blocks(buckets: int, contexts: int):
    """Read blocks of texts; give one row with the block's token numbers and one for each bucket's pairs."""

    def rows(ids, held, counts, words, context, block) -> Iterator[pa.RecordBatch]:
        words, context, counts = map(np.concatenate, (words, context, counts))
        names, word = np.unique(words, return_inverse=True)
        pairs, token = np.unique(word * contexts + context, return_inverse=True)
        train = np.repeat(~np.concatenate(held), counts)
        seen = np.bincount(token, train, len(pairs)).astype("<u4")
        owner, where = pairs // contexts, (pairs % contexts).astype("<u4")
        bucket = ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        first = np.searchsorted(owner, cuts)
        per_word = np.bincount(owner, minlength=len(names)).astype("<u4")
        parts = [(k, *map(pack, (names[a:b], per_word[a:b], where[i:j], seen[i:j])))
                 for k, (a, b, i, j) in enumerate(zip(cuts[:-1], cuts[1:], first[:-1], first[1:])) if b > a]
        n = len(parts)
        columns = [pa.array(x, t) for x, t in zip(zip(*parts), (pa.int32(), *[pa.binary()] * 4))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * n, pa.int64()), *columns, pa.nulls(n, pa.list_(ids[0].type)),
             pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], _FIELDS)
        ids = pa.concat_arrays(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.array([-1], pa.int32()), *[pa.nulls(1, pa.binary())] * 4,
             pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             pa.array([pack(counts)], pa.binary()), pa.array([pack(token.astype("<i4"))], pa.binary())],
            _FIELDS)

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        parts, size = [[] for _ in range(5)], 0
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts.of(part.column(1))
                words, context, counts = tokens_of(texts, contexts)
                for own, x in zip(parts, (part.column(0), part.column(2).to_numpy(zero_copy_only=False).astype(bool), counts,
                                          words, context)):
                    own.append(x)
                size += len(texts.data)
                if size >= BLOCK_BYTES:
                    yield from rows(*parts, number)
                    parts, size, number = [[] for _ in range(5)], 0, number + 1
        if parts[0]:
            yield from rows(*parts, number)

    return run


_FIELDS = ["block", "bucket", "words", "per_word", "contexts", "seen", "ids", "lengths", "tokens"]


def _merge(contexts: int):
    """Add up a bucket's pairs over all blocks; ``asked`` tells which sums each block needs."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        words = np.concatenate([unpack(x, "<u8") for x in group["words"]])
        per_word, seen = (np.concatenate([unpack(x, "<u4") for x in group[c]]) for c in ("per_word", "seen"))
        asked = [unpack(x, "<u4") for x in group["contexts"]]
        word = np.repeat(np.unique(words, return_inverse=True)[1], per_word)
        pairs, back = np.unique(word * contexts + np.concatenate(asked), return_inverse=True)
        total = np.bincount(back, seen, len(pairs)).astype("<i8")
        return pd.DataFrame({
            "bucket": [group["bucket"].iloc[0]], "pairs": [pack(pairs)], "seen": [pack(total)],
            "blocks": [pack(group["block"].to_numpy("<i8"))], "sizes": [pack(np.array([len(x) for x in asked], "<i8"))],
            "asked": [pack(back.astype("<i4"))]})

    return run


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take when they are seated anew, one after another.

    ``pull`` is the weight of a new table. Beyond 32 customers they come in batches that double.
    """
    tables = (customers > 0).astype(np.int64)
    rest, at, step = np.flatnonzero(customers > 1), 1, 1
    while len(rest):
        now = np.minimum(step, customers[rest] - at)
        middle = at + (now - 1) / 2
        tables[rest] += rng.binomial(now, pull[rest] / (pull[rest] + middle - discount * tables[rest]))
        at += step
        step = 1 if at < 32 else at
        rest = rest[customers[rest] > at]
    return tables


class Restaurants:
    """One bucket's seating under the totals that all buckets had after each sweep."""

    def __init__(self, bucket: int, pairs: np.ndarray, seen: np.ndarray, contexts: int):
        self.bucket, self.seen = bucket, seen
        self.word, self.context = pairs // contexts, pairs % contexts
        self.n_words = int(self.word[-1]) + 1 if len(pairs) else 0
        self.tokens = np.bincount(self.word, seen, self.n_words)

    def sweep(self, past: list[dict]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables per pair, customers and tables of the parent, after each sweep of ``past`` and the next."""
        tables = (self.seen > 0).astype(np.int64)
        above = np.bincount(self.word, tables, self.n_words).astype(np.int64)
        top = (above > 0).astype(np.int64)
        yield tables, above, top
        for k, totals in enumerate(past):
            rng = np.random.default_rng([k, self.bucket])
            parent = self.parent(totals, above, top)
            new = STRENGTH + totals["d"] * totals["tables"][self.context]
            tables = seat(self.seen, new * parent[self.word], totals["d"], rng)
            above = np.bincount(self.word, tables, self.n_words).astype(np.int64)
            top = seat(above, np.full(self.n_words, (STRENGTH + totals["d0"] * totals["top"]) * totals["base"]),
                       totals["d0"], rng)
            yield tables, above, top

    def parent(self, totals: dict, above: np.ndarray, top: np.ndarray) -> np.ndarray:
        """The parent's probability of each word of the bucket."""
        base = np.where(self.tokens > 0, totals["base"], totals["unseen"])
        whole = STRENGTH + totals["tables"].sum()
        return (above - totals["d0"] * top + (STRENGTH + totals["d0"] * totals["top"]) * base) / whole

    def predict(self, totals: dict, tables: np.ndarray, above: np.ndarray, top: np.ndarray) -> np.ndarray:
        """Probability of each pair's word in its context."""
        d, c = totals["d"], self.context
        own = self.seen - d * tables + (STRENGTH + d * totals["tables"][c]) * self.parent(totals, above, top)[self.word]
        return own / (STRENGTH + totals["customers"][c])


def _totals(merged: DataFrame, contexts: int, past: list[dict]) -> dict:
    """Customers and tables per restaurant after the next sweep, over all buckets."""

    def run(batches):
        flat = np.zeros(2 * contexts + 6)
        for row in _rows(batches):
            r = Restaurants(row["bucket"], unpack(row["pairs"], "<i8"), unpack(row["seen"], "<i8"), contexts)
            for tables, _, top in r.sweep(past):
                pass
            once, twice = (np.array([(r.seen == k).sum(), (r.tokens == k).sum()]) for k in (1, 2))
            flat += np.concatenate([
                np.bincount(r.context, r.seen, contexts), np.bincount(r.context, tables, contexts),
                [top.sum(), (r.tokens > 0).sum()], once, twice])
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "n"])

    found = merged.select("bucket", "pairs", "seen").mapInArrow(run, "at long, n double").groupBy("at").agg(
        F.sum("n").alias("n")).toPandas()
    sums = np.zeros(2 * contexts + 6)
    sums[found["at"].to_numpy(np.int64)] = found["n"]
    top, known, pair_once, word_once, pair_twice, word_twice = sums[2 * contexts:]
    # Discounts from the numbers of pairs and words seen once and twice.
    d, d0 = ((a + 1) / (a + 2 * b + 2) for a, b in ((pair_once, pair_twice), (word_once, word_twice)))
    return {"customers": sums[:contexts], "tables": sums[contexts:2 * contexts], "top": top, "known": known, "d": d,
            "d0": d0, "base": (1 - UNSEEN) / max(known, 1), "unseen": UNSEEN if known else 1.0}


def score_texts(docs: DataFrame, held_out: Column, sweeps: int = SWEEPS, burn_in: int = BURN_IN,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``held_out`` is false.

    Returns ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (single words with 0.1 added to each count), ``score`` and ``perplexity``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, contexts = max(1, math.ceil(size / BUCKET_BYTES)), restaurants(size)
    kind = rows.schema["doc_id"].dataType.simpleString()
    blocks = store(rows.mapInArrow(_blocks(buckets, contexts), (
        f"block long, bucket int, words binary, per_word binary, contexts binary, seen binary, ids array<{kind}>, "
        "lengths binary, tokens binary")), "blocks")
    merged = store(blocks.where("bucket >= 0").select("block", "bucket", "words", "per_word", "contexts", "seen").groupBy(
        "bucket").applyInPandas(_merge(contexts), "bucket int, pairs binary, seen binary, blocks binary, sizes binary, asked binary"),
        "counts")
    past: list[dict] = []
    for _ in range(sweeps + 1):
        past.append(_totals(merged, contexts, past))

    def answer(batches):
        for r in _rows(batches):
            model = Restaurants(r["bucket"], unpack(r["pairs"], "<i8"), unpack(r["seen"], "<i8"), contexts)
            p = np.zeros(len(model.seen))
            for k, state in enumerate(model.sweep(past[:-1])):
                if k > burn_in or k == sweeps:
                    p += model.predict(past[k], *state)
            logs = np.log10(p / max(1, sweeps - burn_in)).astype("<f4")
            counts = model.tokens[model.word].astype("<f4")
            cuts = np.cumsum(unpack(r["sizes"], "<i8"))[:-1]
            for block, own in zip(unpack(r["blocks"], "<i8"), np.split(unpack(r["asked"], "<i4"), cuts)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([r["bucket"]], pa.int32()), pa.array([pack(logs[own])], pa.binary()),
                     pa.array([pack(counts[own])], pa.binary())], ["block", "bucket", "logs", "counts"])

    answers = merged.mapInArrow(answer, "block long, bucket int, logs binary, counts binary")
    n, known = float(past[0]["customers"].sum()), past[0]["known"]

    def add_up(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("bucket")
        logs = np.concatenate([unpack(x, "<f4") for x in found["logs"]]).astype(float)
        counts = np.concatenate([unpack(x, "<f4") for x in found["counts"]]).astype(float)
        token, lengths = unpack(texts["tokens"].iloc[0], "<i4"), unpack(texts["lengths"].iloc[0], "<i8")
        starts = np.cumsum(lengths) - lengths
        base = np.log10((counts + 0.1) / (n + 0.1 * (known + 1)))
        return pd.DataFrame({
            "doc_id": pd.Series(list(texts["ids"].iloc[0]), dtype=object), "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0)[token].astype(np.int64), starts),
            "base_score": np.add.reduceat(base[token], starts), "score": np.add.reduceat(logs[token], starts)})

    scored = blocks.where("bucket < 0").select("block", "ids", "lengths", "tokens").groupBy("block").cogroup(
        answers.groupBy("block")).applyInPandas(
        add_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(int(n)).cast("long").alias("train_tokens"), "base_score",
                         "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
