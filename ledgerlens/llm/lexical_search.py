"""Ranked word search: the best documents for every item of a query set, without an index.

All terms of the items form one Aho-Corasick automaton, each term between two guards, so
that it is only found as a whole word. The automaton is broadcast and reads every document
once; the matches are the documents' term counts. A second pass over these counts scores
each document for all items that hold its terms, and every task keeps only the best few
documents of an item. Items are taken in blocks of bounded size, one automaton and one pass
over the documents for each.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z equal
a-z. The score is BM25 in whole numbers: a term's weight is 1000 times the logarithm of its
rarity, and its count in a document saturates, the later the longer the document is.

Defined results: null and empty texts hold no term and are never found; repeated documents
are ranked one by one; equal scores rank by ascending id, null first; items that share an id
are one item with all their terms; an item without terms and an empty table give no rows;
only the named columns are read, so other columns may have any names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stages import map_texts, store

# Bytes of an automaton's terms; an item counts as ITEM_BYTES more, which bounds their number too.
BLOCK_BYTES = 1 << 20
ITEM_BYTES = 256
# Scores that a task holds at once.
SCORES = 1 << 21

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GUARD = " "
# Bytes of a text as the automaton reads them: a-z for A-Z, the guard for all that is between terms.
_FOLD = bytes(b + 32 if chr(b) in _UPPER else b if b > 127 or chr(b).isalnum() else ord(_GUARD) for b in range(256))


def item_terms(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Each item's distinct terms and its block; a block holds BLOCK_BYTES and at most one item more."""
    words = F.split(F.translate(F.col(text), _UPPER, _UPPER.lower()), _BETWEEN)
    terms = (items.select(F.col(item_id).alias("item_id"), F.explode(F.filter(words, lambda w: w != "")).alias("term"))
             .groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    rows = store(terms.withColumn("part", F.spark_partition_id()).withColumn("item", F.monotonically_increasing_id()), "items")
    size = F.aggregate("terms", F.lit(ITEM_BYTES).cast("long"), lambda n, t: n + F.octet_length(t))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("part").agg(F.sum(size).alias("size")).select(  # one row per partition
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = F.sum(size).over(Window.partitionBy("part").orderBy("item")) - size
    return rows.withColumn("inside", inside).join(F.broadcast(offsets), "part").select(
        "item", "item_id", "terms", F.floor((F.col("offset") + F.col("inside")) / BLOCK_BYTES).cast("int").alias("block"))


def automaton(terms: list[str]):
    """Finds the terms' numbers in folded bytes, read as one character each."""
    import ahocorasick

    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(terms):
        found.add_word(f"{_GUARD}{term.encode().decode('latin-1')}{_GUARD}", number)
    found.make_automaton()
    return found


def count_terms(docs: DataFrame, searched: Broadcast, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of terms, and which of the automaton's terms it holds how often."""

    def start():
        finder = searched.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [b"" if t is None else t for t in batch.column(1).cast(pa.binary()).to_pylist()]
            folded = b" ".join([b"", *texts, b""]).translate(_FOLD)
            ends = np.cumsum([1, *(len(t) + 1 for t in texts)])  # each text ends with a guard that the next begins with
            letters = np.frombuffer(folded, np.uint8) != ord(_GUARD)
            first = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
            n_terms = np.diff(np.searchsorted(first, ends))
            hits = np.fromiter(chain.from_iterable(finder.iter(folded.decode("latin-1"))), np.int64).reshape(-1, 2)
            owner = np.searchsorted(ends, hits[:, 0], "left") - 1
            pairs, counts = np.unique(owner << 32 | hits[:, 1], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)), pa.int32())
            terms = pa.array((pairs & 0xFFFFFFFF).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_terms, pa.int64()), pa.ListArray.from_arrays(bounds, terms),
                 pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

        return step

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(rows, "text", "doc_id long, n_terms long, terms array<int>, counts array<int>", start)


class Best:
    """The best documents of each item so far: highest score first, then the lowest id, null before all."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.zeros(items)
        self.rows = np.zeros((4, 0), np.int64)  # item, score, whether the id is known, id

    def add(self, scores: np.ndarray, known: np.ndarray, ids: np.ndarray) -> None:
        doc, item = np.nonzero((scores > 0) & (scores >= self.least))
        new = np.stack([item, scores[doc, item].astype(np.int64), known[doc], ids[doc]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.top]
        last = place[place < self.top] == self.top - 1
        self.least[self.rows[0, last]] = self.rows[1, last]


def best_documents(counted: DataFrame, model: Broadcast, top: int) -> DataFrame:
    """The ``top`` documents of each item within every task.

    ``model`` holds the terms' weights, the items of each term (``items[bounds[t]:bounds[t + 1]]``),
    the number of items, and the documents and terms of the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items, bounds, n_items, documents, length = model.value
        best = Best(n_items, top)
        for whole in batches:
            for at in range(0, whole.num_rows, max(1, SCORES // n_items)):
                batch = whole.slice(at, max(1, SCORES // n_items))
                ids = batch.column("doc_id")
                n_terms = batch.column("n_terms").to_numpy()
                terms = batch.column("terms").flatten().to_numpy()
                counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
                damping = 10 + 90 * n_terms * documents // length
                gains = weights[terms] * (10**9 * counts // (1000 * counts + 8 * damping[doc]))
                scores = np.zeros(len(ids) * n_items)
                for part in range(0, len(terms), SCORES // 16):
                    here = slice(part, part + SCORES // 16)
                    times = bounds[terms[here] + 1] - bounds[terms[here]]
                    before = np.cumsum(times) - times
                    of = items[np.repeat(bounds[terms[here]] - before, times) + np.arange(int(times.sum()))]
                    # Sums stay far below 2 ** 53, so they are exact.
                    scores += np.bincount(np.repeat(doc[here] * n_items, times) + of, np.repeat(gains[here], times), len(scores))
                best.add(scores.reshape(len(ids), n_items), ids.is_valid().to_numpy(zero_copy_only=False),
                         ids.fill_null(0).to_numpy())
        item, score, known, ids = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(ids, mask=known == 0), pa.array(score)],
                                         ["number", "doc_id", "score"])

    return counted.mapInArrow(run, "number int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of each item by score: ``item_id``, ``rank`` from 1, ``doc_id`` (an integer), ``score``."""
    spark = docs.sparkSession
    wanted = store(item_terms(items, item_id, item_text), "item-terms")
    blocks = wanted.agg(F.max("block")).first()[0]
    found = []
    for block in range(0 if blocks is None else blocks + 1):
        rows = wanted.where(F.col("block") == block).select("item", "terms").orderBy("item").collect()  # BLOCK_BYTES at most
        if not rows:
            continue
        terms = sorted({t for r in rows for t in r.terms})
        number = {t: k for k, t in enumerate(terms)}
        searched = spark.sparkContext.broadcast(automaton(terms))
        counted = store(count_terms(docs, searched, doc_id, text), "term-counts")
        documents, length = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        if not documents:
            break
        holding = np.zeros(len(terms), np.int64)
        for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term
            holding[r.term] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        pairs = np.array(sorted((number[t], k) for k, r in enumerate(rows) for t in r.terms), np.int64)
        bounds = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
        model = spark.sparkContext.broadcast((weights, pairs[:, 1], bounds, len(rows), documents, length))
        numbers = spark.createDataFrame([(k, r.item) for k, r in enumerate(rows)], "number int, item long")
        found.append(store(best_documents(counted, model, top).join(F.broadcast(numbers), "number").drop("number"), "best"))
        searched.unpersist()
    if not found:
        return wanted.where("false").select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                            F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(wanted.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
