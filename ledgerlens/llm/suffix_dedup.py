"""Removal of long repeated byte strings, by sorting suffixes where repeats can be.

Sorting every suffix of a corpus moves far more data than the repeats hold, so the work is
dealt out by anchors first, without losing a repeat:

1. The anchor of a string of ``length`` bytes is its piece of 50 bytes with the smallest
   hash. Equal strings have equal anchors, so only strings whose anchor occurs at two places
   can repeat. One pass finds the anchors, an aggregate the repeated ones.
2. Around each repeated anchor the bytes of its strings are cut out. Equal cuts are counted.
   Where an anchor has several different cuts, a task sorts their suffixes with the
   difference-cover algorithm (sampled triples, recursion on their names, merge of the rest)
   and compares neighbours: a common prefix of ``length`` bytes is a repeat. The few anchors
   with thousands of different cuts would not fit a task; their strings are grouped by digest.
3. The places found go back to their texts, where the covered bytes are removed.

Defined results: all rows count as separate texts, also rows that are equal in every column;
a null text is empty; texts shorter than ``length`` keep every byte; only the id and the text
column are read, so other columns may have any names.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import Texts, span_hashes
from ledgerlens.llm.stages import map_texts, store
from ledgerlens.llm.suffix_order import repeated_windows

PIECE = 50  # bytes of an anchor
GROUP_BYTES = 1 << 19  # bytes whose suffixes one task sorts at a time
MOST_CUTS = 4096  # an anchor with more different cuts has its strings counted one by one instead
_SEGMENT = 1 << 22

_ANCHORS = "array<struct<hash:bigint,pos:int,lo:int,hi:int>>"


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor hash and position, and first and last start of the strings that have it."""
    n, found = len(texts.data), []
    running = texts.running_hash()
    sizes = np.diff(texts.bounds)
    last = np.repeat(texts.bounds[1:] - length, sizes)  # last start of a whole string, by byte
    for begin in range(0, max(n - length + 1, 0), _SEGMENT):
        end = min(begin + _SEGMENT + length - 1, n)
        at = np.arange(begin, end - PIECE + 1)
        low = np.uint64((1 << 23) - 1)
        key = (span_hashes(running, at, at + PIECE) & ~low) | (at - begin).astype(np.uint64)
        width, span = length - PIECE + 1, 1
        while span * 2 <= width:
            key = np.minimum(key[:-span], key[span:])
            span *= 2
        if width > span:
            key = np.minimum(key[:len(key) - (width - span)], key[width - span:])
        starts = np.arange(begin, begin + len(key))
        whole = starts <= last[starts]
        starts, pos = starts[whole], (key[whole] & low).astype(np.int64) + begin
        if len(starts):
            first = np.flatnonzero(np.concatenate([[True], (np.diff(pos) != 0) | (np.diff(starts) != 1)]))
            found.append((pos[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none, none
    pos, lo, hi = (np.concatenate(x) for x in zip(*found))
    number = np.searchsorted(texts.bounds, lo, "right") - 1
    base = texts.bounds[number]
    return number, span_hashes(running, pos, pos + PIECE), pos - base, lo - base, hi - base


def _survey(length: int):
    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = Texts.of(batch.column(1))
            number, hashes, pos, lo, hi = anchors(texts, length)
            fields = [pa.array(hashes.view(np.int64)), *(pa.array(x.astype(np.int32)) for x in (pos, lo, hi))]
            offsets = np.searchsorted(number, np.arange(len(texts) + 1)).astype(np.int32)
            raw = texts.data.tobytes()
            digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
            return pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(texts.bounds)), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["hash", "pos", "lo", "hi"]))],
                ["doc_id", "n_bytes", "digest", "anchors"])

        return step

    return start


def _sort_cuts(length: int):
    """Find the repeated strings among the cuts of each anchor; the rows of an anchor are adjacent."""

    def result(rows: pa.Table, picked: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        chosen = rows.select(["hash", "rel", "cut_id"]).take(pa.array(picked)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(chosen.column(k).combine_chunks() for k in range(3)), pa.array(first.astype(np.int32)),
             pa.array(last.astype(np.int32))], ["hash", "rel", "cut_id", "first", "last"])

    def solve(rows: pa.Table, sizes: np.ndarray) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(rows.column("cut").to_pylist()), np.uint8)
        base, count = np.cumsum(sizes) - sizes, sizes - length + 1
        owner = np.repeat(np.arange(len(sizes)), count)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        again = repeated_windows(data, base[owner] + offset, length) | (rows.column("n").to_numpy() > 1)[owner]
        owner, offset = owner[again], offset[again]
        edge = np.ones(len(owner) + 1, bool)
        edge[1:-1] = (np.diff(owner) != 0) | (np.diff(offset) != 1)
        return result(rows, owner[edge[:-1]], offset[edge[:-1]], offset[edge[1:]])

    def anchors_of(rows: pa.Table):
        hashes = rows.column("hash").to_numpy()
        sizes = pc.binary_length(rows.column("cut")).to_numpy().astype(np.int64)
        edge = np.ones(len(hashes) + 1, bool)
        edge[1:-1] = np.diff(hashes) != 0
        alone = np.flatnonzero(edge[:-1] & edge[1:] & (rows.column("n").to_numpy() > 1))
        yield result(rows, alone, np.zeros(len(alone)), sizes[alone] - length)
        mixed = np.flatnonzero(~(edge[:-1] & edge[1:]))
        total = np.cumsum(sizes[mixed])
        starts = np.flatnonzero(edge[:-1][mixed])
        while len(starts):
            before = total[starts[0] - 1] if starts[0] else 0
            later = starts[total[starts - 1] - before >= GROUP_BYTES] if len(starts) > 1 else starts[:0]
            later = later[later > starts[0]]
            end = int(later[0]) if len(later) else len(mixed)
            part = mixed[starts[0]:end]
            yield solve(rows.take(pa.array(part)), sizes[part])
            starts = starts[starts >= end]

    def run(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            hashes = rows.column("hash").to_numpy()
            last = int(np.flatnonzero(hashes != hashes[-1])[-1]) + 1 if len(hashes) and (hashes != hashes[-1]).any() else 0
            if last:
                yield from anchors_of(rows.slice(0, last))
            held = rows.slice(last)
        if held is not None and held.num_rows:
            yield from anchors_of(held)

    return run


def _count_strings(cuts: DataFrame, length: int) -> DataFrame:
    """The same result as ``_sort_cuts``, from a digest of every string."""
    strings = F.transform(F.sequence(F.lit(0), F.length("cut") - length), lambda i: F.md5(F.col("cut").substr(i + 1, F.lit(length))))
    rows = cuts.select("hash", "rel", "cut_id", "n", F.posexplode(strings).alias("first", "string"))
    again = rows.groupBy("string").agg(F.sum("n").alias("times")).where("times > 1").select("string")
    return rows.join(again, "string").select("hash", "rel", "cut_id", "first", F.col("first").alias("last"))


def _cut_out(length: int):
    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                runs = np.array(sorted((r["first"], r["last"] + length) for r in runs)).reshape(-1, 2)
                reach = np.maximum.accumulate(runs[:, 1])
                opens = np.concatenate([[True], runs[1:, 0] > reach[:-1]])
                begins, ends = runs[opens, 0], reach[np.append(np.flatnonzero(opens)[1:], len(runs)) - 1]
                raw = text.encode()
                kept = b"".join(raw[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(raw)]))
                out.append((int((ends - begins).sum()), len(begins), kept))
            removed, spans, kept = zip(*out)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["digest", "n_removed", "n_spans", "kept"])

        return step

    return start


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` per row, and ``kept`` where bytes were removed.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else is removed.
    ``kept`` holds the remaining bytes; it is null for texts that stay as they are.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    survey = store(map_texts(rows, "text", f"doc_id {kind}, n_bytes long, digest binary, anchors {_ANCHORS}",
                             _survey(length)), "anchors")
    # Equal texts have equal places, so an anchor that only they share has one place here.
    places = survey.select("doc_id", "digest", F.inline("anchors"))
    place = F.xxhash64("digest", "pos")
    repeated = places.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("hash")
    hits = places.join(store(repeated, "repeated"), "hash").groupBy("digest").agg(
        F.min("doc_id").alias("one_id"), F.collect_set(F.struct("hash", "pos", "lo", "hi")).alias("anchors"))
    texts = store(rows.select("doc_id", "text", F.unhex(F.sha2("text", 256)).alias("digest")).join(
        hits, "digest").where(F.col("doc_id").eqNullSafe(F.col("one_id"))).select("digest", "text", "anchors"), "texts")

    cut = F.col("text").cast("binary").substr(F.col("lo") + 1, F.col("hi") - F.col("lo") + length)
    around = texts.select("digest", "text", F.inline("anchors")).select(
        "digest", "hash", "lo", (F.col("pos") - F.col("lo")).alias("rel"), cut.alias("cut"))
    cuts = store(around.groupBy("hash", "rel", "cut").agg(F.count("*").alias("n")), "cuts").withColumn(
        "cut_id", F.xxhash64("cut"))
    many = cuts.groupBy("hash").agg(F.count("*").alias("cuts")).where(F.col("cuts") > MOST_CUTS).select("hash")
    found = store(cuts.join(many, "hash", "left_anti").repartition("hash").sortWithinPartitions("hash").mapInArrow(
        _sort_cuts(length), "hash long, rel int, cut_id long, first int, last int").union(
        _count_strings(cuts.join(many, "hash"), length)), "repeats")
    runs = around.select("digest", "hash", "lo", "rel", F.xxhash64("cut").alias("cut_id")).join(
        found, ["hash", "rel", "cut_id"]).groupBy("digest").agg(F.collect_set(F.struct(
            (F.col("lo") + F.col("first")).alias("first"), (F.col("lo") + F.col("last")).alias("last"))).alias("runs"))
    trimmed = store(map_texts(texts.join(runs, "digest").select("digest", "text", "runs"), "text",
                              "digest binary, n_removed long, n_spans long, kept binary", _cut_out(length)).withColumn(
        "kept_sha256", F.sha2("kept", 256)), "trimmed")

    copies = survey.groupBy("digest").agg(F.count("*").alias("copies"), F.first("n_bytes").alias("n")).where(
        (F.col("copies") > 1) & (F.col("n") >= length)).select(
        "digest", F.col("n").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"),
        F.sha2(F.lit(b""), 256).alias("kept_sha256"))
    changed = trimmed.join(copies, "digest", "left_anti").union(copies)
    return survey.select("doc_id", "n_bytes", "digest").join(changed, "digest", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256"), "kept")
