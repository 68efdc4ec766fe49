"""Packing: concatenate all documents and cut the stream into windows of one length.

The first pass tokenises every partition and writes the ids with each document's place
inside its partition. Prefix sums over the partitions' totals (one number per partition)
turn these places into global offsets. The second pass cuts each document where a window
ends; every cut gives one boundary record. Only the last window needs padding.

Defined results: a null or empty text holds only the end token; repeated rows are packed
one by one; a text longer than a window fills several; an empty table gives no pieces; only
the id and the text column are read, so other columns may have any names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.spans import Texts
from ledgerlens.llm.stages import map_texts, store
from ledgerlens.llm.tokenizer import ChunkEncoder, ChunkTable, default_path

END_ID = 1


def tokenize(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Ids of every document (little-endian unsigned 32-bit) and where it starts in its partition."""
    path = tokenizer or default_path()

    def start():
        table, part, at = ChunkTable(ChunkEncoder.load(path)), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal at
            ids = [x.tobytes() + end for x in table.encode(Texts.of(batch.column(1)))]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            starts = at + np.cumsum(counts) - counts
            at += int(counts.sum())
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), batch.column(0), pa.array(counts),
                 pa.array(ids, pa.binary())], ["part", "part_start", "doc_id", "doc_tokens", "ids"])

        return step

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, "text", f"part int, part_start long, doc_id {kind}, doc_tokens long, ids binary", start)


def pack(docs: DataFrame, length: int = 2048, tokenizer: str | None = None, end_id: int = END_ID,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: its document and start there, its window (``sequence_id``) and offset there, and its ids."""
    tokens = store(tokenize(docs, tokenizer, end_id, doc_id, text), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_offset"))  # one row per partition
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", "doc_tokens", "ids", (F.col("part_offset") + F.col("part_start")).alias("at"))

    def window(position):
        return F.floor(position / length).cast("long")

    def piece(k):
        first = F.greatest(k * length, F.col("at"))
        last = F.least((k + 1) * length, F.col("at") + F.col("doc_tokens"))
        start = first - F.col("at")
        return F.struct(
            start.alias("start"), (last - first).alias("length"), k.alias("sequence_id"),
            (first - k * length).alias("offset"),
            F.col("ids").substr((start * 4 + 1).cast("int"), ((last - first) * 4).cast("int")).alias("ids"))

    windows = F.sequence(window(F.col("at")), window(F.col("at") + F.col("doc_tokens") - 1))
    return placed.select("doc_id", "doc_tokens", F.inline(F.transform(windows, piece)))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed windows: ids in order and the offsets at which a new document begins."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "start", "ids")))  # at most ``length`` pieces a window
    return pieces.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens")).select(
        "sequence_id", "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"),
        F.transform(F.filter("parts", lambda p: p["start"] == 0), lambda p: p["offset"]).alias("document_offsets"))
