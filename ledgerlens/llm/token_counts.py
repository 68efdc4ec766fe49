"""Token counts of whole texts by a two-tier lookup on the map side.

A sketch over the corpus finds the most frequent chunks (a word with its leading space and
punctuation). Their token counts go to every task as a compact table: sorted 64-bit hashes
with one length each. All other chunks are encoded once per worker and cached there. No
chunk is ever shuffled, and the size of the broadcast table is a parameter.

Defined results: a null or empty text has 0 bytes and 0 tokens; repeated rows are counted
one by one; only the id and the text column are read, so other columns may have any names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import Texts, span_hashes
from ledgerlens.llm.stages import map_texts
from ledgerlens.llm.tokenizer import ChunkEncoder, ChunkTable, chunk_spans, default_path

FREQUENT = 10_000


def frequent_lengths(docs: DataFrame, encoder: ChunkEncoder, size: int = FREQUENT,
                     text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and token counts of about ``size`` most frequent chunks of the corpus."""
    words = docs.select(F.explode(F.split(text, " ")).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {size}, {4 * size})").alias("top")).first()["top"] or []
    words = [r["item"] for r in top if r["item"] and not any(c.isspace() for c in r["item"])]
    chunks = Texts.of(pa.array([" " + w for w in words], pa.string()))
    hashes = span_hashes(chunks.running_hash(), chunks.bounds[:-1], chunks.bounds[1:])
    order = np.argsort(hashes)
    return hashes[order], np.array([len(encoder.ids(" " + w)) for w in words], np.int64)[order]


def count_tokens(docs: DataFrame, tokenizer: str | None = None, frequent: int = FREQUENT,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library, readable by
    every worker. No begin, end or added special tokens are counted; special strings inside a
    text count as the library takes them.
    """
    path = tokenizer or default_path()
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, ChunkEncoder.load(path), frequent, text))

    def start():
        table = ChunkTable(ChunkEncoder.load(path))
        common, lengths = shared.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = Texts.of(batch.column(1))
            starts, ends, number = chunk_spans(texts)
            hashes = span_hashes(texts.running_hash(), starts, ends)
            n = np.zeros(len(hashes), np.int64)
            rare = np.ones(len(hashes), bool)
            if len(common):
                at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                rare = common[at] != hashes
                n[~rare] = lengths[at[~rare]]
            rows = table.rows(texts, starts[rare], ends[rare], hashes[rare])
            n[rare] = table.lengths[rows]
            tokens = np.bincount(number, n, len(texts)).astype(np.int64)
            for i, ids in table.special_texts(texts).items():
                tokens[i] = len(ids)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(texts.bounds)), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

        return step

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, "text", f"doc_id {kind}, n_bytes long, n_tokens long", start)
