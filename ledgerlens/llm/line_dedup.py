"""Removal of text blocks that an earlier document already has, by aligning lines.

Blocks of ``min_words`` words or more are deleted from a document when an earlier one has them;
shorter ones can agree by chance. They are found in two ways:

1. The shortest runs of lines with ``min_words`` words that begin or end at each line are looked
   up by their hash. They cover every block that an earlier document holds line by line,
   however often and in whatever order either document has it.
2. For blocks that have further lines in between there, each single line is linked to the
   earliest document that holds it: by its hash and its count inside the text, or by the hash
   alone where no earlier document has as many copies. Linked lines that follow each other
   form a block as long as those of one earlier document stand in the same order there.

Links grow with the lines and not with the pairs of documents, however frequent a line is.

Defined results: the order of documents is that of their ids; null ids are left as they are;
null texts stay null; rows that share an id count as separate documents, ordered by a hash of
their text, and rows equal in both keep their lines; blank lines are deleted only between two
deleted lines; only the id and the text column are read, and all other columns stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import Texts, mix, running_sums, span_hashes
from ledgerlens.llm.stages import fresh, map_texts, store

MIN_WORDS = 10


def blocks_in_order(lines: list[tuple], min_words: int) -> list[tuple[int, int]]:
    """First and last index of blocks that cover every block of ``min_words`` words.

    ``lines`` holds rank, words, earlier document and place there, sorted by rank.
    """
    out, start, sums = [], 0, [0]
    latest: dict[object, tuple[int, int]] = {}
    for i, (rank, words, partner, place) in enumerate(lines):
        if i and rank != lines[i - 1][0] + 1:
            start = i
        before, there = latest.get(partner, (-1, -1))
        if place <= there:
            start = max(start, before + 1)
        latest[partner] = i, place
        sums.append(sums[-1] + words)
        if sums[-1] - sums[start] >= min_words:
            out.append((start, i))
    return out


def joined(spans: list[tuple]) -> list[int]:
    """Line numbers of the spans (first and last rank, first and last line); neighbours take the blank lines between them."""
    out, end, upto = [], -2, -1
    for first, last, line, to in sorted(spans):
        out += range(upto + 1 if first <= end + 1 else line, to + 1)
        end, upto = max(end, last), max(upto, to)
    return out


def shortest_runs(words: np.ndarray, number: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest runs of ``min_words`` words that begin or end at a line with fewer."""
    sums = np.concatenate([[0], np.cumsum(words)])
    short = np.flatnonzero(words < min_words)
    ends = np.searchsorted(sums, sums[short] + min_words) - 1
    begins = np.searchsorted(sums, sums[short + 1] - min_words, "right") - 1
    first, last = np.concatenate([short, begins]), np.concatenate([ends, short])
    inside = (first >= 0) & (last < len(words))
    first, last = first[inside], last[inside]
    whole = number[first] == number[last]
    runs = np.unique(first[whole] * len(words) + last[whole])
    return np.divmod(runs, max(len(words), 1))


def _lines(min_words: int):
    """Lines that have a word, and the shortest runs of them with ``min_words`` words.

    ``line`` and ``last`` are places in the text, ``rank`` counts lines with words only, ``size`` is
    their number. A line that the text has before comes twice: with its count ``nth`` in the key, and without.
    """

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = Texts.of(batch.column(1))
            starts, ends, number = texts.lines()
            line = np.arange(len(starts)) - np.searchsorted(number, number)
            word_starts, _, _ = texts.words()
            words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
            full = words > 0
            number, line, words = number[full], line[full], words[full]
            rank = np.arange(len(line)) - np.searchsorted(number, number)
            hashes = span_hashes(texts.running_hash(), starts[full], ends[full])
            order = np.lexsort((line, hashes, number))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(number[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
            nth = np.zeros(len(order), np.int64)
            nth[order] = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            again = np.flatnonzero(nth)
            first, last = shortest_runs(words, number, min_words)
            several = first < last
            first, last = first[several], last[several]
            keys = np.concatenate([mix(hashes + nth.astype(np.uint64)), mix(hashes[again]),
                                   span_hashes(running_sums(hashes.copy()), first, last + 1)]).view(np.int64)
            nth = np.concatenate([nth, np.zeros(len(again) + len(first), np.int64)])
            first, last = (np.concatenate([np.arange(len(line)), again, x]) for x in (first, last))
            sums = np.concatenate([[0], np.cumsum(words)])
            number = pa.array(number[first])
            whole = (line[first], line[last], rank[first], last - first + 1, nth, sums[last + 1] - sums[first])
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(number), batch.column(2).take(number), pa.array(keys),
                 *(pa.array(x.astype(np.int32)) for x in whole)],
                ["doc_id", "text_key", "key", *_SPAN])

        return step

    return start


_SPAN = ["line", "last", "rank", "size", "nth", "words"]


def _align(min_words: int):
    """Lines to delete from each document, given its lines and runs of lines that earlier documents hold."""

    def run(batches):
        for batch in batches:
            out = []
            for shared in batch.column(2).to_pylist():
                spans = [(r["rank"], r["rank"] + r["size"] - 1, r["line"], r["last"]) for r in shared if r["words"] >= min_words]
                # Of two links of a line, the one with its count comes last and stays.
                single = {r["rank"]: r for r in sorted(shared, key=lambda r: (r["rank"], r["nth"])) if r["size"] == 1}
                lines = [*single.values()]
                blocks = blocks_in_order([(r["rank"], r["words"], (r["first"]["doc_id"], r["first"]["text_key"]), r["first"]["line"])
                                          for r in lines], min_words)
                out.append(joined(spans + [(lines[a]["rank"], lines[b]["rank"], lines[a]["line"], lines[b]["line"])
                                           for a, b in blocks]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.int32()))],
                                             ["doc_id", "text_key", "gone"])

    return run


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``gone``, the numbers of the lines to delete; changed texts only."""
    rows = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}, text_key long, key long", *(f"{c} int" for c in _SPAN)])
    lines = store(map_texts(rows, "text", schema, _lines(min_words)), "lines")
    place = F.struct("doc_id", "text_key", "line")
    firsts = lines.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first.doc_id != last.doc_id or first.text_key != last.text_key").select("key", "first")
    shared = lines.join(store(firsts, "first-lines"), "key").where(
        "doc_id != first.doc_id or text_key != first.text_key")
    return shared.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(*_SPAN, "first")).alias("shared")).mapInArrow(
        _align(min_words), f"doc_id {kind}, text_key long, gone array<int>").where(F.size("gone") > 0)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``docs`` with the repeated blocks cut from ``text``; all rows and all columns stay."""
    id_, key, gone, lines = (fresh(n, docs.columns) for n in ("id", "key", "gone", "lines"))
    found = repeated_lines(docs, min_words, doc_id, text).toDF(id_, key, gone)
    # Hashing the few numbers of lost lines spares a sort of whole texts.
    joined = docs.join(found.hint("shuffle_hash"), (F.col(doc_id) == F.col(id_)) & (F.xxhash64(text) == F.col(key)), "left")
    joined = joined.select("*", F.when(F.col(gone).isNotNull(), F.split(text, "\n")).alias(lines))
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    kept = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    return joined.select(*(F.when(F.col(gone).isNull(), F.col(text)).otherwise(kept).alias(c) if c == text else F.col(c)
                           for c in docs.columns))
