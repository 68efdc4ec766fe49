"""Byte-level BPE: texts to token ids with character offsets, and back.

The ids come from the BPE model of the tokenizers library. A byte-level vocabulary writes
every byte as one printable character; a text is split by the pattern, the pieces' bytes
are mapped to those characters, and the library merges them. The library sees each distinct
piece once per worker, since texts repeat their words. Tokens hold bytes, not characters:
the running count of characters turns byte positions into character offsets, also where a
character is split between tokens. Decoding looks up each id's bytes and joins them before
they are read as text, so split characters come out whole.

Defined results: a null or empty text has no tokens; repeated rows are encoded one by one;
text that looks like a special token is ordinary text; an empty table gives no rows; only the
named columns are read, so other columns may have any names.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import Texts
from ledgerlens.llm.stages import map_texts
from ledgerlens.llm.tokenizer import ChunkTable, default_path

# How texts are split before merging, as the rank file's vocabulary was made for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A worker remembers so many chunks of text and pieces of them. A full memory is emptied; its size only affects speed.
CHUNKS, PIECES = 600_000, 300_000


def byte_characters() -> str:
    """The character that stands for each byte: itself where it is printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(free)) for b in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that ``token`` is merged from last, if pairs merge in the order of their ranks."""
    rank = ranks[token]
    cuts = [k for k in range(1, len(token))
            if ranks.get(token[:k], rank) < rank and ranks.get(token[k:], rank) < rank]
    if len(cuts) == 1:
        return token[:cuts[0]], token[cuts[0]:]
    parts = [token[k:k + 1] for k in range(len(token))]
    while len(parts) > 2:
        k = min(range(len(parts) - 1), key=lambda k: ranks.get(parts[k] + parts[k + 1], len(ranks)))
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return parts[0], parts[1]


class PieceEncoder:
    """Ids of short strings by the library's BPE model, for the table that remembers them."""

    special: tuple[str, ...] = ()

    def __init__(self, path: str):
        from tokenizers.models import BPE

        ranks, self.characters = read_ranks(path), byte_characters()
        names = {token: self._name(token) for token in ranks}
        merges = [last_merge(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
        self.model = BPE(vocab={names[token]: rank for token, rank in ranks.items()},
                         merges=[(names[a], names[b]) for a, b in merges], ignore_merges=True)
        self.pattern, self.pieces = regex.compile(PATTERN), {}

    def _name(self, token: bytes) -> str:
        return token.decode("latin-1").translate(self.characters)

    def ids(self, text: str) -> list[int]:
        found, out = self.pieces, []
        for piece in self.pattern.findall(text):
            ids = found.get(piece)
            if ids is None:
                if len(found) >= PIECES:
                    found.clear()
                ids = found[piece] = [t.id for t in self.model.tokenize(self._name(piece.encode()))]
            out += ids
        return out


@cache
def _encoder(path: str) -> ChunkTable:
    return ChunkTable(PieceEncoder(path), CHUNKS)


@cache
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end in order of id, and where each begins."""
    by_id = {rank: token for token, rank in read_ranks(path).items()}
    tokens = [by_id.get(k, b"") for k in range(max(by_id) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def encode(docs: DataFrame, ranks: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the token ``ids`` (little-endian unsigned 32-bit) and the character at which each token starts.

    A token that begins inside a character starts at that character. ``ranks`` is the rank
    file's path on every machine.
    """
    path = ranks or default_path("byte_bpe_50k.tiktoken")

    def start():
        table, bounds = _encoder(path), _token_bytes(path)[1]

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = Texts.of(batch.column(1))
            ids = table.encode(texts)
            flat = np.concatenate(ids)
            ends = np.cumsum(bounds[flat + 1] - bounds[flat])
            begins = np.concatenate([[0], ends[:-1]])[:len(flat)].astype(np.int64)
            characters = np.cumsum((texts.data & 0xC0) != 0x80) - 1  # number of the character that holds each byte
            counts = np.array([len(x) for x in ids], np.int64)
            first = np.concatenate([characters, [0]])[np.minimum(texts.bounds[:-1], len(characters))]
            offsets = (characters[begins] - np.repeat(first, counts)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(offsets))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), lists],
                                              ["doc_id", "ids", "starts"])

        return step

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(rows, "text", f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, starts array<int>",
                     start)


def decode(tokens: DataFrame, ranks: str | None = None, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``text`` of each row's token ids, next to the columns ``keep``.

    Where a series begins or ends inside a character, the rest of it becomes the replacement
    character; ids outside the vocabulary, such as end marks, stand for nothing; null is empty.
    """
    path = ranks or default_path("byte_bpe_50k.tiktoken")

    def start():
        data, bounds = _token_bytes(path)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            series = Texts.of(batch.column(batch.num_columns - 1))
            flat = np.frombuffer(series.data.tobytes(), "<u4").astype(np.int64)
            flat = np.where(flat < len(bounds) - 1, flat, 0)  # placeholder, given no length below
            known = np.frombuffer(series.data.tobytes(), "<u4") < len(bounds) - 1
            lengths = np.where(known, bounds[flat + 1] - bounds[flat], 0)
            raw = data[_spread(bounds[flat], lengths)].tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths)])[series.bounds // 4].tolist()
            texts = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())
            return pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*keep, "text"])

        return step

    rows = tokens.select(*keep, F.col(ids).alias("token_ids"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return map_texts(rows, "token_ids", f"{schema}, text string", start)
