"""Token ids of whole texts by a byte-level BPE vocabulary, with a cache per worker.

A byte-level tokenizer starts a new piece before every single space that stands between
two other characters. Texts are therefore cut at those spaces, each distinct chunk is
encoded once per worker, and a text's ids are the ids of its chunks in order: exactly what
the tokenizer gives for the whole text. Chunks are told apart by 64-bit hashes.
"""

from __future__ import annotations

import json
import os
from itertools import repeat

import numpy as np

from ledgerlens.llm.spans import Texts, span_hashes

# A full cache is emptied; its size only affects speed.
CACHE_ENTRIES = 200_000

_loaded: dict[str, "ChunkEncoder"] = {}


def default_path(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Encodes chunks with the vocabulary of a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as fh:
            spec = json.load(fh)
        pre = spec.get("pre_tokenizer") or {}
        vocab = spec["model"].get("vocab")
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer") or not isinstance(
                vocab, dict):
            raise ValueError(f"{path}: not a byte-level BPE tokenizer without normalizer and prefix space")
        self.path, self._library = path, None
        self.special = [t["content"] for t in spec["added_tokens"]]
        byte_of = {c: b for b, c in _printable_bytes().items()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        # Merging by the rank of the merged token is the same as merging by the list of merges if both have one order.
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: the ids don't follow the order of the merges")
        self._bpe = tiktoken.Encoding(
            "chunks", mergeable_ranks=ranks, special_tokens={},
            pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    @property
    def library(self):
        """The library's own tokenizer; it takes much memory and only texts with special strings need it."""
        if self._library is None:
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_file(self.path)
        return self._library

    def ids(self, chunk: str) -> list[int]:
        return self._bpe.encode_ordinary(chunk)

    @staticmethod
    def load(path: str) -> "ChunkEncoder":
        if path not in _loaded:
            _loaded[path] = ChunkEncoder(path)
        return _loaded[path]


def _printable_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def chunk_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of the chunks; every chunk but a text's first begins with its space.

    A space next to other white space isn't a cut. Characters in whose range Unicode has
    further white space count as such; that only makes chunks longer.
    """
    data = texts.data
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 0) & (at < len(data) - 1)]
    plain = np.ones(256, bool)
    plain[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
    starts_plain = plain.copy()
    starts_plain[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    three = np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])
    at = at[plain[data[at - 1]] & starts_plain[data[at + 1]] & (data[np.maximum(at - 2, 0)] != 0xC2)
            & ~three[data[np.maximum(at - 3, 0)]]]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.bounds] = True
    at = at[~edge[at] & ~edge[at + 1]]
    full = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    starts = np.sort(np.concatenate([full, at]))
    ends = np.append(starts[1:], len(data))
    return starts, ends, np.searchsorted(texts.bounds, starts, "right") - 1


class ChunkTable:
    """Ids of the chunks seen so far, in arrays that grow; a full table is emptied."""

    def __init__(self, encoder: ChunkEncoder, entries: int = CACHE_ENTRIES):
        self.encoder, self.entries = encoder, entries
        self.tab = encoder.ids("\t")[0]
        self._clear()

    def _clear(self) -> None:
        self.row: dict[int, int] = {}
        self.lengths, self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def lookup(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Row and text number of every chunk of the texts."""
        starts, ends, number = chunk_spans(texts)
        return self.rows(texts, starts, ends, span_hashes(texts.running_hash(), starts, ends)), number

    def rows(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Rows of the given chunks; chunks not met before are encoded."""
        hashes, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.row) + len(hashes) > self.entries:
            self._clear()
        rows = np.fromiter(map(self.row.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(rows < 0)
        if len(new):
            raw = texts.data.tobytes()
            chunks = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            rows[new] = np.arange(len(self.lengths), len(self.lengths) + len(new))
            self._add(chunks)
            self.row.update(zip(hashes[new].tolist(), rows[new].tolist()))
        return rows[back]

    def _add(self, chunks: list[str]) -> None:
        """Encode plain chunks in one call, a tab between two, and the others one by one."""
        plain = [self._plain(c) for c in chunks]
        ids = np.array(self.encoder.ids("\t".join([c for c, p in zip(chunks, plain) if p])), np.uint32)
        cuts = np.flatnonzero(ids == self.tab)
        lengths = np.zeros(len(chunks), np.int64)
        if any(plain):
            lengths[np.flatnonzero(plain)] = np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        ids = np.delete(ids, cuts)
        starts = np.cumsum(lengths) - lengths
        rest = [(i, self.encoder.ids(chunks[i])) for i, p in enumerate(plain) if not p]
        if rest:
            more = np.cumsum([0, *(len(x) for _, x in rest)])
            for k, (i, x) in enumerate(rest):
                starts[i], lengths[i] = len(ids) + more[k], len(x)
            ids = np.concatenate([ids, np.array([t for _, x in rest for t in x], np.uint32)])
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    @staticmethod
    def _plain(chunk: str) -> bool:
        core = chunk[1:] if chunk[0] == " " else chunk
        return core != "" and "\t" not in core and not core[0].isspace() and not core[-1].isspace()

    def special_texts(self, texts: Texts) -> dict[int, list[int]]:
        """Ids of the texts that contain a special token's string, by text number."""
        found, raw = {}, texts.data.tobytes() if len(texts.data) else b""
        for s in map(str.encode, self.encoder.special):
            at = raw.find(s)
            while at >= 0:
                i = int(np.searchsorted(texts.bounds, at, "right")) - 1
                text = raw[texts.bounds[i]:texts.bounds[i + 1]].decode()
                found[i] = self.encoder.library.encode(text, add_special_tokens=False).ids
                at = raw.find(s, max(at + 1, int(texts.bounds[i + 1]) - len(s) + 1))
        return found

    def encode(self, texts: Texts) -> list[np.ndarray]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        rows, number = self.lookup(texts)
        lengths = self.lengths[rows]
        before = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        flat = self.ids[np.repeat(self.starts[rows] - before, lengths) + np.arange(total)].astype("<u4")
        counts = np.bincount(number, lengths, len(texts)).astype(np.int64)
        out = np.split(flat, np.cumsum(counts)[:-1])
        for i, ids in self.special_texts(texts).items():
            out[i] = np.array(ids, "<u4")
        return out
