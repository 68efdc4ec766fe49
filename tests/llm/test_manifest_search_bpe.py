"""The manifest, the ranked search and the byte-level tokens against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from samples import documents, words

from ledgerlens.llm import byte_bpe, jobs, lexical_search, merkle
from ledgerlens.sources.tables import read_table


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --------------------------------------------------------------------------- manifest

def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree and every leaf's siblings (before, after) on the way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = k // 3 * 3
            proofs[leaf].append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + 3])))
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        at = [k // 3 for k in at]
    return nodes[0], proofs


def expected_manifest(rows: list[dict]) -> list[tuple]:
    def leaf(row, text):
        values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees[name] = tree([leaf(r, r["text"]) for r in groups[name]])
    root, upper = tree([trees[n][0] for n in names])
    out = []
    for k, name in enumerate(names):
        subroot, proofs = trees[name]
        for row, proof in zip(groups[name], proofs):
            text = row["text"]
            if row["doc_id"] is not None and text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf(row, text)
            for before, after in proof + upper[k]:
                node = sha(before, node, after)
            siblings = sha(*(a + b for a, b in proof + upper[k]))
            out.append((row["doc_id"], leaf(row, row["text"]), subroot, root, siblings, node, node == root))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_manifest_equals_plain_trees(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    rows = [r.asDict() for r in read_table(spark, path, "documents").collect()]
    found = [tuple(r) for r in jobs.dataset_manifest(spark, path).collect()]
    assert Counter(found) == Counter(expected_manifest(rows))


@pytest.mark.parametrize("sizes", [[1], [3], [4], [82, 1, 2], [244, 81]])
def test_proofs_lead_to_the_root_for_trees_of_any_height(spark, sizes):
    rows = [(f"g{g}" if g else None, k, sha(f"{g}.{k}")) for g, n in enumerate(sizes) for k in range(n)]
    records = spark.createDataFrame(rows, "tree string, position long, node string").repartition(5)
    found = merkle.manifest(records, "tree", "position", "node").select(
        "position", "leaf", "subroot", "root",
        merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    subroots = [tree([r[2] for r in rows if r[0] == (f"g{g}" if g else None)])[0] for g in range(len(sizes))]
    assert len(found) == len(rows) and {r.root for r in found} == {r.folded for r in found} == {tree(subroots)[0]}
    assert {r.subroot for r in found} == set(subroots)


def test_manifest_of_an_empty_table_is_empty(spark):
    assert merkle.manifest(spark.createDataFrame([], "g string, k long, leaf string"), "g", "k").count() == 0


# --------------------------------------------------------------------------- search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_ranks(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    terms = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    terms = [(d, c, sum(c.values())) for d, c in terms if c]
    n, length = len(terms), sum(k for _, _, k in terms)
    holding = Counter(t for _, c, _ in terms for t in c)
    wanted: dict = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item_id, query in wanted.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in query}
        scored = []
        for doc_id, counts, size in terms:
            m = 10 + 90 * size * n // length
            score = sum(weights[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in query if counts[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item_id, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scored)[:top])]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_plain_scoring(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    docs = [tuple(r) for r in read_table(spark, path, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, path, "benchmark").select("item_id", "text").collect()]
    found = [tuple(r) for r in jobs.ranked_documents(spark, path).collect()]
    assert Counter(found) == Counter(expected_ranks(docs, items))


def test_search_in_blocks_with_ties_nulls_and_odd_words(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(k, words(rng, rng.randint(1, 60))) for k in range(150)]
    docs += [(k + 500, t) for k, t in docs[:40]]  # equal scores
    docs += [(700, None), (701, ""), (702, " \t\x7f--"), (None, docs[3][1]), (703, "Ünïted ÄB äb 文字 x_y" * 50), (703, "文字")]
    items = [(k, words(rng, 12)) for k in range(30)] + [(3, "ka KA文字"), (None, "x äb"), (40, None), (41, "--"), (42, "文字 Y")]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(lexical_search, "SCORES", 400)
    found = lexical_search.search(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected_ranks(docs, items, 7))


def test_search_without_documents_or_items(spark):
    docs, none = documents(spark, [(1, "ka lo")]), documents(spark, [])
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0


# --------------------------------------------------------------------------- tokens

@pytest.fixture(scope="module")
def plain_tokenizer():
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_of_odd_texts_with_offsets_and_back(spark, plain_tokenizer):
    rng = random.Random(2)
    odd = ["", None, " ", "\n\n  x", "a  b\tc  d", "I'll we've DON'T", "<|endoftext|> x", "👩‍👩‍👧 \U0001F9FF𓀀 x", "é\u0085  y",
           "12 345١ ½", "x" * 5000, " " * 3000 + "x", "漢字 かな" * 900, words(rng, 30_000), "a\x00\x1cb \x1c c"]
    rows = [(k, t) for k, t in enumerate(odd)] + [(3, odd[3]), (None, "ka lo")]
    tokens = byte_bpe.encode(documents(spark, rows))
    expected = []
    for doc_id, text in rows:
        ids = plain_tokenizer.encode_ordinary(text or "")
        bytes_before, starts = 0, []
        characters = [k for k, c in enumerate(text or "") for _ in c.encode()]
        for t in ids:
            starts.append(characters[bytes_before])
            bytes_before += len(plain_tokenizer.decode_single_token_bytes(t))
        expected.append((doc_id, b"".join(t.to_bytes(4, "little") for t in ids), tuple(starts)))
    assert Counter((r.doc_id, bytes(r.ids), tuple(r.starts)) for r in tokens.collect()) == Counter(expected)
    back = Counter((r.doc_id, r.text) for r in byte_bpe.decode(tokens).collect())
    assert back == Counter((doc_id, text or "") for doc_id, text in rows)


def test_every_character_splits_as_the_pattern_of_the_rank_file_says(plain_tokenizer):
    encoder = byte_bpe.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for c in map(chr, [*range(0xD800), *range(0xE000, 0x33480), *range(0xE0000, 0xE0200)]):
        text = f"a{c}a1{c}1 {c} {c}{c}!{c}"
        assert encoder.ids(text) == plain_tokenizer.encode_ordinary(text), hex(ord(c))


def test_decoding_of_series_cut_inside_a_character(spark, plain_tokenizer):
    ids = plain_tokenizer.encode_ordinary("x 𓀀")
    assert len(ids) > 3
    series = [ids[:-1], ids[-1:], [*ids, 50256, 4_000_000_000], []]
    rows = [(k, bytearray(b"".join(t.to_bytes(4, "little") for t in s))) for k, s in enumerate(series)] + [(9, None)]
    found = {r.text_id: r.text for r in byte_bpe.decode(
        spark.createDataFrame(rows, "text_id long, ids binary"), keep=("text_id",)).collect()}
    assert found[0].startswith("x ") and found[0].endswith("�") and set(found[1]) == {"�"}
    assert found[2] == "x 𓀀" and found[3] == found[9] == ""


def test_byte_token_job_gives_digests_of_whole_texts(spark, odd, plain_tokenizer):
    docs = read_table(spark, odd, "documents").select("doc_id", "text").collect()
    expected = []
    for r in docs:
        ids = plain_tokenizer.encode_ordinary(r.text or "")
        expected.append((r.doc_id, len(ids), hashlib.sha256(b"".join(t.to_bytes(4, "little") for t in ids)).hexdigest(),
                         sha(r.text or "")))
    assert Counter(tuple(r) for r in jobs.byte_tokens(spark, odd).collect()) == Counter(expected)
