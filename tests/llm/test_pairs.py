"""Near duplicates, repeated strings, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from samples import CLASHING, documents, words

from ledgerlens.llm import components, decontaminate, line_dedup, near_dedup, suffix_dedup, suffix_order


def _shingles(text: str | None, width: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(found) < width:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[k:k + width]) for k in range(len(found) - width + 1))


def _groups(rows: list[tuple], width: int, threshold: float) -> dict:
    """Smallest id reachable, from all pairs."""
    sets, root = {i: _shingles(t, width) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


def _near_copies(seed: int, n: int = 60) -> list[tuple]:
    """Made-up texts: some originals, and copies of them with a few words changed, chained."""
    rng, out = random.Random(seed), []
    for i in range(n):
        if i < 12 or rng.random() < 0.2:
            text = words(rng, rng.choice([1, 2, 5, 80, 120, 400]))
        else:
            text = rng.choice(out)[1].split(" ")
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = words(rng, 1)
            text = " ".join(text)
        out.append((i * 7 % n, text))
    return out


@pytest.mark.parametrize("width, threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicates_equal_all_pairs(spark, width, threshold):
    rows = _near_copies(width) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO")]
    found = near_dedup.near_duplicates(documents(spark, rows), width, threshold).collect()
    expected = _groups(rows, width, threshold)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.n_shingles == len(_shingles(dict(rows)[r.doc_id], width)) for r in found)
    assert {r.doc_id for r in found if r.kept} == set(expected.values())


def test_near_duplicates_in_blocks_lose_no_link(spark, monkeypatch):
    rows = _near_copies(9)
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 500)  # splits every larger neighbourhood
    found = near_dedup.near_duplicates(documents(spark, rows), 3, 0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == _groups(rows, 3, 0.85)


def test_near_duplicates_with_null_ids_and_empty_table(spark):
    text = words(random.Random(1), 30)
    found = near_dedup.near_duplicates(documents(spark, [(None, text), (4, text), (4, text), (2, text)])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (2, 2, True), (4, 2, False), (4, 2, False)]
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_joint_similarity_is_close_to_the_sets(spark):
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    one, other = np.unique(pool[:2000]), np.unique(pool[500:3000])
    sketches = near_dedup.registers([one, other], 1000)
    estimate = near_dedup.joint_similarity(sketches[0], len(one), sketches[1:], np.array([len(other)]))[0]
    assert abs(estimate - 1500 / 3000) < 0.06


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(70)] + [(200, 201), (201, 201), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).distinct().collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(1, 71)} | {201: 200}


def test_repeated_windows_equal_counting():
    rng = np.random.default_rng(0)
    for _ in range(300):
        data = rng.integers(0, rng.integers(1, 4) + 1, rng.integers(0, 60)).astype(np.uint8)
        length = int(rng.integers(1, 12))
        starts = np.arange(max(len(data) - length + 1, 0))
        counts = Counter(data[i:i + length].tobytes() for i in starts)
        assert suffix_order.repeated_windows(data, starts, length).tolist() == [
            counts[data[i:i + length].tobytes()] > 1 for i in starts]


def _without_repeats(rows: list[tuple], length: int) -> Counter:
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = Counter()
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if counts[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("most_cuts", [2, 4096])
def test_repeated_strings_equal_counting(spark, monkeypatch, most_cuts):
    monkeypatch.setattr(suffix_dedup, "MOST_CUTS", most_cuts)
    rng = random.Random(3)
    passages = [words(rng, 60) for _ in range(4)]
    rows = [(i, " ".join(rng.choice([words(rng, 25), rng.choice(passages), rng.choice(passages)[7:250]])
                         for _ in range(rng.randint(1, 4)))) for i in range(40)]
    rows += [(50, "é" * 400), (51, None), (52, ""), (53, "x" * 199), (54, "x" * 200), (3, rows[3][1]), (None, passages[0])]
    found = suffix_dedup.remove_repeats(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == _without_repeats(rows, 200)
    assert suffix_dedup.remove_repeats(documents(spark, [])).count() == 0


def test_lines_shared_with_an_earlier_document_go(spark):
    rng = random.Random(8)
    a, b, c, own, more = (words(rng, 14) for _ in range(5))
    rows = [(1, f"{a}\n\n{b}\n{c}"), (2, f"{own}\n{a}\n\n{b}\nthe end"), (3, f"{c}\n{more}\nthe end"), (4, None), (5, ""),
            (None, a), (6, f"{b}\n{b}")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: f"{own}\nthe end", 3: f"{more}\nthe end", 4: None, 5: "", None: a, 6: ""}


def test_further_copies_of_shared_blocks_go(spark):
    rng = random.Random(13)
    a, b, c, d, own, menu = (words(rng, n) for n in (6, 6, 6, 4, 20, 2))
    rows = [(1, f"{a}\n{menu}\n{b}\n{own} one\n{c}\nmore\n{d}"), (2, f"{menu}\n{menu}\n{menu}"),
            (3, f"{menu}\n{own} three\n{a}\n{menu}\n{b}"),  # the menu line also stands before the passage
            (4, f"{c}\n{d}\n{own} four\n{c}\n{d}"),  # without the line in between, twice
            (5, f"{a}\n{menu}\n{b}\n{own} five\n\n{a}\n{menu}\n{b}")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: rows[1][1], 3: f"{menu}\n{own} three", 4: f"{own} four", 5: f"{own} five\n"}


def test_every_block_of_an_earlier_document_goes(spark):
    rng = random.Random(14)
    pool = [words(rng, rng.choice([1, 2, 3, 5, 9, 12])) for _ in range(25)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(40)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    held: set[tuple] = set()
    for i, text in rows:
        lines = text.split("\n")
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)
                if len(" ".join(lines[a:b]).split()) >= 10]
        gone = {k for a, b in runs if tuple(lines[a:b]) in held for k in range(a, b)}
        kept = iter([x for k, x in enumerate(lines) if k not in gone])
        assert all(x in kept for x in found[i].split("\n") if found[i])
        held |= {tuple(lines[a:b]) for a, b in runs}


def test_moved_blocks_go(spark):
    rng = random.Random(12)
    p, q, r = words(rng, 60), words(rng, 60), "\n".join(words(rng, 4) for _ in range(4))
    rows = [(1, f"{p}\n{q}\n{r}"), (2, q), (3, f"{q}\n\n{p}"), (4, f"{r}\nnew\n{q}\n{p}")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "", 3: "", 4: "new"}


def test_lines_in_another_order_are_not_aligned(spark):
    def blocks(places):
        return line_dedup.blocks_in_order([(k, 5, "a", p) for k, p in enumerate(places)], 10)

    assert blocks([5, 1, 2, 9, 3]) == [(1, 2), (1, 3)]
    assert blocks([4, 3, 2, 1]) == blocks([]) == []
    short = [words(random.Random(k), 5) for k in range(6)]
    rows = [(1, "\n".join(short)), (2, "\n".join(short[::-1]))]
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()} == dict(rows)


def test_other_columns_survive_line_dedup(spark):
    docs = documents(spark, [(1, words(random.Random(2), 20))] * 2, clashing=True)
    out = line_dedup.remove_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == 2 and set(CLASHING) <= set(out.columns)


def _similarity(one: list[str], two: list[str]) -> float:
    a, b = (Counter(tuple(x[k:k + 5]) for k in range(len(x) - 4)) for x in (one, two))
    return sum((a & b).values()) / sum((a | b).values())


def test_benchmark_passages_equal_all_windows(spark):
    rng = random.Random(4)
    items = [(k, words(rng, 20 + k)) for k in range(30)] + [(90, None), (91, ""), (92, "rare pair")]
    rows = []
    for i in range(60):
        passage = rng.choice(items[:30])[1].split(" ")
        for _ in range(i % 3):
            passage[rng.choice([0, 1, -1, -2, 10])] = "changed"
        rows.append((i, " ".join([words(rng, rng.randint(0, 50)), *passage, words(rng, rng.randint(0, 50))]).upper()))
    rows += [(100, None), (101, ""), (102, "a RARE pair here")]
    expected = {(102, 92)}
    for i, text in rows[:60]:
        own = text.lower().split()
        for k, item in items[:30]:
            item = item.split(" ")
            if any(_similarity(own[s:s + len(item)], item) >= 0.8 for s in range(len(own) - len(item) + 1)):
                expected.add((i, k))
    found = decontaminate.find_passages(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_documents_shorter_than_the_item_are_compared_whole(spark):
    rng = random.Random(7)
    items = [(k, words(rng, n)) for k, n in enumerate([5, 9, 15, 30, 30, 59])]
    rows, expected = [], set()
    for k, item in items:
        item = item.split(" ")
        for first in range(3):
            for less in range(1, 13):
                own = item[first:len(item) - less]
                rows.append((len(rows), " ".join(own)))
                if len(own) > 4 and _similarity(own, item) >= 0.8:
                    expected.add((rows[-1][0], k, 0, len(own) - 1, round(_similarity(own, item), 9)))
    found = decontaminate.find_passages(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert len(expected) > 20
    assert {(r.doc_id, r.item_id, r.first_word, r.last_word, round(r.similarity, 9)) for r in found.collect()} == expected


def test_passages_do_not_depend_on_the_parts_of_the_benchmark(spark, monkeypatch):
    rng = random.Random(6)
    items = spark.createDataFrame([(k, words(rng, 30)) for k in range(5)], "item_id long, text string")
    docs = documents(spark, [(r.item_id, f"so {r.text} on") for r in items.collect()])
    monkeypatch.setattr(decontaminate, "PART_BYTES", 200)
    found = decontaminate.find_passages(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in found) == [(k, k, 1, 30) for k in range(5)]
    assert decontaminate.find_passages(docs, items.limit(0)).count() == 0


def test_hamming_index_finds_every_print_in_the_radius():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 200, dtype=np.uint64)
    queries = prints[:50] ^ (np.uint64(1) << rng.integers(0, 63, 50, dtype=np.uint64))
    index = decontaminate.HammingIndex(prints, radius=20)
    near = np.bitwise_count(queries[:, None] ^ prints[None, :]) <= 20
    assert set(zip(*map(np.ndarray.tolist, index.within(queries)))) == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))
