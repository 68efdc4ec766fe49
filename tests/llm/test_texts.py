"""Token counts, packing, quality scores and rules, and the language model on small texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from samples import documents, words

from ledgerlens.llm import language_model, packing, quality_classifier, quality_rules, spans, token_counts, tokenizer

# Pieces that tokenizers and white-space rules treat in special ways.
PIECES = [" ", "  ", "\n", "\t", "a", "b", "'s", "'", "’", "é", "1", "²", "<|endoftext|>", "\x1c", "\x85", "\xa0", "-", "漢",
          "😀", "Z", "_", "　", " ", "à"]


def _odd_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer.default_path())


def test_words_lines_and_hashes():
    texts = ["Ab c", None, "", " a\nb\n", "ab", "\n\n", "x", "", "c"]
    t = spans.Texts.of(pa.array(texts))
    starts, ends, number = t.words()
    assert [(int(n), bytes(t.data[a:b])) for a, b, n in zip(starts, ends, number)] == [
        (i, w) for i, x in enumerate(texts) for w in re.findall(rb"[^\x20\x09-\x0D]+", (x or "").encode())]
    hashes = spans.span_hashes(t.running_hash(fold_case=True), starts, ends)
    assert hashes[0] == hashes[4] and hashes[1] == hashes[-1] and len(set(hashes.tolist())) == 5
    starts, ends, number = t.lines()
    assert [(int(n), bytes(t.data[a:b])) for a, b, n in zip(starts, ends, number)] == [
        (i, x) for i, t in enumerate(texts) for x in (t or "").encode().split(b"\n")]


def test_token_ids_and_counts_equal_the_library(spark, library):
    texts = [*_odd_texts(3000), None, "", "the cat sat on the mat " * 3000]
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    docs = documents(spark, list(enumerate(texts)))
    counts = token_counts.count_tokens(docs, frequent=20).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts} == {
        i: (len((t or "").encode()), len(expected[i])) for i, t in enumerate(texts)}
    pieces = packing.pack(docs, length=512).collect()
    found: dict[int, list] = {i: [] for i in expected}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids) // 4
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*ids, packing.END_ID] for i, ids in expected.items()}


def test_long_unbroken_runs_are_counted_whole(spark, library):
    run = "".join(random.Random(5).choices("bcdfghjklmnpqrstvwxz", k=150_000))  # made up, like encoded data in a text
    expected = len(library.encode(f"so {run}", add_special_tokens=False).ids)
    assert expected > 65_536
    assert [r.n_tokens for r in token_counts.count_tokens(documents(spark, [(1, f"so {run}")])).collect()] == [expected]


def test_packed_windows_are_full_and_gapless(spark):
    rng = random.Random(2)
    docs = documents(spark, [(i // 2, words(rng, rng.choice([0, 3, 40, 700]))) for i in range(80)])
    pieces = packing.pack(docs, length=64).cache()
    windows: dict[int, int] = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert sorted(windows) == list(range(len(windows)))
    assert all(n == 64 for k, n in windows.items() if k < len(windows) - 1)
    whole = packing.sequences(pieces).collect()
    assert {r.sequence_id: len(r.ids) // 4 for r in whole} == windows
    assert sum(len(r.document_offsets) for r in whole) == 80
    assert packing.pack(documents(spark, [])).count() == token_counts.count_tokens(documents(spark, [])).count() == 0


def _counts(text: str | None) -> tuple:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {k + j for k, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for j in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_text_measures_equal_counting(spark):
    rng = random.Random(5)
    texts = [*_odd_texts(300), None, "", "a b", "x y z x y z", "a a a a", "#1 | é\n\n#1 | é"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(0, 12))) + rng.choice(["", "\nq", "\nq\nq\r\nq"]) for _ in range(300)]
    rows = quality_rules.apply_rules(documents(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: _counts(t) for i, t in enumerate(texts)}


def test_rules_name_what_is_out_of_range(spark):
    good = "the cat and a dog sat in the sun for hours " * 1 + words(random.Random(1), 60)
    rows = [(1, good), (2, "spam " * 100), (3, None), (4, good.replace(" ", "## "))]
    found = {r.doc_id: (r.kept, r.broken) for r in quality_rules.apply_rules(documents(spark, rows)).collect()}
    assert found[1] == (True, []) and "repeat_word_ratio" in found[2][1] and "n_words" in found[3][1]
    assert "symbol_ratio" in found[4][1]
    no_rules = quality_rules.apply_rules(documents(spark, rows), rules=[])
    assert no_rules.where("kept").count() == 4


def test_rules_need_no_python_worker(spark):
    plan = quality_rules.apply_rules(documents(spark, [(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_classifier_tells_junk_from_prose_it_has_not_seen(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, rng.randint(30, 200)) if i % 3 else " ".join([words(rng, 1)] * rng.randint(20, 90)))
            for i in range(300)]
    docs = documents(spark, [*rows, (900, None), (901, "")])
    stats = quality_classifier.with_statistics(docs.select("doc_id", "text"), "stats", keep_text=False)
    labelled = stats.where("doc_id < 200").withColumn("label", F.when(F.col("doc_id") % 3 != 0, 1).otherwise(0))
    model = quality_classifier.fit(labelled.union(stats.limit(1).withColumn("label", F.lit(None).cast("int"))), "stats")
    scores = {r.doc_id: r.score for r in quality_classifier.score(stats, model, "stats").collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.3) == bool(i % 3) for i in range(200, 300)) >= 97
    nothing = quality_classifier.fit(labelled.limit(0), "stats")
    assert {r.score for r in quality_classifier.score(stats, nothing, "stats").collect()} == {0.5}


def _held(i: int) -> bool:
    return zlib.crc32(str(i).encode()) % 10 == 0


def test_language_model_base_and_gain(spark):
    rng = random.Random(9)
    speech = {0: ["the", "cat", "of", "sat"], 1: ["der", "hund", "und", "lief"]}
    texts = [" ".join(rng.choices(speech[i % 2], k=rng.randint(5, 60)) + [words(rng, 1)]) for i in range(300)]
    texts += [None, "", " \n"]
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = {r.doc_id: r for r in language_model.score_texts(documents(spark, list(enumerate(texts))), held).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t or ""), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if not _held(i) for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert found[i].base_score == pytest.approx(base, rel=1e-6) and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
    unseen = [i for i in tokens if _held(i)]
    assert sum(found[i].score for i in unseen) > sum(found[i].base_score for i in unseen)
    assert language_model.score_texts(documents(spark, []), held).count() == 0


def test_order_of_long_words_changes_the_score(spark):
    texts = ["quick foxes admire sleeping hounds", "sleeping hounds ignore quick foxes"] * 20
    texts += ["quick foxes ignore sleeping hounds", "foxes quick ignore hounds sleeping"]
    found = {r.doc_id: r.score for r in language_model.score_texts(
        documents(spark, list(enumerate(texts))), F.col("doc_id") >= 40).collect()}
    assert found[40] > found[41] + 1


def test_restaurants_grow_with_the_corpus():
    sizes = [language_model.restaurants(n) for n in (0, 10**9, 10**11, 10**14)]
    assert sizes == sorted(set(sizes)) and all(n & (n - 1) == 0 for n in sizes)


def test_predictive_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    contexts = 8
    pairs = np.unique(rng.integers(0, 40, 200) * contexts + rng.integers(0, 3, 200))
    seen = rng.integers(1, 50, len(pairs))
    model = language_model.Restaurants(0, pairs, seen, contexts)
    tables, above, top = next(model.sweep([]))
    totals = {
        "customers": np.bincount(model.context, seen, contexts),
        "tables": np.bincount(model.context, tables, contexts), "top": top.sum(), "d": 0.6, "d0": 0.5,
        "base": 0.1 / model.n_words, "unseen": 0.9}
    every = np.arange(model.n_words) * contexts + 1  # each known word in context 1
    asked = np.setdiff1d(every, pairs)
    both = np.sort(np.concatenate([pairs, asked]))
    full = language_model.Restaurants(0, both, np.where(np.isin(both, pairs), np.interp(both, pairs, seen), 0).astype(int), contexts)
    p = full.predict(totals, *next(full.sweep([])))[full.context == 1]
    new = (language_model.STRENGTH + 0.6 * totals["tables"][1]) / (language_model.STRENGTH + totals["customers"][1])
    root = (language_model.STRENGTH + 0.5 * top.sum()) * 0.9 / (language_model.STRENGTH + totals["tables"].sum())
    assert p.sum() + new * root == pytest.approx(1)


def test_seating_keeps_between_one_table_and_one_for_each_customer():
    customers = np.array([0, 1, 2, 5, 40, 100_000])
    tables = language_model.seat(customers, np.full(6, 3.0), 0.5, np.random.default_rng(3))
    assert tables[0] == 0 and tables[1] == 1 and (tables[2:] >= 1).all() and (tables <= customers).all()
