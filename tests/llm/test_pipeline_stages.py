"""Pipeline stages on rows whose ids repeat, with the same text or with another."""

from __future__ import annotations

import random

import corpus_pipeline
from samples import documents, words


def test_repeated_ids_lose_no_text(spark, tmp_path):
    rng = random.Random(4)
    a, b, c = (words(rng, 80) for _ in range(3))
    rows = [(3, a), (5, a), (5, b), (9, b + " ka"), (7, c), (7, c), (None, c + " lo"), (8, None), (8, None), (11, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "").select("text").collect()
    texts = [r.text for r in kept]
    assert sum(t == a for t in texts if t) == 1
    assert sum(t.startswith(b) for t in texts if t) == 1
    assert sum(t.startswith(c) for t in texts if t) == 1
    assert sorted(t or "-" for t in texts if not t) == ["-", "-"] and len(texts) == 5


def test_a_leak_takes_only_the_text_that_holds_it(spark, tmp_path):
    rng = random.Random(6)
    item, clean = words(rng, 40), words(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, clean), (1, f"{clean} {item}"), (2, None), (None, item)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, rows), str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, clean), (2, "")]
