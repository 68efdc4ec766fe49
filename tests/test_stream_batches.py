"""Each batch of a stream must be computed once, though it is written to two tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.streaming import loads


def test_a_batch_is_computed_once_for_both_tables(spark, tmp_path, monkeypatch):
    # Only document A has a header. Every computation deals the lines anew, so a second one would lose or repeat some.
    deal = F.udf(lambda _: "AB"[os.urandom(1)[0] % 2], "string").asNondeterministic()
    batch = spark.range(200).select(
        F.lit("1000").alias("company"), F.lit(2024).alias("fiscal_year"), deal("id").alias("doc_id"), F.col("id").cast("int").alias("line"),
        F.lit("1").alias("account"), F.lit("S").alias("side"), F.lit(1).alias("local_amount"), F.lit("P").alias("partner_id"))
    headers = spark.sql("select '1000' company, 2024 fiscal_year, 'A' doc_id, date'2024-01-31' posting_date, 'SA' doc_type")
    monkeypatch.setattr(loads, "run_batches", lambda _spark, _source, _schema, _key, write, *_: write(batch, 0))
    kept = loads.journal_stream_load(spark, "", batch.schema, headers, str(tmp_path), "")
    held_back = loads.read_batches(spark, f"{tmp_path}/held_back")
    assert sorted(r.line for r in kept.select("line").union(held_back.select("line")).collect()) == list(range(200))
