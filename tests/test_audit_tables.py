"""Tables that the audit runs store once and read in every stage."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import core, purchasing, quality, subledger


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ledger_lines(spark):
    """300 documents of four lines, each line twice."""
    return spark.range(2400).selectExpr(
        "'1000' company", "2024 fiscal_year", "cast(id % 300 as string) doc_id", "cast(id div 300 % 4 as int) line",
        "if(id div 300 % 2 = 0, 'S', 'H') side", "cast(id * 7 % 1200 % 5 as string) account",
        "substr('KDSK', cast(id % 1200 * 3 % 4 + 1 as int), 1) account_type", "if(id % 3 = 0, null, cast(id % 1200 % 7 as string)) partner_id",
        "cast(id % 1200 % 4 as decimal(19,4)) local_amount", "id % 1200 % 11 = 0 net_flag", "'' clearing_doc",
        "cast(null as date) clearing_date", "cast(null as string) po_id")


def test_stored_lines_and_headers_are_not_shuffled_again(spark, tmp_path):
    heads = spark.range(300).selectExpr("'1000' company", "2024 fiscal_year", "cast(id as string) doc_id", "'' status", "'KR' doc_type",
                                        "date'2024-05-01' posting_date")
    lines, headers = (core.write_unique(df, str(tmp_path / name), key, core.DOC_KEY, 5)
                      for name, df, key in (("lines", ledger_lines(spark), core.LINE_KEY), ("headers", heads, core.DOC_KEY)))
    assert (lines.count(), headers.count()) == (1200, 300)
    items = subledger.subledger_items(lines.hint("merge"), headers)
    assert "SortMergeJoin" in executed(items) and "Exchange" not in executed(items)


def test_the_first_row_of_a_key_is_stored_with_the_number_of_rows(spark, tmp_path):
    rows = spark.createDataFrame([("A", 1, "y"), ("A", 1, None), ("A", 2, "x"), (None, 1, "b"), (None, 1, "a")], "d string, l int, t string")
    for _ in range(2):
        out = core.write_unique(rows, str(tmp_path / "t"), ["d", "l"], ["d"], 3, ["t"], "n")
        assert {tuple(r) for r in out.collect()} == {("A", 1, None, 2), ("A", 2, "x", 1), (None, 1, "a", 2)}


def test_stored_history_is_added_up_without_a_shuffle(spark, tmp_path):
    events = spark.range(600).selectExpr(
        "cast(id % 300 as string) doc_id", "1 doc_line", "cast(id % 300 % 40 as string) po_id", "1 po_line", "cast(id % 3 + 1 as string) event_type",
        "'S' side", "date'2024-05-01' posting_date", "cast(1 as decimal(15,3)) quantity", "cast(id % 300 as decimal(19,4)) amount")
    history = core.write_unique(events, str(tmp_path / "h"), purchasing.EVENT_KEY, purchasing.PO_KEY, 5)
    totals = purchasing.history_totals(history)
    assert "Exchange" not in executed(totals)
    raw = purchasing.history_totals(events)
    assert totals.exceptAll(raw).isEmpty() and totals.count() == raw.count() == 40


def test_document_firsts_equal_the_firsts_of_its_lines(spark):
    lines = core.unique_lines(ledger_lines(spark)).withColumn("f", F.lit(True))
    one = subledger.document_firsts(lines, "f")
    each = subledger.with_side_firsts(lines).select(*one.columns).distinct()
    assert one.exceptAll(each).isEmpty() and each.exceptAll(one).isEmpty()
    assert one.count() == 300 and "Window" not in executed(one)


def test_load_checks_shuffle_digests_and_tell_nulls_apart(spark):
    rows = spark.createDataFrame([("A", 1, "x", None), ("A", 1, None, "x"), ("A", 1, None, "x"), ("B", 1, "x", "x")],
                                 "k string, line int, a string, b string").withColumn("day", F.to_date(F.lit("2024-01-01")))
    loaded = quality.load_completeness({"t": rows}, {"t": "day"})
    assert loaded.select("row_count", "distinct_rows", "repeated_rows").first() == (4, 3, 1)
    again = quality.key_violations({"t": rows}, {"t": ("k", "line")})
    assert [(r["rows"], r["distinct_rows"]) for r in again.collect()] == [(3, 2)]
    shuffles = [l for df in (loaded, again) for l in executed(df).splitlines() if "Exchange hashpartitioning" in l]
    assert shuffles and not any("a#" in l or "b#" in l for l in shuffles)
