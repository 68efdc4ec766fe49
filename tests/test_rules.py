"""Hand-computed cases for the boundaries of the jobs, on small rows built here.

All ids, names, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from ledgerlens.functions.columns import parse_amount_guess
from ledgerlens.functions.similarity import jaro_winkler
from ledgerlens.operators import duplicates, ledger, masterdata, purchasing, quality, subledger
from ledgerlens.operators.core import reconcile

D = Decimal
LINE_COLS = ("company fiscal_year doc_id line account account_type side local_amount doc_amount partner_id "
             "cost_centre profit_centre clearing_doc clearing_date assignment item_text baseline_date term_days_1 "
             "term_days_2 term_days_3 invoice_ref payment_block net_flag po_id po_line").split()
LINE_SCHEMA = ("company string, fiscal_year int, doc_id string, line int, account string, account_type string, "
               "side string, local_amount decimal(19,4), doc_amount decimal(19,4), partner_id string, "
               "cost_centre string, profit_centre string, clearing_doc string, clearing_date date, assignment string, "
               "item_text string, baseline_date date, term_days_1 int, term_days_2 int, term_days_3 int, "
               "invoice_ref string, payment_block string, net_flag boolean, po_id string, po_line int")
HEADER_SCHEMA = ("company string, fiscal_year int, doc_id string, period int, doc_type string, doc_date date, "
                 "posting_date date, entry_date date, entry_time string, user_id string, tcode string, status string, "
                 "origin string, batch string, header_text string, currency string, reference string, "
                 "reversal_of string")


def line(doc, ln, account, atype, side, amount, **kw):
    base = dict(company="1000", fiscal_year=2024, doc_id=doc, line=ln, account=account, account_type=atype,
                side=side, local_amount=D(str(amount)), doc_amount=D(str(amount)), partner_id=None,
                cost_centre=None, profit_centre=None, clearing_doc="", clearing_date=None, assignment="",
                item_text="", baseline_date=None, term_days_1=0, term_days_2=0, term_days_3=0, invoice_ref=None,
                payment_block="", net_flag=False, po_id=None, po_line=None)
    base.update(kw)
    return tuple(base[c] for c in LINE_COLS)


def header(doc, doc_type="SA", posting=dt.date(2024, 1, 15), **kw):
    base = dict(company="1000", fiscal_year=2024, doc_id=doc, period=posting.month, doc_type=doc_type,
                doc_date=posting, posting_date=posting, entry_date=posting, entry_time="120000", user_id="U0001",
                tcode="FB01", status="", origin="BKPF", batch=None, header_text=None, currency="EUR",
                reference=None, reversal_of=None)
    base.update(kw)
    cols = [c.split()[0] for c in HEADER_SCHEMA.split(", ")]
    return tuple(base[c] for c in cols)


@pytest.fixture
def frames(spark):
    def make(lines, headers):
        return spark.createDataFrame(lines, LINE_SCHEMA), spark.createDataFrame(headers, HEADER_SCHEMA)
    return make


def test_parse_amount_guess_examples(spark):
    texts = ["1.234,56-", "1,234.56", "1.234.567", "12,5", "12.50", "1E-5", "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_amount_guess("t").alias("v")).collect()]
    assert got == [D("-1234.5600"), D("1234.5600"), D("1234567.0000"), D("125.0000"), D("12.5000"),
                   D("0.0000"), None, None]


def test_due_date_and_ageing_months(spark, frames):
    lines, headers = frames(
        [line("1", 1, "0000140000", "D", "S", 100, partner_id="2", baseline_date=dt.date(2024, 1, 10),
              term_days_1=10, term_days_2=30, clearing_doc="9", clearing_date=dt.date(2024, 3, 31)),
         line("1", 2, "0000800000", "S", "H", 100)],
        [header("1", "DR", dt.date(2024, 1, 15))])
    t = subledger.payment_timeliness(lines, headers).collect()
    assert t[0].due_date == dt.date(2024, 2, 9)
    snaps = subledger.ageing_snapshots(lines, headers).orderBy("snapshot_date").collect()
    assert [r.snapshot_date for r in snaps] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    assert [r.band_due for r in snaps] == [6, 8]


def test_item_never_open_at_month_end_appears_once(spark, frames):
    lines, headers = frames(
        [line("1", 1, "0000140000", "D", "S", 5, partner_id="2", clearing_doc="9", clearing_date=dt.date(2024, 1, 20)),
         line("1", 2, "0000800000", "S", "H", 5)],
        [header("1", "DR", dt.date(2024, 1, 15))])
    snaps = subledger.ageing_snapshots(lines, headers).collect()
    assert len(snaps) == 1 and snaps[0].snapshot_date is None and snaps[0].band_due is None


def test_posting_pattern_orders_by_amount(spark, frames):
    lines, _ = frames([line("1", 1, "A1", "S", "S", 100), line("1", 2, "A2", "K", "S", 30),
                       line("1", 3, "A3", "K", "S", 80), line("1", 4, "A4", "S", "H", 210)], [])
    rows = {r.side: r for r in ledger.posting_patterns(lines).collect()}
    assert rows["S"].account_types == ["K", "S"]
    assert rows["S"].accounts == ["A1", "A3", "A2"]
    assert rows["S"].amount == D("210.0000") and rows["S"].partners == []


def test_duplicate_invoices_differing_only_in_date_hit_test_3(spark, frames):
    partners = spark.createDataFrame([("1000000009", "Example Supplies Ltd")], "partner_id string, name string")
    lines, headers = frames(
        [line("A", 1, "0000160000", "K", "H", 50, partner_id="1000000009"), line("A", 2, "0000400000", "S", "S", 50),
         line("B", 1, "0000160000", "K", "H", 50, partner_id="1000000009"), line("B", 2, "0000400000", "S", "S", 50),
         line("B", 1, "0000160000", "K", "H", 50, partner_id="1000000009")],
        [header("A", "KR", dt.date(2024, 1, 15), reference="inv-1"),
         header("B", "KR", dt.date(2024, 2, 15), reference="INV-1 ")])
    out = {r.doc_id: (r.test, r.matches) for r in duplicates.duplicate_invoices(lines, headers, partners).collect()}
    assert out == {"A": (3, 1), "B": (3, 1)}


def test_jaro_winkler_reference_values():
    assert jaro_winkler("MARTHA", "MARHTA") == pytest.approx(0.9611, abs=1e-4)
    assert jaro_winkler("DIXON", "DICKSONX") == pytest.approx(0.8133, abs=1e-4)
    assert jaro_winkler("SAME", "SAME") == 1.0


def test_backdated_bands_and_period_end(spark, frames):
    _, headers = frames([], [header("1", posting=dt.date(2024, 1, 10), entry_date=dt.date(2024, 2, 11)),
                             header("2", posting=dt.date(2024, 1, 24), entry_date=dt.date(2024, 1, 25)),
                             header("3", posting=dt.date(2024, 1, 1), entry_date=dt.date(2025, 1, 2))])
    got = {r.doc_id: (r.days_late, r.band, r.period_end_backdating)
           for r in ledger.backdated_journals(headers).collect()}
    assert got == {"1": (32, "1-32", False), "2": (1, "1-32", True), "3": (367, ">360", True)}


def test_reconcile_tolerance_is_exclusive(spark):
    left = spark.createDataFrame([("k1", D("10.00")), ("k2", D("10.01"))], "k string, a decimal(19,4)")
    right = spark.createDataFrame([("k1", D("0")), ("k2", D("0"))], "k string, b decimal(19,4)")
    got = {r.k: r.discrepancy for r in reconcile(left, right, ["k"], ["a"], ["b"], 10.0).collect()}
    assert got == {"k1": False, "k2": True}


def test_duplicate_pos_window_is_inclusive_at_30_days(spark):
    schema = "po_id string, po_line int, supplier_id string, material string, quantity decimal(13,3), po_date date, deleted boolean"
    rows = [("P1", 10, "S1", "M1", D("1"), dt.date(2024, 1, 1), False),
            ("P2", 10, "S1", "M1", D("1"), dt.date(2024, 1, 31), False),
            ("P3", 10, "S1", "M1", D("2"), dt.date(2024, 3, 2), False)]
    out = purchasing.duplicate_pos(spark.createDataFrame(rows, schema)).collect()
    assert [(r.po_id_a, r.po_id_b, r.days_apart, r.same_quantity) for r in out] == [("P1", "P2", 30, True)]


def test_bank_flip_flop_only_when_value_returns(spark):
    schema = ("object_class string, object_id string, change_id string, changed_at timestamp_ntz, user_id string, "
              "tcode string, table_name string, row_key string, field string, action string, old_value string, "
              "new_value string")

    def ch(obj, cid, day, old, new):
        return ("KRED", obj, cid, dt.datetime(2024, 1, day), "U0001", "FK02", "LFBK", "r", "BANKN", "U", old, new)

    rows = [ch("S1", "1", 1, "A", "B"), ch("S1", "2", 5, "B", "A"),
            ch("S2", "3", 1, "A", "B"), ch("S2", "4", 5, "B", "C")]
    out = masterdata.bank_flip_flops(spark.createDataFrame(rows, schema)).collect()
    assert [(r.object_id, r.change_i, r.change_j, r.value, r.gap_days, r.between) for r in out] == [
        ("S1", "1", "2", "A", 4, 0)]


def test_dedupe_by_key_keeps_first_row_nulls_first(spark):
    df = spark.createDataFrame([("k", None, "b"), ("k", "a", "a"), ("k", None, "a"), ("j", "x", None)],
                               "key string, c1 string, c2 string")
    got = {r.key: (r.c1, r.c2, r.key_rows) for r in quality.dedupe_by_key(df, ["key"]).collect()}
    assert got == {"k": (None, "a", 3), "j": ("x", None, 1)}


def test_repair_fields_is_idempotent(spark, frames):
    lines, _ = frames([line("1", 1, "A", "S", "S", 1, partner_id=" p1 ", clearing_doc="  ",
                            clearing_date=dt.date(1900, 1, 1), item_text=" Keep Me ")], [])
    once = quality.repair_fields(lines)
    twice = quality.repair_fields(once)
    assert once.collect() == twice.collect()
    r = once.first()
    assert (r.partner_id, r.clearing_doc, r.clearing_date, r.item_text) == ("P1", None, None, " Keep Me ")


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from ledgerlens.sources.tables import read_table

    lines = read_table(spark, sf01, "doc_lines")
    headers = read_table(spark, sf01, "doc_headers")
    a = ledger.journal_risk_flags(lines, headers)
    b = ledger.journal_risk_flags(lines.repartition(3), headers.repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())


def test_documents_balance_in_journal_lines(spark, sf01):
    from ledgerlens.sources.tables import Extract

    x = Extract(spark, sf01)
    jl = ledger.journal_lines(x.doc_lines, x.doc_headers, x.companies, x.currencies, x.fx_rates)
    unbalanced = jl.groupBy("company", "fiscal_year", "doc_id").agg(F.sum("signed_local").alias("s")) \
        .filter(F.col("s") != 0).count()
    assert unbalanced == 0


def test_running_balance_ends_at_trial_balance_closing(spark, sf01):
    from ledgerlens.sources.tables import read_table

    totals = read_table(spark, sf01, "ledger_totals")
    rb = ledger.running_balances(totals).filter(F.col("period") == 16)
    tb = ledger.trial_balance(totals)
    bad = rb.join(tb, ["company", "account", "fiscal_year"]).filter(F.col("balance") != F.col("closing")).count()
    assert bad == 0


