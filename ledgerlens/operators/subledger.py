"""Payables and receivables: items, classification, timeliness, ageing and settlement.

Items are the supplier (``K``) and customer (``D``) lines of posted documents. Document
attributes are computed with windows or aggregates over the document key, which reuse the
line table's partitioning. Month-end ageing explodes each item only over the month ends
at which it is open (``sequence`` of month ends), never over a calendar cross join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.columns import MONEY, band, code, is_blank, real_date, signed
from ledgerlens.operators.core import DOC_KEY, LINE_KEY, checked_broadcast, is_posted, unique_headers, unique_lines
from ledgerlens.operators.ledger import PERIOD_END

GRIR_ACCOUNT = "0000191100"
SNAPSHOT_START = dt.date(2022, 1, 31)
SNAPSHOT_END = PERIOD_END


# --------------------------------------------------------------------------- items

def is_open(clearing_doc: str = "clearing_doc", clearing_date: str = "clearing_date") -> Column:
    """Open when the clearing document is blank or the clearing date is missing."""
    return is_blank(clearing_doc) | real_date(clearing_date).isNull()


def posted_docs(headers: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (unique_headers(headers).filter(is_posted("status"))
            .select(*DOC_KEY, *[c for c in cols if c not in DOC_KEY]))


def item_lines(lines: DataFrame, headers: DataFrame, header_cols: Sequence[str] = ("doc_type", "posting_date"),
               types: Sequence[str] | None = ("K", "D"), accounts: Sequence[str] | None = None,
               with_doc_flags: bool = False) -> DataFrame:
    """Unique lines of posted documents, restricted to account types or accounts.

    Adds ``open``, ``signed_local`` and, with ``with_doc_flags``, the document flags
    ``has_po`` (a line of the document carries a PO) and ``several_partners`` (its K and D
    lines hold more than one partner), computed over all lines of the document.
    """
    wanted = F.lit(True)
    if types is not None:
        wanted = wanted & code("account_type").isin(list(types))
    if accounts is not None:
        wanted = wanted & F.col("account").isin(list(accounts))
    # Repeats are exact copies, so lines can be chosen before they are shuffled; the flags need whole documents.
    u = unique_lines(lines if with_doc_flags else lines.filter(wanted))
    if with_doc_flags:
        w = Window.partitionBy(*DOC_KEY)
        kd_partner = F.when(code("account_type").isin("K", "D"), F.col("partner_id"))
        u = (u.withColumn("has_po", F.max(F.col("po_id").isNotNull()).over(w))
             .withColumn("several_partners", F.size(F.collect_set(kd_partner).over(w)) > 1))
        u = u.filter(wanted)
    j = u.join(posted_docs(headers, header_cols), list(DOC_KEY), "inner")
    return (j.withColumn("open", is_open())
            .withColumn("signed_local", signed("local_amount")))


def subledger_items(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One payables and receivables item table, open and cleared, with document flags."""
    i = item_lines(lines, headers, with_doc_flags=True)
    return i.select(
        *LINE_KEY, code("account_type").alias("account_type"), "partner_id", "doc_type", "posting_date",
        F.when(F.col("open"), "open").otherwise("cleared").alias("status"),
        F.when(~F.col("open"), F.col("clearing_doc")).alias("clearing_doc"),
        F.when(~F.col("open"), real_date("clearing_date")).alias("clearing_date"),
        "signed_local", "has_po", "several_partners")


# --------------------------------------------------------------------------- classification

def _bank_accounts(chart: DataFrame) -> DataFrame:
    return checked_broadcast(chart.select("company", "account",
                                          F.coalesce(F.col("is_bank"), F.lit(False)).alias("bank"),
                                          code("account_class").alias("account_class")))


def _side_attrs(docs: DataFrame, chart: DataFrame) -> DataFrame:
    bank = _bank_accounts(chart)
    for p in ("d", "c"):
        b = bank.select("company", F.col("account").alias(f"{p}_acc"), F.col("bank").alias(f"{p}_bank_acc"),
                        F.col("account_class").alias(f"{p}_class"))
        docs = docs.join(b, ["company", f"{p}_acc"], "left")
    return docs


def with_side_firsts(u: DataFrame) -> DataFrame:
    """Each line with the first elements of its document's debit and credit posting patterns.

    For each side: ``*_acc``, ``*_typ``, ``*_par`` are the first account, account type and
    partner of that side's pattern lists (largest summed amount, ties by value), ``*_net``
    whether a line of the side on the first account is net-flagged, ``*_present`` whether
    the side exists (prefix ``d`` debit, ``c`` credit). Computed with windows over the
    document key, which the line table is already partitioned on: local sorts, no shuffle.
    """
    amt = F.col("local_amount")
    by = [*DOC_KEY, "_side"]
    x = (u.withColumn("_side", code("side"))
         .withColumn("_s_acc", F.sum(amt).over(Window.partitionBy(*by, "account")))
         .withColumn("_net_acc", F.max(F.coalesce(F.col("net_flag"), F.lit(False))).over(Window.partitionBy(*by, "account")))
         .withColumn("_s_typ", F.sum(amt).over(Window.partitionBy(*by, "account_type")))
         .withColumn("_s_par", F.sum(amt).over(Window.partitionBy(*by, "partner_id"))))
    w_side = Window.partitionBy(*by)
    x = (x.withColumn("_fa", F.min(F.struct((-F.col("_s_acc")).alias("k"), F.col("account").alias("v"),
                                            F.col("_net_acc").alias("net"))).over(w_side))
         .withColumn("_ft", F.min(F.struct((-F.col("_s_typ")).alias("k"), F.col("account_type").alias("v"))).over(w_side))
         .withColumn("_fp", F.min(F.when(F.col("partner_id").isNotNull(),
                                         F.struct((-F.col("_s_par")).alias("k"), F.col("partner_id").alias("v"))))
                     .over(w_side)))
    w_doc = Window.partitionBy(*DOC_KEY)
    for side, p in (("S", "d"), ("H", "c")):
        on = F.col("_side") == side
        x = (x.withColumn(f"{p}_acc", F.max(F.when(on, F.col("_fa.v"))).over(w_doc))
             .withColumn(f"{p}_net", F.max(F.when(on, F.col("_fa.net"))).over(w_doc))
             .withColumn(f"{p}_typ", F.max(F.when(on, F.col("_ft.v"))).over(w_doc))
             .withColumn(f"{p}_par", F.max(F.when(on, F.col("_fp.v"))).over(w_doc))
             .withColumn(f"{p}_present", F.max(on).over(w_doc)))
    return x.drop("_side", "_s_acc", "_net_acc", "_s_typ", "_s_par", "_fa", "_ft", "_fp")


def document_firsts(u: DataFrame, flag: str) -> DataFrame:
    """``with_side_firsts`` with one row per document, and whether any of its lines has ``flag``.

    Each line counts for its account, its account type and its partner; their sums per side are
    aggregated, then compared.
    """
    parts = [F.struct(F.lit(kind).alias("_kind"), F.col(c).alias("_value"), net.alias("_net")) for kind, c, net in (
        ("acc", "account", F.coalesce(F.col("net_flag"), F.lit(False))),
        ("typ", "account_type", F.lit(False)), ("par", "partner_id", F.lit(False)))]
    sums = (u.select(*DOC_KEY, code("side").alias("_side"), "local_amount", flag, F.inline(F.array(*parts)))
            .groupBy(*DOC_KEY, "_side", "_kind", "_value")
            .agg(F.sum("local_amount").alias("_sum"), F.max("_net").alias("_net"), F.max(flag).alias(flag)))
    firsts, picked = [F.max(flag).alias(flag)], []
    for side, p in (("S", "d"), ("H", "c")):
        on = F.col("_side") == side
        firsts.append(F.max(on).alias(f"{p}_present"))
        for kind in ("acc", "typ", "par"):
            counts = on & (F.col("_kind") == kind) & (F.col("_value").isNotNull() | F.lit(kind != "par"))
            firsts.append(F.min(F.when(counts, F.struct((-F.col("_sum")).alias("k"), F.col("_value").alias("v"),
                                                        F.col("_net").alias("net")))).alias(f"_{p}_{kind}"))
            picked.append(F.col(f"_{p}_{kind}.v").alias(f"{p}_{kind}"))
        picked += [F.col(f"_{p}_acc.net").alias(f"{p}_net"), f"{p}_present"]
    return sums.groupBy(*DOC_KEY).agg(*firsts).select(*DOC_KEY, flag, *picked)


PAYABLE_RULES = (
    # (rule id, debit, credit, condition name, class)
    (1, "supplier", "cost", "self_not_logistics", "other"),
    (2, None, None, "credit_supplier_no_partner", "other"),
    (3, "cost", "supplier", "logistics_not_self", "invoice"),
    (4, "supplier", "cost", "logistics_not_self", "invoice_cancellation"),
    (5, "supplier", "bank", "run_not_logistics", "payment"),
    (6, "bank", "supplier", "run_not_logistics", "payment_cancellation"),
    (7, "cost", "supplier", "not_self", "invoice"),
    (8, "supplier", "cost", "not_self", "invoice_cancellation"),
    (9, "supplier", "bank", "not_logistics", "payment"),
    (10, "bank", "supplier", "not_logistics", "payment_cancellation"),
    (11, "cost", "supplier", None, "invoice"),
    (12, "supplier", "cost", None, "invoice_cancellation"),
)


def classify_payables(lines: DataFrame, headers: DataFrame, chart: DataFrame, runs: DataFrame,
                      exclude_doc_types: Sequence[str] = ()) -> DataFrame:
    """Class of each posted document with a supplier line, by the first matching rule.

    See ``payable_documents``, which also keeps each document's type, transaction code
    and first debit and credit accounts.
    """
    return (payable_documents(lines, headers, chart, runs, exclude_doc_types)
            .select(*DOC_KEY, "doc_class", "rule_id"))


def payable_documents(lines: DataFrame, headers: DataFrame, chart: DataFrame, runs: DataFrame,
                      exclude_doc_types: Sequence[str] = ()) -> DataFrame:
    """Posted documents with a supplier line, their class and the rule that decided it.

    Also returns the document type, transaction code and the first debit and credit
    accounts (``d_acc``, ``c_acc``) the rules looked at. A side is *supplier* when its
    first account type is K, *bank* when its first account is a bank account or a line of
    the side on that account is net-flagged, *cost* otherwise. ``exclude_doc_types``
    sends document types straight to ``other``.
    """
    u = unique_lines(lines)
    w = Window.partitionBy(*DOC_KEY)
    is_k = code("account_type") == "K"
    flagged = (u.withColumn("_has_k", F.max(is_k).over(w))
               .withColumn("self_cleared", F.max(is_k & (F.col("clearing_doc") == F.col("doc_id"))).over(w))
               .filter("_has_k"))
    per_doc = document_firsts(flagged, "self_cleared")
    hdr = posted_docs(headers, ["origin", "doc_type", "tcode"])
    docs = _side_attrs(per_doc.join(hdr, list(DOC_KEY), "inner"), chart)
    paid = (runs.filter(~F.coalesce(F.col("proposal"), F.lit(False)))
            .select("company", "doc_id").distinct().withColumn("in_run", F.lit(True)))
    docs = docs.join(paid, ["company", "doc_id"], "left")

    role = {}
    for p in ("d", "c"):
        present = F.coalesce(F.col(f"{p}_present"), F.lit(False))
        supplier = present & F.coalesce(F.col(f"{p}_typ") == "K", F.lit(False))
        bank = present & (F.coalesce(F.col(f"{p}_bank_acc"), F.lit(False)) | F.coalesce(F.col(f"{p}_net"), F.lit(False)))
        cost = present & ~F.coalesce(F.col(f"{p}_typ") == "K", F.lit(False)) & ~bank
        role[p] = {"supplier": supplier, "bank": bank, "cost": cost}
    logistics = F.coalesce(code("origin") == "RMRP", F.lit(False))
    self_c = F.coalesce(F.col("self_cleared"), F.lit(False))
    run = F.coalesce(F.col("in_run"), F.lit(False))
    conds = {
        "self_not_logistics": self_c & ~logistics,
        "credit_supplier_no_partner": role["c"]["supplier"] & F.col("c_par").isNull(),
        "logistics_not_self": logistics & ~self_c,
        "run_not_logistics": run & ~logistics,
        "not_self": ~self_c,
        "not_logistics": ~logistics,
        None: F.lit(True),
    }
    chain = F.when(code("doc_type").isin([t.upper() for t in exclude_doc_types]) if exclude_doc_types
                   else F.lit(False), F.struct(F.lit(0).alias("rule_id"), F.lit("other").alias("doc_class")))
    for rid, debit, credit, cond, cls in PAYABLE_RULES:
        pred = conds[cond]
        if debit:
            pred = role["d"][debit] & pred
        if credit:
            pred = role["c"][credit] & pred
        chain = chain.when(pred, F.struct(F.lit(rid).alias("rule_id"), F.lit(cls).alias("doc_class")))
    chain = chain.otherwise(F.struct(F.lit(13).alias("rule_id"), F.lit("other").alias("doc_class")))
    return docs.select(*DOC_KEY, "doc_type", "tcode", "d_acc", "c_acc", chain.alias("r")).select(
        *DOC_KEY, "doc_type", "tcode", "d_acc", "c_acc", "r.doc_class", "r.rule_id")


def classify_receivables(lines: DataFrame, headers: DataFrame, chart: DataFrame) -> DataFrame:
    """Class of each receivables item by the first matching rule on its document's pattern.

    A side is *customer* when its first type is D, *bank* when its first account is a bank
    account, *GL* when it is not bank and its first type is S or its account is P&L.
    Rules 1, 3-6, 9 and 10 need the item not net-flagged.
    """
    u = unique_lines(lines)
    bank = _bank_accounts(chart).select("company", "account", F.col("bank").alias("_bank"))
    w = Window.partitionBy(*DOC_KEY)
    on_bank = F.coalesce(F.col("_bank"), F.lit(False))
    lb = (u.join(bank, ["company", "account"], "left")
          .withColumn("_has_d", F.max(code("account_type") == "D").over(w))
          .filter("_has_d")
          .withColumn("credit_bank", F.max((code("side") == "H") & on_bank).over(w))
          .withColumn("debit_bank", F.max((code("side") == "S") & on_bank).over(w)))
    items = (with_side_firsts(lb).filter(code("account_type") == "D")
             .join(posted_docs(headers, ["origin"]), list(DOC_KEY), "inner"))
    j = _side_attrs(items, chart)

    role = {}
    for p in ("d", "c"):
        present = F.coalesce(F.col(f"{p}_present"), F.lit(False))
        b = present & F.coalesce(F.col(f"{p}_bank_acc"), F.lit(False))
        role[p] = {
            "customer": present & F.coalesce(F.col(f"{p}_typ") == "D", F.lit(False)),
            "bank": b,
            "gl": present & ~b & (F.coalesce(F.col(f"{p}_typ") == "S", F.lit(False))
                                  | F.coalesce(F.col(f"{p}_class") == "PL", F.lit(False))),
        }
    net = F.coalesce(F.col("net_flag"), F.lit(False))
    self_c = F.coalesce(F.col("clearing_doc") == F.col("doc_id"), F.lit(False))
    billing = F.coalesce(code("origin") == "VBRK", F.lit(False))
    side = code("side")
    d, c = role["d"], role["c"]
    credit_k_partner = (F.coalesce(F.col("c_typ") == "K", F.lit(False))
                        & (F.col("c_par").isNull() | (F.col("c_par") == F.col("partner_id"))))
    rules = (
        (1, c["customer"] & d["gl"] & self_c & ~billing & ~net, "other"),
        (2, d["customer"] & credit_k_partner, "other"),
        (3, c["gl"] & d["customer"] & ~self_c & billing & ~net, "invoice"),
        (4, (side == "S") & ~F.coalesce(F.col("credit_bank"), F.lit(False)) & ~self_c & billing & ~net, "invoice"),
        (5, d["gl"] & c["customer"] & ~self_c & billing & ~net, "credit_note"),
        (6, (side == "H") & ~F.coalesce(F.col("debit_bank"), F.lit(False)) & ~self_c & billing & ~net, "credit_note"),
        (7, c["customer"] & (d["bank"] | net) & ~billing, "payment"),
        (8, (c["bank"] | net) & d["customer"] & ~billing, "payment_cancellation"),
        (9, c["gl"] & d["customer"] & ~self_c & ~net, "invoice"),
        (10, d["gl"] & c["customer"] & ~self_c & ~net, "credit_note"),
    )
    chain = None
    for rid, pred, cls in rules:
        val = F.struct(F.lit(cls).alias("item_class"), F.lit(rid).alias("rule_id"))
        chain = F.when(pred, val) if chain is None else chain.when(pred, val)
    chain = chain.otherwise(F.struct(F.lit("other").alias("item_class"), F.lit(11).alias("rule_id")))
    return j.select(*LINE_KEY, chain.alias("r")).select(*LINE_KEY, "r.item_class", "r.rule_id")


# --------------------------------------------------------------------------- timeliness

def due_date() -> Column:
    """Baseline (else document) date plus the first non-zero of term days 3, 2, 1.

    Customer credits without an invoice reference are due at once.
    """
    start = F.coalesce(real_date("baseline_date"), F.col("doc_date"))
    days = F.coalesce(
        F.when(F.col("term_days_3") != 0, F.col("term_days_3")),
        F.when(F.col("term_days_2") != 0, F.col("term_days_2")),
        F.when(F.col("term_days_1") != 0, F.col("term_days_1")),
        F.lit(0))
    at_once = (code("account_type") == "D") & (code("side") == "H") & F.col("invoice_ref").isNull()
    return F.when(at_once, start).otherwise(F.date_add(start, days))


def payment_timeliness(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Due date, planned and actual days outstanding and days late of every item."""
    i = item_lines(lines, headers, ["doc_date", "posting_date"]).withColumn("due_date", due_date())
    cleared = real_date("clearing_date")
    late = F.when(~F.col("open"), F.datediff(cleared, F.col("due_date")))
    return i.select(
        *LINE_KEY, "due_date",
        F.datediff("due_date", "posting_date").alias("planned_days"),
        F.when(~F.col("open"), F.datediff(cleared, F.col("posting_date"))).alias("actual_days"),
        late.alias("days_late"),
        F.when(late < 0, "early").when(late == 0, "on_time").when(late > 0, "late").alias("timeliness"))


# --------------------------------------------------------------------------- ageing

AGE_BANDS = [(-361, 1), (-181, 2), (-91, 3), (-61, 4), (-31, 5), (-1, 6), (0, 7), (30, 8), (60, 9),
             (90, 10), (180, 11), (360, 12)]
GRIR_BANDS = [(10, "0-10"), (20, "11-20"), (30, "21-30"), (60, "31-60"), (180, "61-180")]


def open_month_ends(start: dt.date = SNAPSHOT_START, end: dt.date = SNAPSHOT_END) -> Column:
    """Month ends in [start, end] at which an item is open.

    Open at month end E: posted on or before E, and not cleared or cleared after E. The
    first is the month end of posting, the last the month end before clearing.
    """
    first = F.greatest(F.last_day("posting_date"), F.lit(start))
    cleared = real_date("clearing_date")
    last = F.least(F.lit(end), F.when(F.col("open"), F.lit(end))
                   .otherwise(F.last_day(F.add_months(cleared, -1))))
    months = F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("interval 1 month"))
    return F.when(first <= last, F.transform(months, lambda m: F.last_day(m))) \
        .otherwise(F.array().cast("array<date>"))


def ageing_snapshots(lines: DataFrame, headers: DataFrame, start: dt.date = SNAPSHOT_START,
                     end: dt.date = SNAPSHOT_END) -> DataFrame:
    """Open items at every month end with due-date and posting-date age bands (1-13).

    Items open at no month end appear once with null snapshot and ages.
    """
    i = (item_lines(lines, headers, ["doc_date", "posting_date"])
         .withColumn("due_date", due_date())
         .withColumn("snapshot_date", F.explode_outer(open_month_ends(start, end))))
    age_due = F.datediff("snapshot_date", "due_date")
    age_post = F.datediff("snapshot_date", "posting_date")
    return i.select("snapshot_date", *LINE_KEY, F.col("signed_local").cast(MONEY).alias("signed_local"),
                    age_due.alias("age_due"), band(age_due, AGE_BANDS, 13).cast("int").alias("band_due"),
                    age_post.alias("age_posting"), band(age_post, AGE_BANDS, 13).cast("int").alias("band_posting"))


def clearing_account_ageing(lines: DataFrame, headers: DataFrame, account: str = GRIR_ACCOUNT,
                            start: dt.date = SNAPSHOT_START, end: dt.date = SNAPSHOT_END) -> DataFrame:
    """Open lines of a clearing account (GR/IR by default) aged at each month end."""
    i = (item_lines(lines, headers, ["posting_date"], types=None, accounts=[account])
         .withColumn("snapshot_date", F.explode(open_month_ends(start, end))))
    age = F.datediff("snapshot_date", "posting_date")
    return i.select("snapshot_date", *LINE_KEY, F.col("signed_local").cast(MONEY).alias("signed_local"),
                    age.alias("age"), band(age, GRIR_BANDS, "over 180").alias("band"))


REFERENCE_BANDS = [(-1, "< 0"), (30, "00 - 30"), (60, "31 - 60"), (90, "61 - 90"), (120, "91 - 120"),
                   (150, "121 - 150")]


def reference_ageing(lines: DataFrame, headers: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Pair receivables items with the earliest offsetting debit carrying their assignment.

    Anchors are debit items whose assignment equals the document reference. Candidate
    pairs meet on (company, assignment, amount bucket): amounts within the tolerance fall
    in the same or a neighbouring bucket, so a busy assignment does not pair every item
    with every anchor.
    """
    i = item_lines(lines, headers, ["doc_date", "reference"], types=["D"])
    items = i.filter(~is_blank("assignment")).select(
        *LINE_KEY, "assignment", "doc_date", "signed_local",
        F.floor(F.col("signed_local") / F.lit(tolerance)).alias("bucket"))
    anchors = (i.filter((code("side") == "S") & ~is_blank("assignment") & (F.col("assignment") == F.col("reference")))
               .select("company", F.col("fiscal_year").alias("a_fy"), F.col("doc_id").alias("a_doc"),
                       F.col("line").alias("a_line"), "assignment", F.col("doc_date").alias("a_date"),
                       F.col("signed_local").alias("a_amount"),
                       F.explode(F.array(*[F.floor(-F.col("signed_local") / F.lit(tolerance)) + k
                                           for k in (-1, 0, 1)])).alias("bucket")))
    pairs = (items.join(anchors, ["company", "assignment", "bucket"], "inner")
             .filter((F.abs(F.col("signed_local") + F.col("a_amount")) < F.lit(tolerance))
                     & ~((F.col("fiscal_year") == F.col("a_fy")) & (F.col("doc_id") == F.col("a_doc"))
                         & (F.col("line") == F.col("a_line")))))
    best = (pairs.groupBy(*LINE_KEY, "assignment", "doc_date")
            .agg(F.min(F.struct("a_date", "a_fy", "a_doc", "a_line")).alias("a")))
    gap = F.datediff(F.col("doc_date"), F.col("a.a_date"))
    return best.select(*LINE_KEY, "assignment", F.col("a.a_fy").alias("anchor_fiscal_year"),
                       F.col("a.a_doc").alias("anchor_doc_id"), F.col("a.a_line").alias("anchor_line"),
                       gap.alias("gap_days"), band(gap, REFERENCE_BANDS, "> 150").alias("band"))


# --------------------------------------------------------------------------- settlement

def match_payments(lines: DataFrame, headers: DataFrame, runs: DataFrame,
                   invoice_types: Sequence[str] = ("KR", "RE")) -> DataFrame:
    """Payment document, date and source of each cleared supplier invoice item.

    Sources by priority: a supplier line of equal amount in the clearing document, any
    supplier line there, a payment-run row of equal amount, any payment-run row. The
    clearing document's lines are reduced to distinct (document, amount) keys before the
    joins, so a payment clearing many invoices is looked up once per key.
    """
    items = item_lines(lines, headers, ["doc_type"], types=["K"])
    inv = items.filter((code("side") == "H") & code("doc_type").isin(list(invoice_types)) & ~F.col("open")
                       & (F.col("clearing_doc") != F.col("doc_id")))
    k = items.select("company", F.col("doc_id").alias("clearing_doc"), "local_amount")
    equal = k.distinct().withColumn("eq", F.lit(True))
    anyk = k.select("company", "clearing_doc").distinct().withColumn("anyk", F.lit(True))
    paid = (runs.filter(~F.coalesce(F.col("proposal"), F.lit(False)))
            .groupBy("company", F.col("doc_id").alias("clearing_doc"))
            .agg(F.min_by(F.struct("amount", "run_date"), "run_date").alias("run")))
    j = (inv.join(equal, ["company", "clearing_doc", "local_amount"], "left")
         .join(anyk, ["company", "clearing_doc"], "left")
         .join(paid, ["company", "clearing_doc"], "left"))
    source = (F.when(F.col("eq"), "subledger_equal").when(F.col("anyk"), "subledger_any")
              .when(F.col("run.amount") == F.col("local_amount"), "run_equal")
              .when(F.col("run").isNotNull(), "run_any"))
    pay_date = (F.when(F.col("eq") | F.col("anyk"), real_date("clearing_date"))
                .when(F.col("run").isNotNull(), F.col("run.run_date")))
    return j.select(*LINE_KEY, "partner_id", F.col("clearing_doc").alias("payment_doc"),
                    source.alias("source"), pay_date.alias("payment_date"))


def debt_refresh(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Customer invoices cleared by a document that opens an equal new debit.

    The new debit must be a customer debit item of the clearing document with the same
    partner, account and amount. The equi join on all four keys keeps candidate pairs to
    true matches.
    """
    items = item_lines(lines, headers, [], types=["D"]).filter(code("side") == "S")
    inv = items.filter(~F.col("open") & (F.col("clearing_doc") != F.col("doc_id")))
    new = items.select("company", F.col("doc_id").alias("clearing_doc"), "partner_id", "account",
                       "local_amount", F.col("fiscal_year").alias("n_fy"), F.col("line").alias("n_line"))
    j = (inv.select(*LINE_KEY, "clearing_doc", "partner_id", "account", "local_amount")
         .join(new, ["company", "clearing_doc", "partner_id", "account", "local_amount"], "inner")
         .filter(~((F.col("n_fy") == F.col("fiscal_year")) & (F.col("clearing_doc") == F.col("doc_id"))
                   & (F.col("n_line") == F.col("line")))))
    return j.groupBy(*LINE_KEY, "clearing_doc").agg(F.min("n_line").alias("new_line"))


EXCEPTION_GROUPS = ("EMPL", "ICPY")


def direct_invoices(lines: DataFrame, headers: DataFrame, partners: DataFrame,
                    exception_groups: Sequence[str] = EXCEPTION_GROUPS) -> DataFrame:
    """Direct supplier invoices (no PO line) and credit memos per supplier and year."""
    u = unique_lines(lines)
    w = Window.partitionBy(*DOC_KEY)
    flagged = u.withColumn("_po", F.max(F.col("po_id").isNotNull()).over(w))
    hdr = posted_docs(headers, ["doc_type"]).filter(code("doc_type").isin("KR", "KG"))
    k = (flagged.filter((code("account_type") == "K") & F.col("partner_id").isNotNull())
         .join(hdr, list(DOC_KEY), "inner")
         .filter((code("doc_type") == "KG") | ~F.col("_po")))
    exceptions = partners.filter(code("account_group").isin(list(exception_groups))).select("partner_id")
    k = k.join(exceptions, "partner_id", "left_anti")
    is_inv = code("doc_type") == "KR"
    is_cr = code("doc_type") == "KG"
    doc = F.struct("fiscal_year", "doc_id")
    return (k.groupBy("company", "partner_id", "fiscal_year")
            .agg(F.count_distinct(F.when(is_inv, doc)).alias("invoice_count"),
                 F.coalesce(F.sum(F.when(is_inv, F.col("local_amount"))), F.lit(0)).cast(MONEY).alias("invoice_value"),
                 F.count_distinct(F.when(is_cr, doc)).alias("credit_count"),
                 F.coalesce(F.sum(F.when(is_cr, F.col("local_amount"))), F.lit(0)).cast(MONEY).alias("credit_value")))


def receivables_lifecycle(lines: DataFrame, headers: DataFrame, months: int = 6,
                          start: dt.date = SNAPSHOT_START, end: dt.date = SNAPSHOT_END) -> DataFrame:
    """Follow the invoices open at each month end through the next ``months`` months.

    For each cohort (month end E, company) the open customer invoice items are tracked
    month by month: their value settled by cash (a payment document, type DZ or ZP),
    by deduction, by a credit note (type DG), by anything else, or still outstanding at
    the month end. The deduction is what the payment document leaves open as a new debit;
    invoices paid together share it in proportion to their amounts, and the rest is cash.
    """
    items = item_lines(lines, headers, ["doc_type", "doc_date", "posting_date"], types=["D"])
    inv = items.filter((code("side") == "S") & code("doc_type").isin("DR"))
    clearing_kind = (unique_headers(headers)
                     .select("company", F.col("doc_id").alias("clearing_doc"),
                             code("doc_type").alias("clearing_type"))
                     .dropDuplicates(["company", "clearing_doc"]))
    residual = (items.filter(F.col("open") & (code("side") == "S"))
                .groupBy("company", F.col("doc_id").alias("clearing_doc"))
                .agg(F.sum("local_amount").alias("left_open")))
    together = (inv.filter(~F.col("open")).groupBy("company", "clearing_doc")
                .agg(F.sum("local_amount").alias("paid_together")))
    short = (residual.join(together, ["company", "clearing_doc"])
             .select("company", "clearing_doc", F.when(F.col("paid_together") > 0, F.least(
                 F.lit(1.0), F.col("left_open").cast("double") / F.col("paid_together").cast("double"))).alias("short")))
    cohorts = (inv.withColumn("cohort", F.explode(open_month_ends(start, end)))
               .join(clearing_kind, ["company", "clearing_doc"], "left")
               .join(short, ["company", "clearing_doc"], "left"))
    cleared = real_date("clearing_date")
    steps = []
    for k in range(1, months + 1):
        me = F.last_day(F.add_months(F.col("cohort"), k))
        steps.append(F.struct(F.lit(k).alias("month"), me.alias("month_end")))
    exploded = cohorts.select("*", F.inline(F.array(*steps)))
    settled_in = (~F.col("open")) & (cleared > F.last_day(F.add_months(F.col("month_end"), -1))) \
        & (cleared <= F.col("month_end"))
    outstanding = F.col("open") | (cleared > F.col("month_end"))
    kind = (F.when(F.col("clearing_type").isin("DZ", "ZP"), "cash")
            .when(F.col("clearing_type") == "DG", "credit_note")
            .otherwise("other"))
    amt = F.col("local_amount")
    deducted = F.when(kind == "cash", F.round(amt * F.coalesce("short", F.lit(0.0)), 4).cast(MONEY)).otherwise(F.lit(0))
    parts = {"cash": F.when(kind == "cash", amt - deducted), "deduction": deducted,
             "credit_note": F.when(kind == "credit_note", amt), "other": F.when(kind == "other", amt)}
    return (exploded.groupBy("company", F.col("cohort").alias("cohort_month_end"), "month", "month_end")
            .agg(*[F.coalesce(F.sum(F.when(settled_in, part)), F.lit(0)).cast(MONEY).alias(name)
                   for name, part in parts.items()],
                 F.coalesce(F.sum(F.when(outstanding, amt)), F.lit(0)).cast(MONEY).alias("outstanding"),
                 F.count(F.lit(1)).alias("cohort_items")))
