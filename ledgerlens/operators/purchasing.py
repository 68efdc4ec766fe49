"""Procure-to-pay jobs: order lines, order history, order tests, spend and stock movements.

Order history is summarised to one row per order line with conditional aggregates before
it meets the order lines, so the join is one-to-one. Tests that compare orders with each
other (near-repeat orders) use an equi join on supplier, material and a date bucket, so
a supplier with many orders is compared only within neighbouring buckets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.columns import MONEY, QUANTITY, code, sign
from ledgerlens.operators.core import DOC_KEY, checked_broadcast, unique_lines, without_repeats
from ledgerlens.operators.currency import convert
from ledgerlens.operators.subledger import posted_docs

PO_KEY = ("po_id", "po_line")
EVENT_KEY = ("doc_id", "doc_line")
RECEIPT = ("1",)
INVOICE = ("2", "3", "4")
REVERSAL_MOVEMENT = "102"
INPUT_TAX_ACCOUNT = "0000154000"


def unique_po_lines(po_lines: DataFrame) -> DataFrame:
    return without_repeats(po_lines, PO_KEY)


def unique_history(history: DataFrame) -> DataFrame:
    return without_repeats(history, EVENT_KEY)


def purchase_lines(po_lines: DataFrame, currencies: DataFrame, rates: DataFrame, to_currency: str = "EUR",
                   rate_type: str = "M") -> DataFrame:
    """Order lines with value in EUR at the order date, category, creator and open value."""
    p = unique_po_lines(po_lines)
    conv = convert(p, rates, currencies, "value", "currency", "po_date", to_currency, rate_type, out="value_eur")
    open_value = F.when(~F.coalesce(F.col("deleted"), F.lit(False)) & ~F.coalesce(F.col("invoiced"), F.lit(False)),
                        F.col("value")).otherwise(F.lit(0)).cast(MONEY)
    return conv.select(*PO_KEY, "company", "supplier_id", F.col("material_group").alias("category"), "value",
                       "value_eur", "rate_missing", F.upper(F.trim(F.col("created_by"))).alias("creator"),
                       open_value.alias("open_value"))


def history_totals(history: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per order line: first receipt and invoice dates, signed quantity and value totals.

    Receipts are event type 1, invoices types 2, 3 and 4; debits count positive.
    With ``as_of``, only events posted on or before that day count.
    """
    h = unique_history(history)
    if as_of is not None:
        h = h.filter(F.col("posting_date") <= F.lit(as_of))
    et = F.trim(F.col("event_type"))
    rec = et.isin(list(RECEIPT))
    inv = et.isin(list(INVOICE))
    s = sign("side")

    def total(pred, c):
        return F.coalesce(F.sum(F.when(pred, s * F.col(c))), F.lit(0))

    return (h.groupBy(*PO_KEY)
            .agg(F.min(F.when(rec, F.col("posting_date"))).alias("first_receipt"),
                 F.min(F.when(inv, F.col("posting_date"))).alias("first_invoice"),
                 total(rec, "quantity").cast(QUANTITY).alias("gr_quantity"),
                 total(rec, "amount").cast(MONEY).alias("gr_value"),
                 total(inv, "quantity").cast(QUANTITY).alias("ir_quantity"),
                 total(inv, "amount").cast(MONEY).alias("ir_value")))


def po_history_summary(po_lines: DataFrame, history: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``history_totals`` for every order line, zero where a line has no events."""
    t = history_totals(history, as_of)
    j = unique_po_lines(po_lines).select(*PO_KEY).join(t, list(PO_KEY), "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0)).cast(QUANTITY if "quantity" in c else MONEY)
             for c in ("gr_quantity", "gr_value", "ir_quantity", "ir_value")}
    return j.select(*PO_KEY, "first_receipt", "first_invoice", *[v.alias(k) for k, v in zeros.items()])


def retroactive_pos(po_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Receipts or invoices entered, or invoices dated, on or before the order date."""
    p = unique_po_lines(po_lines).select(*PO_KEY, "po_date")
    h = unique_history(history).join(p, list(PO_KEY), "inner")
    et = F.trim(F.col("event_type"))
    reasons = F.array(
        F.when(et.isin(list(RECEIPT)) & (F.col("entry_date") <= F.col("po_date")), F.lit("receipt_entry")),
        F.when(et.isin(list(INVOICE)) & (F.col("entry_date") <= F.col("po_date")), F.lit("invoice_entry")),
        F.when(et.isin(list(INVOICE)) & (F.col("doc_date") <= F.col("po_date")), F.lit("invoice_date")))
    return (h.select("doc_id", "doc_line", F.explode(F.array_compact(reasons)).alias("reason"),
                     *PO_KEY, "po_date", "entry_date"))


def blanket_pos(po_lines: DataFrame) -> DataFrame:
    """Non-zero order lines whose quantity equals their value or whose unit price is 1.

    ``supplier_lines`` counts such lines per supplier, from a per-supplier aggregate
    joined back (no window over a possibly very large supplier).
    """
    p = unique_po_lines(po_lines)
    qty_eq = F.col("quantity") == F.col("value")
    unit_one = F.try_divide(F.col("price"), F.col("price_unit")) == 1
    hits = (p.filter((F.col("value") != 0) & (F.coalesce(qty_eq, F.lit(False)) | F.coalesce(unit_one, F.lit(False))))
            .select(*PO_KEY, "supplier_id",
                    F.when(F.coalesce(qty_eq, F.lit(False)), "quantity_equals_value")
                    .otherwise("unit_price_one").alias("reason")))
    per_supplier = hits.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("supplier_lines"))
    return hits.join(per_supplier, "supplier_id", "left").select(*PO_KEY, "supplier_id", "reason", "supplier_lines")


def duplicate_pos(po_lines: DataFrame, days: int = 30) -> DataFrame:
    """Pairs of lines of different orders for one supplier and material within ``days``.

    Orders are bucketed by ``po_date`` in buckets of ``days + 1`` days; a pair within the
    limit lies in the same or an adjacent bucket, so each line meets those of its own and of
    the next bucket and the join stays an equi join.
    """
    p = (unique_po_lines(po_lines)
         .filter(~F.coalesce(F.col("deleted"), F.lit(False)) & F.col("material").isNotNull())
         .withColumn("_day", F.datediff("po_date", F.lit(dt.date(1970, 1, 1))))
         .withColumn("_bucket", F.floor(F.col("_day") / F.lit(days + 1))))
    a = p.select(F.col("po_id").alias("po_id_a"), F.col("po_line").alias("po_line_a"), "supplier_id", "material",
                 F.col("quantity").alias("qa"), F.col("_day").alias("da"),
                 F.inline(F.array(*[F.struct((F.col("_bucket") + k).alias("_bucket"), F.lit(k == 1).alias("_next"))
                                    for k in (0, 1)])))
    b = p.select(F.col("po_id").alias("po_id_b"), F.col("po_line").alias("po_line_b"), "supplier_id", "material",
                 F.col("quantity").alias("qb"), F.col("_day").alias("db"), "_bucket")
    gap = F.abs(F.col("db") - F.col("da"))
    in_order = F.col("po_id_a") < F.col("po_id_b")

    def ordered(first: str, second: str) -> Column:
        return F.when(in_order, F.col(first)).otherwise(F.col(second)).alias(first)

    # Lines of one bucket meet in both orders, lines of neighbouring buckets once.
    return (a.join(b, ["supplier_id", "material", "_bucket"], "inner")
            .filter((in_order | (F.col("_next") & (F.col("po_id_a") != F.col("po_id_b")))) & (gap <= days))
            .select(ordered("po_id_a", "po_id_b"), ordered("po_line_a", "po_line_b"), ordered("po_id_b", "po_id_a"),
                    ordered("po_line_b", "po_line_a"), "supplier_id", "material",
                    gap.cast("int").alias("days_apart"), (F.col("qa") == F.col("qb")).alias("same_quantity")))


def open_pos(po_lines: DataFrame, history: DataFrame, as_of: dt.date, min_value: float = 10,
             old_days: int = 180) -> DataFrame:
    """Released, undeleted, unfinished order lines above ``min_value`` as of a day."""
    p = (unique_po_lines(po_lines)
         .filter((code("release_status") == "R") & ~F.coalesce(F.col("deleted"), F.lit(False))
                 & (F.col("po_date") <= F.lit(as_of)) & (F.col("value") > min_value)
                 & ~(F.coalesce(F.col("delivered"), F.lit(False)) & F.coalesce(F.col("invoiced"), F.lit(False)))))
    t = history_totals(history, as_of)
    j = p.join(t, list(PO_KEY), "left")
    age = F.datediff(F.lit(as_of), F.col("po_date"))
    return j.select(*PO_KEY, "supplier_id", "value",
                    (F.coalesce(F.col("gr_quantity"), F.lit(0)) >= F.col("quantity")).alias("fully_received"),
                    (F.coalesce(F.col("ir_value"), F.lit(0)) >= F.col("value")).alias("fully_invoiced"),
                    age.alias("age_days"), (age > old_days).alias("older_than_180"))


def three_way_variance(po_lines: DataFrame, history: DataFrame, pct: float = 10.0) -> DataFrame:
    """Order lines whose receipt or invoice value exceeds the order value by over ``pct``%."""
    s = po_history_summary(po_lines, history).join(unique_po_lines(po_lines).select(*PO_KEY, "value"), list(PO_KEY))
    limit = F.col("value") * F.lit(1 + pct / 100.0)
    gr_over = F.col("gr_value") > limit
    ir_over = F.col("ir_value") > limit
    return (s.filter(gr_over | ir_over)
            .select(*PO_KEY, "value", "gr_value", "ir_value", gr_over.alias("gr_over"), ir_over.alias("ir_over")))


def reversals_after_invoice(history: DataFrame) -> DataFrame:
    """Goods receipt reversals posted after the first invoice of the same order line."""
    h = unique_history(history)
    et = F.trim(F.col("event_type"))
    first_inv = (h.filter(et.isin(list(INVOICE))).groupBy(*PO_KEY)
                 .agg(F.min("posting_date").alias("first_invoice")))
    rev = h.filter(et.isin(list(RECEIPT)) & (F.trim(F.col("movement_type")) == REVERSAL_MOVEMENT))
    return (rev.join(first_inv, list(PO_KEY), "inner")
            .filter(F.col("posting_date") > F.col("first_invoice"))
            .select("doc_id", "doc_line", *PO_KEY, "posting_date", "first_invoice",
                    F.datediff("posting_date", "first_invoice").alias("days_after")))


def spend_by_category(lines: DataFrame, headers: DataFrame, chart: DataFrame, partners: DataFrame,
                      companies: DataFrame, doc_types: Sequence[str] = ("KR", "RE", "KG"),
                      tax_accounts: Sequence[str] = (INPUT_TAX_ACCOUNT,)) -> DataFrame:
    """Expense lines behind supplier invoices, before tax, by account and category.

    The supplier of a document is the partner of its lowest supplier line; spend is
    foreign when that supplier's country differs from the company's.
    """
    u = unique_lines(lines)
    hdr = posted_docs(headers, ["doc_type"]).filter(code("doc_type").isin(list(doc_types)))
    docs = u.join(hdr, list(DOC_KEY), "inner")
    supplier = (docs.filter(code("account_type") == "K")
                .groupBy(*DOC_KEY)
                .agg(F.min_by("partner_id", "line").alias("supplier")))
    countries = partners.select(F.col("partner_id").alias("supplier"), F.col("country").alias("s_country")) \
        .dropDuplicates(["supplier"])
    home = companies.select("company", F.col("country").alias("c_country")).dropDuplicates(["company"])
    cat = chart.select("company", "account", "statement_category")
    spend = (docs.filter((code("account_type") != "K") & ~F.col("account").isin(list(tax_accounts)))
             .join(supplier, list(DOC_KEY), "left")
             .join(countries, "supplier", "left")
             .join(checked_broadcast(home), "company", "left")
             .join(checked_broadcast(cat), ["company", "account"], "left"))
    signed_amt = F.when(code("side") == "H", -F.col("local_amount")).otherwise(F.col("local_amount"))
    foreign = F.coalesce(F.col("s_country") != F.col("c_country"), F.lit(False))
    return (spend.groupBy("company", "fiscal_year", "account",
                          F.coalesce(F.col("statement_category"), F.lit("UNMAPPED")).alias("category"))
            .agg(F.sum(signed_amt).cast(MONEY).alias("spend"),
                 F.coalesce(F.sum(F.when(foreign, signed_amt)), F.lit(0)).cast(MONEY).alias("foreign_spend")))


def one_time_suppliers(runs: DataFrame, partners: DataFrame) -> DataFrame:
    """Payments to one-time suppliers, and to regular suppliers paid exactly once."""
    pay = runs.filter(~F.coalesce(F.col("proposal"), F.lit(False))).dropDuplicates(["company", "doc_id"])
    counts = pay.groupBy("partner_id").agg(F.count(F.lit(1)).alias("_payments"))
    p = partners.select("partner_id", F.coalesce(F.col("one_time"), F.lit(False)).alias("one_time")) \
        .dropDuplicates(["partner_id"])
    j = pay.join(p, "partner_id", "inner").join(counts, "partner_id", "left")
    reason = F.when(F.col("one_time"), "one_time").when(F.col("_payments") == 1, "paid_once")
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("company", "doc_id", "partner_id", "amount", "reason"))


def material_movements(history: DataFrame, currencies: DataFrame | None = None, rates: DataFrame | None = None,
                       to_currency: str = "EUR") -> DataFrame:
    """Goods movements of order lines, signed, with receipt and issue subsets.

    Each receipt event (type 1) gets a signed quantity and value (debit positive), the
    value in ``to_currency`` when rates are given, and its kind: ``receipt`` for movement
    101 and ``issue`` for reversal 102 (stock leaving).
    """
    h = unique_history(history).filter(F.trim(F.col("event_type")).isin(list(RECEIPT)))
    h = (h.withColumn("signed_quantity", (sign("side") * F.col("quantity")).cast(QUANTITY))
         .withColumn("signed_value", (sign("side") * F.col("amount")).cast(MONEY))
         .withColumn("kind", F.when(F.trim(F.col("movement_type")) == REVERSAL_MOVEMENT, "issue").otherwise("receipt")))
    if currencies is not None and rates is not None:
        h = convert(h, rates, currencies, "signed_value", "currency", "posting_date", to_currency,
                    out="value_eur")
    else:
        h = h.withColumn("value_eur", F.lit(None).cast(MONEY)).withColumn("rate_missing", F.lit(None).cast("boolean"))
    return h.select("doc_id", "doc_line", *PO_KEY, "posting_date", "movement_type", "kind", "signed_quantity",
                    "signed_value", "value_eur", "rate_missing",
                    (F.col("kind") == "receipt").alias("is_receipt"), (F.col("kind") == "issue").alias("is_issue"))


def running_stock(history: DataFrame) -> DataFrame:
    """Stock of each order line before and after every goods movement, in quantity and value.

    Movements are ordered by posting date and document within the order line; the stock
    before a movement is the stock before the previous one plus that movement. Rows where
    the stock would fall below zero (a reversal exceeding what was received) are flagged.
    """
    m = material_movements(history)
    w = Window.partitionBy(*PO_KEY).orderBy("posting_date", "doc_id", "doc_line")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (m.withColumn("stock_after_quantity", F.sum("signed_quantity").over(run).cast(QUANTITY))
           .withColumn("stock_after_value", F.sum("signed_value").over(run).cast(MONEY))
           .withColumn("stock_before_quantity",
                       (F.col("stock_after_quantity") - F.col("signed_quantity")).cast(QUANTITY))
           .withColumn("stock_before_value", (F.col("stock_after_value") - F.col("signed_value")).cast(MONEY))
           .withColumn("sequence", F.row_number().over(w)))
    return out.select("doc_id", "doc_line", *PO_KEY, "sequence", "posting_date", "kind", "signed_quantity",
                      "signed_value", "stock_before_quantity", "stock_after_quantity", "stock_before_value",
                      "stock_after_value",
                      ((F.col("stock_after_quantity") < 0) | (F.col("stock_after_value") < 0)).alias("negative_stock"))


def unlimited_overdelivery(po_lines: DataFrame, history: DataFrame, rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Receipts on order lines that allow unlimited over-delivery, and how much of them exceeds the order.

    Receipts are converted and added up per order line before the join; each row of either
    table counts once, whatever its repeats.
    """
    receipts = history.filter(F.col("event_type") == "1").dropDuplicates(["doc_id", "doc_line"])
    receipts = convert(receipts, rates, currencies, "amount", "currency", "posting_date", out="_eur")
    sign = F.when(F.col("side") == "H", -1).otherwise(1)
    received = (receipts.groupBy(*PO_KEY).agg(
        F.sum(F.col("quantity") * sign).cast(QUANTITY).alias("received_quantity"),
        F.sum(F.col("_eur") * sign).cast(MONEY).alias("received_value"),
        F.max(F.when(F.col("side") == "S", F.col("posting_date"))).alias("last_receipt")))
    excess = F.greatest(F.col("received_quantity") - F.col("quantity"), F.lit(0)).cast(QUANTITY)
    exact = F.col("received_value") * F.col("excess_quantity") / F.when(F.col("received_quantity") != 0, F.col("received_quantity"))
    value = F.when(F.col("excess_quantity") > 0, F.round(exact, 4)).otherwise(F.lit(0)).cast(MONEY)
    return (po_lines.filter("overdelivery_unlimited").dropDuplicates(list(PO_KEY)).join(received, list(PO_KEY))
            .withColumn("excess_quantity", excess)
            .select(*PO_KEY, "company", "supplier_id", "material", F.col("quantity").cast(QUANTITY).alias("ordered_quantity"),
                    "received_quantity", "excess_quantity", "received_value", value.alias("excess_value"), "last_receipt"))
