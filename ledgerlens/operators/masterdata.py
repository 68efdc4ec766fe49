"""Master data and change history: supplier activity, duplicate partners, change events.

Change-log jobs order the changes of one object (a supplier and field) with windows; an
object's change count is small and bounded by how often people edit one master record.
Joins between changes and payments pre-aggregate the payments per (supplier, day) first,
so a supplier holding a large share of the payments adds one row per day, not per payment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.columns import MONEY, alnum_key, code, digits_only, is_blank, strip_leading_zeros
from ledgerlens.operators.core import DOC_KEY, is_posted, unique_headers, unique_lines
from ledgerlens.operators.ledger import manual_journals
from ledgerlens.operators.subledger import posted_docs

CHANGE_KEY = ("object_class", "object_id", "change_id", "table_name", "row_key", "field", "action")
PERIOD_START = dt.date(2022, 1, 1)
BANK_FIELDS = ("BANKN", "IBAN")

# Event types of change-log rows: (table, fields or None for any field, event type).
EVENT_TYPES = (
    ("LFBK", ("BANKN", "IBAN"), "supplier_bank"),
    ("LFB1", ("ZAHLS",), "payment_block"),
    ("EKPO", ("NETPR",), "po_price"),
    ("EKPO", ("MENGE", "NETWR"), "po_amount"),
    ("BSEG", ("AUGDT",), "clearing_date"),
    ("BSEG", ("ZTERM", "ZFBDT"), "payment_terms"),
    ("BSEG", ("ZLSPR",), "item_block"),
    ("LFA1", None, "supplier_master"),
)


def unique_changes(changes: DataFrame) -> DataFrame:
    """Change-log rows without exact repeats (rows sharing the change key are copies)."""
    return changes.dropDuplicates(list(CHANGE_KEY))


def event_type():
    table, field = code("table_name"), code("field")
    expr = None
    for t, fields, name in EVENT_TYPES:
        pred = table == t
        if fields is not None:
            pred = pred & field.isin(list(fields))
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    return expr


def type_changes(changes: DataFrame) -> DataFrame:
    """Typed change rows of already-unique change-log rows; untyped rows drop."""
    return (changes.withColumn("event_type", event_type())
            .filter(F.col("event_type").isNotNull())
            .select(*CHANGE_KEY[:-1], "action", "changed_at", "user_id", "event_type", "old_value", "new_value")
            .select("object_class", "object_id", "change_id", "table_name", "row_key", "field", "action",
                    "changed_at", "user_id", "event_type", "old_value", "new_value"))


def change_events(changes: DataFrame) -> DataFrame:
    """Change-log rows typed into audit events by table and field."""
    return type_changes(unique_changes(changes))


def bank_changes(changes: DataFrame, fields: Sequence[str] = BANK_FIELDS) -> DataFrame:
    """Supplier bank changes, one per (supplier, field, change id), ordered per supplier and field.

    A delete and an insert under one change id form one change: the old value from the
    delete, the new value from the insert. ``seq`` numbers the changes of a supplier and
    field by time, then change id.
    """
    c = unique_changes(changes).filter((code("table_name") == "LFBK") & code("field").isin(list(fields)))
    act = code("action")
    g = (c.groupBy("object_id", code("field").alias("field"), "change_id")
         .agg(F.min("changed_at").alias("changed_at"),
              F.max(F.when(act.isin("D", "U"), F.col("old_value"))).alias("old_value"),
              F.max(F.when(act.isin("I", "U"), F.col("new_value"))).alias("new_value")))
    w = Window.partitionBy("object_id", "field").orderBy("changed_at", "change_id")
    return g.withColumn("seq", F.row_number().over(w))


def bank_flip_flops(changes: DataFrame) -> DataFrame:
    """Bank details changed and later changed back to an earlier value.

    A pair (i, j) is a case when change j sets the value that change i replaced. The pair
    join is on (supplier, field, value), so only changes that share a value meet.
    """
    b = bank_changes(changes)
    i = b.filter(F.col("old_value").isNotNull()).select(
        "object_id", "field", F.col("old_value").alias("value"), F.col("change_id").alias("change_i"),
        F.col("changed_at").alias("at_i"), F.col("seq").alias("seq_i"))
    j = b.filter(F.col("new_value").isNotNull()).select(
        "object_id", "field", F.col("new_value").alias("value"), F.col("change_id").alias("change_j"),
        F.col("changed_at").alias("at_j"), F.col("seq").alias("seq_j"))
    return (i.join(j, ["object_id", "field", "value"], "inner")
            .filter(F.col("seq_i") < F.col("seq_j"))
            .select("object_id", "field", "change_i", "change_j", "value",
                    F.datediff(F.to_date("at_j"), F.to_date("at_i")).alias("gap_days"),
                    (F.col("seq_j") - F.col("seq_i") - 1).cast("long").alias("between")))


def bank_account_history(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Validity spell of each bank value set by a change, and the payments made within it."""
    b = bank_changes(changes)
    w = Window.partitionBy("object_id", "field").orderBy("seq")
    spells = (b.withColumn("valid_to", F.lead("changed_at").over(w))
              .withColumn("_next_exists", F.lead("seq").over(w).isNotNull())
              .withColumn("removed", F.col("_next_exists") & F.lead("new_value").over(w).isNull())
              .filter(F.col("new_value").isNotNull())
              .select("object_id", "field", "change_id", F.col("new_value").alias("value"),
                      F.col("changed_at").alias("valid_from"), "valid_to", "removed"))
    daily = (runs.filter(~F.coalesce(F.col("proposal"), F.lit(False)))
             .groupBy(F.col("partner_id").alias("object_id"), "run_date")
             .agg(F.count(F.lit(1)).alias("n")))
    inside = (F.col("run_date") >= F.to_date("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("run_date") < F.to_date("valid_to")))
    counted = (spells.join(daily, "object_id", "left")
               .groupBy("object_id", "field", "change_id", "value", "valid_from", "valid_to", "removed")
               .agg(F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).cast("long").alias("payments")))
    return counted


def payment_block_periods(changes: DataFrame) -> DataFrame:
    """Each supplier payment block with the first later unblock of the same supplier."""
    c = unique_changes(changes).filter((code("table_name") == "LFB1") & (code("field") == "ZAHLS"))
    blocked = ~is_blank("new_value")
    c = (c.withColumn("_t", F.unix_micros(F.col("changed_at").cast("timestamp")))
         .withColumn("_unblock", F.when(~blocked, F.col("changed_at"))))
    w = Window.partitionBy("object_id").orderBy("_t").rangeBetween(1, Window.unboundedFollowing)
    out = (c.withColumn("unblocked_at", F.min("_unblock").over(w))
           .filter(blocked)
           .select("object_id", "change_id", F.trim(F.col("new_value")).alias("block_key"),
                   F.col("changed_at").alias("blocked_at"), "unblocked_at",
                   F.datediff(F.to_date("unblocked_at"), F.to_date("changed_at")).alias("days")))
    return out


def posted_item_changes(changes: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Changes to accounting documents, with the document's payables, receivables and
    manual character and its debit value.

    The object id of a document change is company (4), document (10) and year (4).
    """
    c = (unique_changes(changes).filter(code("object_class") == "BELEG")
         .select("change_id", F.substring("object_id", 1, 4).alias("company"),
                 F.substring("object_id", 5, 10).alias("doc_id"),
                 F.substring("object_id", 15, 4).try_cast("int").alias("fiscal_year"),
                 "field", "action",
                 (code("field") == "AUGDT").alias("is_clearing_date")))
    # Few documents are ever changed, so only theirs enter the shuffles of the ledger.
    changed = c.select(*DOC_KEY).distinct()
    lines, headers = (t.join(changed, list(DOC_KEY), "left_semi") for t in (lines, headers))
    found = unique_headers(headers).select(*DOC_KEY).withColumn("found", F.lit(True))
    doc = (unique_lines(lines).groupBy(*DOC_KEY)
           .agg(F.bool_or(code("account_type") == "K").alias("has_ap"),
                F.bool_or(code("account_type") == "D").alias("has_ar"),
                F.coalesce(F.sum(F.when(code("side") == "S", F.col("local_amount"))), F.lit(0)).cast(MONEY)
                .alias("value")))
    manual = manual_journals(headers).select(*DOC_KEY, F.col("is_manual").alias("manual"))
    j = (c.join(found, list(DOC_KEY), "left")
         .join(doc, list(DOC_KEY), "left")
         .join(manual, list(DOC_KEY), "left"))
    f = F.coalesce(F.col("found"), F.lit(False))
    return j.select("change_id", "company", "doc_id", "fiscal_year", "field", "action", "is_clearing_date",
                    f.alias("found"),
                    F.when(f, F.coalesce(F.col("has_ap"), F.lit(False))).alias("has_ap"),
                    F.when(f, F.coalesce(F.col("has_ar"), F.lit(False))).alias("has_ar"),
                    F.when(f, F.col("manual")).alias("manual"),
                    F.when(f, F.coalesce(F.col("value"), F.lit(0).cast(MONEY))).alias("value"))


def master_records(partners: DataFrame, po_lines: DataFrame, lines: DataFrame, headers: DataFrame,
                   start: dt.date = PERIOD_START) -> DataFrame:
    """Suppliers with their activity since ``start``: orders, invoices, postings."""
    s = partners.filter(code("partner_kind") == "S").dropDuplicates(["partner_id"])
    pos = (po_lines.filter(F.col("po_date") >= F.lit(start))
           .select(F.col("supplier_id").alias("partner_id")).distinct().withColumn("has_po", F.lit(True)))
    hdr = posted_docs(headers, ["doc_type", "posting_date"]).filter(F.col("posting_date") >= F.lit(start))
    posted = unique_lines(lines.filter(F.col("partner_id").isNotNull())).join(hdr, list(DOC_KEY), "inner")
    inv = (posted.filter((code("account_type") == "K") & code("doc_type").isin("KR", "RE"))
           .select("partner_id").distinct().withColumn("has_invoice", F.lit(True)))
    post = posted.select("partner_id").distinct().withColumn("has_posting", F.lit(True))
    j = s.join(pos, "partner_id", "left").join(inv, "partner_id", "left").join(post, "partner_id", "left")
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_po", "has_invoice", "has_posting")}
    return j.select("partner_id", "name", "account_group", *[v.alias(k) for k, v in flags.items()],
                    (flags["has_po"] | flags["has_invoice"] | flags["has_posting"]).alias("active"))


def duplicate_partners(partners: DataFrame) -> DataFrame:
    """Partners sharing a cleansed name, street, phone or bank account with another."""
    p = partners.dropDuplicates(["partner_id"])
    attrs = [("name", alnum_key("name")), ("street", alnum_key("street")), ("phone", digits_only("phone")),
             ("bank_account", F.trim(F.col("bank_account")))]
    long = (p.select("partner_id", F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), e.alias("value"))
                                                      for a, e in attrs])))
            .filter(F.col("value").isNotNull() & (F.col("value") != ""))
            .distinct())
    shared = (long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("partners"))
              .filter(F.col("partners") >= 2))
    return long.join(shared, ["attribute", "value"], "inner").select("attribute", "value", "partner_id", "partners")


def normalize_keys(partners: DataFrame) -> DataFrame:
    """Join keys for partners: id without leading zeros and a letters-and-digits name key."""
    p = partners.dropDuplicates(["partner_id"]).select(
        "partner_id", strip_leading_zeros("partner_id").alias("id_key"), alnum_key("name").alias("name_key"))
    usable = p.filter(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    shared = (usable.groupBy("name_key").agg(F.count_distinct("partner_id").alias("_n"))
              .filter(F.col("_n") > 1).select("name_key", F.lit(True).alias("name_collides")))
    return (p.join(shared, "name_key", "left")
            .select("partner_id", "id_key", "name_key", F.coalesce(F.col("name_collides"), F.lit(False))
                    .alias("name_collides")))


def credit_limits(credit: DataFrame, areas: DataFrame) -> DataFrame:
    """Effective credit limit per customer and credit area.

    ``credit(customer, credit_area, individual_limit, credit_account)``, ``areas(credit_area,
    default_limit)``. A customer's own limit is its individual limit, else the area
    default; the effective limit is the greater of that and the own limit of its credit
    account (another customer whose limit it shares).
    """
    own = (credit.join(areas, "credit_area", "left")
           .withColumn("own_limit", F.coalesce(F.col("individual_limit"), F.col("default_limit"))))
    account = own.select(F.col("customer").alias("credit_account"), "credit_area",
                         F.col("own_limit").alias("account_limit"))
    return (own.join(account, ["credit_account", "credit_area"], "left")
            .select("customer", "credit_area", "individual_limit", "default_limit", "own_limit", "credit_account",
                    "account_limit",
                    F.greatest(F.col("own_limit"), F.col("account_limit")).alias("effective_limit")))


def customer_master(partners: DataFrame, sales_items: DataFrame, lines: DataFrame, headers: DataFrame,
                    since: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Customers with what they did since ``since``: ordered, received, were billed or had a posted item.

    Activity is added up per customer before it meets the master, so a customer with very
    many documents costs one row in the join.
    """
    sold = (sales_items.filter((F.col("created_on") >= F.lit(since)) & F.col("kind").isin("order", "delivery", "bill"))
            .select(F.col("customer_id").alias("partner_id"), "kind", F.col("created_on").alias("day")))
    posted = headers.filter(is_posted() & (F.col("posting_date") >= F.lit(since))).select(
        *DOC_KEY, F.col("posting_date").alias("day")).distinct()
    items = (lines.filter((F.col("account_type") == "D") & F.col("partner_id").isNotNull())
             .select(*DOC_KEY, "partner_id").distinct().join(posted, list(DOC_KEY))
             .select("partner_id", F.lit("item").alias("kind"), "day"))
    kinds = ("order", "delivery", "bill", "item")
    active = (sold.unionByName(items).groupBy("partner_id")
              .agg(*[F.max(F.col("kind") == k).alias(f"has_{k}") for k in kinds], F.max("day").alias("last_activity")))
    flags = [F.coalesce(f"has_{k}", F.lit(False)).alias(f"has_{k}") for k in kinds]
    return (partners.filter(F.col("partner_kind") == "C").join(active, "partner_id", "left")
            .select("partner_id", "name", "account_group", "country", *flags,
                    F.col("last_activity").isNotNull().alias("active"), "last_activity"))
