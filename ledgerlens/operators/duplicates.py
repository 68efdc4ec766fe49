"""Duplicate supplier invoices and payments, similar supplier names, invoice number profiles.

Duplicate tests never self-join the invoice table on a loose key. Each invoice is stacked
once per test with that test's key, the keys are counted with a partially aggregated
``groupBy``, and only keys held by two or more documents come back. Pairs are formed only
where the output is a list of pairs, and only from rows that survived every filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY, alnum_key, code, text_shape
from ledgerlens.functions.similarity import jaro_winkler_udf
from ledgerlens.operators.core import DOC_KEY, materialize, unique_lines
from ledgerlens.operators.subledger import item_lines, match_payments, posted_docs

# The six tests: which of supplier, date, amount, reference and name must agree.
TESTS = (
    (1, ("supplier", "date", "amount", "reference")),
    (2, ("date", "amount", "reference")),
    (3, ("supplier", "amount", "reference")),
    (4, ("supplier", "date", "reference")),
    (5, ("supplier", "date", "amount")),
    (6, ("name", "amount", "reference")),
)
KEY_FIELDS = ("supplier", "date", "amount", "reference", "name")


def _unused():
    """Constant stand-ins for the fields a test does not compare, so keys join on equality."""
    return {"supplier": F.lit(""), "date": F.lit("1900-01-01").cast("date"),
            "amount": F.lit(0).cast(MONEY), "reference": F.lit(""), "name": F.lit("")}


def supplier_invoices(lines: DataFrame, headers: DataFrame, partners: DataFrame,
                      doc_types: Sequence[str] = ("KR", "RE")) -> DataFrame:
    """Posted supplier documents of the given types with exactly one supplier.

    amount: summed supplier-line local amount; reference: header reference trimmed and
    upper-cased; name: the supplier's name key (letters and digits, upper case).
    """
    hdr = posted_docs(headers, ["doc_type", "doc_date", "reference"]).filter(
        code("doc_type").isin([t.upper() for t in doc_types]))
    k = unique_lines(lines.filter(code("account_type") == "K"))
    docs = (k.groupBy(*DOC_KEY)
            .agg(F.count_distinct("partner_id").alias("_partners"), F.max("partner_id").alias("partner_id"),
                 F.sum("local_amount").cast(MONEY).alias("amount"))
            .filter(F.col("_partners") == 1)
            .join(hdr, list(DOC_KEY), "inner"))
    names = partners.select("partner_id", alnum_key("name").alias("name")).dropDuplicates(["partner_id"])
    return (docs.join(names, "partner_id", "left")
            .select(*DOC_KEY, "partner_id", "doc_type", "amount",
                    F.upper(F.trim(F.col("reference"))).alias("reference"),
                    F.col("doc_date").alias("date"),
                    F.when(F.col("name") != "", F.col("name")).alias("name")))


def invoice_table(lines: DataFrame, headers: DataFrame, partners: DataFrame, invoices: DataFrame | None = None,
                  doc_types: Sequence[str] = ("KR", "RE")) -> DataFrame:
    """``supplier_invoices`` computed once and checkpointed (one row per invoice document),
    since the duplicate tests read it from several branches; or the table passed in."""
    if invoices is not None:
        return invoices
    return materialize(supplier_invoices(lines, headers, partners, doc_types))


def test_keys(invoices: DataFrame) -> DataFrame:
    """One row per (invoice, test) whose compared fields are all present, with its key."""
    src = {"supplier": F.col("partner_id"), "date": F.col("date"), "amount": F.col("amount"),
           "reference": F.col("reference"), "name": F.col("name")}
    rows = []
    unused = _unused()
    for t, fields in TESTS:
        valid = F.lit(True)
        for f in fields:
            valid = valid & src[f].isNotNull()
        rows.append(F.struct(F.lit(t).alias("test"), valid.alias("valid"),
                             *[(src[f] if f in fields else unused[f]).alias(f"k_{f}") for f in KEY_FIELDS]))
    return (invoices.select(*DOC_KEY, F.inline(F.array(*rows)))
            .filter("valid").drop("valid"))


def duplicate_invoices(lines: DataFrame, headers: DataFrame, partners: DataFrame,
                       invoices: DataFrame | None = None) -> DataFrame:
    """Supplier invoices agreeing with another invoice under one of six tests.

    ``test`` is the lowest test hit and ``matches`` the number of other documents
    agreeing under it. All invoices are tested, not only exact copies.
    """
    inv = invoice_table(lines, headers, partners, invoices)
    keys = test_keys(inv)
    kcols = ["company", "test"] + [f"k_{f}" for f in KEY_FIELDS]
    counts = keys.groupBy(*kcols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    hits = (keys.join(counts, kcols, "inner")
            .groupBy(*DOC_KEY).agg(F.min(F.struct("test", "n")).alias("hit")))
    return (inv.join(hits, list(DOC_KEY), "inner")
            .select(*DOC_KEY, "partner_id", "amount", "reference", F.col("hit.test").alias("test"),
                    (F.col("hit.n") - 1).alias("matches")))


def reversed_documents(headers: DataFrame) -> DataFrame:
    """(company, doc_id) of documents that some posted header reverses."""
    return (posted_docs(headers, ["reversal_of"]).filter(F.col("reversal_of").isNotNull())
            .select("company", F.col("reversal_of").alias("doc_id")).distinct())


def duplicate_payments(lines: DataFrame, headers: DataFrame, partners: DataFrame, runs: DataFrame,
                       invoices: DataFrame | None = None, matches: DataFrame | None = None) -> DataFrame:
    """Pairs of duplicate invoices that were each paid, by different payment documents.

    Reversed invoices and reversed payments are left out. Only invoices that are in a
    duplicate group, paid and not reversed reach the pair join. ``invoices``
    (``supplier_invoices``) and ``matches`` (``match_payments``) may be passed in when an
    audit run has already written them.
    """
    inv = invoice_table(lines, headers, partners, invoices)
    keys = test_keys(inv)
    kcols = ["company", "test"] + [f"k_{f}" for f in KEY_FIELDS]
    counts = keys.groupBy(*kcols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    dup_keys = keys.join(counts.drop("n"), kcols, "left_semi")
    rev = reversed_documents(headers)
    matches = matches if matches is not None else match_payments(lines, headers, runs)
    paid = (matches.filter(F.col("source").isNotNull())
            .groupBy(*DOC_KEY).agg(F.min("payment_doc").alias("payment_doc"))
            .join(rev, ["company", "doc_id"], "left_anti")
            .join(rev.withColumnRenamed("doc_id", "payment_doc"), ["company", "payment_doc"], "left_anti"))
    # Only paid, unreversed invoices in a duplicate group remain: a small set, read by both
    # sides of the pair join, so it is checkpointed once.
    cand = materialize(dup_keys.join(paid, list(DOC_KEY), "inner")
                       .join(inv.select(*DOC_KEY, "amount"), list(DOC_KEY), "inner"))
    side = ("fiscal_year", "doc_id", "payment_doc", "amount")
    a = cand.select(*kcols, *[F.col(c).alias(f"a_{c}") for c in side])
    b = cand.select(*kcols, *[F.col(c).alias(f"b_{c}") for c in side])
    pairs = (a.join(b, kcols, "inner")
             .filter(((F.col("a_doc_id") < F.col("b_doc_id"))
                      | ((F.col("a_doc_id") == F.col("b_doc_id")) & (F.col("a_fiscal_year") < F.col("b_fiscal_year"))))
                     & (F.col("a_payment_doc") != F.col("b_payment_doc")))
             .groupBy("company", "a_fiscal_year", "a_doc_id", "b_fiscal_year", "b_doc_id", "a_payment_doc", "b_payment_doc",
                      "a_amount", "b_amount")
             .agg(F.min("test").alias("test")))
    pay_docs = cand.select("company", F.col("payment_doc").alias("doc_id")).distinct()
    pay_total = (item_lines(lines, headers, [], types=["K"]).join(pay_docs, ["company", "doc_id"], "left_semi")
                 .groupBy("company", F.col("doc_id").alias("payment_doc"))
                 .agg(F.sum("local_amount").cast(MONEY).alias("total")))
    out = pairs
    for p in ("a", "b"):
        out = out.join(pay_total.select("company", F.col("payment_doc").alias(f"{p}_payment_doc"),
                                        F.col("total").alias(f"payment_total_{p}")),
                       ["company", f"{p}_payment_doc"], "left")
    return out.select("company", F.col("a_doc_id").alias("doc_a"), F.col("b_doc_id").alias("doc_b"), "test",
                      F.col("a_payment_doc").alias("payment_a"), F.col("b_payment_doc").alias("payment_b"),
                      F.col("a_amount").alias("amount_a"), F.col("b_amount").alias("amount_b"),
                      "payment_total_a", "payment_total_b")


def similar_supplier_payments(lines: DataFrame, headers: DataFrame, partners: DataFrame,
                              amount_tolerance: float = 1.0, low: float = 0.92, high: float = 1.0) -> DataFrame:
    """Pairs of supplier documents with one reference, close amounts and similar names.

    Candidates are blocked on (company, reference, amount bucket of width
    ``amount_tolerance``), one side spread over the neighbouring buckets, so the
    similarity UDF only sees pairs that already agree on reference and amount.
    """
    inv = invoice_table(lines, headers, partners, doc_types=("KR", "RE", "KG")).filter(F.col("reference").isNotNull())
    bucket = F.floor(F.col("amount") / F.lit(amount_tolerance))
    a = inv.select("company", "reference", F.col("doc_id").alias("doc_a"), F.col("partner_id").alias("partner_a"),
                   F.col("amount").alias("amount_a"), F.col("name").alias("name_a"),
                   F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"))
    b = inv.select("company", "reference", F.col("doc_id").alias("doc_b"), F.col("partner_id").alias("partner_b"),
                   F.col("amount").alias("amount_b"), F.col("name").alias("name_b"), bucket.alias("bucket"))
    cand = (a.join(b, ["company", "reference", "bucket"], "inner")
            .filter((F.col("doc_a") < F.col("doc_b")) & (F.col("partner_a") != F.col("partner_b"))
                    & (F.abs(F.col("amount_a") - F.col("amount_b")) <= F.lit(amount_tolerance))
                    & F.col("name_a").isNotNull() & F.col("name_b").isNotNull()
                    & (F.col("name_a") != F.col("name_b"))))
    scored = cand.withColumn("similarity", jaro_winkler_udf("name_a", "name_b"))
    return (scored.filter((F.col("similarity") > low) & (F.col("similarity") < high))
            .select("company", "doc_a", "doc_b", "partner_a", "partner_b", "similarity"))


def invoice_number_patterns(lines: DataFrame, headers: DataFrame, partners: DataFrame) -> DataFrame:
    """Invoice number shapes per supplier and how many numbers follow another one.

    ``consecutive`` counts invoices whose number is one more than another invoice's
    number of the same company and supplier; the look-up is a semi join on the number,
    so a supplier with many invoices is not compared pairwise.
    """
    inv = (invoice_table(lines, headers, partners).filter(F.col("reference").isNotNull())
           .withColumn("shape", text_shape("reference"))
           .withColumn("number", F.regexp_replace("reference", r"[^0-9]", "").try_cast("decimal(38,0)")))
    numbers = (inv.filter(F.col("number").isNotNull())
               .select("company", "partner_id", (F.col("number") + 1).cast("decimal(38,0)").alias("number"))
               .distinct().withColumn("follows", F.lit(True)))
    flagged = inv.join(numbers, ["company", "partner_id", "number"], "left")
    return (flagged.groupBy("company", "partner_id", "shape")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count(F.when(F.col("follows"), F.lit(1))).alias("consecutive")))
