"""Sales figures from the ledger: profitability, reductions per customer, and consolidation of
partner figures across systems.

Billing documents are the ledger documents created by billing (origin ``VBRK``). The
customer of a billing document is filled onto every line from its customer line with a
window over the document key, which reuses the line table's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.columns import MONEY, code, signed
from ledgerlens.operators.core import DOC_KEY, checked_broadcast, unique_lines
from ledgerlens.operators.subledger import posted_docs

BILLING_ORIGIN = "VBRK"


def _categorised(lines: DataFrame, headers: DataFrame, chart: DataFrame, header_cols: Sequence[str]) -> DataFrame:
    cat = checked_broadcast(chart.select("company", "account", "statement_category"))
    h = posted_docs(headers, list(header_cols))
    return (unique_lines(lines).join(h, list(DOC_KEY), "inner")
            .join(cat, ["company", "account"], "left")
            .withColumn("category", F.coalesce(F.col("statement_category"), F.lit("UNMAPPED"))))


def _with_customer(df: DataFrame) -> DataFrame:
    """Fill each line's customer from the customer lines of its document (lowest line)."""
    w = Window.partitionBy(*DOC_KEY)
    cust = F.when((code("account_type") == "D") & F.col("partner_id").isNotNull(), F.struct("line", "partner_id"))
    return (df.withColumn("_c", F.min(cust).over(w))
            .withColumn("_n", F.size(F.collect_set(F.when(code("account_type") == "D", F.col("partner_id"))).over(w)))
            .withColumn("customer", F.coalesce(F.when(code("account_type") == "D", F.col("partner_id")),
                                               F.col("_c.partner_id")))
            .withColumn("several_customers", F.col("_n") > 1)
            .drop("_c", "_n"))


def profitability(lines: DataFrame, headers: DataFrame, chart: DataFrame) -> DataFrame:
    """Gross sales, reductions, net sales, cost of goods and gross profit per company and period.

    Amounts are turned to the profit view (revenue positive): gross sales are minus the
    revenue balance, reductions minus the reductions balance, so net sales = gross sales
    + reductions and gross profit = net sales - cost of goods. ``billed_sales`` is the part
    of gross sales posted by billing documents.
    """
    j = _categorised(lines, headers, chart, ["period", "origin"])
    amt = signed("local_amount")
    billed = code("origin") == BILLING_ORIGIN

    def total(pred):
        return F.coalesce(F.sum(F.when(pred, amt)), F.lit(0))

    agg = (j.groupBy("company", "fiscal_year", "period")
           .agg((-total(F.col("category") == "REV")).alias("gross_sales"),
                (-total(F.col("category") == "RED")).alias("reductions"),
                total(F.col("category") == "COGS").alias("cost_of_goods"),
                (-total((F.col("category") == "REV") & billed)).alias("billed_sales")))
    return agg.select("company", "fiscal_year", "period",
                      *[F.col(c).cast(MONEY).alias(c) for c in ("gross_sales", "reductions")],
                      (F.col("gross_sales") + F.col("reductions")).cast(MONEY).alias("net_sales"),
                      F.col("cost_of_goods").cast(MONEY).alias("cost_of_goods"),
                      (F.col("gross_sales") + F.col("reductions") - F.col("cost_of_goods")).cast(MONEY)
                      .alias("gross_profit"),
                      F.col("billed_sales").cast(MONEY).alias("billed_sales"))


def sales_reductions(lines: DataFrame, headers: DataFrame, chart: DataFrame) -> DataFrame:
    """Gross sales, reductions, net sales and cost per customer and year.

    Lines without a customer take the customer of their document; documents with more
    than one customer are counted per customer.
    """
    j = _with_customer(_categorised(lines, headers, chart, []))
    amt = signed("local_amount")

    def total(cat):
        return F.coalesce(F.sum(F.when(F.col("category") == cat, amt)), F.lit(0))

    doc = F.struct("fiscal_year", "doc_id")
    agg = (j.filter(F.col("customer").isNotNull())
           .groupBy("company", "customer", "fiscal_year")
           .agg((-total("REV")).alias("gross_sales"), (-total("RED")).alias("reductions"),
                total("COGS").alias("cost"),
                F.count_distinct(F.when(F.col("several_customers"), doc)).alias("shared_documents")))
    return agg.select("company", "customer", "fiscal_year", F.col("gross_sales").cast(MONEY).alias("gross_sales"),
                      F.col("reductions").cast(MONEY).alias("reductions"),
                      (F.col("gross_sales") + F.col("reductions")).cast(MONEY).alias("net_sales"),
                      F.col("cost").cast(MONEY).alias("cost"), "shared_documents")


def partner_figures(lines: DataFrame, headers: DataFrame, chart: DataFrame, system: str) -> DataFrame:
    """Per system, company, partner and year: supplier spend, spend by category, key-account sales.

    Supplier spend is the credit to supplier lines of supplier invoices (KR, RE) less
    credit memos (KG); key-account sales the debit to customer lines of customer invoices
    (DR) less credit notes (DG). Category spend attributes the invoices' expense lines to
    the document's supplier.
    """
    j = _categorised(lines, headers, chart, ["doc_type"])
    w = Window.partitionBy(*DOC_KEY)
    supplier = F.min(F.when(code("account_type") == "K", F.struct("line", "partner_id"))).over(w)
    j = j.withColumn("_supplier", supplier["partner_id"])
    t = code("doc_type")
    spend = (j.filter((code("account_type") == "K") & t.isin("KR", "RE", "KG"))
             .select("company", "partner_id", "fiscal_year", F.lit("supplier_spend").alias("figure"),
                     F.lit("").alias("category"), (-signed("local_amount")).alias("amount")))
    cats = (j.filter((code("account_type") != "K") & t.isin("KR", "RE", "KG") & F.col("_supplier").isNotNull())
            .select("company", F.col("_supplier").alias("partner_id"), "fiscal_year",
                    F.lit("category_spend").alias("figure"), "category", signed("local_amount").alias("amount")))
    sales = (j.filter((code("account_type") == "D") & t.isin("DR", "DG"))
             .select("company", "partner_id", "fiscal_year", F.lit("key_account_sales").alias("figure"),
                     F.lit("").alias("category"), signed("local_amount").alias("amount")))
    return (spend.unionByName(cats).unionByName(sales).filter(F.col("partner_id").isNotNull())
            .groupBy("company", "partner_id", "fiscal_year", "figure", "category")
            .agg(F.sum("amount").cast(MONEY).alias("amount"))
            .withColumn("system", F.lit(system)))


CONSOLIDATION_KEY = ("system", "company", "partner_id", "fiscal_year", "figure", "category")


def consolidate_regions(figures: DataFrame, watchlist: DataFrame | None, loaded: DataFrame | None) -> DataFrame:
    """New rows of partner figures, of all partners or those on a watch list, without keys already loaded."""
    new = figures
    if watchlist is not None:
        new = new.join(watchlist.select("partner_id").distinct(), "partner_id", "left_semi")
    if loaded is not None:
        new = new.join(loaded.select(*CONSOLIDATION_KEY), list(CONSOLIDATION_KEY), "left_anti")
    return new.select(*CONSOLIDATION_KEY, "amount")
