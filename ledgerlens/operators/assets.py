"""Fixed assets and the tracing of bank outflows, from ledger lines.

Bank outflows are followed one clearing hop: from the payment document's counter lines
to the lines that share their clearing key (the invoices a payment settled) and on to
those documents' expense lines. A line reached through n clearing keys gives 1/n of its
value to each key; the share is a window count over the reached line, so no line's
value is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.columns import MONEY, code, is_blank, signed
from ledgerlens.operators.core import DOC_KEY, LINE_KEY, checked_broadcast, unique_lines
from ledgerlens.operators.currency import convert
from ledgerlens.operators.subledger import posted_docs

DEPRECIATION_TYPES = ("AF",)


def asset_register(lines: DataFrame, headers: DataFrame, companies: DataFrame, currencies: DataFrame,
                   rates: DataFrame, to_currency: str = "EUR") -> DataFrame:
    """Asset accounts per company and year: acquisitions, retirements, depreciation, book value.

    Asset postings are the posted asset lines (account type A), converted to EUR at the
    posting date. Depreciation is the asset credits of depreciation documents (type AF);
    other asset debits are acquisitions and other asset credits retirements. ``periods``
    counts the periods with depreciation, the depreciation term observed so far.
    """
    cur = checked_broadcast(companies.select("company", F.col("currency").alias("local_currency"))
                            .dropDuplicates(["company"]))
    h = posted_docs(headers, ["doc_type", "posting_date", "period"])
    a = (unique_lines(lines.filter(code("account_type") == "A")).join(h, list(DOC_KEY), "inner")
         .join(cur, "company", "left").withColumn("signed_local", signed("local_amount")))
    conv = convert(a, rates, currencies, "signed_local", "local_currency", "posting_date", to_currency,
                   out="signed_eur")
    dep = code("doc_type").isin(list(DEPRECIATION_TYPES)) & (code("side") == "H")
    acq = ~code("doc_type").isin(list(DEPRECIATION_TYPES)) & (code("side") == "S")
    ret = ~code("doc_type").isin(list(DEPRECIATION_TYPES)) & (code("side") == "H")

    def total(pred, c):
        return F.coalesce(F.sum(F.when(pred, F.col(c))), F.lit(0)).cast(MONEY)

    return (conv.groupBy("company", "account", "fiscal_year")
            .agg(total(acq, "signed_local").alias("acquisitions"), (-total(ret, "signed_local")).alias("retirements"),
                 (-total(dep, "signed_local")).alias("depreciation"),
                 F.sum("signed_local").cast(MONEY).alias("net_change"),
                 F.sum("signed_eur").cast(MONEY).alias("net_change_eur"),
                 F.count_distinct(F.when(dep, F.col("period"))).alias("periods"),
                 F.count(F.lit(1)).alias("postings"),
                 F.bool_or(F.col("rate_missing")).alias("rate_missing")))


TARGET_KINDS = (("K", "supplier"), ("D", "customer"), ("M", "material"), ("A", "asset"))
PAYROLL_WORDS = r"(?i)(salar|wage|payroll|lohn|gehalt)"


def trace_bank_outflows(lines: DataFrame, headers: DataFrame, chart: DataFrame) -> DataFrame:
    """Bank credits followed to what they paid, by kind: payroll, supplier, customer,
    material, asset or ledger.

    Outflow documents credit a bank account and debit something that is not a bank
    account (bank-to-bank transfers drop out). Their non-bank lines are the first hop;
    a first-hop line with a clearing key is followed to the other documents' lines in
    that clearing group, and from those documents to their expense lines. Per outflow
    document and kind: the value reached, shared 1/n across the n clearing keys that
    reach a line.
    """
    bank = checked_broadcast(chart.select("company", "account", F.coalesce(F.col("is_bank"), F.lit(False)).alias("bank"),
                                          F.coalesce(F.col("description"), F.lit("")).alias("text")))
    u = (unique_lines(lines).join(posted_docs(headers, []), list(DOC_KEY), "inner")
         .join(bank, ["company", "account"], "left")
         .withColumn("bank", F.coalesce(F.col("bank"), F.lit(False))))
    docs = (u.groupBy(*DOC_KEY)
            .agg(F.bool_or(F.col("bank") & (code("side") == "H")).alias("_bank_credit"),
                 F.bool_or(~F.col("bank") & (code("side") == "S")).alias("_other_debit"),
                 F.sum(F.when(F.col("bank") & (code("side") == "H"), F.col("local_amount"))).alias("bank_credit"))
            .filter("_bank_credit and _other_debit").drop("_bank_credit", "_other_debit"))
    first = u.join(docs.select(*DOC_KEY), list(DOC_KEY), "left_semi").filter(~F.col("bank"))
    kind = F.coalesce(*[F.when(code("account_type") == t, F.lit(k)) for t, k in TARGET_KINDS],
                      F.when(F.col("text").rlike(PAYROLL_WORDS), F.lit("payroll")), F.lit("ledger"))
    group = ["company", "clearing_doc", "clearing_date"]
    hop_keys = (first.filter(~is_blank("clearing_doc"))
                .select(*group, F.col("doc_id").alias("out_doc"), F.col("fiscal_year").alias("out_fy")).distinct())
    partners = (u.filter(~is_blank("clearing_doc")).join(hop_keys, group, "inner")
                .filter(~((F.col("doc_id") == F.col("out_doc")) & (F.col("fiscal_year") == F.col("out_fy"))))
                .select(F.struct(*group).alias("gkey"), "out_doc", "out_fy", *DOC_KEY).distinct())
    reached = (partners.join(u.filter(~F.col("bank") & (code("account_type") != "K") & (code("account_type") != "D")),
                             list(DOC_KEY), "inner"))
    w = Window.partitionBy(*LINE_KEY)
    keys_reaching = F.size(F.collect_set(F.struct("gkey", "out_doc", "out_fy")).over(w))
    second = (reached.withColumn("_share", F.lit(1.0) / keys_reaching)
              .select(F.col("out_fy").alias("fiscal_year"), "company", F.col("out_doc").alias("doc_id"), kind.alias("kind"),
                      (signed("local_amount") * F.col("_share")).alias("value"), F.lit(2).alias("hop")))
    direct = first.select("fiscal_year", "company", "doc_id", kind.alias("kind"), signed("local_amount").alias("value"),
                          F.lit(1).alias("hop"))
    return (direct.unionByName(second).groupBy("company", "fiscal_year", "doc_id", "hop", "kind")
            .agg(F.sum("value").cast(MONEY).alias("value"))
            .join(docs.select(*DOC_KEY, F.col("bank_credit").cast(MONEY).alias("bank_credit")), list(DOC_KEY), "inner"))
