"""Tests on the payment runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import currency


def foreign_bank_payments(payments: DataFrame, partners: DataFrame, rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Supplier payments to a bank outside the supplier's country, each with its value in EUR.

    The country comes from the partner master, else from the payment itself. Payments per
    partner are counted by an aggregate that joins back, so a partner with very many payments
    is not held in one window.
    """
    def country(name: str):
        return F.upper(F.trim(F.col(name)))

    paid = payments.filter(~F.col("proposal")).dropDuplicates(["company", "doc_id"])
    known = partners.select("partner_id", F.col("country").alias("_master"))
    paid = (paid.join(known, "partner_id", "left")
            .withColumn("supplier_country", F.coalesce(country("_master"), country("country")))
            .withColumn("bank_country", country("bank_country")))
    both = (F.col("supplier_country") != "") & (F.col("bank_country") != "")
    paid = paid.withColumn("_abroad", F.coalesce(both & (F.col("supplier_country") != F.col("bank_country")), F.lit(False)))
    home = F.coalesce(both & (F.col("supplier_country") == F.col("bank_country")), F.lit(False))
    counts = paid.groupBy("partner_id").agg(F.count_if("_abroad").alias("payments_abroad"), F.max(home).alias("also_home"))
    out = currency.convert(paid.filter("_abroad"), rates, currencies, "amount", "currency", "run_date")
    return out.join(counts, "partner_id").select(
        "company", "doc_id", "partner_id", "payee_name", "supplier_country", "bank_country", "run_date", "amount_eur",
        "payments_abroad", "also_home")
