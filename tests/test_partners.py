"""Hand-worked cases of the partner and payment jobs, and row numbers over many partitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import access, core, payments, purchasing, sales

DAY = dt.date(2024, 3, 1)


@pytest.fixture()
def money(spark):
    """1 USD = 0.5 EUR from 2024 on."""
    rates = spark.createDataFrame([("M", "USD", "EUR", "79759898", D("0.5"), 1, 1), ("M", "USD", "EUR", "99999999", D("9"), 1, 1)],
                                  "rate_type string, from_currency string, to_currency string, valid_from_inv string, "
                                  "rate decimal(12,5), from_factor int, to_factor int")
    return rates, spark.createDataFrame([("JPY", 0)], "currency string, decimals int")


def test_payments_to_a_bank_abroad(spark, money):
    rows = [("1000", "1", False, "s1", "DE", "US", "USD"), ("1000", "1", True, "s1", "DE", "US", "USD"),
            ("1000", "2", False, "s1", "DE", "de ", "EUR"), ("1000", "3", False, "s2", "FR", "", "EUR"),
            ("1000", "4", False, "new", "FR", "DE", "EUR")]
    runs = spark.createDataFrame([(c, d, p, s, s, k, b, DAY, D("10"), cur) for c, d, p, s, k, b, cur in rows], (
        "company string, doc_id string, proposal boolean, partner_id string, payee_name string, country string, "
        "bank_country string, run_date date, amount decimal(19,4), currency string"))
    partners = spark.createDataFrame([("s1", "DE"), ("s2", "US")], "partner_id string, country string")
    found = payments.foreign_bank_payments(runs, partners, *money).orderBy("doc_id").collect()
    assert [(r.doc_id, r.supplier_country, r.bank_country, r.amount_eur, r.payments_abroad, r.also_home) for r in found] == [
        ("1", "DE", "US", D("5"), 1, True), ("4", "FR", "DE", D("10"), 1, False)]


def test_receipts_beyond_the_order(spark, money):
    orders = spark.createDataFrame([("p1", 1, True, D("10")), ("p2", 1, True, D("10")), ("p3", 1, False, D("1"))],
                                   "po_id string, po_line int, overdelivery_unlimited boolean, quantity decimal(13,3)")
    orders = orders.select("*", *(F.lit("x").alias(c) for c in ("company", "supplier_id", "material")))
    rows = [("p1", "a", "S", D("16"), D("320")), ("p1", "b", "H", D("1"), D("20")), ("p1", "b", "H", D("1"), D("20")),
            ("p2", "c", "S", D("4"), D("8")), ("p3", "d", "S", D("4"), D("8"))]
    history = spark.createDataFrame([(p, 1, "1", d, 1, s, q, a, "USD", DAY) for p, d, s, q, a in rows], (
        "po_id string, po_line int, event_type string, doc_id string, doc_line int, side string, quantity decimal(13,3), "
        "amount decimal(19,4), currency string, posting_date date"))
    found = purchasing.unlimited_overdelivery(orders, history, *money).orderBy("po_id").collect()
    assert [(r.po_id, r.received_quantity, r.excess_quantity, r.received_value, r.excess_value) for r in found] == [
        ("p1", D("15"), D("5"), D("150"), D("50")), ("p2", D("4"), D("0"), D("4"), D("0"))]


def test_every_row_gets_its_own_number(spark):
    rows = spark.range(200_000, numPartitions=7).select(
        F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), F.lit(20)).alias("other"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = core.sequence_number(rows, [F.col("key")])
        out = numbered.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq"), F.count("other")).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tuple(out) == (200_000, 1, 200_000, 200_000)


def test_all_partners_are_consolidated_without_a_watch_list(spark):
    rows = [("s", "1000", str(k), 2024, "supplier_spend", "", D(k)) for k in range(11)]
    figures = spark.createDataFrame(rows, (
        "system string, company string, partner_id string, fiscal_year int, figure string, category string, amount decimal(19,4)"))
    assert sales.consolidate_regions(figures, None, None).count() == 11
    assert sales.consolidate_regions(figures, figures.filter("partner_id = '3'"), figures.filter("partner_id = '4'")).count() == 1


def test_role_chain_of_seventy_levels(spark):
    edges = spark.createDataFrame([(f"r{k}", f"r{k + 1}") for k in range(70)], "parent string, child string").coalesce(1)
    assert access.role_closure(edges).filter("ancestor = 'r0'").count() == 71
