"""Payables and receivables jobs on an engagement folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import core, duplicates, ledger, payments, subledger
from ledgerlens.sources.tables import Extract


def subledger_items(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """The item table, written under the session's checkpoint folder."""
    x = Extract(spark, root)
    items = subledger.subledger_items(x.doc_lines, x.doc_headers)
    if not write:
        return items
    return core.write_table(items, core.output_path(spark, "subledger_items"))


def classify_payables(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    chart = ledger.chart_of_accounts(x.accounts, x.companies)
    return subledger.classify_payables(x.doc_lines, x.doc_headers, chart, x.payment_runs)


def classify_receivables(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    chart = ledger.chart_of_accounts(x.accounts, x.companies)
    return subledger.classify_receivables(x.doc_lines, x.doc_headers, chart)


def payment_timeliness(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return subledger.payment_timeliness(x.doc_lines, x.doc_headers)


def ageing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return subledger.ageing_snapshots(x.doc_lines, x.doc_headers)


def clearing_account_ageing(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return subledger.clearing_account_ageing(x.doc_lines, x.doc_headers)


def reference_ageing(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return subledger.reference_ageing(x.doc_lines, x.doc_headers)


def receivables_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return subledger.receivables_lifecycle(x.doc_lines, x.doc_headers)


def match_payments(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return subledger.match_payments(x.doc_lines, x.doc_headers, x.payment_runs)


def debt_refresh(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return subledger.debt_refresh(x.doc_lines, x.doc_headers)


def direct_invoices(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return subledger.direct_invoices(x.doc_lines, x.doc_headers, x.partners)


def duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return duplicates.duplicate_invoices(x.doc_lines, x.doc_headers, x.partners)


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return duplicates.duplicate_payments(x.doc_lines, x.doc_headers, x.partners, x.payment_runs)


def similar_supplier_payments(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return duplicates.similar_supplier_payments(x.doc_lines, x.doc_headers, x.partners)


def invoice_number_patterns(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return duplicates.invoice_number_patterns(x.doc_lines, x.doc_headers, x.partners)


def foreign_bank_payments(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return payments.foreign_bank_payments(x.payment_runs, x.partners, x.fx_rates, x.currencies)
