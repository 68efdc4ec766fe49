"""Audit runs: each stage's table written, then one summary returned.

A run writes every stage under ``<checkpoint dir>/ledgerlens/<run name>/<stage>`` with
overwrite, so a rerun replaces the tables and never appends; the summary is computed
from the written tables, which cuts the lineage and lets stages share one computation.
The raw tables are read once: every stage works on a written copy without repeated rows, which
is marked as such, so that no stage looks for repeats again.
Run parameters are explicit arguments and are recorded with the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import core, duplicates, ledger, order_to_cash, purchasing, quality, sales, subledger
from ledgerlens.operators.core import DOC_KEY, LINE_KEY
from ledgerlens.plans.quality import LOAD_TABLES
from ledgerlens.sources.tables import TABLE_KEYS, Extract


def _stage(spark: SparkSession, run: str, name: str, df: DataFrame) -> DataFrame:
    """Write a stage and continue from the written table."""
    return core.write_table(df, core.output_path(spark, f"{run}/{name}"))


def _ledger(spark: SparkSession, run: str, x: Extract) -> tuple[DataFrame, DataFrame]:
    """Lines and headers without repeats, written in the same buckets of documents."""
    buckets = core.task_count(x.doc_lines)
    return (core.write_unique(x.doc_lines, core.output_path(spark, f"{run}/lines"), LINE_KEY, DOC_KEY, buckets),
            core.write_unique(x.doc_headers, core.output_path(spark, f"{run}/headers"), DOC_KEY, DOC_KEY, buckets))


def gl_audit_run(spark: SparkSession, root: str, cutoff: dt.date = ledger.PERIOD_END,
                 start: dt.date = ledger.PERIOD_START, rate_type: str = "M", target: str = "EUR",
                 run: str = "gl_audit_run") -> DataFrame:
    """Ledger audit: dedupe, scope, journal lines, manual entries, risk flags, backdating."""
    x = Extract(spark, root)
    buckets = core.task_count(x.doc_lines)
    lines = core.write_unique(x.doc_lines, core.output_path(spark, f"{run}/dedupe_by_key"), LINE_KEY, DOC_KEY, buckets,
                              [c for c in x.doc_lines.columns if c not in LINE_KEY], "key_rows").drop("key_rows")
    headers = core.write_unique(x.doc_headers, core.output_path(spark, f"{run}/headers"), DOC_KEY, DOC_KEY, buckets)
    scope = _stage(spark, run, "apply_scope", quality.company_scope(x.companies, headers, x.po_lines, cutoff))
    jl = _stage(spark, run, "journal_lines",
                ledger.journal_lines(lines, headers, x.companies, x.currencies, x.fx_rates, start, cutoff,
                                     target, rate_type))
    manual = _stage(spark, run, "manual_journals", ledger.manual_journals(headers))
    flags = _stage(spark, run, "journal_risk_flags", ledger.journal_risk_flags(lines, headers))
    _stage(spark, run, "backdated_journals", ledger.backdated_journals(headers))
    core.record_metrics(spark, "parameters", {"cutoff": str(cutoff), "start": str(start), "rate_type": rate_type,
                                              "target_currency": target,
                                              "companies_in_scope": scope.filter("in_scope").count()}, run)
    return (jl.select(*LINE_KEY, "signed_local", "signed_eur")
            .join(manual.select(*DOC_KEY, "is_manual"), list(DOC_KEY), "left")
            .join(flags.select(*DOC_KEY, "weekend_entry", "other_month", "single_account", "auto_clearing_text"),
                  list(DOC_KEY), "left"))


def ap_audit_run(spark: SparkSession, root: str, run: str = "ap_audit_run") -> DataFrame:
    """Payables audit: items, classes, timeliness, payments and duplicates per document."""
    x = Extract(spark, root)
    lines, headers = _ledger(spark, run, x)
    chart = ledger.chart_of_accounts(x.accounts, x.companies)
    items = _stage(spark, run, "subledger_items", subledger.subledger_items(lines, headers))
    classes = _stage(spark, run, "classify_payables",
                     subledger.classify_payables(lines, headers, chart, x.payment_runs))
    timely = _stage(spark, run, "payment_timeliness", subledger.payment_timeliness(lines, headers))
    matches = _stage(spark, run, "match_payments",
                     subledger.match_payments(lines, headers, x.payment_runs))
    invoices = _stage(spark, run, "supplier_invoices",
                      duplicates.supplier_invoices(lines, headers, x.partners))
    dups = _stage(spark, run, "duplicate_invoices",
                  duplicates.duplicate_invoices(lines, headers, x.partners, invoices))
    _stage(spark, run, "duplicate_payments",
           duplicates.duplicate_payments(lines, headers, x.partners, x.payment_runs, invoices, matches))
    k = (items.filter(F.col("account_type") == "K")
         .join(timely.select(*LINE_KEY, "timeliness"), list(LINE_KEY), "left")
         .groupBy(*DOC_KEY)
         .agg(F.count(F.lit(1)).alias("k_lines"),
              F.count(F.when(F.col("status") == "open", 1)).alias("open_lines"),
              F.count(F.when(F.col("timeliness") == "late", 1)).alias("late_lines")))
    return (classes.join(k, list(DOC_KEY), "left")
            .join(dups.select(*DOC_KEY, F.col("test").alias("duplicate_test")), list(DOC_KEY), "left")
            .select(*DOC_KEY, "doc_class", "rule_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("k_lines", "open_lines",
                                                                                      "late_lines")],
                    "duplicate_test"))


def p2p_audit_run(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31),
                  run: str = "p2p_audit_run") -> DataFrame:
    """Purchasing audit: order lines, history, open orders, variances, duplicates, retro orders."""
    x = Extract(spark, root)
    buckets = core.task_count(x.po_history)
    orders = core.write_unique(x.po_lines, core.output_path(spark, f"{run}/orders"), purchasing.PO_KEY, purchasing.PO_KEY, buckets)
    history = core.write_unique(x.po_history, core.output_path(spark, f"{run}/history"), purchasing.EVENT_KEY, purchasing.PO_KEY, buckets)
    lines = _stage(spark, run, "purchase_lines", purchasing.purchase_lines(orders, x.currencies, x.fx_rates))
    _stage(spark, run, "po_history_summary", purchasing.po_history_summary(orders, history))
    open_ = _stage(spark, run, "open_pos", purchasing.open_pos(orders, history, as_of))
    var = _stage(spark, run, "three_way_variance", purchasing.three_way_variance(orders, history))
    dup = _stage(spark, run, "duplicate_pos", purchasing.duplicate_pos(orders))
    retro = _stage(spark, run, "retroactive_pos", purchasing.retroactive_pos(orders, history))
    blanket = _stage(spark, run, "blanket_pos", purchasing.blanket_pos(orders))
    core.record_metrics(spark, "parameters", {"as_of": str(as_of)}, run)
    key = ["po_id", "po_line"]
    dup_count = (dup.select(F.col("po_id_a").alias("po_id"), F.col("po_line_a").alias("po_line"))
                 .unionByName(dup.select(F.col("po_id_b").alias("po_id"), F.col("po_line_b").alias("po_line")))
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("duplicate_pairs")))
    return (lines.select(*key, "value_eur")
            .join(open_.select(*key).withColumn("is_open", F.lit(True)), key, "left")
            .join(var.select(*key, (F.col("gr_over") | F.col("ir_over")).alias("over_delivered")), key, "left")
            .join(dup_count, key, "left")
            .join(retro.select(*key).distinct().withColumn("retroactive", F.lit(True)), key, "left")
            .join(blanket.select(*key).withColumn("blanket", F.lit(True)), key, "left")
            .select(*key, "value_eur",
                    F.coalesce(F.col("is_open"), F.lit(False)).alias("is_open"),
                    F.coalesce(F.col("over_delivered"), F.lit(False)).alias("over_delivered"),
                    F.coalesce(F.col("duplicate_pairs"), F.lit(0)).cast("long").alias("duplicate_pairs"),
                    F.coalesce(F.col("retroactive"), F.lit(False)).alias("retroactive"),
                    F.coalesce(F.col("blanket"), F.lit(False)).alias("blanket")))


def o2c_audit_run(spark: SparkSession, root: str, run: str = "o2c_audit_run") -> DataFrame:
    """Sales audit: documents, flows, profitability, reductions and the life of receivables; findings per flow."""
    x = Extract(spark, root)
    lines, headers = _ledger(spark, run, x)
    chart = ledger.chart_of_accounts(x.accounts, x.companies)
    _stage(spark, run, "sales_documents", order_to_cash.sales_documents(x.sales_items, x.companies, x.currencies, x.fx_rates))
    flows = _stage(spark, run, "o2c_flows", order_to_cash.o2c_flows(x.sales_items, lines, headers))
    _stage(spark, run, "profitability", sales.profitability(lines, headers, chart))
    _stage(spark, run, "sales_reductions", sales.sales_reductions(lines, headers, chart))
    _stage(spark, run, "receivables_lifecycle", subledger.receivables_lifecycle(lines, headers))
    return order_to_cash.flow_findings(flows)


def data_validation_run(spark: SparkSession, root: str, run: str = "data_validation_run") -> DataFrame:
    """Validate a load: counts, key violations, and the ledger against period totals, subledger and printed report."""
    x = Extract(spark, root)
    _stage(spark, run, "load_completeness", quality.load_completeness({t: getattr(x, t) for t in LOAD_TABLES}))
    _stage(spark, run, "key_violations", quality.key_violations({"doc_headers": x.doc_headers, "doc_lines": x.doc_lines}))
    lines, headers = _ledger(spark, run, x)
    totals = x.ledger_totals.dropDuplicates(list(TABLE_KEYS["ledger_totals"]))
    checks = (("reconcile_tb_gl", ("in_tb", "in_gl"), quality.reconcile_tb_gl(totals, lines, headers)),
              ("reconcile_subledger", ("in_gl", "in_subledger"), quality.reconcile_subledger(lines, headers, x.accounts)),
              ("reconcile_report", ("in_ledger", "in_report"), quality.reconcile_report(totals, lines, headers)))
    return reduce(DataFrame.unionByName, [
        quality.comparison_summary(_stage(spark, run, name, compared), name, sides) for name, sides, compared in checks])
