"""Master data and change-history jobs on an engagement folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import core, masterdata
from ledgerlens.sources.tables import Extract


def master_records(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return masterdata.master_records(x.partners, x.po_lines, x.doc_lines, x.doc_headers)


def duplicate_partners(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.duplicate_partners(Extract(spark, root).partners)


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.normalize_keys(Extract(spark, root).partners)


def change_events(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.change_events(Extract(spark, root).change_log)


def posted_item_changes(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return masterdata.posted_item_changes(x.change_log, x.doc_lines, x.doc_headers)


def bank_flip_flops(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.bank_flip_flops(Extract(spark, root).change_log)


def bank_account_history(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return masterdata.bank_account_history(x.change_log, x.payment_runs)


def payment_block_periods(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.payment_block_periods(Extract(spark, root).change_log)


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    """The customer master with activity, written under the session's checkpoint folder."""
    x = Extract(spark, root)
    out = masterdata.customer_master(x.partners, x.sales_items, x.doc_lines, x.doc_headers)
    return core.write_table(out, core.output_path(spark, "customer_master"))
