"""Order-to-cash, asset and cash-tracing jobs on an engagement folder."""

from __future__ import annotations

import uuid
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import assets, core, ledger, order_to_cash, sales
from ledgerlens.sources.tables import Extract


def sales_documents(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return order_to_cash.sales_documents(x.sales_items, x.companies, x.currencies, x.fx_rates)


def profitability(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return sales.profitability(x.doc_lines, x.doc_headers, ledger.chart_of_accounts(x.accounts, x.companies))


def sales_reductions(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return sales.sales_reductions(x.doc_lines, x.doc_headers, ledger.chart_of_accounts(x.accounts, x.companies))


def consolidate_regions(spark: SparkSession, root: str, target: str | None = None,
                        watchlist: DataFrame | None = None) -> DataFrame:
    """Append this system's partner figures to the consolidated table.

    The system is named after the engagement folder. ``watchlist`` (column ``partner_id``)
    limits the figures to some partners; without one all are consolidated. Keys already in
    the table are skipped, so a rerun adds nothing. Returns the consolidated table.
    """
    x = Extract(spark, root)
    system = PurePosixPath(root.rstrip("/")).name
    figures = sales.partner_figures(x.doc_lines, x.doc_headers, ledger.chart_of_accounts(x.accounts, x.companies),
                                    system)
    target = target or core.output_path(spark, "consolidate_regions/figures")
    loaded = spark.read.parquet(target) if core.path_exists(spark, target) else None
    new = sales.consolidate_regions(figures, watchlist, loaded)
    staged = core.write_table(new, core.output_path(spark, f"consolidate_regions/staging/{uuid.uuid4().hex[:8]}"))
    staged.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def asset_register(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return assets.asset_register(x.doc_lines, x.doc_headers, x.companies, x.currencies, x.fx_rates)


def trace_bank_outflows(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return assets.trace_bank_outflows(x.doc_lines, x.doc_headers, ledger.chart_of_accounts(x.accounts, x.companies))
