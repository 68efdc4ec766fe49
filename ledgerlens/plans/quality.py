"""Data quality, reconciliation, preparation and profiling jobs on an engagement folder."""

from __future__ import annotations

import datetime as dt
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import controls, core, quality
from ledgerlens.operators.core import LINE_KEY
from ledgerlens.sources.tables import Extract

CUTOFF = dt.date(2024, 12, 31)
SEED_PROFIT_CENTRES = ("P100001", "P100002", "P200001")
LOAD_TABLES = ("doc_headers", "doc_lines", "po_lines", "po_history", "change_log", "payment_runs")


def load_completeness(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return quality.load_completeness({t: getattr(x, t) for t in LOAD_TABLES})


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return quality.key_violations({"doc_headers": x.doc_headers, "doc_lines": x.doc_lines})


def validate_mappings(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return quality.validate_mappings(x.doc_lines, x.accounts)


def reconcile_tb_gl(spark: SparkSession, root: str, tolerance: float = 10.0, write: bool = True) -> DataFrame:
    """The reconciliation table, written under the session's checkpoint folder."""
    x = Extract(spark, root)
    r = quality.reconcile_tb_gl(x.ledger_totals, x.doc_lines, x.doc_headers, tolerance)
    return core.write_table(r, core.output_path(spark, "reconcile_tb_gl")) if write else r


def reconcile_subledger(spark: SparkSession, root: str, tolerance: float = 10.0) -> DataFrame:
    x = Extract(spark, root)
    return quality.reconcile_subledger(x.doc_lines, x.doc_headers, x.accounts, tolerance)


def reconcile_report(spark: SparkSession, root: str, tolerance: float = 10.0) -> DataFrame:
    x = Extract(spark, root)
    return quality.reconcile_report(x.ledger_totals, x.doc_lines, x.doc_headers, tolerance=tolerance)


def dedupe_by_key(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """One row per line key; the row counts before and after are recorded."""
    x = Extract(spark, root)
    out = quality.dedupe_by_key(x.doc_lines, list(LINE_KEY))
    if not write:
        return out
    before = Observation("dedupe_before")
    written = core.write_table(out, core.output_path(spark, "dedupe_by_key/doc_lines"),
                               observe=(before, [F.sum("key_rows").alias("rows_before"),
                                                 F.count(F.lit(1)).alias("rows_after")]))
    core.record_metrics(spark, "dedupe_by_key", {"table": "doc_lines", **before.get})
    return written


def repair_fields(spark: SparkSession, root: str) -> DataFrame:
    return quality.repair_fields(Extract(spark, root).doc_lines)


def parse_amount_text(spark: SparkSession, root: str) -> DataFrame:
    """Parsed amount changes; the number of failures per parsed column is recorded."""
    parsed = quality.parse_amount_text(Extract(spark, root).change_log)
    counts = parsed.agg(F.count(F.when(F.col("old_amount").isNull(), 1)).alias("old_value_failures"),
                        F.count(F.when(F.col("new_amount").isNull(), 1)).alias("new_value_failures")).first()
    core.record_metrics(spark, "parse_amount_text", counts.asDict())
    return parsed


def apply_scope(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF, write: bool = True) -> DataFrame:
    """Company scope; the scoped ledger, line and purchasing tables are written."""
    x = Extract(spark, root)
    scope = quality.company_scope(x.companies, x.doc_headers, x.po_lines, cutoff)
    if write:
        scope = core.write_table(scope, core.output_path(spark, "apply_scope/companies"))
        for name, df in quality.apply_scope(scope, x.doc_headers, x.doc_lines, x.po_lines, cutoff).items():
            core.write_table(df, core.output_path(spark, f"apply_scope/{name}"))
    return scope


def subset_documents(spark: SparkSession, root: str, seeds=SEED_PROFIT_CENTRES, write: bool = True) -> DataFrame:
    """Selected documents; their lines are written as the subset ledger."""
    x = Extract(spark, root)
    docs = quality.subset_documents(x.doc_lines, list(seeds))
    if not write:
        return docs
    docs = core.write_table(docs, core.output_path(spark, "subset_documents/documents"))
    lines = core.unique_lines(x.doc_lines).join(docs.select(*core.DOC_KEY), list(core.DOC_KEY), "left_semi")
    core.write_table(lines, core.output_path(spark, "subset_documents/doc_lines"))
    return docs


def refresh_mapping(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return quality.refresh_mapping(x.accounts, x.doc_lines)


def approx_partner_reach(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_partner_reach(Extract(spark, root).doc_lines)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_amount_quantiles(Extract(spark, root).doc_lines)


def control_exposure(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return quality.control_exposure(x.doc_lines, x.doc_headers, x.accounts)


PUBLISH_COLUMNS = ("company", "fiscal_year", "doc_id", "period", "doc_type", "posting_date", "user_id", "status")


def publish_table(spark: SparkSession, root: str, prefix: str = "jh_", path: str | None = None) -> DataFrame:
    """Header columns prefixed for the dashboard, written partitioned by company and year.

    Rows are brought together by company and year first, so each folder gets a few full files;
    a company-year too large for one task is split. The row count is taken while writing
    (an observed metric, no second scan) and recorded; writing again replaces the table.
    """
    src = Extract(spark, root).doc_headers.select(*PUBLISH_COLUMNS)
    folders = (prefix + "company", prefix + "fiscal_year")
    out = src.select(*[F.col(c).alias(prefix + c) for c in src.columns]).hint("rebalance", *folders)
    target = path or core.output_path(spark, "publish_table/journal_headers")
    obs = Observation("publish_table")
    written = core.write_table(out, target, partition_by=folders,
                               observe=(obs, [F.count(F.lit(1)).alias("rows")]))
    core.record_metrics(spark, "publish_table", {"path": target, "rows": obs.get["rows"]})
    return written


def finance_controls(spark: SparkSession, root: str) -> DataFrame:
    """Ledger accounts whose settings break a finance control, one row per account and rule."""
    accounts = Extract(spark, root).accounts
    per_account = accounts.where(F.trim("account") != "").dropDuplicates(["company", "account", "lang"])
    found = controls.evaluate_controls({"accounts": per_account}, controls.FINANCE_RULES, PurePosixPath(root.rstrip("/")).name, True)
    return found.dropDuplicates(["control_id", "object_key"])
