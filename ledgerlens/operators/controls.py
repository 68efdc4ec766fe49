"""IT and configuration controls: rule packs over settings tables, transports, control coverage.

A configuration control is a rule over one settings table: a key, a failure predicate
and the evidence columns to show. All rules on one table are evaluated in a single scan
(one row per setting and rule via ``inline``), and every pack returns the same shape:
(source_system, control_id, object_key, failed, evidence).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ControlRule:
    """One configuration check: ``failed`` is a SQL predicate over the table's columns."""

    control_id: str
    table: str
    key: Sequence[str]
    failed: str
    evidence: Sequence[str] = field(default_factory=tuple)


# Settings of ledger accounts that let postings bypass the subledgers or the statements.
FINANCE_RULES = (
    ControlRule("reconciliation account open to manual posting", "accounts", ("company", "account"),
                "trim(recon_kind) <> '' and manual_ok", ("recon_kind", "manual_ok")),
    ControlRule("account without statement category", "accounts", ("company", "account"),
                "trim(coalesce(statement_category, '')) = ''", ("account_class",)),
    ControlRule("bank account outside cash", "accounts", ("company", "account"),
                "is_bank and coalesce(trim(statement_category), '') <> 'CASH'", ("statement_category",)),
)


def evaluate_controls(tables: Mapping[str, DataFrame], rules: Sequence[ControlRule], source_system: str,
                      failed_only: bool = False) -> DataFrame:
    """Findings of every rule, one scan per settings table."""
    parts = []
    for table in sorted({r.table for r in rules}):
        df = tables[table]
        structs = []
        for r in [r for r in rules if r.table == table]:
            key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in r.key])
            evidence = F.create_map(*[x for c in r.evidence for x in (F.lit(c), F.col(c).cast("string"))]) \
                if r.evidence else F.create_map().cast("map<string,string>")
            structs.append(F.struct(F.lit(r.control_id).alias("control_id"), key.alias("object_key"),
                                    F.coalesce(F.expr(r.failed), F.lit(False)).alias("failed"),
                                    evidence.alias("evidence")))
        parts.append(df.select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("source_system", F.lit(source_system))
    if failed_only:
        out = out.filter("failed")
    return out.select("source_system", "control_id", "object_key", "failed", "evidence")


def transport_audit(requests: DataFrame, imports: DataFrame, development_systems: Sequence[str]) -> DataFrame:
    """Change requests with type, owner and origin, and each import with its importer and status.

    ``requests(request_id, request_type, owner, origin_system)``, ``imports(request_id,
    target_system, imported_by, imported_at, return_code)``. Flags: not from a development
    system, imported by its own owner, imported with errors (return code 8 or more).
    """
    j = requests.join(imports, "request_id", "left")
    status = (F.when(F.col("return_code").isNull(), "not imported").when(F.col("return_code") <= 0, "ok")
              .when(F.col("return_code") <= 4, "warning").otherwise("error"))
    return (j.withColumn("import_status", status)
            .withColumn("foreign_origin", ~F.upper(F.trim("origin_system")).isin([s.upper() for s in development_systems]))
            .withColumn("self_imported", F.upper(F.trim("owner")) == F.upper(F.trim("imported_by"))))


def control_coverage(sheets: Sequence[DataFrame], applications: Sequence[str], progress: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regional control lists as one control x application table, and progress per entity and week.

    Each sheet has ``control_id`` and one yes/no column per application (missing columns
    count as no). ``progress(entity, week, control_id, planned, tested)``. Returns
    (control, application) rows in scope and (entity, week) counts of planned and tested
    controls.
    """
    stacked = sheets[0]
    for s in sheets[1:]:
        stacked = stacked.unionByName(s, allowMissingColumns=True)
    cols = [a for a in applications if a in stacked.columns]
    rows = [F.struct(F.lit(a).alias("application"),
                     F.upper(F.trim(F.col(a).cast("string"))).isin("X", "Y", "YES", "TRUE", "1").alias("in_scope"))
            for a in cols]
    matrix = (stacked.select("control_id", F.inline(F.array(*rows))).filter("in_scope")
              .select("control_id", "application").distinct())
    weekly = (progress.groupBy("entity", "week")
              .agg(F.count_distinct(F.when(F.col("planned"), F.col("control_id"))).alias("planned"),
                   F.count_distinct(F.when(F.col("tested"), F.col("control_id"))).alias("tested")))
    return matrix, weekly
