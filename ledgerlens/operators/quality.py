"""Data quality, reconciliation, preparation and profiling of extract tables.

Counting jobs are single aggregations per table (unioned), never one job per key.
Reconciliations aggregate each side to the comparison key first and then meet in one
full outer join. Approximate profiles use mergeable sketches (theta sketches for distinct
counts, the Greenwald-Khanna summary of ``percentile_approx`` for quantiles), which are
partially aggregated on the map side like any sum.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY, SENTINEL_DATE, code, is_blank, real_date, signed, with_parsed_amount
from ledgerlens.operators.core import DOC_KEY, LINE_KEY, checked_broadcast, reconcile, unique_lines
from ledgerlens.operators.ledger import PERIOD_COLS, manual_flag, posted_lines
from ledgerlens.operators.subledger import item_lines

# Date column that dates each table's rows, for load checks.
TABLE_DATES = {
    "doc_headers": "posting_date",
    "doc_lines": "clearing_date",
    "po_lines": "po_date",
    "po_history": "posting_date",
    "change_log": "changed_at",
    "payment_runs": "run_date",
}
TABLE_KEYS = {
    "doc_headers": DOC_KEY,
    "doc_lines": LINE_KEY,
}
GRIR_ACCOUNT = "0000191100"


# --------------------------------------------------------------------------- load checks

def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes over all columns, which stand for the whole row when rows are compared.

    Nulls are hashed as such. Among a billion different rows, the chance that any two agree in
    both hashes is below 1 in 10^20.
    """
    values = [v for c in df.columns for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_digest{seed}") for seed in (1, 2)]


def load_completeness(tables: Mapping[str, DataFrame], date_columns: Mapping[str, str] = TABLE_DATES) -> DataFrame:
    """Rows, distinct rows, repeats and date range per table. Only digests of the rows are shuffled."""
    parts = []
    for name, df in tables.items():
        d = F.to_date(F.col(date_columns[name]))
        valid = F.when(d != F.lit(SENTINEL_DATE), d)
        grouped = (df.select(*row_digest(df), valid.alias("_day")).groupBy("_digest1", "_digest2")
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("_day").alias("_day")))
        parts.append(grouped.agg(F.sum("_n").cast("long").alias("row_count"),
                                 F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                                 F.min("_day").alias("first_date"), F.max("_day").alias("last_date"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows",
                             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                             "first_date", "last_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = TABLE_KEYS) -> DataFrame:
    """Keys held by more than one row, with the number of distinct whole rows among them.

    Each row is shuffled once, as its key and a digest.
    """
    parts = []
    for name, df in tables.items():
        k = list(keys[name])
        digest = row_digest(df)
        per_row = (df.select(*k, *digest).repartition(*k).groupBy(*k, "_digest1", "_digest2")
                   .agg(F.count(F.lit(1)).alias("_n")))
        per_key = (per_row.groupBy(*k).agg(F.sum("_n").cast("long").alias("rows"),
                                           F.count(F.lit(1)).cast("long").alias("distinct_rows")).filter("rows > 1"))
        cols = [F.lit(name).alias("table_name")] + [
            (F.col(c) if c in k else F.lit(None).cast("int" if c == "line" else "string")).alias(c)
            for c in LINE_KEY]
        parts.append(per_key.select(*cols, "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_mappings(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posted accounts that are unmapped, ambiguously mapped or mapped without a category."""
    used = (lines.groupBy(F.trim(F.col("company")).alias("company"), F.trim(F.col("account")).alias("account"))
            .agg(F.count(F.lit(1)).alias("lines")))
    maps = (accounts.groupBy(F.trim(F.col("company")).alias("company"), F.trim(F.col("account")).alias("account"))
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count_distinct("statement_category").alias("_cats"),
                 F.count("statement_category").alias("_non_null")))
    j = used.join(maps, ["company", "account"], "left")
    problems = F.array_compact(F.array(
        F.when(F.col("_rows").isNull(), F.lit("unmapped")),
        F.when(F.col("_cats") > 1, F.lit("ambiguous")),
        F.when(F.col("_rows").isNotNull() & (F.col("_non_null") == 0), F.lit("null_category"))))
    return j.select("company", "account", F.explode(problems).alias("problem"), "lines")


# --------------------------------------------------------------------------- reconciliation

def tb_period_totals(totals: DataFrame, ledger: str = "00") -> DataFrame:
    """Debit and credit per company, year, period (1-16) and account from period columns."""
    t = totals.filter(code("ledger") == ledger)
    rows = [F.struct(F.lit(i + 1).alias("period"), F.col(c).alias("amount")) for i, c in enumerate(PERIOD_COLS)]
    long = t.select("company", "fiscal_year", "account", code("side").alias("side"), F.inline(F.array(*rows)))
    agg = (long.groupBy("company", "fiscal_year", "period", "account")
           .agg(F.coalesce(F.sum(F.when(F.col("side") == "S", F.col("amount"))), F.lit(0)).cast(MONEY)
                .alias("tb_debit"),
                F.coalesce(-F.sum(F.when(F.col("side") == "H", F.col("amount"))), F.lit(0)).cast(MONEY)
                .alias("tb_credit")))
    return agg.filter((F.col("tb_debit") != 0) | (F.col("tb_credit") != 0))


def gl_period_totals(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Posted debit and credit per company, year, header period and account."""
    j = posted_lines(lines, headers, ["period"])
    return (j.groupBy("company", "fiscal_year", "period", "account")
            .agg(F.coalesce(F.sum(F.when(code("side") == "S", F.col("local_amount"))), F.lit(0)).cast(MONEY)
                 .alias("gl_debit"),
                 F.coalesce(F.sum(F.when(code("side") == "H", F.col("local_amount"))), F.lit(0)).cast(MONEY)
                 .alias("gl_credit")))


def reconcile_tb_gl(totals: DataFrame, lines: DataFrame, headers: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Period totals against posted lines per company, year, period and account."""
    r = reconcile(tb_period_totals(totals), gl_period_totals(lines, headers),
                  ["company", "fiscal_year", "period", "account"], ["tb_debit", "tb_credit"],
                  ["gl_debit", "gl_credit"], tolerance, "in_tb", "in_gl")
    return r.select("company", "fiscal_year", "period", "account", "tb_debit", "tb_credit", "gl_debit",
                    "gl_credit", "net_difference", "in_tb", "in_gl", "discrepancy")


def reconcile_subledger(lines: DataFrame, headers: DataFrame, accounts: DataFrame,
                        tolerance: float = 10.0) -> DataFrame:
    """Ledger lines on payables or receivables reconciliation accounts against subledger items.

    GL side: posted lines on accounts whose reconciliation kind is K or D. Subledger
    side: posted supplier and customer items. Compared per document line, so a line
    posted to a reconciliation account without a partner, or a partner line on an
    ordinary account, shows as a one-sided difference.
    """
    recon = (accounts.filter(code("recon_kind").isin("K", "D"))
             .select("company", "account", code("recon_kind").alias("kind")).dropDuplicates(["company", "account"]))
    gl = (posted_lines(lines, headers, []).join(checked_broadcast(recon), ["company", "account"], "inner")
          .groupBy(*LINE_KEY, "kind").agg(F.sum(signed("local_amount")).cast(MONEY).alias("gl_amount")))
    sub = (item_lines(lines, headers, [], types=["K", "D"])
           .groupBy(*LINE_KEY, code("account_type").alias("kind"))
           .agg(F.sum("signed_local").cast(MONEY).alias("subledger_amount")))
    r = reconcile(gl, sub, [*LINE_KEY, "kind"], ["gl_amount"], ["subledger_amount"], tolerance,
                  "in_gl", "in_subledger")
    return r.select(*LINE_KEY, F.when(F.col("kind") == "K", "AP").otherwise("AR").alias("ledger"),
                    "gl_amount", "subledger_amount", "net_difference", "in_gl", "in_subledger", "discrepancy")


def reconcile_report(totals: DataFrame, lines: DataFrame, headers: DataFrame, ledger: str = "00",
                     tolerance: float = 10.0) -> DataFrame:
    """Our yearly account movement from the posted lines against the ERP's exported period totals."""
    t = totals.filter(code("ledger") == ledger)
    moves = F.col(PERIOD_COLS[0])
    for c in PERIOD_COLS[1:]:
        moves = moves + F.col(c)
    report = (t.groupBy("company", "fiscal_year", "account")
              .agg(F.sum(moves).cast(MONEY).alias("report_movement")))
    ours = (posted_lines(lines, headers, []).groupBy("company", "fiscal_year", "account")
            .agg(F.sum(signed("local_amount")).cast(MONEY).alias("ledger_movement")))
    r = reconcile(ours, report, ["company", "fiscal_year", "account"], ["ledger_movement"], ["report_movement"],
                  tolerance, "in_ledger", "in_report")
    return r.select("company", "fiscal_year", "account", "ledger_movement", "report_movement", "net_difference",
                    "in_ledger", "in_report", "discrepancy")


def comparison_summary(comparison: DataFrame, check: str, sides: tuple[str, str]) -> DataFrame:
    """Per company and year, the compared rows, those that differ or stand on one side only, and the summed difference.

    Differences are summed without their sign, so one can't offset another.
    """
    left, right = sides
    return (comparison.groupBy("company", "fiscal_year")
            .agg(F.count(F.lit(1)).alias("compared"), F.count(F.when(F.col("discrepancy"), 1)).alias("discrepancies"),
                 F.count(F.when(F.col(left) != F.col(right), 1)).alias("one_sided"),
                 F.sum(F.abs("net_difference")).cast(MONEY).alias("difference"))
            .select(F.lit(check).alias("check"), "*", (F.col("discrepancies") == 0).alias("passed")))


# --------------------------------------------------------------------------- preparation

def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (nulls form their own key values) with ``key_rows``.

    Where rows of a key differ, the row sorting first over the remaining columns in
    table order (ascending, nulls first) is kept: ``min`` of a struct compares field by
    field with nulls first, and aggregates partially on the map side.
    """
    rest = [c for c in df.columns if c not in keys]
    g = (df.groupBy(*keys)
         .agg(F.min(F.struct(*rest)).alias("_r"), F.count(F.lit(1)).alias("key_rows")))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest], "key_rows").select(*df.columns, "key_rows")


CODE_COLUMNS = ("clearing_doc", "partner_id", "cost_centre", "profit_centre", "invoice_ref", "payment_block",
                "po_id", "assignment")
DATE_COLUMNS = ("clearing_date", "baseline_date")


def repair_fields(df: DataFrame, codes: Sequence[str] = CODE_COLUMNS, dates: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Sentinel dates to null; codes trimmed, upper-cased and blank to null. Idempotent."""
    out = []
    for c in df.columns:
        if c in dates:
            out.append(real_date(c).alias(c))
        elif c in codes:
            t = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
            out.append(F.when(t != "", t).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


AMOUNT_FIELDS = ("NETPR", "MENGE", "NETWR")


def parse_amount_text(changes: DataFrame, fields: Sequence[str] = AMOUNT_FIELDS) -> DataFrame:
    """Amount changes with old and new text values parsed in guess mode."""
    c = changes.filter(code("field").isin(list(fields))).select(
        "object_id", "change_id", "field", "action", "old_value", "new_value")
    parsed = with_parsed_amount(with_parsed_amount(c, "old_value", "old_amount"), "new_value", "new_amount")
    return parsed.withColumn("parse_failed", F.col("old_amount").isNull() | F.col("new_amount").isNull())


def company_scope(companies: DataFrame, headers: DataFrame, po_lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Companies active in the ledger or purchasing up to the cut-off, and whether in scope."""
    led = (headers.filter(F.col("posting_date") <= F.lit(cutoff))
           .select(F.trim(F.col("company")).alias("company")).distinct().withColumn("in_ledger", F.lit(True)))
    pur = (po_lines.filter(F.col("po_date") <= F.lit(cutoff))
           .select(F.trim(F.col("company")).alias("company")).distinct().withColumn("in_purchasing", F.lit(True)))
    c = companies.select(F.trim(F.col("company")).alias("company"),
                         F.coalesce(F.col("productive"), F.lit(False)).alias("productive")).dropDuplicates(["company"])
    j = c.join(led, "company", "left").join(pur, "company", "left")
    il = F.coalesce(F.col("in_ledger"), F.lit(False))
    ip = F.coalesce(F.col("in_purchasing"), F.lit(False))
    return j.select("company", il.alias("in_ledger"), ip.alias("in_purchasing"),
                    (F.col("productive") & (il | ip)).alias("in_scope"))


def apply_scope(scope: DataFrame, headers: DataFrame, lines: DataFrame, po_lines: DataFrame,
                cutoff: dt.date) -> dict[str, DataFrame]:
    """Ledger, line and purchasing tables cut to in-scope companies and the cut-off.

    Headers posted after the cut-off drop, with their lines; order lines dated after
    it drop. The scope list is one row per company, so it is broadcast.
    """
    keep = checked_broadcast(scope.filter("in_scope").select("company"))

    def scoped(df):
        return df.withColumn("_c", F.trim(F.col("company"))).join(keep.withColumnRenamed("company", "_c"), "_c",
                                                                   "left_semi").drop("_c")

    h = scoped(headers).filter(F.col("posting_date") <= F.lit(cutoff))
    late = headers.filter(F.col("posting_date") > F.lit(cutoff)).select(*DOC_KEY).distinct()
    ln = scoped(lines).join(late, list(DOC_KEY), "left_anti")
    p = scoped(po_lines).filter(F.col("po_date") <= F.lit(cutoff))
    return {"doc_headers": h, "doc_lines": ln, "po_lines": p}


def subset_documents(lines: DataFrame, seed_profit_centres: Sequence[str]) -> DataFrame:
    """Documents touching seed profit centres, plus documents sharing their clearing groups."""
    u = unique_lines(lines)
    seeds = (u.filter(F.col("profit_centre").isin(list(seed_profit_centres)))
             .select(*DOC_KEY).distinct().withColumn("via", F.lit("seed")))
    grp = ["company", "clearing_doc", "clearing_date"]
    with_group = u.filter(~is_blank("clearing_doc")).select(*DOC_KEY, *grp)
    seed_groups = with_group.join(seeds.select(*DOC_KEY), list(DOC_KEY), "left_semi").select(*grp).distinct()
    added = (with_group.join(seed_groups, grp, "left_semi").select(*DOC_KEY).distinct()
             .join(seeds.select(*DOC_KEY), list(DOC_KEY), "left_anti")
             .withColumn("via", F.lit("clearing")))
    return seeds.unionByName(added)


def merge_increment(base: DataFrame, delta: DataFrame, headers: DataFrame, year: int,
                    periods: tuple[int, int]) -> DataFrame:
    """Base ledger lines with a new period extract merged in by document.

    Delta lines are kept when their document's header lies in ``year`` and the period
    range; kept documents replace the base's lines of the same document. One row per
    line key; merging the same delta twice changes nothing.
    """
    lo, hi = periods
    in_period = (headers.filter((F.col("fiscal_year") == year) & F.col("period").between(lo, hi))
                 .select(*DOC_KEY).distinct())
    kept = delta.join(in_period, list(DOC_KEY), "left_semi")
    kept_docs = kept.select(*DOC_KEY).distinct()
    merged = base.join(kept_docs, list(DOC_KEY), "left_anti").unionByName(kept)
    return merged.dropDuplicates(list(LINE_KEY))


def refresh_mapping(accounts: DataFrame, lines: DataFrame, languages: Sequence[str] = ("EN", "DE")) -> DataFrame:
    """The account mapping with newly posted accounts added as 'UNMAPPED' and flagged new."""
    cur = accounts.filter(~is_blank("account")).select(
        F.trim(F.col("company")).alias("company"), F.trim(F.col("account")).alias("account"),
        code("lang").alias("lang"), "statement_category")
    rank = F.when(F.col("lang") == languages[0], 0).when(F.col("lang") == languages[1], 1).otherwise(2)
    curated = (cur.groupBy("company", "account")
               .agg(F.min_by("statement_category",
                             F.struct(rank, F.col("statement_category").isNull(), F.col("statement_category")))
                    .alias("statement_category"))
               .withColumn("is_new", F.lit(False)))
    posted = (lines.select(F.trim(F.col("company")).alias("company"), F.trim(F.col("account")).alias("account"))
              .filter(F.col("account") != "").distinct())
    new = (posted.join(curated, ["company", "account"], "left_anti")
           .withColumn("statement_category", F.lit("UNMAPPED")).withColumn("is_new", F.lit(True)))
    return curated.unionByName(new)


# --------------------------------------------------------------------------- profiling

def approx_partner_reach(lines: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Estimated distinct partners and documents per company and account.

    Theta sketches with 2^12 nominal entries count exactly up to that many values and
    estimate with about 1.6% relative standard error beyond; they merge across partitions.
    """
    doc = F.concat_ws("|", F.col("fiscal_year").cast("string"), F.col("doc_id"))
    return (lines.groupBy("company", "account")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("partner_id", lg_nom_entries)).alias("partners"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(doc, lg_nom_entries)).alias("documents")))


def approx_amount_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per company and account type."""
    q = F.percentile_approx("local_amount", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("company", "account_type")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("company", "account_type", "lines",
                    *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


# --------------------------------------------------------------------------- exposure

def control_exposure(lines: DataFrame, headers: DataFrame, accounts: DataFrame,
                     account: str = GRIR_ACCOUNT) -> DataFrame:
    """Manual postings to a clearing account that is open to manual posting.

    The failed setting is an account row allowing manual posting; the exposure is the
    manual documents' lines on that account, per company and year.
    """
    failed = (accounts.filter((F.col("account") == account) & F.coalesce(F.col("manual_ok"), F.lit(False)))
              .select("company").distinct())
    j = (posted_lines(lines.filter(F.col("account") == account), headers, ["origin", "batch", "user_id", "tcode"])
         .filter(manual_flag())
         .join(checked_broadcast(failed), "company", "left_semi"))
    return (j.groupBy("company", "fiscal_year")
            .agg(F.count_distinct("doc_id").alias("documents"), F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.when(code("side") == "S", F.col("local_amount"))), F.lit(0)).cast(MONEY)
                 .alias("debit"),
                 F.coalesce(F.sum(F.when(code("side") == "H", F.col("local_amount"))), F.lit(0)).cast(MONEY)
                 .alias("credit")))
