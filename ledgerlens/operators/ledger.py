"""General-ledger jobs: chart of accounts, journal lines and their flags, ledger summaries.

Every job is a function from DataFrames to a DataFrame. Line-level jobs start from
``core.unique_lines``, which hash-partitions the lines on the document key once; the
header join and every per-document aggregate or window then run on that partitioning
without another shuffle of the line table. Small fixed tables (companies, currencies,
rates, accounts) are broadcast behind a size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.columns import MONEY, band, blank_to_null, code, is_blank, real_date, signed
from ledgerlens.operators.core import (DOC_KEY, LINE_KEY, checked_broadcast, is_posted, task_count, unique_headers,
                                       unique_lines)
from ledgerlens.operators.currency import convert

PERIOD_START = dt.date(2022, 1, 1)
PERIOD_END = dt.date(2024, 12, 31)

# Transaction codes of manual GL, payables and receivables entry, and of bank statements.
MANUAL_TCODES = ("FB01", "FB50", "FB60", "FB65", "FB70", "FB75", "F-02", "F-43", "F-04", "FB05", "FB08")
BANK_STATEMENT_TCODES = ("FF67", "FEBAN")
DIALOG_USER = r"^U[0-9]{4}$"
LANGUAGES = ("EN", "DE")
PERIOD_COLS = tuple(f"p{i:02d}" for i in range(1, 17))


# --------------------------------------------------------------------------- lookups

def _lang_rank(languages: Sequence[str]):
    expr = F.lit(None).cast("int")
    for i, lang in reversed(list(enumerate(languages))):
        expr = F.when(code("lang") == lang, F.lit(i)).otherwise(expr)
    return expr


def resolve_lookup(accounts: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """One description per (company, account): first language with a non-blank text wins.

    Within a language the smallest non-blank text is taken. Text is returned as stored.
    """
    a = accounts.filter(~is_blank("account")).withColumn("_rank", _lang_rank(languages))
    keys = a.select("company", "account").distinct()
    texts = (a.filter(F.col("_rank").isNotNull() & ~is_blank("short_text"))
             .groupBy("company", "account")
             .agg(F.min(F.struct("_rank", "short_text", F.col("lang"))).alias("t"))
             .select("company", "account", F.col("t.short_text").alias("description"),
                     code(F.col("t.lang")).alias("language")))
    return keys.join(texts, ["company", "account"], "left")


def chart_of_accounts(accounts: DataFrame, companies: DataFrame,
                      languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Accounts per company with description, class, category, group, reconciliation kind.

    Attributes come from the first-language row (else the second), the smallest short
    text breaking ties; ``is_bank`` is true if any row of the account says so.
    """
    a = accounts.filter(~is_blank("account")).withColumn(
        "_rank", F.coalesce(_lang_rank(languages), F.lit(len(languages))))
    attrs = ["account_class", "recon_kind", "statement_category", "group_account"]
    order = F.struct(F.col("_rank"), F.col("short_text").isNull(), F.col("short_text"),
                     *[F.col(c) for c in attrs])
    picked = (a.groupBy("company", "account")
              .agg(F.min_by(F.struct(*attrs), order).alias("p"),
                   F.bool_or(F.coalesce(F.col("is_bank"), F.lit(False))).alias("is_bank"))
              .select("company", "account", *[F.col(f"p.{c}").alias(c) for c in attrs], "is_bank"))
    cur = checked_broadcast(companies.select("company", "currency").dropDuplicates(["company"]))
    return (picked
            .join(resolve_lookup(accounts, languages).select("company", "account", "description"),
                  ["company", "account"], "left")
            .join(cur, "company", "left")
            .select("company", "account", "description", *attrs[:2], "statement_category", "group_account",
                    "is_bank", "currency"))


# --------------------------------------------------------------------------- calendar

def fiscal_calendar(headers: DataFrame, companies: DataFrame) -> DataFrame:
    """Fiscal year, period and quarter of each posting from the company's fiscal variant.

    ``K4``: calendar year. ``V3``: the year starts in April, January to March belong to
    the previous fiscal year. Stored periods 13-16 are year-end adjustments.
    """
    h = unique_headers(headers).select(*DOC_KEY, "period", "posting_date")
    variants = checked_broadcast(companies.select("company", code("fiscal_variant").alias("variant"))
                                 .dropDuplicates(["company"]))
    j = h.join(variants, "company", "left")
    m = F.month("posting_date")
    y = F.year("posting_date")
    calc_period = (F.when(F.col("variant") == "K4", m)
                   .when(F.col("variant") == "V3", F.pmod(m - 4, F.lit(12)) + 1))
    calc_year = (F.when(F.col("variant") == "K4", y)
                 .when(F.col("variant") == "V3", F.when(m >= 4, y).otherwise(y - 1)))
    adj = F.col("period") >= 13
    return j.select(
        *DOC_KEY, "posting_date",
        calc_year.alias("calc_fiscal_year"),
        calc_period.alias("calc_period"),
        F.ceil(calc_period / F.lit(3)).cast("int").alias("calc_quarter"),
        adj.alias("is_adjustment"),
        F.when(calc_period.isNull(), F.lit(None).cast("boolean"))
         .otherwise(~adj & ((calc_period != F.col("period")) | (calc_year != F.col("fiscal_year"))))
         .alias("mismatch"),
    )


# --------------------------------------------------------------------------- journal lines

def posted_lines(lines: DataFrame, headers: DataFrame, header_cols: Sequence[str]) -> DataFrame:
    """Unique lines of posted documents with the chosen header columns; headerless lines drop.

    Filter ``lines`` first where only some are wanted: repeats are exact copies.
    """
    h = (unique_headers(headers).filter(is_posted("status"))
         .select(*DOC_KEY, *[c for c in header_cols if c not in DOC_KEY]))
    return unique_lines(lines).join(h, list(DOC_KEY), "inner")


def convert_currency(lines: DataFrame, headers: DataFrame, companies: DataFrame, currencies: DataFrame,
                     rates: DataFrame, to_currency: str = "EUR", rate_type: str = "M",
                     fixed_day: dt.date | None = None) -> DataFrame:
    """Each line's local amount in ``to_currency`` at the rate in force on its posting date.

    Lines are unique and must have a header (any status). ``fixed_day`` prices every line
    at one day instead (a flat rate).
    """
    h = unique_headers(headers).select(*DOC_KEY, "posting_date")
    cur = checked_broadcast(companies.select("company", F.col("currency").alias("local_currency"))
                            .dropDuplicates(["company"]))
    base = (unique_lines(lines).select(*LINE_KEY, "side", "local_amount")
            .join(h, list(DOC_KEY), "inner")
            .join(cur, "company", "left"))
    day = F.lit(fixed_day) if fixed_day else F.col("posting_date")
    return convert(base, rates, currencies, "local_amount", "local_currency", day, to_currency, rate_type)


def journal_lines(lines: DataFrame, headers: DataFrame, companies: DataFrame, currencies: DataFrame,
                  rates: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                  to_currency: str = "EUR", rate_type: str = "M") -> DataFrame:
    """The ledger table: posted, in-scope, in-period lines with signed amounts.

    In scope: the company is productive. In period: ``start`` <= posting_date <= ``end``.
    ``signed_*`` carry +1 for debits ('S') and -1 for credits ('H').
    """
    hdr_cols = ["period", "doc_type", "posting_date", "entry_date", "user_id", "tcode"]
    scope = checked_broadcast(companies.filter(F.coalesce(F.col("productive"), F.lit(False)))
                              .select("company", F.col("currency").alias("local_currency"))
                              .dropDuplicates(["company"]))
    base = (posted_lines(lines, headers, hdr_cols)
            .filter(F.col("posting_date").between(F.lit(start), F.lit(end)))
            .join(scope, "company", "inner"))
    conv = convert(base, rates, currencies, "local_amount", "local_currency", "posting_date",
                   to_currency, rate_type)
    return conv.select(
        *LINE_KEY, "account", "account_type", "partner_id", "period", "doc_type", "posting_date",
        "entry_date", "user_id", "tcode",
        blank_to_null("clearing_doc").alias("clearing_doc"),
        real_date("clearing_date").alias("clearing_date"),
        signed("local_amount").alias("signed_local"),
        signed("doc_amount").alias("signed_doc"),
        signed("amount_eur").alias("signed_eur"),
    )


def manual_flag(tcodes: Sequence[str] = MANUAL_TCODES, excluded: Sequence[str] = BANK_STATEMENT_TCODES):
    """Predicate on header columns: posted in finance by a dialog user, by hand."""
    user = F.upper(F.trim(F.col("user_id")))
    tcode = code("tcode")
    return (F.coalesce(code("origin") == "BKPF", F.lit(False))
            & is_blank("batch")
            & F.coalesce(user.rlike(DIALOG_USER), F.lit(False))
            & F.coalesce(tcode.isin(list(tcodes)), F.lit(False))
            & ~F.coalesce(tcode.isin(list(excluded)), F.lit(False)))


def manual_journals(headers: DataFrame, tcodes: Sequence[str] = MANUAL_TCODES,
                    excluded: Sequence[str] = BANK_STATEMENT_TCODES) -> DataFrame:
    """Each posted entry marked manual or not from origin, batch, user and transaction code."""
    h = unique_headers(headers).filter(is_posted("status"))
    return h.select(*DOC_KEY, "doc_type", F.upper(F.trim(F.col("user_id"))).alias("user_id"), "tcode",
                    manual_flag(tcodes, excluded).alias("is_manual"))


def journal_risk_flags(lines: DataFrame, headers: DataFrame,
                       clearing_text: str = "clearing automatic") -> DataFrame:
    """Per posted document: weekend entry, entry in another month, single account, clearing text."""
    j = posted_lines(lines, headers, ["entry_date", "posting_date", "header_text"])
    needle = clearing_text.lower()
    text_hit = F.coalesce(F.lower(F.col("item_text")).contains(needle), F.lit(False))
    return (j.groupBy(*DOC_KEY)
            .agg(F.first("entry_date").alias("entry_date"),
                 F.first("posting_date").alias("posting_date"),
                 F.first("header_text").alias("header_text"),
                 F.count_distinct("account").alias("_accounts"),
                 F.bool_or(text_hit).alias("_item_hit"),
                 F.count(F.lit(1)).alias("lines"))
            .select(*DOC_KEY,
                    F.dayofweek("entry_date").isin(1, 7).alias("weekend_entry"),
                    ((F.year("entry_date") != F.year("posting_date"))
                     | (F.month("entry_date") != F.month("posting_date"))).alias("other_month"),
                    (F.col("_accounts") == 1).alias("single_account"),
                    (F.col("_item_hit")
                     | F.coalesce(F.lower(F.col("header_text")).contains(needle), F.lit(False)))
                    .alias("auto_clearing_text"),
                    "lines"))


DELAY_BANDS = [(32, "1-32"), (60, "33-60"), (90, "61-90"), (120, "91-120"), (180, "121-180"), (360, "181-360")]


def backdated_journals(headers: DataFrame) -> DataFrame:
    """Posted entries entered after their posting date, banded by delay in days."""
    h = unique_headers(headers).filter(is_posted("status") & (F.col("entry_date") > F.col("posting_date")))
    days = F.datediff("entry_date", "posting_date")
    return h.select(
        *DOC_KEY, "posting_date", "entry_date", days.alias("days_late"),
        band(days, DELAY_BANDS, ">360").alias("band"),
        (((F.dayofmonth("entry_date") >= 25) | (F.dayofmonth("entry_date") <= 3))
         & F.dayofmonth("posting_date").between(1, 24)).alias("period_end_backdating"),
    )


def close_window_journals(lines: DataFrame, headers: DataFrame, days_before: int = 2, day_after: int = 5,
                          limits: Sequence[int] = (25000, 50000)) -> DataFrame:
    """Manual documents entered in a closing window, with their debit total banded.

    The window of a month runs from its last day minus ``days_before`` to day ``day_after``
    of the next month. Each entry date belongs to at most one window, so the range join
    to a calendar of windows reduces to arithmetic on the date.
    """
    e = F.col("entry_date")
    in_tail = e >= F.date_sub(F.last_day(e), days_before)
    in_head = F.dayofmonth(e) <= day_after
    window_month = (F.when(in_tail, F.trunc(e, "MM"))
                    .when(in_head, F.add_months(F.trunc(e, "MM"), -1)))
    docs = (unique_headers(headers).filter(is_posted("status") & manual_flag())
            .select(*DOC_KEY, "entry_date", window_month.alias("window_month"))
            .filter(F.col("window_month").isNotNull()))
    debit = F.when(code("side") == "S", F.col("local_amount"))
    agg = (unique_lines(lines).join(docs, list(DOC_KEY), "inner")
           .groupBy(*DOC_KEY)
           .agg(F.first("entry_date").alias("entry_date"), F.first("window_month").alias("window_month"),
                F.coalesce(F.sum(debit), F.lit(0)).cast(MONEY).alias("debit_total")))
    lo, hi = limits
    b = (F.when(F.col("debit_total") < lo, F.lit(f"below {lo}"))
         .when(F.col("debit_total") < hi, F.lit(f"from {lo}"))
         .otherwise(F.lit(f"from {hi}")))
    return agg.select(*DOC_KEY, "entry_date", "window_month", "debit_total", b.alias("band"))


# --------------------------------------------------------------------------- patterns

PATTERN_ATTRS = (("account", "accounts"), ("account_type", "account_types"),
                 ("partner_id", "partners"), ("cost_centre", "cost_centres"))


def posting_patterns(lines: DataFrame) -> DataFrame:
    """Per document side, the distinct accounts, types, partners and cost centres.

    Each list is ordered by the summed local amount of its value's lines, largest first,
    ties by value. Values are summed per (document, side, attribute, value) first, so each
    list is built from pre-aggregated rows of a single document. The number of tasks follows
    the number of lines, so a task's memory doesn't grow with the ledger.
    """
    return side_patterns(lines.repartition(task_count(lines), *DOC_KEY).dropDuplicates(list(LINE_KEY)))


def side_patterns(u: DataFrame) -> DataFrame:
    """``posting_patterns`` of lines that are already unique.

    The side's whole amount travels as one more attribute, so the lines are read once.
    """
    values = [F.col(a).cast("string") for a, _ in PATTERN_ATTRS] + [F.lit("")]
    stacked = u.select(
        *DOC_KEY, code("side").alias("side"),
        F.inline(F.array(*[F.struct(F.lit(i).alias("attr"), v.alias("value"), F.col("local_amount").alias("amount"))
                           for i, v in enumerate(values)])))
    per_value = (stacked.filter(F.col("value").isNotNull())
                 .groupBy(*DOC_KEY, "side", "attr", "value")
                 .agg(F.sum("amount").alias("amount")))
    # One sorted list per side holds the values of all attributes.
    whole = F.max(F.when(F.col("attr") == len(PATTERN_ATTRS), F.col("amount"))).cast(MONEY)
    sides = per_value.groupBy(*DOC_KEY, "side").agg(
        F.sort_array(F.collect_list(F.struct("attr", (-F.col("amount")).alias("k"), "value"))).alias("_values"), whole.alias("amount"))

    def ordered(i: int):
        return F.transform(F.filter("_values", lambda s: s["attr"] == i), lambda s: s["value"])

    return sides.select(*DOC_KEY, "side", *[ordered(i).alias(name) for i, (_, name) in enumerate(PATTERN_ATTRS)], "amount")


def account_pair_journals(lines: DataFrame, debit_accounts: Sequence[str], credit_accounts: Sequence[str]) -> DataFrame:
    """Lines of documents debiting one account set and crediting another, partner filled.

    ``partner_filled`` is the partner of the lowest-numbered line that has one.
    """
    u = unique_lines(lines)
    w = Window.partitionBy(*DOC_KEY)
    debit_hit = (code("side") == "S") & F.col("account").isin(list(debit_accounts))
    credit_hit = (code("side") == "H") & F.col("account").isin(list(credit_accounts))
    with_partner = F.when(F.col("partner_id").isNotNull(), F.struct("line", "partner_id"))
    return (u.withColumn("_d", F.max(debit_hit).over(w))
            .withColumn("_c", F.max(credit_hit).over(w))
            .filter(F.col("_d") & F.col("_c"))
            .withColumn("_p", F.min(with_partner).over(w))
            .select(*LINE_KEY, "account", "side", "local_amount", F.col("_p.partner_id").alias("partner_filled")))


def journal_summary(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Documents, lines, debits, credits and users per company, year, period and manual flag."""
    h_cols = ["period", "origin", "batch", "user_id", "tcode"]
    j = posted_lines(lines, headers, h_cols).withColumn("manual", manual_flag())
    debit = F.when(code("side") == "S", F.col("local_amount")).otherwise(F.lit(0))
    credit = F.when(code("side") == "H", F.col("local_amount")).otherwise(F.lit(0))
    return (j.groupBy("company", "fiscal_year", "period", "manual")
            .agg(F.count_distinct("doc_id").alias("documents"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(debit).cast(MONEY).alias("debit"),
                 F.sum(credit).cast(MONEY).alias("credit"),
                 F.count_distinct(F.upper(F.trim(F.col("user_id")))).alias("users")))


# --------------------------------------------------------------------------- balances

def _sum_cols(cols: Sequence[str]):
    expr = F.col(cols[0])
    for c in cols[1:]:
        expr = expr + F.col(c)
    return expr


def trial_balance(totals: DataFrame, ledger: str = "00") -> DataFrame:
    """Opening, debit, credit, movement and closing per company, account and year."""
    t = totals.filter(code("ledger") == ledger)
    moves = _sum_cols(PERIOD_COLS)
    is_s = code("side") == "S"
    is_h = code("side") == "H"
    agg = (t.groupBy("company", "account", "fiscal_year")
           .agg(F.min("currency").alias("currency"),
                F.sum("opening").alias("opening"),
                F.coalesce(F.sum(F.when(is_s, moves)), F.lit(0)).alias("debit"),
                F.coalesce(-F.sum(F.when(is_h, moves)), F.lit(0)).alias("credit")))
    return agg.select(
        "company", "account", "fiscal_year", "currency",
        F.col("opening").cast(MONEY).alias("opening"),
        F.col("debit").cast(MONEY).alias("debit"),
        F.col("credit").cast(MONEY).alias("credit"),
        (F.col("debit") - F.col("credit")).cast(MONEY).alias("movement"),
        (F.col("opening") + F.col("debit") - F.col("credit")).cast(MONEY).alias("closing"),
    )


def translated_balances(totals: DataFrame, companies: DataFrame, currencies: DataFrame, rates: DataFrame,
                        ledger: str = "00", to_currency: str = "EUR") -> DataFrame:
    """Trial balance per account in one currency, each of its 17 amounts at the rate of its own day.

    The opening balance is priced on the last day of the previous fiscal year, a period's
    movement on the period's last day, adjustment periods on the year's last day. Fiscal years
    start in January, or in April for variant V3. Zero amounts need no rate.
    """
    variants = checked_broadcast(companies.select("company", code("fiscal_variant").alias("_variant")).dropDuplicates(["company"]))
    t = totals.filter(code("ledger") == ledger).join(variants, "company", "left")
    begins = F.make_date("fiscal_year", F.when(F.col("_variant") == "V3", 4).otherwise(1), F.lit(1))
    amounts = [F.struct(F.lit(k).alias("period"), F.date_sub(F.add_months(begins, min(k, 12)), 1).alias("day"),
                        F.col(c).alias("amount")) for k, c in enumerate(("opening",) + PERIOD_COLS)]
    rows = t.select("company", "account", "fiscal_year", code("side").alias("side"), "currency", F.inline(F.array(*amounts)))
    # Accounts without any movement keep their row through the opening amount.
    rows = rows.where((F.col("period") == 0) | (F.col("amount") != 0))
    priced = convert(rows, rates, currencies, "amount", "currency", "day", to_currency, out="value")
    opening = F.col("period") == 0

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("value"))), F.lit(0)).cast(MONEY)

    return priced.groupBy("company", "account", "fiscal_year").agg(
        total(opening).alias("opening_eur"), total(~opening & (F.col("side") == "S")).alias("debit_eur"),
        (-total(~opening & (F.col("side") == "H"))).cast(MONEY).alias("credit_eur"),
        F.bool_or(F.col("rate_missing") & (F.col("amount") != 0)).alias("rate_missing"))


def group_trial_balance(translated: DataFrame, chart: DataFrame) -> DataFrame:
    """Translated balances added up by group account, company and year.

    ``translation_gap`` is what the change of rates and unclosed balances leave between one
    year's closing and the next one's opening; null without a previous year.
    """
    group = checked_broadcast(chart.select("company", "account", "group_account"))
    sums = ("opening_eur", "debit_eur", "credit_eur")
    t = (translated.join(group, ["company", "account"], "left")
         .groupBy(F.coalesce(blank_to_null("group_account"), F.lit("UNMAPPED")).alias("group_account"), "company", "fiscal_year")
         .agg(*[F.sum(c).cast(MONEY).alias(c) for c in sums], F.bool_or("rate_missing").alias("rate_missing"))
         .withColumn("closing_eur", (F.col("opening_eur") + F.col("debit_eur") - F.col("credit_eur")).cast(MONEY)))
    w = Window.partitionBy("group_account", "company").orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(w) == F.col("fiscal_year") - 1
    gap = F.when(follows, F.lag("closing_eur").over(w) - F.col("opening_eur")).cast(MONEY)
    return t.withColumn("translation_gap", gap).select(
        "group_account", "company", "fiscal_year", *sums, "closing_eur", "translation_gap", "rate_missing")


def running_balances(totals: DataFrame, ledger: str = "00") -> DataFrame:
    """Movement and cumulative balance for periods 0 (opening) to 16 of each account and year.

    The 17 cumulative sums are plain expressions over one aggregated row per key, turned
    into rows with ``inline``: no window, no sort.
    """
    t = totals.filter(code("ledger") == ledger)
    cols = ("opening",) + PERIOD_COLS
    agg = t.groupBy("company", "account", "fiscal_year").agg(*[F.sum(c).alias(c) for c in cols])
    rows = []
    for i, c in enumerate(cols):
        rows.append(F.struct(F.lit(i).alias("period"), F.col(c).cast(MONEY).alias("movement"),
                             _sum_cols(cols[: i + 1]).cast(MONEY).alias("balance")))
    return agg.select("company", "account", "fiscal_year", F.inline(F.array(*rows)))


def zero_balance_accounts(tb: DataFrame) -> DataFrame:
    """Accounts whose year closes at zero, and whether they moved at all."""
    return (tb.filter(F.col("closing") == 0)
            .select("company", "account", "fiscal_year", "debit", "credit",
                    ((F.col("debit") != 0) | (F.col("credit") != 0)).alias("with_movement")))


CATEGORIES = ("PPE", "CASH", "AR", "CA", "CL", "AP", "LTD", "EQ", "COGS", "SGA", "DEP", "REV", "RED", "OTHER")
PL_CATEGORIES = ("COGS", "SGA", "DEP", "REV", "RED", "OTHER")
# Compound statement lines: (name, sign, categories summed).
COMPOUNDS = (
    ("current_assets", 1, ("CASH", "AR", "CA")),
    ("current_liabilities", -1, ("CL", "AP")),
    ("total_liabilities", -1, ("CL", "AP", "LTD")),
    ("equity", -1, ("EQ",)),
    ("net_sales", -1, ("REV", "RED")),
    ("ebit", -1, ("REV", "RED", "COGS", "SGA", "DEP", "OTHER")),
    ("total_assets", 1, ("CASH", "AR", "CA", "PPE")),
)


def statement_lines(tb: DataFrame, chart: DataFrame) -> DataFrame:
    """Closing balances by statement category, plus compound lines per company and year.

    Categories are pivoted with an explicit value list (no discovery pass), compounds are
    column arithmetic on the pivoted row, and both are stacked back into rows.
    """
    cat = checked_broadcast(chart.select("company", "account", "statement_category"))
    by_cat = (tb.join(cat, ["company", "account"], "left")
              .withColumn("line_name", F.coalesce(F.col("statement_category"), F.lit("UNMAPPED")))
              .groupBy("company", "fiscal_year", "line_name")
              .agg(F.sum("closing").cast(MONEY).alias("amount")))
    wide = (by_cat.groupBy("company", "fiscal_year").pivot("line_name", list(CATEGORIES))
            .agg(F.first("amount")))
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in CATEGORIES}
    compounds = []
    for name, sgn, parts in COMPOUNDS:
        total = z[parts[0]]
        for p in parts[1:]:
            total = total + z[p]
        compounds.append(F.struct(F.lit(name).alias("line_name"),
                                  (total * F.lit(sgn)).cast(MONEY).alias("amount")))
    comp = wide.select("company", "fiscal_year", F.inline(F.array(*compounds))) \
        .withColumn("is_compound", F.lit(True))
    return (by_cat.withColumn("is_compound", F.lit(False))
            .unionByName(comp)
            .select("company", "fiscal_year", "line_name", "is_compound", "amount"))


# Beneish (1999) weights of the eight indices, and the score's constant.
M_SCORE_WEIGHTS = (("dsr", 0.920), ("gmi", 0.528), ("aqi", 0.404), ("sgi", 0.892), ("depi", 0.115),
                   ("sgai", -0.172), ("accruals", 4.679), ("levi", -0.327))
M_SCORE_CONSTANT = -4.84
M_SCORE_LIMITS = (-2.22, -1.78)


def m_score(statements: DataFrame) -> DataFrame:
    """Beneish M-score per company and year against the previous year.

    Inputs follow the ledger's statement lines: accruals use closing balances and the
    plant figure is the PPE balance. A zero divisor gives a null index, counted as 0 in
    the score.
    """
    names = ("AR", "net_sales", "COGS", "PPE", "current_assets", "total_assets", "DEP", "SGA",
             "total_liabilities", "AP") + PL_CATEGORIES
    wide = (statements.filter(F.col("line_name").isin(list(set(names))))
            .groupBy("company", "fiscal_year").pivot("line_name", sorted(set(names)))
            .agg(F.first("amount")))
    v = {n: F.coalesce(F.col(n), F.lit(0)).cast("double") for n in set(names)}
    income = -(v["COGS"] + v["SGA"] + v["DEP"] + v["REV"] + v["RED"] + v["OTHER"])
    base = wide.select(
        "company", "fiscal_year",
        v["AR"].alias("ar"), v["net_sales"].alias("sales"), v["COGS"].alias("cogs"), v["PPE"].alias("plant"),
        v["current_assets"].alias("ca"), v["total_assets"].alias("ta"), v["DEP"].alias("dep"),
        v["SGA"].alias("sga"), v["total_liabilities"].alias("debt"), income.alias("income"),
        (-v["AP"]).alias("payables"))

    def ratio(a, b):
        return F.try_divide(a, b)

    cur = base.alias("t")
    prev = base.alias("p")
    j = cur.join(prev, (F.col("t.company") == F.col("p.company"))
                 & (F.col("t.fiscal_year") == F.col("p.fiscal_year") + 1), "inner")

    def t(c):
        return F.col(f"t.{c}")

    def p(c):
        return F.col(f"p.{c}")

    idx = {
        "dsr": ratio(ratio(t("ar"), t("sales")), ratio(p("ar"), p("sales"))),
        "gmi": ratio(F.lit(1.0) - ratio(p("cogs"), p("sales")), F.lit(1.0) - ratio(t("cogs"), t("sales"))),
        "aqi": ratio(F.lit(1.0) - ratio(t("plant") + t("ca"), t("ta")),
                     F.lit(1.0) - ratio(p("plant") + p("ca"), p("ta"))),
        "sgi": ratio(t("sales"), p("sales")),
        "depi": ratio(ratio(p("dep"), p("dep") + p("plant")), ratio(t("dep"), t("dep") + t("plant"))),
        "sgai": ratio(ratio(t("sga"), t("sales")), ratio(p("sga"), p("sales"))),
        "levi": ratio(ratio(t("debt"), t("ta")), ratio(p("debt"), p("ta"))),
        "accruals": ratio(t("income") - (t("income") + t("dep") - t("ar") + t("payables")), t("ta")),
    }
    score = F.lit(M_SCORE_CONSTANT)
    for name, w in M_SCORE_WEIGHTS:
        score = score + F.lit(w) * F.coalesce(idx[name], F.lit(0.0))
    lo, hi = M_SCORE_LIMITS
    out = j.select(F.col("t.company").alias("company"), F.col("t.fiscal_year").alias("fiscal_year"),
                   *[idx[n].alias(n) for n in ("dsr", "gmi", "aqi", "sgi", "depi", "sgai", "levi", "accruals")],
                   score.alias("score"))
    return out.withColumn("risk", F.when(F.col("score") < lo, "unlikely")
                          .when(F.col("score") <= hi, "possible").otherwise("likely"))


def m_score_drivers(scores: DataFrame) -> DataFrame:
    """Each index's weighted contribution to the score, dense-ranked largest first."""
    parts = [F.struct(F.lit(n).alias("index_name"),
                      (F.lit(w) * F.coalesce(F.col(n), F.lit(0.0))).alias("contribution"))
             for n, w in M_SCORE_WEIGHTS]
    long = scores.select("company", "fiscal_year", F.inline(F.array(*parts)))
    w = Window.partitionBy("company", "fiscal_year").orderBy(F.col("contribution").desc())
    return long.withColumn("rank", F.dense_rank().over(w))


def partner_balances(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Supplier and customer debits, credits and carried-forward balance per period.

    Lines are summed to one row per (company, partner, type, year, period) before the
    running sum, so a partner holding a large share of the lines adds at most one row per
    period to its window partition.
    """
    wanted = code("account_type").isin("K", "D") & F.col("partner_id").isNotNull()
    j = posted_lines(lines.filter(wanted), headers, ["period"])
    agg = (j.groupBy("company", "partner_id", code("account_type").alias("account_type"), "fiscal_year", "period")
           .agg(F.coalesce(F.sum(F.when(code("side") == "S", F.col("local_amount"))), F.lit(0)).alias("debit"),
                F.coalesce(F.sum(F.when(code("side") == "H", F.col("local_amount"))), F.lit(0)).alias("credit")))
    w = (Window.partitionBy("company", "partner_id", "account_type").orderBy("fiscal_year", "period")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return agg.select("company", "partner_id", "account_type", "fiscal_year", "period",
                      F.col("debit").cast(MONEY).alias("debit"), F.col("credit").cast(MONEY).alias("credit"),
                      F.sum(F.col("debit") - F.col("credit")).over(w).cast(MONEY).alias("balance"))


def compare_fx_methods(lines: DataFrame, headers: DataFrame, companies: DataFrame, currencies: DataFrame,
                       rates: DataFrame, flat_day: dt.date = PERIOD_END, to_currency: str = "EUR",
                       rate_type: str = "M") -> DataFrame:
    """Per document, debit value in EUR at dated rates and at one flat rate of ``flat_day``.

    Both conversions are broadcast range joins on the same line frame; no self-join.
    """
    h = unique_headers(headers).select(*DOC_KEY, "posting_date")
    cur = checked_broadcast(companies.select("company", F.col("currency").alias("local_currency"))
                            .dropDuplicates(["company"]))
    debit = (unique_lines(lines.filter(code("side") == "S")).select(*LINE_KEY, "local_amount")
             .join(h, list(DOC_KEY), "inner").join(cur, "company", "left"))
    dated = convert(debit, rates, currencies, "local_amount", "local_currency", "posting_date",
                    to_currency, rate_type, out="amount_dated")
    both = convert(dated, rates, currencies, "local_amount", "local_currency", F.lit(flat_day),
                   to_currency, rate_type, out="amount_flat")
    agg = (both.groupBy(*DOC_KEY)
           .agg(F.sum("local_amount").cast(MONEY).alias("debit_local"),
                F.sum("amount_flat").cast(MONEY).alias("amount_flat"),
                F.sum("amount_dated").cast(MONEY).alias("amount_dated")))
    return agg.withColumn("difference", (F.col("amount_dated") - F.col("amount_flat")).cast(MONEY))
