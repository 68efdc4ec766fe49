"""General-ledger jobs on an engagement folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import core, ledger
from ledgerlens.sources.tables import Extract

# Accounts of the pair test: receivables-like debits against sales-like credits.
PAIR_DEBIT_ACCOUNTS = ("0000160000", "0000160100")
PAIR_CREDIT_ACCOUNTS = ("0000113100", "0000113101")


def chart_of_accounts(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return ledger.chart_of_accounts(x.accounts, x.companies)


def resolve_lookup(spark: SparkSession, root: str) -> DataFrame:
    return ledger.resolve_lookup(Extract(spark, root).accounts)


def fiscal_calendar(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return ledger.fiscal_calendar(x.doc_headers, x.companies)


def convert_currency(spark: SparkSession, root: str, to_currency: str = "EUR", rate_type: str = "M") -> DataFrame:
    x = Extract(spark, root)
    conv = ledger.convert_currency(x.doc_lines, x.doc_headers, x.companies, x.currencies, x.fx_rates,
                                   to_currency, rate_type)
    return conv.select(*core.LINE_KEY, "local_amount", "effective_rate", "amount_eur", "rate_missing")


def journal_lines(spark: SparkSession, root: str, start: dt.date = ledger.PERIOD_START,
                  end: dt.date = ledger.PERIOD_END, write: bool = True) -> DataFrame:
    """The ledger table, written under the session's checkpoint folder.

    The number of lines dropped for lack of a header is recorded with the table.
    """
    x = Extract(spark, root)
    jl = ledger.journal_lines(x.doc_lines, x.doc_headers, x.companies, x.currencies, x.fx_rates, start, end)
    if not write:
        return jl
    out = core.write_table(jl, core.output_path(spark, "journal_lines"), partition_by=())
    missing = core.headerless_lines(x.doc_lines, x.doc_headers).count()
    core.record_metrics(spark, "journal_lines", {"rows": out.count(), "lines_without_header": missing,
                                                 "start": str(start), "end": str(end)})
    return out


def manual_journals(spark: SparkSession, root: str) -> DataFrame:
    return ledger.manual_journals(Extract(spark, root).doc_headers)


def journal_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return ledger.journal_risk_flags(x.doc_lines, x.doc_headers)


def backdated_journals(spark: SparkSession, root: str) -> DataFrame:
    return ledger.backdated_journals(Extract(spark, root).doc_headers)


def close_window_journals(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return ledger.close_window_journals(x.doc_lines, x.doc_headers)


def posting_patterns(spark: SparkSession, root: str) -> DataFrame:
    return ledger.posting_patterns(Extract(spark, root).doc_lines)


def account_pair_journals(spark: SparkSession, root: str) -> DataFrame:
    return ledger.account_pair_journals(Extract(spark, root).doc_lines, PAIR_DEBIT_ACCOUNTS,
                                        PAIR_CREDIT_ACCOUNTS)


def journal_summary(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return ledger.journal_summary(x.doc_lines, x.doc_headers)


def trial_balance(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    tb = ledger.trial_balance(Extract(spark, root).ledger_totals)
    if not write:
        return tb
    return core.write_table(tb, core.output_path(spark, "trial_balance"))


def group_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """The group's trial balance in EUR; the translated balance of every account is written first."""
    x = Extract(spark, root)
    translated = core.write_table(ledger.translated_balances(x.ledger_totals, x.companies, x.currencies, x.fx_rates),
                                  core.output_path(spark, "group_trial_balance/accounts"))
    return ledger.group_trial_balance(translated, ledger.chart_of_accounts(x.accounts, x.companies))


def running_balances(spark: SparkSession, root: str) -> DataFrame:
    return ledger.running_balances(Extract(spark, root).ledger_totals)


def zero_balance_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ledger.zero_balance_accounts(ledger.trial_balance(Extract(spark, root).ledger_totals))


def statement_lines(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return ledger.statement_lines(ledger.trial_balance(x.ledger_totals),
                                  ledger.chart_of_accounts(x.accounts, x.companies))


def m_score(spark: SparkSession, root: str) -> DataFrame:
    return ledger.m_score(statement_lines(spark, root))


def m_score_drivers(spark: SparkSession, root: str) -> DataFrame:
    return ledger.m_score_drivers(m_score(spark, root))


def partner_balances(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return ledger.partner_balances(x.doc_lines, x.doc_headers)


def compare_fx_methods(spark: SparkSession, root: str, flat_day: dt.date = ledger.PERIOD_END) -> DataFrame:
    x = Extract(spark, root)
    return ledger.compare_fx_methods(x.doc_lines, x.doc_headers, x.companies, x.currencies, x.fx_rates, flat_day)

