"""Balances in group currency, worked out by hand for a fiscal year that starts in April."""

from __future__ import annotations

from decimal import Decimal

from ledgerlens.operators.ledger import PERIOD_COLS, group_trial_balance, translated_balances


def inverted(day: str) -> str:
    return str(99999999 - int(day))


def test_rates_of_an_april_year_and_a_missing_rate(spark):
    def totals(company, currency, year, side, opening=0, **periods):
        return (company, "A1", year, "00", side, currency, Decimal(opening), *[Decimal(periods.get(c, 0)) for c in PERIOD_COLS])

    schema = ("company string, account string, fiscal_year int, ledger string, side string, currency string, "
              "opening decimal(19,4), " + ", ".join(f"{c} decimal(19,4)" for c in PERIOD_COLS))
    rows = [totals("JP", "XXA", 2023, "S", 100, p01=10, p12=20, p16=30), totals("JP", "XXA", 2023, "H", p02=-40),
            totals("JP", "XXA", 2024, "S", 120), totals("US", "XXB", 2023, "S", p01=5), totals("US", "XXB", 2025, "S", 5)]
    companies = spark.createDataFrame([("JP", "V3", "XXA"), ("US", "K4", "XXB")], "company string, fiscal_variant string, currency string")
    # 2 until 29 April 2023, then 3, and 4 from 31 March 2024 on
    rates = spark.createDataFrame(
        [("M", "XXA", "EUR", inverted("20200101"), Decimal(2)), ("M", "XXA", "EUR", inverted("20230430"), Decimal(3)),
         ("M", "XXA", "EUR", inverted("20240331"), Decimal(4))],
        "rate_type string, from_currency string, to_currency string, valid_from_inv string, rate decimal(12,5)"
    ).selectExpr("*", "cast(null as int) as from_factor", "cast(null as int) as to_factor")
    currencies = spark.createDataFrame([], "currency string, decimals int")
    chart = spark.createDataFrame([("JP", "A1", "G1")], "company string, account string, group_account string")
    found = {(r.company, r.fiscal_year): r for r in group_trial_balance(
        translated_balances(spark.createDataFrame(rows, schema), companies, currencies, rates), chart).collect()}
    first, second = found["JP", 2023], found["JP", 2024]
    # opening 100 x 2; April 10 x 3; March 20 x 4 and the adjustment 30 x 4; May 40 x 3
    assert (first.group_account, first.opening_eur, first.debit_eur, first.credit_eur, first.closing_eur) == ("G1", 200, 230, 120, 310)
    assert first.translation_gap is None and second.opening_eur == 480 and second.translation_gap == -170
    assert not first.rate_missing and found["US", 2023].rate_missing and found["US", 2023].group_account == "UNMAPPED"
    assert found["US", 2025].translation_gap is None
