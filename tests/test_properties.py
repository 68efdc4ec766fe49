"""Property tests: amounts written in any supported locale parse back to their value, and
document balances hold under any order of the input rows."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.columns import parse_amount_guess, with_parsed_amount
from ledgerlens.operators import ledger


def _group(digits: str, sep: str) -> str:
    head = len(digits) % 3 or 3
    parts = [digits[:head]] + [digits[i:i + 3] for i in range(head, len(digits), 3)]
    return sep.join(parts)


def render(value: Decimal, style: str) -> str:
    sign = "-" if value < 0 else ""
    whole, cents = f"{abs(value):.2f}".split(".")
    if style == "de":
        text = f"{_group(whole, '.')},{cents}"
    elif style == "en":
        text = f"{_group(whole, ',')}.{cents}"
    else:
        text = f"{whole}.{cents}"
    return text + sign if style == "de" else sign + text


amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(amounts, st.sampled_from(["de", "en", "plain"])), min_size=20, max_size=60))
def test_rendered_amounts_parse_back(spark, cases):
    rows = [(render(v, s), v) for v, s in cases]
    df = spark.createDataFrame(rows, "text string, value decimal(19,4)")
    bad = df.filter(~parse_amount_guess("text").eqNullSafe(F.col("value"))).collect()
    assert not bad, bad[:5]
    staged = with_parsed_amount(df, "text", "parsed").filter(~F.col("parsed").eqNullSafe(F.col("value"))).collect()
    assert not staged, staged[:5]


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=0, max_value=2 ** 31 - 1))
def test_document_balances_do_not_depend_on_row_order(spark, sf01, seed):
    from ledgerlens.sources.tables import read_table

    lines = read_table(spark, sf01, "doc_lines").orderBy(F.rand(seed)).repartition(7)
    headers = read_table(spark, sf01, "doc_headers")
    pattern = ledger.journal_summary(lines, headers).orderBy("company", "fiscal_year", "period", "manual").collect()
    again = ledger.journal_summary(read_table(spark, sf01, "doc_lines"), headers) \
        .orderBy("company", "fiscal_year", "period", "manual").collect()
    assert pattern == again
