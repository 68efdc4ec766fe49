"""Column expressions used across the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ERP extracts write an empty date as this day.
SENTINEL_DATE = dt.date(1900, 1, 1)

MONEY = "decimal(19,4)"
QUANTITY = "decimal(18,3)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """A code compared the way the ERP compares it: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def is_blank(c: str | Column) -> Column:
    """True for null or for text that is empty after trimming."""
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(True))


def blank_to_null(c: str | Column) -> Column:
    return F.when(~is_blank(c), col(c))


def real_date(c: str | Column) -> Column:
    """A date with the 1900-01-01 placeholder turned into null."""
    return F.when(col(c) != F.lit(SENTINEL_DATE), col(c))


def sign(side: str | Column = "side") -> Column:
    """+1 for debit ('S'), -1 for credit ('H')."""
    return F.when(code(side) == "H", F.lit(-1)).otherwise(F.lit(1))


def signed(amount: str | Column, side: str | Column = "side") -> Column:
    """Amount with the sign of its side, kept as decimal(19,4)."""
    return F.when(code(side) == "H", -col(amount)).otherwise(col(amount)).cast(MONEY)


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def band(value: str | Column, limits: Sequence[tuple[float, str | int]], above: str | int) -> Column:
    """First label whose upper limit (inclusive) holds ``value``; ``above`` beyond the last."""
    v = col(value)
    expr = None
    for limit, label in limits:
        expr = (F.when(v <= limit, F.lit(label)) if expr is None
                else expr.when(v <= limit, F.lit(label)))
    return F.when(v.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(above)))


def alnum_key(c: str | Column) -> Column:
    """Letters and digits only (any script), upper-cased; for matching names and streets."""
    return F.upper(F.regexp_replace(col(c), r"[^\p{L}\p{Nd}]", ""))


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")


def strip_leading_zeros(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"^0+", "")


def text_shape(c: str | Column) -> Column:
    """Shape of a code: every letter becomes 'A', every digit 'D', other characters stay."""
    return F.regexp_replace(F.regexp_replace(col(c), r"\p{L}", "A"), r"\p{Nd}", "D")


def parse_amount_guess(c: str | Column) -> Column:
    """Parse an amount written in an unknown locale.

    Spaces and '*' are dropped; a '-' anywhere makes the value negative; text holding 'E-'
    is zero. With both '.' and ',' present, the last one is the decimal point and the
    other groups digits. One kind occurring more than once groups; a single separator
    followed by exactly two digits is the decimal point, otherwise it groups
    ('12,5' reads as 125). Returns decimal(19,4), null when the text does not parse.
    """
    s = F.regexp_replace(col(c), r"[ *]", "")
    body = F.regexp_replace(s, "-", "")
    last_separator = F.regexp_extract(body, r"([.,])[^.,]*$", 1)
    point = (F.when(body.contains(".") & body.contains(","), last_separator)
             .when(body.rlike(r"^[^.,]*[.,][0-9]{2}$"), last_separator)
             .otherwise(F.lit("")))
    normalised = (F.when(point == ".", F.regexp_replace(body, ",", ""))
                  .when(point == ",", F.translate(F.regexp_replace(body, r"\.", ""), ",", "."))
                  .otherwise(F.regexp_replace(body, r"[.,]", "")))
    value = normalised.try_cast(MONEY)
    value = F.when(s.contains("-"), -value).otherwise(value).cast(MONEY)
    return F.when(s.contains("E-"), F.lit(0).cast(MONEY)).otherwise(value)


def with_parsed_amount(df, source: str, out: str):
    """``df`` with ``out`` = ``parse_amount_guess(source)``, built in stages.

    Each intermediate (cleaned text, digits and separators, decimal point) is its own
    column, referenced by name in the next step, so the planner keeps them as separate
    projections instead of inlining one large expression several times.
    """
    t = f"_{out}"
    df = (df.withColumn(f"{t}_s", F.regexp_replace(col(source), r"[ *]", ""))
          .withColumn(f"{t}_b", F.regexp_replace(F.col(f"{t}_s"), "-", "")))
    b = F.col(f"{t}_b")
    df = df.withColumn(f"{t}_p", F.when(b.contains(".") & b.contains(","), F.regexp_extract(b, r"([.,])[^.,]*$", 1))
                       .when(b.rlike(r"^[^.,]*[.,][0-9]{2}$"), F.regexp_extract(b, r"([.,])", 1))
                       .otherwise(F.lit("")))
    p = F.col(f"{t}_p")
    df = df.withColumn(f"{t}_n", F.when(p == ".", F.regexp_replace(b, ",", ""))
                       .when(p == ",", F.translate(F.regexp_replace(b, r"\.", ""), ",", "."))
                       .otherwise(F.regexp_replace(b, r"[.,]", "")).try_cast(MONEY))
    s_ = F.col(f"{t}_s")
    v = F.col(f"{t}_n")
    df = df.withColumn(out, F.when(s_.contains("E-"), F.lit(0).cast(MONEY))
                       .otherwise(F.when(s_.contains("-"), -v).otherwise(v).cast(MONEY)))
    return df.drop(f"{t}_s", f"{t}_b", f"{t}_p", f"{t}_n")


def month_ends(start: str | Column, end: str | Column) -> Column:
    """Array of month-end dates from the month of ``start`` to the month of ``end``."""
    return F.transform(
        F.sequence(F.trunc(col(start), "MM"), F.trunc(col(end), "MM"), F.expr("interval 1 month")),
        lambda d: F.last_day(d),
    )
