"""Printed ERP lists: text columns turned into typed ones, in the format that each file turns out to have."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY
from ledgerlens.operators.core import checked_broadcast


def _loose(mark: str) -> str:
    """A mark that isn't followed by exactly three digits, so it can't group thousands."""
    return rf"\{mark}(?![0-9]{{3}}(?![0-9]))"


def file_formats(printed: DataFrame, file: str, amount: str, date: str) -> DataFrame:
    """One row per file: its ``decimal_mark``, ``number_format`` and whether dates put the ``day_first``.

    A single amount such as ``1.234`` may be read either way, so all amounts of a file decide:
    the decimal mark is the one that follows the other kind in some amount, else the one that
    somewhere can't group thousands. Without one, all marks group thousands. That is certain
    (``whole``) if an amount has two marks or none has any, else the file is ``ambiguous``.
    """
    def some(pattern: str) -> Column:
        return F.coalesce(F.bool_or(F.col(amount).rlike(pattern)), F.lit(False))

    marks = {"comma_last": r"\..*,", "point_last": r",.*\.", "comma_loose": _loose(","), "point_loose": _loose("."),
             "two": r"[.,].*[.,]", "any": r"[.,]"}
    first_number = F.regexp_extract(date, r"^\s*([0-9]+)/", 1).try_cast("int")
    seen = printed.groupBy(file).agg(*[some(p).alias(name) for name, p in marks.items()],
                                     (F.coalesce(F.max(first_number), F.lit(0)) > 12).alias("day_first"))
    mark = (F.when(F.col("comma_last"), ",").when(F.col("point_last"), ".")
            .when(F.col("comma_loose"), ",").when(F.col("point_loose"), "."))
    sure = F.when(F.col("two") | ~F.col("any"), "whole").otherwise("ambiguous")
    return seen.select(file, mark.alias("decimal_mark"), F.coalesce(mark, sure).alias("number_format"), "day_first")


def standardize_report(printed: DataFrame, formats: DataFrame, types: Mapping[str, str], file: str = "file",
                       amount: str = "amount", date: str = "clearing_date") -> DataFrame:
    """The printed lines with typed columns and their file's ``number_format``.

    ``types`` names the other columns and their types. A minus may stand before or behind an
    amount; blank dates are null. Dates are day first with points, and with slashes as the
    file's ``formats`` say. Text that doesn't parse becomes null.
    """
    text = F.regexp_replace(amount, r"[\s-]", "")
    digits = F.when(F.col("decimal_mark") == ",", F.translate(text, ",.", ".")).when(
        F.col("decimal_mark") == ".", F.translate(text, ",", "")).otherwise(F.translate(text, ".,", ""))
    value = digits.try_cast(MONEY)
    day = F.trim(date)

    def parsed(pattern: str) -> Column:
        return F.try_to_timestamp(day, F.lit(pattern)).cast("date")

    when = (F.when(day.contains("."), parsed("dd.MM.yyyy")).when(F.col("day_first"), parsed("dd/MM/yyyy"))
            .otherwise(parsed("MM/dd/yyyy")))
    return printed.join(checked_broadcast(formats), file).select(
        *[F.trim(c).try_cast(t).alias(c) for c, t in types.items()],
        F.when(F.col(amount).contains("-"), -value).otherwise(value).cast(MONEY).alias(amount), when.alias(date), "number_format")
