"""Quality rules: a table of thresholds compiled into one projection over the texts.

A rule names a measure of the text and the range in which a good text lies. The measures
are built-in Spark expressions over the array of words, so the whole table is evaluated in
the scan's own stage: no user function, no shuffle, and no state beyond one row.

Defined results: a null or empty text has no words and fails the length rule; measures that
divide by a count of zero are 0; repeated rows are judged one by one; only the id and the
text column are read, so other columns may have any names.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A text passes if ``lowest <= measure <= highest``; None leaves a side open."""

    measure: str
    lowest: float | None
    highest: float | None


# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "with", "was", "be",
    "der", "die", "und", "das", "ist", "nicht", "von", "zu", "den", "ein",
    "le", "la", "les", "et", "des", "une", "est", "que", "pour", "dans",
    "el", "los", "las", "de", "y", "en", "un", "una", "por", "con",
)

RULES: tuple[Rule, ...] = (
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("dup_line_ratio", None, 0.5),
    Rule("symbol_ratio", None, 0.1),
    Rule("mean_word_length", 2, 12),
    Rule("stop_word_ratio", 0.02, None),
)


def _total(xs: Column) -> Column:
    return F.aggregate(xs, F.lit(0).cast("long"), lambda a, x: a + x)


def text_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and ratios of each text: one row per input row.

    Words are runs of characters other than ASCII white space. A word counts as repeated if
    it lies in a window of three words that occurs at least twice in the text.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"))
    # Equal windows meet when sorted by hash; each entry keeps where its window starts.
    starts = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(
        F.array().cast("array<int>"))
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i"))))
    rows = rows.select("*", windows.alias("windows"))
    again = F.filter("windows", lambda x, k: F.coalesce(
        (F.get("windows", k + 1)["h"] == x["h"]) | ((k > 0) & (F.get("windows", F.greatest(k - 1, F.lit(0)))["h"] == x["h"])),
        (k > 0) & (F.get("windows", F.greatest(k - 1, F.lit(0)))["h"] == x["h"])))
    rows = rows.select("*", F.sort_array(F.transform(again, lambda x: x["i"])).alias("again"))
    repeated = _total(F.transform("again", lambda i, k: F.least(
        F.lit(3), F.coalesce(F.get("again", k + 1) - i, F.lit(3))).cast("long")))
    counts = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.regexp_extract_all("text", F.lit(r"[#*$%&|<>]"), 0)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )

    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return counts.select(
        "*",
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
    )


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The names of the measures that lie outside their range, as one array expression."""
    tests = []
    for r in rules:
        outside = F.lit(False)
        if r.lowest is not None:
            outside = outside | (F.col(r.measure) < r.lowest)
        if r.highest is not None:
            outside = outside | (F.col(r.measure) > r.highest)
        tests.append(F.when(outside, F.lit(r.measure)))
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Measures of every text with ``broken`` (measures out of range) and ``kept`` (none is)."""
    judged = text_measures(docs, doc_id, text).select("*", broken_rules(rules).alias("broken"))
    return judged.select("*", (F.size("broken") == 0).alias("kept"))
