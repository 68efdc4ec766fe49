"""Small made-up texts for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for columns of their own.
CLASHING = ("id", "key", "gone", "lines", "n_words", "score", "statistics", "digest", "component")

_SYLLABLES = "ka lo mi ten ur ba see ro fin da gol pe ri sha vu".split()


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple], clashing: bool = True) -> DataFrame:
    """Rows of (doc_id, text), with further columns whose names clash with the operators' own."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return docs.select("*", *(F.lit(None).cast("string").alias(c) for c in CLASHING)) if clashing else docs
