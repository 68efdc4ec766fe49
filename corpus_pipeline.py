"""From a table of raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that works on what the stage before it
kept; ``folder`` holds the labels and the benchmark. ``run`` writes every stage's result to
the shared folder that ``spark.checkpoint.dir`` names and reads it again for the next one.

A document is an id with its text: where an id comes with two texts, each is judged by
itself, and rows equal in both are copies of which one stays. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, line_dedup, near_dedup, packing, quality_classifier
from ledgerlens.llm.jobs import PREDICT_FROM
from ledgerlens.llm.stages import fresh, store
from ledgerlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled ones, rejects."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = quality_classifier.with_statistics(docs.select("doc_id", "text"), "statistics", keep_text=False)
    model = quality_classifier.fit(rows.join(labels, "doc_id"))
    statistics = fresh("statistics", docs.columns)
    score = fresh("score", docs.columns)
    scored = quality_classifier.score(quality_classifier.with_statistics(docs, statistics), model, statistics, score)
    return scored.where(F.col(score) >= PREDICT_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut blocks of lines that an earlier document has; a document that holds nothing else goes."""
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    blank = fresh("blank", docs.columns)
    cut = line_dedup.remove_repeated_lines(docs.select("*", (~has_words).alias(blank)))
    lengths = {"n_chars": F.char_length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cut.where(has_words | F.col(blank)).withColumns(lengths).select(*docs.columns)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number that stands for id and text together, and that column's name."""
    key = fresh("key", docs.columns)
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that are equal in id and text."""
    rows, key = _keyed(docs)
    judged = near_dedup.near_duplicates(rows, doc_id=key).groupBy("doc_id").agg(
        F.first("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
    judged = store(judged.where("not kept or copies > 1").withColumnRenamed("doc_id", key), "duplicates")
    copies = rows.join(judged.where("kept").select(key), key, "left_semi").dropDuplicates([key])
    return rows.join(judged.select(key), key, "left_anti").unionByName(copies).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows, key = _keyed(docs)
    found = decontaminate.find_passages(rows, read_table(spark, folder, "benchmark"), doc_id=key)
    return rows.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut into pieces of training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
