"""The text operators on a folder of tables; each job is a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_bpe, decontaminate, language_model, lexical_search, line_dedup, merkle, near_dedup,
                            packing, quality_classifier, quality_rules, suffix_dedup, token_counts)
from ledgerlens.llm.stages import store
from ledgerlens.sources.tables import read_table

TOKEN_LIMIT = 512
PREDICT_FROM = 0.3


def fold(doc_id: str, n: int) -> Column:
    """True for the one in ``n`` documents that learning leaves out, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % n == 0, F.lit(False))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in the documents, with their place and similarity."""
    return decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return suffix_dedup.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the blocks of lines that an earlier document has."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality; one document in five is held out of learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = store(quality_classifier.with_statistics(docs, "statistics", keep_text=False), "statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(rows.where(~fold("doc_id", 5)).join(labels, "doc_id"))
    return quality_classifier.score(rows, model).select(
        "doc_id", fold("doc_id", 5).alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens, with a checksum per piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"))
    return counts.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; one document in ten is held out of learning."""
    scored = language_model.score_texts(read_table(spark, folder, "documents"), fold("doc_id", 10))
    return scored.select("doc_id", fold("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "perplexity")


def text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it passes the table of quality rules."""
    judged = quality_rules.apply_rules(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "broken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, over any chain of links."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), width=3, threshold=0.85)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents, each proof tried on a copy of which every other document lost its line feeds."""
    def leaf(text: Column) -> Column:
        return merkle.record_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    lost = F.when(fold("doc_id", 2), F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = read_table(spark, folder, "documents").select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                                                         leaf(lost).alias("copy_leaf"))
    records = merkle.manifest(docs, "source", "doc_id", keep=["copy_leaf"])
    folded = merkle.fold(F.col("copy_leaf"), F.col("proof"))
    return (records.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof")).alias("proof_sha256"),
                           folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its words."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    tokens = byte_bpe.encode(read_table(spark, folder, "documents"))
    n_tokens = F.octet_length("ids") / 4
    tokens = tokens.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode(tokens, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
