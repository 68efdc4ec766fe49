"""Streaming loads of ledger lines and change-log rows into deduplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators.core import DOC_KEY, LINE_KEY, unique_headers, write_table
from ledgerlens.operators.masterdata import CHANGE_KEY, type_changes
from ledgerlens.streaming import run_batches

JOURNAL_COLUMNS = ("company", "fiscal_year", "doc_id", "line", "account", "side", "local_amount", "partner_id",
                   "posting_date", "doc_type")
EVENT_COLUMNS = ("object_class", "object_id", "change_id", "table_name", "row_key", "field", "action", "changed_at",
                 "event_type")


def journal_stream_load(spark: SparkSession, source: str, schema: StructType, headers: DataFrame, target: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ledger lines from ``source`` into a line table joined to its headers.

    Each line key is kept once (the first row seen). Lines whose document has no header
    are written to ``<target>/held_back`` instead and never reach ``<target>/lines``.
    Returns the current line table.
    """
    # Every batch meets the headers, so their repeats are dropped once.
    hdr = write_table(unique_headers(headers).select(*DOC_KEY, "posting_date", "doc_type"), f"{target}/headers")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Kept for both writes: otherwise each would run the batch and its state again.
        rows = batch.join(hdr, list(DOC_KEY), "left").persist()
        with_header = rows.filter(F.col("doc_type").isNotNull() | F.col("posting_date").isNotNull())
        (with_header.select(*JOURNAL_COLUMNS).write.mode("overwrite")
         .parquet(f"{target}/lines/batch_id={batch_id}"))
        (rows.filter(F.col("doc_type").isNull() & F.col("posting_date").isNull()).drop("posting_date", "doc_type")
         .write.mode("overwrite").parquet(f"{target}/held_back/batch_id={batch_id}"))
        rows.unpersist()

    run_batches(spark, source, schema, list(LINE_KEY), write, checkpoint, max_files_per_trigger)
    return read_batches(spark, f"{target}/lines")


def change_event_stream(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream change-log rows into the typed event table, each change row key once.

    No watermark is set: rows older than rows already seen are still typed and kept.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (type_changes(batch).select(*EVENT_COLUMNS).write.mode("overwrite")
         .parquet(f"{target}/events/batch_id={batch_id}"))

    run_batches(spark, source, schema, list(CHANGE_KEY), write, checkpoint, max_files_per_trigger)
    return read_batches(spark, f"{target}/events")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all committed batch folders, without the batch id."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*").drop("batch_id")
