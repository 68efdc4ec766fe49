"""Keeping tables current from streams of extract rows (Structured Streaming).

Both loads share one shape: a file stream of extract rows, a stateful ``dropDuplicates``
on the row key (state kept in the checkpoint, in RocksDB when the session does not name
another store), and a ``foreachBatch`` writer that overwrites one folder per micro-batch
id. A batch replayed after a stop rewrites the same folder from the same input and state
version, so restarts neither lose nor duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint)
    unless the session already names a state store."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def run_batches(spark: SparkSession, source: str, schema: StructType, key: list[str],
                per_batch: Callable[[DataFrame, int], None], checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source`` (available-now trigger) and stop.

    ``per_batch(df, batch_id)`` receives each micro-batch's rows whose key was not seen
    in any earlier batch; it must write idempotently per batch id.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).dropDuplicates(key)
    query = (stream.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
