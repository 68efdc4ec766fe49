"""Building blocks shared by the jobs.

* Base ledger frames: lines without exact repeats, headers without repeats, lines joined
  to their header. Lines are hash-partitioned on the document key once, so every later
  aggregate or window per document (or per document and side, line, ...) reuses that
  partitioning instead of shuffling again.
* Size-checked broadcast, output folders taken from the session's checkpoint setting,
  run metrics, distributed row numbering and a two-sided reconciliation.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType
from pyspark.sql.window import Window

from ledgerlens.functions.columns import MONEY

DOC_KEY = ("company", "fiscal_year", "doc_id")
LINE_KEY = DOC_KEY + ("line",)

# Dimension tables (companies, currencies, rates, accounts) are broadcast only below this
# many bytes; above it the join is left to the planner.
BROADCAST_BYTES = 128 << 20


# --------------------------------------------------------------------------- base frames

def mark_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Note in the schema that no two rows share ``key``, so ``without_repeats`` needn't look again.

    The note stays with the key's last column through filters, selections and writes. Only for
    tables whose repeats were just dropped; don't add rows to them afterwards.
    """
    return df.withMetadata(key[-1], {"unique_per": list(key)})


def is_marked_unique(df: DataFrame, key: Sequence[str]) -> bool:
    return df.schema[key[-1]].metadata.get("unique_per") == list(key)


def without_repeats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key``, for tables where rows sharing it are exact copies."""
    return df if is_marked_unique(df, key) else df.dropDuplicates(list(key))


def unique_lines(lines: DataFrame) -> DataFrame:
    """Document lines without exact repeats, hash-partitioned on the document key.

    Rows sharing a line key are exact copies in the extracts, so one row per line key is
    the same as dropping exact repeats, and hashing four key columns is cheaper than
    hashing every column. The partitioning on (company, fiscal_year, doc_id) satisfies
    every later grouping, join or window that contains the document key, so the
    deduplication, the header join and the per-document aggregates share one shuffle of
    the line table. Lines marked as unique are stored by document already.
    """
    return lines if is_marked_unique(lines, LINE_KEY) else without_repeats(lines.repartition(*DOC_KEY), LINE_KEY)


def unique_headers(headers: DataFrame) -> DataFrame:
    """Document headers without exact repeats (rows sharing a key are exact copies)."""
    return without_repeats(headers, DOC_KEY)


def is_posted(status: str | Column = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.trim(s) == F.lit(""), F.lit(False))


def headerless_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Unique lines whose document has no header at all."""
    return unique_lines(lines).join(headers.select(*DOC_KEY).distinct(), list(DOC_KEY), "left_anti")


# --------------------------------------------------------------------------- sizing

def checked_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only after measuring it; above ``limit`` bytes it is returned as is.

    A row counts 16 bytes, and each column 8 bytes and the length of its text. Used for
    dimension tables only (rates, companies, accounts), so the measurement is a small job.
    Large sides are left to the planner and adaptive execution.
    """
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0)) for f in df.schema
             if not isinstance(f.dataType, (NumericType, DateType, TimestampType, BooleanType))]
    row = sum(texts, F.lit(16 + 8 * len(df.columns)))
    return F.broadcast(df) if (df.agg(F.sum(row.cast("long"))).first()[0] or 0) <= limit else df


# Rows that one task may sort or group when a job sets its own number of tasks.
TASK_ROWS = 250_000


def task_count(df: DataFrame, rows: int = TASK_ROWS) -> int:
    """Tasks for a shuffle of ``df``: at most about ``rows`` rows in each, and work for every core.

    Compressed shuffle data says little about the memory that rows take once they are sorted,
    so the number of tasks goes by rows. Meant for tables as stored, where counting is cheap.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


# --------------------------------------------------------------------------- output

def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables: the cluster's ``spark.checkpoint.dir``.

    Only a session on one machine may name none: it gets a fresh folder, registered as the
    checkpoint folder. On a cluster that folder would be local to the driver, so a missing
    setting is an error.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
        if base:
            base = os.path.dirname(base.rstrip("/"))
    if not base:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Used where one intermediate feeds several consumers: it is computed once, and its
    lineage is cut, so a lost executor recomputes from the copy, not from the source.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, name: str, run: str | None = None) -> str:
    parts = [work_dir(spark), "ledgerlens"]
    if run:
        parts.append(run)
    parts.append(name)
    return "/".join(parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                observe: tuple[Observation, Sequence[Column]] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and return it read back (cuts the lineage).

    ``observe`` collects metrics (such as a row count) during the write itself. The read
    uses the written schema, so partition columns keep their types.
    """
    if observe is not None:
        obs, exprs = observe
        df = df.observe(obs, *exprs)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_unique(df: DataFrame, path: str, key: Sequence[str], by: Sequence[str], buckets: int,
                 order: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with one row per ``key``, stored in buckets of the columns ``by``.

    Joins and groupings that contain ``by`` read the buckets without shuffling again, also with
    other tables of as many buckets. Of rows that share a key, the first by ``order`` is kept (any,
    if they are copies); ``count`` names a column for their number. The table returned is
    marked as unique.
    """
    spark, rows = df.sparkSession, Window.partitionBy(*key)
    together = set(by) <= set(key)
    spread = (df.repartition(buckets, *by) if together else df).withColumn(
        "_row", F.row_number().over(rows.orderBy(*(order or key))))
    if count:
        spread = spread.withColumn(count, F.count(F.lit(1)).over(rows))
    name = "ledgerlens_" + hashlib.sha256(path.encode()).hexdigest()[:32]
    unique = spread.filter("_row = 1").drop("_row")
    ((unique if together else unique.repartition(buckets, *by)).write.mode("overwrite").format("parquet")
     .option("path", path).bucketBy(buckets, *by).saveAsTable(name))
    return mark_unique(spark.table(name), key)


def record_metrics(spark: SparkSession, name: str, metrics: Mapping[str, object],
                   run: str | None = None) -> str:
    """Write a small JSON record of run metrics to a folder next to the written tables."""
    path = output_path(spark, f"_metrics/{name}", run)
    payload = json.dumps({k: (v if isinstance(v, (int, float, str, bool)) or v is None else str(v))
                          for k, v in metrics.items()}, sort_keys=True)
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


# --------------------------------------------------------------------------- numbering

def sequence_number(df: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number rows 1..n in a global order without pulling them into one task.

    The frame is range-partitioned by the order and written once with its partition
    number, so row numbers and partition sizes come from the same copy; each partition
    numbers its rows, and a per-partition offset (one row per partition) is added.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[Column], totals: Mapping[str, str]) -> DataFrame:
    """Add running totals per group, ``totals`` naming each summed column's total; nulls count as zero.

    The rows are range-partitioned by group and order, so a large group spreads over many
    tasks. Each task adds up its own rows, and the sums of a group's earlier partitions (one
    row per partition and group) are added to them. Groups must not be null.
    """
    ordered = materialize(df.orderBy(*group, *order).withColumn("_pid", F.spark_partition_id()))
    own = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = ordered.groupBy("_pid", *group).agg(*[F.sum(c).alias(f"_{t}") for c, t in totals.items()])
    before = sums.select("_pid", *group, *[F.coalesce(F.sum(f"_{t}").over(earlier), F.lit(0)).alias(f"_{t}") for t in totals.values()])
    rows = ordered.withColumns({t: F.coalesce(F.sum(c).over(own), F.lit(0)) for c, t in totals.items()}).join(before, ["_pid", *group])
    return rows.withColumns({t: F.col(t) + F.col(f"_{t}") for t in totals.values()}).drop("_pid", *[f"_{t}" for t in totals.values()])


# --------------------------------------------------------------------------- reconcile

def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], left_measures: Sequence[str],
              right_measures: Sequence[str], tolerance: float, left_flag: str = "in_left",
              right_flag: str = "in_right") -> DataFrame:
    """Full outer comparison of two aggregated sides on ``keys``.

    Absent measures become zero; ``net_difference`` is (first left measure - second left
    measure) - (first right measure - second right measure) when two are given, else the
    difference of the single measures. ``discrepancy`` is abs(net_difference) > tolerance.
    """
    l = left.withColumn(left_flag, F.lit(True))
    r = right.withColumn(right_flag, F.lit(True))
    j = l.join(r, list(keys), "full_outer")
    for m in list(left_measures) + list(right_measures):
        j = j.withColumn(m, F.coalesce(F.col(m), F.lit(0)).cast(MONEY))
    j = j.withColumn(left_flag, F.coalesce(F.col(left_flag), F.lit(False)))
    j = j.withColumn(right_flag, F.coalesce(F.col(right_flag), F.lit(False)))

    def net(ms: Sequence[str]) -> Column:
        return F.col(ms[0]) - F.col(ms[1]) if len(ms) == 2 else F.col(ms[0])

    j = j.withColumn("net_difference", (net(left_measures) - net(right_measures)).cast(MONEY))
    return j.withColumn("discrepancy", F.abs(F.col("net_difference")) > F.lit(tolerance))
