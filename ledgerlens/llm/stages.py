"""Intermediate tables of the text operators, and Python steps over slices of texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.spans import slices
from ledgerlens.operators.core import work_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{work_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def fresh(name: str, taken: Sequence[str]) -> str:
    """``name``, with underscores in front until no column in ``taken`` has it (case aside)."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name = "_" + name
    return name


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and go on from the written copy.

    A later stage that loses an executor reads the copy again instead of repeating the work,
    and every reader sees the same rows in the same partitions.
    """
    path = new_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, text: str, schema: str,
              start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]]) -> DataFrame:
    """Run a Python step over slices of a few MB of text.

    ``start`` runs once per task and returns the step, so a step may keep what it has
    computed so far; nothing grows with the number of rows in a partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for part in slices(batch, text):
                out = step(part)
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)
