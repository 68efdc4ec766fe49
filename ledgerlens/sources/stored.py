"""A stored table of ledger lines that takes new period extracts year by year.

Each fiscal year lies in numbered copies, ``<path>/year=2024/copy=000003``, and readers take
the newest complete one. A merge writes one new copy of its own year: other years aren't
touched, running readers keep their files, and a merge that stops halfway leaves a copy that
nobody reads, so repeating it gives the same table. Older copies stay until the owner of the
table removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.core import LINE_KEY, materialize
from ledgerlens.operators.quality import merge_increment


def _newest(spark: SparkSession, path: str, file: str = "") -> dict[int, int]:
    """Highest copy number of each year; with ``file``, of the copies that hold it."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/year=*/copy=*{file}")
    newest: dict[int, int] = {}
    for found in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or ():
        copy = found.getPath().getParent() if file else found.getPath()
        year, number = (int(p.getName().split("=")[1]) for p in (copy.getParent(), copy))
        newest[year] = max(number, newest.get(year, 0))
    return newest


def _write_year(lines: DataFrame, path: str, year: int) -> None:
    number = _newest(lines.sparkSession, path).get(year, 0) + 1
    lines.write.parquet(f"{path}/year={year}/copy={number:06d}")


def read_lines(spark: SparkSession, path: str, years: Sequence[int] | None = None) -> DataFrame | None:
    """The stored lines of all or some fiscal years; None when there are none."""
    complete = _newest(spark, path, "/_SUCCESS")
    paths = [f"{path}/year={y}/copy={n:06d}" for y, n in sorted(complete.items()) if years is None or y in years]
    return spark.read.parquet(*paths) if paths else None


def store_lines(lines: DataFrame, path: str) -> None:
    """First load: one copy of each fiscal year, one row per line key; lines without a year are left out."""
    unique = materialize(lines.dropDuplicates(list(LINE_KEY)))
    years = unique.where("fiscal_year is not null").select("fiscal_year").distinct().collect()
    for (year,) in sorted(years):
        _write_year(unique.where(F.col("fiscal_year") == year), path, year)


def merge_period(path: str, delta: DataFrame, headers: DataFrame, year: int, periods: tuple[int, int]) -> DataFrame:
    """Put the documents of ``delta`` that lie in the periods in place of their stored lines."""
    spark = delta.sparkSession
    base = read_lines(spark, path, [year])
    _write_year(merge_increment(delta.limit(0) if base is None else base, delta, headers, year, periods), path, year)
    return read_lines(spark, path)
