"""Merging period extracts into a stored line table, on a few rows made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.sources.stored import merge_period, read_lines, store_lines

LINES = "company string, fiscal_year int, doc_id string, line int, amount int"


@pytest.fixture
def stored(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    store_lines(spark.createDataFrame([("1", 2023, "a", 1, 5), ("1", 2023, "a", 1, 5), ("1", 2024, "b", 1, 6),
                                       ("1", 2024, "c", 1, 7), ("1", 2024, "c", 2, 8)], LINES), path)
    delta = spark.createDataFrame([("1", 2024, "c", 1, 70), ("1", 2024, "d", 1, 9), ("1", 2024, "b", 1, 60),
                                   ("1", 2024, "x", 1, 1)], LINES)
    headers = spark.createDataFrame([("1", 2024, "b", 3), ("1", 2024, "c", 8), ("1", 2024, "d", 9)],
                                    "company string, fiscal_year int, doc_id string, period int")
    return path, delta, headers


MERGED = [("1", 2023, "a", 1, 5), ("1", 2024, "b", 1, 6), ("1", 2024, "c", 1, 70), ("1", 2024, "d", 1, 9)]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_documents_of_the_period_replace_stored_ones_and_a_rerun_changes_nothing(stored):
    path, delta, headers = stored
    assert rows(merge_period(path, delta, headers, 2024, (7, 12))) == MERGED
    assert rows(merge_period(path, delta, headers, 2024, (7, 12))) == MERGED
    assert os.listdir(f"{path}/year=2023") == ["copy=000001"]


def test_a_merge_that_stopped_halfway_is_not_read_and_can_be_repeated(spark, stored):
    path, delta, headers = stored
    before = rows(read_lines(spark, path))
    delta.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/year=2024/copy=000002")
    assert rows(read_lines(spark, path)) == before
    assert rows(merge_period(path, delta, headers, 2024, (7, 12))) == MERGED


def test_the_first_extract_of_a_year_starts_its_table(spark, stored):
    path, delta, headers = stored
    assert read_lines(spark, path + "-new") is None
    assert len(rows(merge_period(path + "-new", delta, headers, 2024, (7, 12)))) == 2
