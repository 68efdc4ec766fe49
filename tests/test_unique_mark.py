"""Tables marked as free of repeats aren't searched for repeats again."""

from __future__ import annotations

from ledgerlens.operators import core


def test_a_marked_table_is_not_deduplicated_again(spark):
    headers = spark.sql("select '1000' company, 2024 fiscal_year, 'A' doc_id, '' status")
    marked = core.mark_unique(headers, core.DOC_KEY).where("status = ''")
    assert "Deduplicate" in core.unique_headers(headers)._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" not in core.unique_headers(marked)._jdf.queryExecution().analyzed().toString()
