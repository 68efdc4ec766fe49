"""Jobs whose tasks must stay small however large the ledger is."""

from __future__ import annotations

from ledgerlens.operators import core, ledger, order_to_cash


def test_posting_patterns_get_more_tasks_with_more_lines(spark):
    tasks = spark.sparkContext.defaultParallelism + 3
    lines = spark.range(tasks * core.TASK_ROWS).selectExpr(
        "'1000' company", "2024 fiscal_year", "cast(id as string) doc_id", "1 line", "'S' side", "'A' account", "'S' account_type",
        "cast(null as string) partner_id", "cast(null as string) cost_centre", "cast(1 as decimal(19,4)) local_amount")
    plan = ledger.posting_patterns(lines)._jdf.queryExecution().executedPlan().toString()
    assert f", {tasks})" in plan and "REPARTITION_BY_NUM" in plan


def test_sales_lines_without_ledger_document_do_not_share_a_join_key(spark):
    items = spark.range(100).selectExpr("cast(id as string) doc_id", "if(id = 0, 2024, null) ledger_year", "if(id = 0, 'B', null) ledger_doc")
    keys = order_to_cash.with_posting_key(items).select("_year", "_doc").collect()
    assert len(set(keys)) == 100 and [tuple(k) for k in keys if k._year != -1] == [(2024, "B")]
