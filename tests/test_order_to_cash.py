"""Sales flows worked out by hand: split deliveries, missing stages, archived references and repeated bills."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators.order_to_cash import flow_findings, o2c_flows

ITEM = ("doc_id string, line int, kind string, doc_type string, company string, customer_id string, ref_kind string, "
        "ref_id string, ref_line int, created_on date, rejection string, ledger_year int, ledger_doc string")


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def item(doc_id, kind, on, ref=None, doc_type=None, ledger_doc=None, line=10, rejection=None):
    ref_kind = {"d": "delivery", "o": "order"}[ref[0]] if ref else None
    return (doc_id, line, kind, doc_type, "1000", "2000000001", ref_kind, ref, 10 if ref else None, day(on), rejection,
            2024 if ledger_doc else None, ledger_doc)


@pytest.fixture(scope="module")
def flows(spark):
    items = [
        # one order line in two deliveries; only the second is billed twice over (a repeated row), posted and paid
        item("o1", "order", 1, doc_type="OR"), item("d1", "delivery", 3, "o1"), item("d2", "delivery", 5, "o1"),
        item("i1", "issue", 4, "d1", "601"), item("i2", "issue", 8, "d2", "601"),
        item("b2", "bill", 7, "d2", "F2", "L2"), item("b2", "bill", 7, "d2", "F2", "L2"), item("b1", "bill", 9, "d1", "F2", "L1"),
        # billed from the order, without delivery; the ledger document is parked
        item("o2", "order", 2, doc_type="OR"), item("b3", "bill", 6, "o2", "F2", "L3"),
        # a delivery whose order is archived, entered before it was issued; a bill whose delivery is archived
        item("d9", "delivery", 2, "o-archived"), item("i9", "issue", 2, "d9", "601"), item("b9", "bill", 3, "d-archived", "F2"),
        # a rejected order, and one entered after its delivery, for returned goods
        item("o4", "order", 1, doc_type="OR", rejection="01"),
        item("o5", "order", 9, doc_type="RE"), item("d5", "delivery", 8, "o5"),
    ]
    headers = [("1000", 2024, d, day(n), s) for d, n, s in (("L1", 10, ""), ("L2", 8, ""), ("L3", 6, "V"), ("P1", 20, ""))]
    lines = [("1000", 2024, "L1", 1, "D", "", None), ("1000", 2024, "L2", 1, "D", "P1", day(20)),
             ("1000", 2024, "L2", 1, "D", "P1", day(20)), ("1000", 2024, "L3", 1, "D", "P1", day(21)),
             ("1000", 2024, "L2", 2, "S", "", None)]
    return o2c_flows(
        spark.createDataFrame(items, ITEM),
        spark.createDataFrame(lines, "company string, fiscal_year int, doc_id string, line int, account_type string, "
                                     "clearing_doc string, clearing_date date"),
        spark.createDataFrame(headers, "company string, fiscal_year int, doc_id string, posting_date date, status string")).cache()


def test_every_document_lies_in_one_flow(flows):
    rows = {r.start_id: r for r in flows.collect()}
    assert {k: r.start for k, r in rows.items()} == {"o1": "order", "o2": "order", "d9": "delivery", "b9": "bill", "o4": "order",
                                                     "o5": "order"}
    split = rows["o1"]
    assert (split.deliveries, split.issues, split.bills, split.unpaid_bills) == (2, 2, 2, 1)
    assert (split.delivery_id, split.issue_id, split.bill_id, split.ledger_doc, split.payment_doc) == ("d1", "i1", "b2", "L2", "P1")
    assert rows["o2"].bill_id == "b3" and rows["o2"].delivery_id is None and rows["o2"].ledger_doc is None
    assert rows["o2"].payment_doc is None and rows["d9"].issue_id == "i9" and rows["b9"].bill_id == "b9"
    assert rows["o4"].rejected and not rows["o1"].rejected and rows["o5"].is_return and not rows["o1"].is_return


def test_findings_of_flows(flows):
    found = {r.start_id: r for r in flow_findings(flows).collect()}
    assert found["o1"].days_to_cash == 19 and found["o2"].days_to_cash is None
    assert [k for k, r in found.items() if r.order_after_delivery] == ["o5"]
    assert not any(r.billed_before_issue for r in found.values())
    assert (found["o2"].delivered, found["o2"].billed, found["o2"].posted, found["o2"].paid) == (False, True, False, False)
