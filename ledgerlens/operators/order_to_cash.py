"""The sales chain: orders, deliveries, goods issues, bills, their ledger documents and payments.

Every line names the line that it follows: a delivery an order line, a goods issue a
delivery line, a bill a delivery or an order line. Any stage may be missing (the reference
is empty or names an archived document) or split (one order line, two deliveries). A flow
is therefore everything that goes back to one first line: the first line is found with one
join per stage on the referenced key, and one aggregate turns a flow into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY, code, is_blank, real_date
from ledgerlens.operators.core import DOC_KEY, LINE_KEY, checked_broadcast, is_posted, unique_headers, without_repeats
from ledgerlens.operators.currency import convert

ITEM_KEY = ("doc_id", "line")
FLOW_KEY = ("start", "start_id", "start_line")
RETURNS = "RE"
REVERSED_ISSUE = "602"


def _after(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """``lines`` with the first line of the flow of the line they follow, or themselves as the first."""
    keys = earlier.select(F.col("kind").alias("ref_kind"), F.col("doc_id").alias("ref_id"), F.col("line").alias("ref_line"),
                          F.col("first").alias("_first"))
    own = F.struct("kind", "doc_id", "line", "created_on", "doc_type", "rejection")
    return lines.join(keys, ["ref_kind", "ref_id", "ref_line"], "left").withColumn("first", F.coalesce("_first", own)).drop("_first")


def linked_items(items: DataFrame) -> DataFrame:
    """Lines of sales documents without repeats, each with the ``first`` line of its flow."""
    unique = items.withColumn("kind", F.lower(F.trim("kind"))).withColumn("ref_kind", F.lower(F.trim("ref_kind"))) \
        .dropDuplicates(list(ITEM_KEY))
    orders = unique.where("kind = 'order'").withColumn(
        "first", F.struct("kind", "doc_id", "line", "created_on", "doc_type", "rejection"))
    deliveries = _after(unique.where("kind = 'delivery'"), orders)
    later = _after(unique.where("kind in ('issue', 'bill')"), orders.unionByName(deliveries))
    return orders.unionByName(deliveries).unionByName(later)


def _is_return() -> Column:
    """Returns show in the first document's type, or in the line's own where the order is archived."""
    types = [F.coalesce(code(c) == v, F.lit(False)) for c in ("first.doc_type", "doc_type") for v in (RETURNS, REVERSED_ISSUE)]
    return types[0] | types[1] | types[2] | types[3]


def sales_documents(items: DataFrame, companies: DataFrame, currencies: DataFrame, rates: DataFrame,
                    to_currency: str = "EUR") -> DataFrame:
    """Order, delivery and billing lines of sales organisations in productive companies, in one currency.

    ``signed_value`` and its value in ``to_currency`` on the day of creation are negative for
    returns. Goods issues carry no value and are left out.
    """
    scope = checked_broadcast(companies.where(F.coalesce("productive", F.lit(False))).select("company").distinct())
    lines = (linked_items(items).where("kind <> 'issue'").join(scope, "company", "left_semi")
             .withColumn("is_return", _is_return())
             .withColumn("signed_value", F.when(F.col("is_return"), -F.col("net_value")).otherwise(F.col("net_value"))))
    return convert(lines, rates, currencies, "signed_value", "currency", "created_on", to_currency, out="value_eur").select(
        *ITEM_KEY, "kind", "doc_type", "sales_org", "company", "customer_id", "material", "quantity", "created_on",
        F.upper(F.trim("created_by")).alias("created_by"), "is_return", F.col("rejection").isNotNull().alias("rejected"),
        "currency", F.col("signed_value").cast(MONEY).alias("signed_value"), "value_eur", "rate_missing")


def settled_bills(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Posted documents with a customer line: posting date, and the payment once all customer lines are cleared.

    A payment is a posted document of another number that clears the line. With several
    customer lines the last payment counts.
    """
    posted = unique_headers(headers).where(is_posted("status")).select(*DOC_KEY, "posting_date")
    paid = ~is_blank("clearing_doc") & (F.col("clearing_doc") != F.col("doc_id")) & real_date("clearing_date").isNotNull()
    customer = (without_repeats(lines.where(code("account_type") == "D"), LINE_KEY)
                .groupBy(*DOC_KEY)
                .agg(F.bool_and(paid).alias("_paid"),
                     F.max(F.struct(real_date("clearing_date").alias("date"), F.col("clearing_doc").alias("doc"))).alias("_p")))
    return posted.join(customer, list(DOC_KEY), "left").select(
        F.col("company"), F.col("fiscal_year").alias("ledger_year"), F.col("doc_id").alias("ledger_doc"),
        "posting_date", F.when(F.col("_paid"), F.col("_p")).alias("payment"))


def with_posting_key(items: DataFrame) -> DataFrame:
    """Add the year and number of each line's ledger document, ``_year`` and ``_doc``, to join on.

    Most lines name no ledger document. They get a key of their own that matches none, or
    they would all meet in one task.
    """
    unposted = F.col("ledger_year").isNull() | F.col("ledger_doc").isNull()
    return items.withColumns({"_year": F.when(unposted, F.lit(-1)).otherwise(F.col("ledger_year")),
                              "_doc": F.when(unposted, F.col("doc_id")).otherwise(F.col("ledger_doc"))})


def o2c_flows(items: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per flow: its first line, and the earliest document of each later stage.

    ``start`` is the kind of the first line: an order, or whatever is left where the earlier
    documents are archived. A missing stage is null; ``deliveries``, ``issues`` and ``bills``
    count the lines of each stage, ``unpaid_bills`` the billing lines without a payment.
    """
    # Bills are few beside the ledger, so the ledger side is one row per posted document.
    bills = settled_bills(lines, headers).withColumnsRenamed({"ledger_year": "_year", "ledger_doc": "_doc"})
    chain = with_posting_key(linked_items(items)).join(bills, ["company", "_year", "_doc"], "left")

    def first(kind: str, *columns: str, when: Column | None = None) -> Column:
        chosen = F.col("kind") == kind if when is None else (F.col("kind") == kind) & when
        return F.min(F.when(chosen, F.struct(*columns)))

    def number(kind: str, when: Column | None = None) -> Column:
        return F.count(F.when(F.col("kind") == kind if when is None else (F.col("kind") == kind) & when, 1))

    flows = chain.groupBy(F.col("first.kind").alias("start"), F.col("first.doc_id").alias("start_id"),
                          F.col("first.line").alias("start_line")).agg(
        F.min("first").alias("f"), F.min("company").alias("company"), F.min("customer_id").alias("customer_id"),
        F.bool_or(_is_return()).alias("is_return"),
        first("delivery", "created_on", "doc_id").alias("d"), first("issue", "created_on", "doc_id").alias("i"),
        first("bill", "created_on", "doc_id").alias("b"),
        first("bill", "posting_date", "ledger_doc", when=F.col("posting_date").isNotNull()).alias("l"),
        first("bill", "payment", when=F.col("payment").isNotNull()).alias("p"),
        number("delivery").alias("deliveries"), number("issue").alias("issues"), number("bill").alias("bills"),
        number("bill", F.col("payment").isNull()).alias("unpaid_bills"))
    return flows.select(
        *FLOW_KEY, "company", "customer_id", F.col("f.created_on").alias("start_date"),
        F.col("f.rejection").isNotNull().alias("rejected"), "is_return",
        F.col("d.doc_id").alias("delivery_id"), F.col("d.created_on").alias("delivery_date"),
        F.col("i.doc_id").alias("issue_id"), F.col("i.created_on").alias("issue_date"),
        F.col("b.doc_id").alias("bill_id"), F.col("b.created_on").alias("bill_date"),
        F.col("l.ledger_doc").alias("ledger_doc"), F.col("l.posting_date").alias("posting_date"),
        F.col("p.payment.doc").alias("payment_doc"), F.col("p.payment.date").alias("payment_date"),
        "deliveries", "issues", "bills", "unpaid_bills")


def flow_findings(flows: DataFrame) -> DataFrame:
    """Per flow, the stages reached, steps out of order, and the days from its first document to the payment."""
    def before(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) < F.col(b), F.lit(False))

    reached = {"delivered": "delivery_id", "issued": "issue_id", "billed": "bill_id", "posted": "ledger_doc",
               "paid": "payment_doc"}
    earliest = F.least("start_date", "delivery_date", "issue_date", "bill_date")
    return flows.select(
        *FLOW_KEY, *[F.col(c).isNotNull().alias(name) for name, c in reached.items()],
        before("bill_date", "issue_date").alias("billed_before_issue"),
        ((F.col("start") == "order") & before("delivery_date", "start_date")).alias("order_after_delivery"),
        F.datediff("payment_date", earliest).alias("days_to_cash"))
