"""Stock per company and material, from purchase receipts and goods issues to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY, is_blank
from ledgerlens.operators.core import running_totals
from ledgerlens.operators.order_to_cash import ITEM_KEY, REVERSED_ISSUE
from ledgerlens.operators.purchasing import PO_KEY, material_movements, unique_po_lines

QUANTITY = "decimal(19,3)"
STOCK = ["company", "material"]


def stock_movements(history: DataFrame, po_lines: DataFrame, items: DataFrame, currencies: DataFrame,
                    rates: DataFrame) -> DataFrame:
    """All goods movements of materials, signed: receipts and their reversals, issues and returns.

    Receipts carry their value in EUR. Issues are priced at what the company paid for the
    material on average; without receipts they have no value. Services have no material and
    no stock.
    """
    orders = unique_po_lines(po_lines).where(~is_blank("material")).select(*PO_KEY, *STOCK)
    receipts = material_movements(history, currencies, rates).join(orders, list(PO_KEY)).select(
        *STOCK, "posting_date", F.when(F.col("is_receipt"), "receipt").otherwise("receipt reversal").alias("kind"), "doc_id",
        F.col("doc_line").alias("line"), F.col("signed_quantity").cast(QUANTITY).alias("quantity"), "value_eur")
    paid = receipts.groupBy(*STOCK).agg(F.sum("value_eur").alias("_value"), F.sum("quantity").alias("_quantity"))
    price = F.when(F.col("_quantity") > 0, F.col("_value").cast("double") / F.col("_quantity").cast("double"))
    back = F.coalesce(F.trim("doc_type") == REVERSED_ISSUE, F.lit(False))
    issues = (items.where((F.col("kind") == "issue") & ~is_blank("material")).dropDuplicates(list(ITEM_KEY))
              .withColumn("_signed", F.when(back, F.col("quantity")).otherwise(-F.col("quantity")))
              .join(paid.select(*STOCK, price.alias("_price")), STOCK, "left")
              .select(*STOCK, F.col("created_on").alias("posting_date"), F.when(back, "return").otherwise("issue").alias("kind"),
                      *ITEM_KEY, F.col("_signed").cast(QUANTITY).alias("quantity"),
                      F.round(F.col("_signed").cast("double") * F.coalesce("_price", F.lit(0.0)), 4).cast(MONEY).alias("value_eur")))
    return receipts.unionByName(issues)


def stock_continuity(movements: DataFrame) -> DataFrame:
    """Every movement with the stock before and after it, in quantity and value.

    The stock after a movement is the stock before the next one. On one day receipts come
    before issues. ``short`` marks movements that leave less than nothing: stock from before
    the first extract, or goods issued that never came in.
    """
    leaves = F.col("quantity") < 0
    total = running_totals(movements, STOCK, [F.col("posting_date"), leaves, F.col("doc_id"), F.col("line"), F.col("kind")],
                           {"quantity": "stock_after", "value_eur": "value_after"})
    return total.select(
        *STOCK, "posting_date", "kind", "doc_id", "line", "quantity", "value_eur",
        (F.col("stock_after") - F.col("quantity")).cast(QUANTITY).alias("stock_before"), F.col("stock_after").cast(QUANTITY).alias("stock_after"),
        (F.col("value_after") - F.coalesce("value_eur", F.lit(0))).cast(MONEY).alias("value_before"),
        F.col("value_after").cast(MONEY).alias("value_after"), (F.col("stock_after") < 0).alias("short"))
