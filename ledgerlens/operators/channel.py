"""Channel and group reporting: dealer stock, digital partner sales, effective tax rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.currency import convert


def channel_stock(weekly: DataFrame, opening: DataFrame, booked: DataFrame | None = None) -> DataFrame:
    """Per dealer, model and week: opening stock plus running sell-in minus sell-out,
    against the stock the dealer reported, lined up with booked sales when given.

    ``weekly(dealer, model, week, sell_in, sell_out, reported_stock)``,
    ``opening(dealer, model, opening_stock)``, ``booked(dealer, model, week, booked_units)``.
    The running sum is a window per dealer and model (one row per week).
    """
    w = (Window.partitionBy("dealer", "model").orderBy("week")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    flow = F.coalesce(F.col("sell_in"), F.lit(0)) - F.coalesce(F.col("sell_out"), F.lit(0))
    s = (weekly.join(opening, ["dealer", "model"], "left")
         .withColumn("computed_stock", F.coalesce(F.col("opening_stock"), F.lit(0)) + F.sum(flow).over(w))
         .withColumn("difference", F.col("computed_stock") - F.col("reported_stock")))
    if booked is not None:
        s = s.join(booked, ["dealer", "model", "week"], "full_outer")
    return s


def partner_sales(reports: Sequence[DataFrame], rates: DataFrame, currencies: DataFrame,
                  to_currency: str = "EUR") -> tuple[DataFrame, DataFrame]:
    """Digital partner sales reports unified and converted; repeats and price spreads flagged.

    Reports are stacked by column name and converted by their currency (not by country)
    at the report date. Returns (lines with ``repeated`` and ``several_prices`` flags,
    monthly units per vendor). ``reports(vendor, product, report_date, units, unit_price,
    amount, currency)``.
    """
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    cols = out.columns
    repeats = out.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    prices = out.groupBy("vendor", "product").agg(F.count_distinct("unit_price").alias("_prices"))
    lines = (out.join(repeats, cols, "left").join(prices, ["vendor", "product"], "left")
             .withColumn("repeated", F.col("_copies") > 1).withColumn("several_prices", F.col("_prices") > 1)
             .drop("_copies", "_prices"))
    lines = convert(lines, rates, currencies, "amount", "currency", "report_date", to_currency, out="amount_eur")
    monthly = (lines.groupBy("vendor", F.trunc("report_date", "MM").alias("month"))
               .agg(F.sum("units").alias("units"), F.sum("amount_eur").alias("amount_eur")))
    return lines, monthly


UNIT_SCALE = {"units": 1e-6, "thousands": 1e-3, "millions": 1.0, "billions": 1e3}
TAX_BANDS = ((0, "below 0"), (10, "0-10"), (20, "10-20"), (30, "20-30"))


def effective_tax_rates(filings: DataFrame, year_columns: Mapping[str, int], scale: Mapping[str, float] = UNIT_SCALE,
                        bands: Sequence[tuple[float, str]] = TAX_BANDS) -> DataFrame:
    """Effective tax rate per entity and year from filings with one column per year.

    ``filings(entity, metric, unit, <year columns>)`` with metric ``tax`` or ``income``.
    Values are scaled to millions, year columns become rows, metrics become columns, and
    rate = round(100 * tax / income, 2), null where income is zero.
    """
    factor = F.lit(None).cast("double")
    for unit, f in scale.items():
        factor = F.when(F.lower(F.trim(F.col("unit"))) == unit, F.lit(f)).otherwise(factor)
    rows = [F.struct(F.lit(year).alias("year"), F.col(c).cast("double").alias("value")) for c, year in year_columns.items()]
    long = filings.select("entity", F.lower(F.trim(F.col("metric"))).alias("metric"), factor.alias("_f"),
                          F.inline(F.array(*rows)))
    wide = (long.withColumn("value", F.col("value") * F.col("_f"))
            .groupBy("entity", "year").pivot("metric", ["tax", "income"]).agg(F.sum("value")))
    rate = F.round(F.try_divide(F.lit(100.0) * F.col("tax"), F.col("income")), 2)
    band = None
    for upper, label in bands:
        band = F.when(rate < upper, F.lit(label)) if band is None else band.when(rate < upper, F.lit(label))
    return wide.withColumn("rate", rate).withColumn(
        "band", F.when(rate.isNull(), F.lit(None)).otherwise(band.otherwise(F.lit(f"from {bands[-1][0]}"))))


