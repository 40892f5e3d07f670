"""Each site's stock in the coming months, as its lots are used or expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.operators.metrics import site_window

# Smaller amounts are rounding errors of sums of doubles.
NOTHING = 1e-6


def project_stock(prepared: DataFrame, periods: int = 6, days: int = 30) -> DataFrame:
    """One row per item, site and period: units used (``consume``), ``expired`` and left at the end (``bu_qty_end_month``).

    A site uses the mean of its rows' daily use, evenly, always from the lot that expires first, and nothing arrives. What is
    left of a lot on its last day expires then; stock without lots is used last and never expires. Missing and negative
    figures count as 0, and repeated rows count each time.

    Let Q be the stock up to and including a lot, and L what the site could use until that lot's last day. By the end of the
    lot the site has used Q plus the least of 0 and L - Q over this lot and those before it. So a running sum and a running
    minimum take the place of going through the days, and one shuffle by item and site serves every step.
    """
    def amount(column):
        return F.greatest(F.coalesce(column, F.lit(0.0)), F.lit(0.0))

    site = site_window()
    in_order = site.orderBy(F.col("last_day").asc_nulls_last(), K.LOT_ID, "qty")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lots = prepared.select(
        K.ITEM_ID, K.INV_BU, K.LOT_ID, amount(F.col(K.LOT_QTY)).alias("qty"), amount(F.avg(K.USE).over(site)).alias("use"),
        F.when(F.col(K.LOT_ID) != K.NONLOT, F.coalesce("days_to_expire", F.lit(0))).alias("last_day"),
    )
    lots = lots.withColumn("stock", F.sum("qty").over(so_far))
    short = F.min(F.col("use") * F.col("last_day") - F.col("stock")).over(so_far)
    lots = lots.withColumn("used", F.col("stock") + F.least(F.lit(0.0), F.coalesce(short, F.lit(0.0))))
    lots = lots.withColumn("wasted", F.col("qty") - (F.col("used") - F.lag("used", 1, 0.0).over(in_order)))

    ends = [days * period for period in range(periods + 1)]
    gone = [F.sum(F.when(F.col("last_day") <= end, F.col("wasted")).otherwise(0.0)) for end in ends[1:]]
    sites = lots.groupBy(K.ITEM_ID, K.INV_BU).agg(
        F.sum("qty").alias("stock"), F.max("used").alias("used"), F.first("use").alias("use"),
        F.array(F.lit(0.0), *gone).alias("gone"),
    )
    used = F.transform(F.array(*map(F.lit, ends)), lambda end: F.least(F.col("used"), F.col("use") * end))
    rows = sites.withColumn("used", used).withColumn("period", F.explode(F.sequence(F.lit(1), F.lit(periods))))

    def at(name: str, back: int = 0):
        return F.get(name, F.col("period") - back)

    figures = {
        "consume": at("used") - at("used", 1),
        "expired": at("gone") - at("gone", 1),
        "bu_qty_end_month": F.col("stock") - at("used") - at("gone"),
    }
    shown = [F.when(F.abs(figure) <= NOTHING, 0.0).otherwise(figure).alias(name) for name, figure in figures.items()]
    return rows.select(K.ITEM_ID, K.INV_BU, "period", *shown)
