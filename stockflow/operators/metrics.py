"""Expiry and balance metrics per site, item and lot.

All windows share one partitioning, (item, site), and one first-expired-
first-out ordering, so Spark sorts each site's lots once for every metric.
Item-level figures are grouped aggregates joined back, never windows over a
whole item, so a popular item does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.functions import round_to



def site_window():
    """All rows of one item at one site."""
    return Window.partitionBy(K.ITEM_ID, K.INV_BU)


def fefo_window():
    """A site's rows first-expired-first-out, ties broken by lot id and quantity.

    Rows alike in those three may still differ in use, price, target, report
    date, supplier or region when a report repeats a lot; those columns
    settle the order, so results never depend on how rows reach a task.
    """
    return site_window().orderBy(
        K.EXPIRE_DATE, K.LOT_ID, K.LOT_QTY, K.USE, K.PRICE, K.DOI_TARGET, K.REPORT_DATE, "supplier_name", "bu_region"
    )


def running_frame():
    """This row and every row before it in first-expired-first-out order."""
    return fefo_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def days_to_expiry(df: DataFrame) -> DataFrame:
    """``days_to_expire``: calendar days from report to expiry, never negative, 0 if unknown."""
    d = F.datediff(F.col(K.EXPIRE_DATE), F.col(K.REPORT_DATE))
    return df.withColumn("days_to_expire", F.coalesce(F.greatest(d, F.lit(0)), F.lit(0)).cast("int"))


def site_on_hand(df: DataFrame) -> DataFrame:
    """Replace the reported site quantity with the sum of the site's lot quantities."""
    return df.withColumn(K.SITE_QTY, F.coalesce(F.sum(K.LOT_QTY).over(site_window()), F.lit(0.0)))


def site_on_hand_totals(df: DataFrame) -> DataFrame:
    """One row per item and site: recomputed quantity and the number of rows."""
    return df.groupBy(K.ITEM_ID, K.INV_BU).agg(
        F.coalesce(F.sum(K.LOT_QTY), F.lit(0.0)).alias(K.SITE_QTY),
        F.count(F.lit(1)).alias("lots"),
    )


def running_stock(df: DataFrame) -> DataFrame:
    """``cumulative_item_qty``: running lot quantity in first-expired-first-out order."""
    return df.withColumn("cumulative_item_qty", F.sum(K.LOT_QTY).over(running_frame()))


def days_of_cover(df: DataFrame) -> DataFrame:
    """``days_of_inventory`` = site quantity / daily use, 0 when use is 0."""
    u = F.col(K.USE)
    return df.withColumn(
        "days_of_inventory",
        F.when(F.coalesce(u, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(K.SITE_QTY), u)),
    )


def days_of_cover_transit(df: DataFrame) -> DataFrame:
    """Reported days of supply: with transit stock when the site is below target.

    0 when daily use is 0; a null ``delta_doi`` counts as not below target.
    """
    below = F.coalesce(F.col("delta_doi") < 0, F.lit(False))
    value = F.when(below, F.col("bu_oh_transit_days_supply")).otherwise(F.col("bu_oh_days_supply"))
    return df.withColumn(
        "days_of_inventory", F.when(F.coalesce(F.col(K.USE), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(value)
    )


def running_cover(df: DataFrame) -> DataFrame:
    """``cumulative_doi``: running sum of the site's days of cover, once per lot row."""
    return df.withColumn("cumulative_doi", F.sum("days_of_inventory").over(running_frame()))


def expiring_units(df: DataFrame, running_max: bool = False) -> DataFrame:
    """``items_to_expire``: units of each lot that expire before the site uses them.

    Lots are taken first-expired-first-out.  With running stock S and use u,
    the unused stock is C = max(S - u*d, 0) (0 for non-lot rows) and a lot
    expires the growth of C over the previous lot.  A lot with d = 0 expires
    whole; NONLOT rows never expire.  With ``running_max`` the growth is taken
    over the running maximum of C, which does not count a fall and rise twice.
    """
    s = F.sum(K.LOT_QTY).over(running_frame())
    u = F.coalesce(F.col(K.USE), F.lit(0.0))
    lot_row = ~F.col(K.FLAG_NON_LOT)
    c = F.when(lot_row, F.greatest(s - u * F.col("days_to_expire"), F.lit(0.0))).otherwise(F.lit(0.0))
    out = df.withColumn("_unused", c)
    if running_max:
        out = out.withColumn("_unused", F.max("_unused").over(running_frame()))
    prev = F.lag("_unused", 1, 0.0).over(fefo_window())
    grow = F.greatest(F.col("_unused") - prev, F.lit(0.0))
    value = (
        F.when(F.col(K.LOT_ID) == K.NONLOT, F.lit(0.0))
        .when(F.col("days_to_expire") == 0, F.col(K.LOT_QTY))
        .otherwise(grow)
    )
    return out.withColumn("items_to_expire", value).drop("_unused")


def inventory_balance(df: DataFrame) -> DataFrame:
    """Units above (+) or below (-) target per site, and each lot's share of it.

    ``bu_doi_balance`` = Q - doi_target * use; ``doi_balance`` = that * q / Q,
    0 when Q is 0.  A null target gives null balances.
    """
    q_site = F.col(K.SITE_QTY)
    bal = q_site - F.col(K.DOI_TARGET) * F.col(K.USE)
    share = F.when(bal.isNull(), F.lit(None)).when(q_site == 0, F.lit(0.0)).otherwise(F.try_divide(bal * F.col(K.LOT_QTY), q_site))
    return df.withColumn("bu_doi_balance", bal).withColumn("doi_balance", share)


def idle_stock(df: DataFrame) -> DataFrame:
    """A lot at a site that uses none of the item is all surplus; null use becomes 0."""
    u = F.coalesce(F.col(K.USE), F.lit(0.0))
    idle = (u == 0) & (F.col(K.LOT_QTY) > 0)
    return df.withColumns({
        "doi_balance": F.when(idle, F.col(K.LOT_QTY)).otherwise(F.col("doi_balance")),
        K.USE: u,
    })


def round_measures(df: DataFrame) -> DataFrame:
    """Round the site balance to 2 places and daily use to 7; the lot share stays exact."""
    return df.withColumns({
        "bu_doi_balance": round_to("bu_doi_balance", 2),
        K.USE: round_to(K.USE, 7),
    })


def inventory_metrics(df: DataFrame, running_max: bool = False) -> DataFrame:
    """Every metric in order: days to expiry, expiring units, site quantity,
    days of cover, running cover, running stock, balances and idle stock."""
    out = days_to_expiry(df)
    out = expiring_units(out, running_max)
    out = site_on_hand(out)
    out = days_of_cover(out)
    out = running_cover(out)
    out = running_stock(out)
    out = inventory_balance(out)
    return idle_stock(out)
