"""Exact transfers of non-lot items with a one-unit minimum shipment, by interval matching.

When every lane of an item may carry any whole quantity from 1 up, the item
needs no search: lay the senders' capacities end to end on a line in site
order, lay the receivers' needs on the same line, and ship each overlap.
This is a sweep over sorted breakpoints, written as window functions per
item: no pairs are built, and the work per item is a sort of its sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow import columns as K


def _intervals(df: DataFrame, size: str, side: str) -> DataFrame:
    """Consecutive intervals [start, end) of length ``size`` per item, in ascending site order."""
    order = Window.partitionBy(K.ITEM_ID).orderBy(K.INV_BU).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.coalesce(F.col(size), F.lit(0)).cast("long")
    end = F.sum(length).over(order)
    return df.select(
        K.ITEM_ID, F.col(K.INV_BU).alias(f"{side}_bu"), (end - length).alias("start"), end.alias("end"),
    )


def interval_transfers(caps: DataFrame, needs: DataFrame) -> DataFrame:
    """Overlaps of sender and receiver intervals of each item, one row per sender and receiver.

    ``caps`` has one row per sender (item_id, inv_bu, cap), ``needs`` one row per
    receiver (item_id, inv_bu, need).  A site's overlap with itself is not shipped.
    """
    s = _intervals(caps, "cap", "sender").filter(F.col("end") > F.col("start"))
    r = _intervals(needs, "need", "receiver").filter(F.col("end") > F.col("start"))
    # Every interval start is a breakpoint; each side's total is one more.
    points = (
        s.select(K.ITEM_ID, F.col("start").alias("pos"), "sender_bu", F.lit(None).cast("string").alias("receiver_bu"))
        .unionByName(r.select(K.ITEM_ID, F.col("start").alias("pos"), F.lit(None).cast("string").alias("sender_bu"), "receiver_bu"))
    )
    totals = s.groupBy(K.ITEM_ID).agg(F.max("end").alias("s_total")).join(
        r.groupBy(K.ITEM_ID).agg(F.max("end").alias("r_total")), K.ITEM_ID
    )
    ends = totals.select(K.ITEM_ID, F.least("s_total", "r_total").alias("pos"),
                         F.lit(None).cast("string").alias("sender_bu"), F.lit(None).cast("string").alias("receiver_bu"))
    points = points.join(totals.select(K.ITEM_ID), K.ITEM_ID, "left_semi").unionByName(ends)
    # One row per breakpoint: at most one sender and one receiver start there.
    points = points.groupBy(K.ITEM_ID, "pos").agg(F.max("sender_bu").alias("sender_bu"), F.max("receiver_bu").alias("receiver_bu"))
    order = Window.partitionBy(K.ITEM_ID).orderBy("pos")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segs = points.select(
        K.ITEM_ID, "pos",
        F.last("sender_bu", ignorenulls=True).over(upto).alias("sender_bu"),
        F.last("receiver_bu", ignorenulls=True).over(upto).alias("receiver_bu"),
        (F.lead("pos").over(order) - F.col("pos")).alias("qty"),
    ).join(totals, K.ITEM_ID)
    live = (F.col("pos") < F.least("s_total", "r_total")) & (F.col("qty") > 0) & (F.col("sender_bu") != F.col("receiver_bu"))
    return segs.filter(live).groupBy(K.ITEM_ID, "sender_bu", "receiver_bu").agg(F.sum("qty").cast("long").alias("qty"))
