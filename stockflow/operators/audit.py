"""Checks of a transfer plan against every sender, receiver, shipment and shelf-life limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import columns as K

AUDIT_COLUMNS = ["item_id", "kind", "entity", "load", "limit"]


def audit_plan(plan: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per breach of ``plan`` (item_id, sender_bu, lot_id, receiver_bu, qty).

    ``bounds`` carries each lane's ``cap``, ``need``, ``lo`` and ``headroom``
    (:func:`stockflow.operators.network.lane_bounds`).  Breaches: ``sender``
    (a lot ships more than its cap), ``receiver`` (a site takes more than a
    limited need), ``minimum`` (0 < qty < lo) and ``shelf`` (qty above the
    lane's headroom).  Totals are grouped aggregates, so a large item is
    summed in parallel.
    """
    lane_keys = [K.ITEM_ID, "sender_bu", K.LOT_ID, "receiver_bu"]
    return audit_lanes(plan.join(bounds.select(*lane_keys, "cap", "need", "lo", "headroom"), lane_keys, "left"))


def audit_lanes(lanes: DataFrame) -> DataFrame:
    """The breaches of :func:`audit_plan` for a plan whose lanes carry their own limits."""
    sender = lanes.groupBy(K.ITEM_ID, "sender_bu", K.LOT_ID).agg(
        F.sum("qty").cast("long").alias("load"), F.max("cap").cast("long").alias("limit")
    ).filter(F.col("load") > F.col("limit")).select(
        K.ITEM_ID, F.lit("sender").alias("kind"), F.concat_ws("|", "sender_bu", K.LOT_ID).alias("entity"), "load", "limit"
    )
    receiver = lanes.groupBy(K.ITEM_ID, "receiver_bu").agg(
        F.sum("qty").cast("long").alias("load"), F.max("need").cast("long").alias("limit")
    ).filter(F.col("limit").isNotNull() & (F.col("load") > F.col("limit"))).select(
        K.ITEM_ID, F.lit("receiver").alias("kind"), F.col("receiver_bu").alias("entity"), "load", "limit"
    )
    entity = F.concat_ws("|", "sender_bu", K.LOT_ID, "receiver_bu")
    minimum = lanes.filter((F.col("qty") > 0) & (F.col("qty") < F.col("lo"))).select(
        K.ITEM_ID, F.lit("minimum").alias("kind"), entity.alias("entity"), F.col("qty").cast("long").alias("load"),
        F.col("lo").cast("long").alias("limit"),
    )
    shelf = lanes.filter(F.col("headroom").isNotNull() & (F.col("qty") > F.col("headroom"))).select(
        K.ITEM_ID, F.lit("shelf").alias("kind"), entity.alias("entity"), F.col("qty").cast("long").alias("load"),
        F.col("headroom").cast("long").alias("limit"),
    )
    return sender.unionByName(receiver).unionByName(minimum).unionByName(shelf)
