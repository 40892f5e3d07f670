"""Ranks within groups, item value and value deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow import columns as K


def rank_in_group(df: DataFrame, group: list[str], value: str, ascending: bool = True, prefix: str = "rank") -> DataFrame:
    """Ranks of ``value`` within ``group`` under the dense, min, max and average tie rules.

    Rows with a null value get null ranks.
    """
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*group).orderBy(order)
    ties = Window.partitionBy(*group, value)
    rmin = F.rank().over(w)
    rmax = rmin + F.count(F.lit(1)).over(ties) - 1
    null = F.col(value).isNull()

    def keep(c):
        return F.when(null, F.lit(None)).otherwise(c)

    return df.withColumns({
        f"{prefix}_dense": keep(F.dense_rank().over(w)).cast("int"),
        f"{prefix}_min": keep(rmin).cast("int"),
        f"{prefix}_max": keep(rmax).cast("int"),
        f"{prefix}_average": keep((rmin + rmax) / 2.0).cast("double"),
    })


def item_value(prepared: DataFrame) -> DataFrame:
    """Per item: the value of its stock, price times lot quantity summed over its rows."""
    return prepared.groupBy(K.ITEM_ID).agg(
        F.coalesce(F.sum(F.col(K.PRICE) * F.col(K.LOT_QTY)), F.lit(0.0)).alias("total_item_value")
    )


def item_importance(prepared: DataFrame) -> DataFrame:
    """Item value and its min-max scaled importance; null when all items are worth the same.

    The lowest and highest totals are one global aggregate, a single row
    broadcast back to the items.
    """
    values = item_value(prepared)
    span = values.agg(F.min("total_item_value").alias("_lo"), F.max("total_item_value").alias("_hi"))
    out = values.crossJoin(F.broadcast(span))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(None)).otherwise(
        (F.col("total_item_value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    return out.select(K.ITEM_ID, "total_item_value", scaled.cast("double").alias("normalized_item_value"))


def global_positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """0-based position of every row in a total order, without a single-task window.

    The rows are range-partitioned and sorted by Spark; each partition's
    row count (one small row per partition) gives its offset.
    """
    sorted_df = df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    })
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    out = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        # monotonically_increasing_id is the partition id in the upper bits
        # and the row's index within its partition in the lower 33 bits.
        name, (F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)).cast("long")
    )
    return out.drop("_pid", "_mid", "_off")


def item_value_deciles(values: DataFrame, seconds: float = 500.0) -> DataFrame:
    """Items in ten consecutive value groups, lowest first, and a search budget by group.

    Ordered by value then id; the first n mod 10 groups hold one item more,
    as ``ntile(10)`` would.  budget_seconds = seconds * (decile + 1) / 10.
    """
    pos = global_positions(values, [F.col("total_item_value").asc(), F.col(K.ITEM_ID).asc()])
    n = values.agg(F.count(F.lit(1)).alias("_count"))
    out = pos.crossJoin(F.broadcast(n))
    q = F.floor(F.col("_count") / 10)
    r = F.col("_count") - q * 10
    big = r * (q + 1)
    p = F.col("position")
    decile = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / F.greatest(q, F.lit(1))))
    return out.select(
        K.ITEM_ID, "total_item_value", decile.cast("int").alias("decile"),
        (F.lit(seconds) * (decile + 1) / 10).cast("double").alias("budget_seconds"),
    )


def lot_pick_order(prepared: DataFrame) -> DataFrame:
    """Number the lots in stock of every item and site from 1: soonest expiry first, then by lot id and quantity."""
    lots = prepared.filter((F.col(K.LOT_QTY) > 0) & (F.col(K.LOT_ID) != K.NONLOT))
    order = Window.partitionBy(K.ITEM_ID, K.INV_BU).orderBy(K.EXPIRE_DATE, K.LOT_ID, K.LOT_QTY)
    return lots.select(K.ITEM_ID, K.INV_BU, F.row_number().over(order).alias("pick_order"), K.LOT_ID, K.EXPIRE_DATE, K.LOT_QTY)
