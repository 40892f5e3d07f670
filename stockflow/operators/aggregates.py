"""Grouped aggregates and roll-ups of the prepared inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import columns as K

_FUNCS = {
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "mean": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "count": lambda c: F.count(c),
    "first": lambda c: F.min(c),
}


def aggregate_by(df: DataFrame, keys: list[str], spec: dict) -> DataFrame:
    """Grouped aggregate from a map of output name to (column, function).

    Functions: sum, mean, min, max, count and first (the least non-null
    value, so the answer does not depend on row order).  Nulls are skipped;
    a sum over only nulls is 0 and a mean over only nulls is null.  Groups
    with a null key are dropped.
    """
    aggs: list[Column] = []
    for out, (col, fn) in spec.items():
        if fn not in _FUNCS:
            raise ValueError(f"unknown aggregate {fn!r}")
        aggs.append(_FUNCS[fn](F.col(col)).alias(out))
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return df.filter(keep).groupBy(*keys).agg(*aggs)


def site_rollup(prepared: DataFrame) -> DataFrame:
    """One row per item and site: mean quantities and terms, strictest flags, non-lot mark."""
    means = [K.SITE_QTY, K.USE, K.DOI_TARGET, K.PRICE, K.MIN_SHIPMENT]
    return prepared.groupBy(K.ITEM_ID, K.INV_BU).agg(
        *[F.avg(c).alias(c) for c in means],
        F.min(K.CAN_SEND).cast("int").alias(K.CAN_SEND),
        F.min(K.CAN_RECEIVE).cast("int").alias(K.CAN_RECEIVE),
        F.bool_or(F.col(K.FLAG_NON_LOT)).alias(K.FLAG_NON_LOT),
    )


def expiring_lot_value(prepared: DataFrame) -> DataFrame:
    """Lots that expire before their site can use them, with units and value at risk."""
    return (
        prepared.filter(F.col("items_to_expire") > 0)
        .groupBy(K.ITEM_ID, K.INV_BU, K.LOT_ID, K.EXPIRE_DATE)
        .agg(
            F.sum("items_to_expire").alias("units_to_expire"),
            F.sum(F.col("items_to_expire") * F.col(K.PRICE)).alias("value_to_expire"),
        )
    )


def expiring_value_by_site(prepared: DataFrame) -> DataFrame:
    """Expiring units and value per item and site."""
    return (
        prepared.filter(F.col("items_to_expire") > 0)
        .groupBy(K.ITEM_ID, K.INV_BU)
        .agg(
            F.sum("items_to_expire").alias("units_to_expire"),
            F.sum(F.col("items_to_expire") * F.col(K.PRICE)).alias("value_to_expire"),
        )
    )


def expiring_value_by_supplier(prepared: DataFrame) -> DataFrame:
    """Expiring stock per supplier and region (trimmed, lower case): units, value, lots."""
    rows = prepared.filter(F.col("items_to_expire") > 0).withColumn("region", F.lower(F.trim(F.col("bu_region"))))
    lots = F.countDistinct(F.struct(F.col(K.ITEM_ID), F.col(K.INV_BU), F.col(K.LOT_ID)))
    return rows.groupBy("supplier_name", "region").agg(
        F.sum("items_to_expire").alias("units"),
        F.sum(F.col("items_to_expire") * F.col(K.PRICE)).alias("value"),
        lots.alias("lots"),
    )


def site_balance_summary(recv: DataFrame) -> DataFrame:
    """Per site: items short of and over target, with units and value of each."""
    b = F.col("bu_doi_balance")
    short, over = b < 0, b > 0
    return recv.groupBy(K.INV_BU).agg(
        F.count(F.when(short, 1)).alias("short_items"),
        F.count(F.when(over, 1)).alias("surplus_items"),
        F.coalesce(F.sum(F.when(short, -b)), F.lit(0.0)).alias("shortage_units"),
        F.coalesce(F.sum(F.when(over, b)), F.lit(0.0)).alias("surplus_units"),
        F.coalesce(F.sum(F.when(short, -b * F.col(K.PRICE))), F.lit(0.0)).alias("shortage_value"),
        F.coalesce(F.sum(F.when(over, b * F.col(K.PRICE))), F.lit(0.0)).alias("surplus_value"),
    )


def approx_expiry_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to expiry of lot stock per region.

    ``percentile_approx`` keeps a bounded sketch per group, so a large region
    costs no more memory than a small one; rank error is at most rows/accuracy.
    """
    rows = prepared.filter((F.col(K.LOT_ID) != K.NONLOT) & (F.col(K.LOT_QTY) > 0)).withColumn(
        "region", F.lower(F.trim(F.col("bu_region")))
    )
    q = F.percentile_approx("days_to_expire", [0.5, 0.9], accuracy)
    return rows.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "region", "rows", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def approx_distinct_lots(prepared: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per item: exact rows and HyperLogLog estimates of distinct lots and sites.

    A sketch starts as a short list and grows with what it has seen, to some 2^``sketch_bits`` bytes
    at most, so the many items with few lots take little memory. Its error is about 1 %.
    """
    def distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits))

    return prepared.groupBy(K.ITEM_ID).agg(
        F.count(F.lit(1)).alias("rows"), distinct(K.LOT_ID).alias("lots"), distinct(K.INV_BU).alias("sites")
    )


def limit_items(prepared: DataFrame, n: int = 0) -> DataFrame:
    """The distinct items in ascending id order with their position; the first n unless n is 0."""
    from stockflow.operators.ranking import global_positions

    items = prepared.select(K.ITEM_ID).distinct()
    pos = global_positions(items, [F.col(K.ITEM_ID).asc()]).withColumn("position", (F.col("position") + 1).cast("int"))
    return pos.filter(F.col("position") <= n) if n > 0 else pos


def restrict_items(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the chosen items only."""
    return df.join(chosen.select(K.ITEM_ID), K.ITEM_ID, "left_semi")


def expiring_by_item(df: DataFrame, *more_keys: str) -> DataFrame:
    """Units and value per item that expire before their site can use them; 0 where nothing does."""
    units = F.coalesce(F.col("items_to_expire"), F.lit(0.0))
    return df.groupBy(*more_keys, K.ITEM_ID).agg(
        F.sum(units).alias("units_to_expire"), F.coalesce(F.sum(units * F.col(K.PRICE)), F.lit(0.0)).alias("value_to_expire")
    )
