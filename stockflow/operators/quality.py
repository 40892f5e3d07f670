"""Data-quality checks of raw report rows: quarantine, counts and repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.functions import canonical_id, clean_double, is_known_flag, parse_month_first

BAD_REPORT_DATE = "bad_report_date"
BAD_EXPIRE_DATE = "bad_expire_date"
NO_PRICE = "no_price"
NO_LOT_ID = "no_lot_id"
BAD_FLAG = "bad_flag"


def row_problems(normalized: DataFrame) -> Column:
    """The problems of each normalized report row, as an array of labels (empty when clean).

    Lot rows (``flag_non_lot`` false) are also checked for a lot id and an
    expiry that does not parse; every row for its report date, price and
    permission flags.
    """
    lot_row = ~F.col(K.FLAG_NON_LOT)
    report_text = F.col(K.REPORT_DATE)
    expire_text = F.col(K.EXPIRE_DATE)
    price = clean_double(K.PRICE)
    checks = [
        (report_text.isNull() | parse_month_first(report_text).isNull(), BAD_REPORT_DATE),
        (lot_row & expire_text.isNotNull() & parse_month_first(expire_text).isNull(), BAD_EXPIRE_DATE),
        (price.isNull() | (price <= 0), NO_PRICE),
        (lot_row & F.col(K.LOT_ID).isNull(), NO_LOT_ID),
        (~is_known_flag(K.CAN_SEND) | ~is_known_flag(K.CAN_RECEIVE), BAD_FLAG),
    ]
    labels = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(label)) for c, label in checks])
    return F.filter(labels, lambda x: x.isNotNull())


def split_valid_rows(normalized: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows without problems unchanged, and one row per row and problem.

    Ids in the quarantine are canonical.  Both outputs come from one
    projection, so a caller writing both scans the input once per output.
    """
    tagged = normalized.withColumn("_problems", row_problems(normalized))
    clean = tagged.filter(F.size("_problems") == 0).drop("_problems")
    bad = tagged.filter(F.size("_problems") > 0).select(
        F.lit(source).alias("source"), canonical_id(K.INV_BU).alias(K.INV_BU), canonical_id(K.ITEM_ID).alias(K.ITEM_ID),
        K.LOT_ID, F.explode("_problems").alias("problem"),
    )
    return clean, bad


def quality_counts(normalized: DataFrame, source: str) -> DataFrame:
    """One row for a report: rows, missing values to be filled, bad dates and expired rows."""
    lot_row = ~F.col(K.FLAG_NON_LOT)
    report = parse_month_first(K.REPORT_DATE)
    expire = parse_month_first(K.EXPIRE_DATE)

    def count(c: Column) -> Column:
        return F.count(F.when(F.coalesce(c, F.lit(False)), F.lit(1)))

    return normalized.agg(
        F.count(F.lit(1)).alias("rows"),
        count(lot_row & F.col(K.LOT_ID).isNull()).alias("null_lot_id"),
        count(clean_double(K.PRICE).isNull()).alias("null_price"),
        count(clean_double(K.USE).isNull()).alias("null_use"),
        count(clean_double(K.SITE_QTY).isNull()).alias("null_qty"),
        count(report.isNull()).alias("bad_report_date"),
        count(lot_row & expire.isNull()).alias("bad_expire_date"),
        count(expire < report).alias("expired"),
    ).select(F.lit(source).alias("source"), "*")


def repeated_rows(raw: DataFrame, source: str, site: str, item: str, lot: str | None) -> DataFrame:
    """Groups of identical raw rows occurring twice or more, with their count.

    Every column is compared; Spark's grouping treats NaN as equal to NaN and
    null as equal to null.  A repeated group is found with one aggregation,
    partial counts combined before the shuffle.
    """
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    lot_col = F.col(lot) if lot else F.lit(None).cast("string")
    return groups.select(
        F.lit(source).alias("source"), F.col(site).alias(K.INV_BU), F.col(item).alias(K.ITEM_ID),
        lot_col.alias(K.LOT_ID), "copies",
    )
