"""What successive reports show together: real use, lots that moved, and how good forecasts were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.operators.cleaning import canonical_ids, nan_to_null, parse_dates
from stockflow.operators.schema import normalize_report

LOT = [K.ITEM_ID, K.INV_BU, K.LOT_ID]
SITE = [K.ITEM_ID, K.INV_BU]
NEXT_DATE = "next_report_date"


def reported_lots(reports: DataFrame) -> DataFrame:
    """Rows of lot reports with canonical names, ids and dates, unfiltered; a missing quantity is 0, rows without a date go."""
    rows = parse_dates(canonical_ids(nan_to_null(normalize_report(reports, non_lot=False))))
    return rows.filter(F.col(K.REPORT_DATE).isNotNull()).withColumn(K.LOT_QTY, F.coalesce(K.LOT_QTY, F.lit(0.0)))


def next_dates(rows: DataFrame) -> DataFrame:
    """Each report date that has a later one, with the next: one row per export, so few."""
    dates = rows.select(K.REPORT_DATE).distinct()
    following = F.lead(K.REPORT_DATE).over(Window.partitionBy(F.lit(1)).orderBy(K.REPORT_DATE))
    return dates.withColumn(NEXT_DATE, following).filter(F.col(NEXT_DATE).isNotNull())


def lot_stock(rows: DataFrame) -> DataFrame:
    """Stock of every reported lot at a site and date, repeated rows counted each time."""
    return rows.groupBy(*LOT, K.REPORT_DATE).agg(F.sum(K.LOT_QTY).alias("stock"))


def _at_next(stock: DataFrame, name: str) -> DataFrame:
    return stock.select(*LOT, F.col(K.REPORT_DATE).alias(NEXT_DATE), F.col("stock").alias(name))


def observed_daily_use(rows: DataFrame) -> DataFrame:
    """Daily use of an item at a site as its lots shrank between two reports, beside the use that the later one states.

    Only lots that can't have expired in between count; a lot that is no longer reported was used up. Units
    shipped to other sites count as used.
    """
    lasting = rows.join(F.broadcast(next_dates(rows)), K.REPORT_DATE).filter(
        F.col(K.LOT_ID).isNotNull() & F.coalesce(F.col(K.EXPIRE_DATE) >= F.col(NEXT_DATE), F.lit(True))
    )
    had = lasting.groupBy(*LOT, K.REPORT_DATE, NEXT_DATE).agg(F.sum(K.LOT_QTY).alias("had"))
    left = had.join(_at_next(lot_stock(rows), "left"), [*LOT, NEXT_DATE], "left")
    used = left.groupBy(*SITE, K.REPORT_DATE, NEXT_DATE).agg(
        F.sum(F.greatest(F.col("had") - F.coalesce("left", F.lit(0.0)), F.lit(0.0))).alias("used_units")
    )
    stated = rows.groupBy(*SITE, F.col(K.REPORT_DATE).alias(NEXT_DATE)).agg(F.avg(K.USE).alias("reported_use"))
    days = F.datediff(NEXT_DATE, K.REPORT_DATE)
    return used.join(stated, [*SITE, NEXT_DATE]).select(
        *SITE, F.col(NEXT_DATE).alias(K.REPORT_DATE), "used_units", (F.col("used_units") / days).alias("observed_use"), "reported_use"
    )


def observed_transfers(rows: DataFrame) -> DataFrame:
    """Lots that are new at a site, with every other site whose stock of the lot fell by as much since the report before."""
    rows = rows.filter(F.col(K.LOT_ID).isNotNull())
    # Each row counts as stock before the next report and as stock now, next to the report before.
    spans = next_dates(rows).select(F.inline(F.array(
        F.struct(K.REPORT_DATE, NEXT_DATE, F.lit(False).alias("is_now")),
        F.struct(F.col(NEXT_DATE).alias(K.REPORT_DATE), NEXT_DATE, F.lit(True).alias("is_now")),
    )))
    stock = rows.join(F.broadcast(spans), K.REPORT_DATE).groupBy(*LOT, NEXT_DATE).agg(
        F.sum(F.when(F.col("is_now"), F.col(K.LOT_QTY))).alias("now"), F.sum(F.when(~F.col("is_now"), F.col(K.LOT_QTY))).alias("before")
    )
    received = stock.filter("before is null and now > 0").select(
        K.ITEM_ID, K.LOT_ID, NEXT_DATE, F.col(K.INV_BU).alias("receiver_bu"), F.col("now").alias("received_units")
    )
    fell = stock.select(
        K.ITEM_ID, K.LOT_ID, NEXT_DATE, F.col(K.INV_BU).alias("sender_bu"), (F.col("before") - F.coalesce("now", F.lit(0.0))).alias("sent_units")
    )
    moved = received.join(fell.filter("sent_units > 0"), [K.ITEM_ID, K.LOT_ID, NEXT_DATE]).filter("sent_units >= received_units")
    receipt = Window.partitionBy(K.ITEM_ID, K.LOT_ID, "receiver_bu", NEXT_DATE)
    return moved.select(
        K.ITEM_ID, K.LOT_ID, "sender_bu", "receiver_bu", F.col(NEXT_DATE).alias(K.REPORT_DATE),
        "received_units", "sent_units", F.count("*").over(receipt).alias("candidates"),
    )


def expiry_forecast_check(prepared: DataFrame, rows: DataFrame) -> DataFrame:
    """Units forecast to expire before the next report, beside what it still shows of those lots.

    ``prepared`` is the inventory of every report date (``reported_on``), ``rows`` the lots as reported.
    """
    dates = next_dates(rows).withColumnRenamed(K.REPORT_DATE, "reported_on")
    due = prepared.join(F.broadcast(dates), "reported_on").filter(
        ~F.col(K.FLAG_NON_LOT) & (F.col(K.LOT_ID) != K.NULL_LOT)
        & (F.col(K.EXPIRE_DATE) >= F.col("reported_on")) & (F.col(K.EXPIRE_DATE) < F.col(NEXT_DATE))
    )
    lots = due.groupBy("reported_on", NEXT_DATE, *LOT).agg(F.sum(F.coalesce("items_to_expire", F.lit(0.0))).alias("forecast"))
    lots = lots.join(_at_next(lot_stock(rows), "left"), [*LOT, NEXT_DATE], "left")
    return lots.groupBy(F.col("reported_on").alias(K.REPORT_DATE), NEXT_DATE, K.ITEM_ID).agg(
        F.count("*").alias("lots"), F.sum("forecast").alias("forecast_units"), F.sum(F.coalesce("left", F.lit(0.0))).alias("left_units")
    )


def earlier_figures(reports: DataFrame, figures: dict[str, tuple]) -> DataFrame:
    """For each site, item and report date the last figures stated at an earlier date.

    ``figures`` maps a column to its aggregate over the rows of a date and the name of the result; a figure that
    a date doesn't state is taken from the one before.
    """
    day = F.unix_date(K.REPORT_DATE)
    stated = reports.filter(F.col(K.REPORT_DATE).isNotNull()).groupBy(*SITE, K.REPORT_DATE).agg(
        *(aggregate(column).alias(column) for column, (aggregate, _) in figures.items())
    )
    before = Window.partitionBy(*SITE).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    return stated.select(
        *SITE, K.REPORT_DATE, *(F.last(column, ignorenulls=True).over(before).alias(name) for column, (_, name) in figures.items())
    )
