"""Jobs over the raw reports up to the cleaned inventory.

Every job takes a ``SparkSession`` and the folder holding the report tables
and returns a DataFrame; nothing is collected.  The steps mirror the
cleaning chain, so each stage can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.functions import canonical_id
from stockflow.functions.flags import encode_flag
from stockflow.operators import cleaning, history, metrics, schema
from stockflow.operators.tables import join_tables
from stockflow.plans.prepare import normalized_reports
from stockflow.sources.tables import read_lot_report, read_nonlot_report, read_table

ROW_KEYS = [K.INV_BU, K.ITEM_ID, K.LOT_ID]


def _normalized_lot(spark: SparkSession, folder: str) -> DataFrame:
    return schema.normalize_report(read_lot_report(spark, folder), non_lot=False)


def _normalized_nonlot(spark: SparkSession, folder: str) -> DataFrame:
    return schema.normalize_report(read_nonlot_report(spark, folder), non_lot=True)


def stacked_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports normalized and stacked: non-lot rows, then lot rows."""
    return normalized_reports(read_lot_report(spark, folder), read_nonlot_report(spark, folder))


def normalized_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports in canonical columns, values unchanged, dates still text."""
    cols = [K.INV_BU, K.ITEM_ID, K.LOT_ID, K.REPORT_DATE, K.EXPIRE_DATE, K.PRICE, K.USE, K.SITE_QTY, K.LOT_QTY,
            K.MIN_SHIPMENT, K.FLAG_NON_LOT]
    return stacked_reports(spark, folder).select(*cols)


def nonlot_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The non-lot report with defaults for its absent expiry, minimum shipment, lot id and lot quantity."""
    raw = schema.normalize_headers(read_nonlot_report(spark, folder))
    out = schema.default_columns(raw)
    return out.select(
        K.INV_BU, K.ITEM_ID, K.LOT_ID, F.to_date(K.EXPIRE_DATE).alias(K.EXPIRE_DATE),
        F.col(K.MIN_SHIPMENT).cast("double").alias(K.MIN_SHIPMENT), K.SITE_QTY, K.LOT_QTY,
    )


def nonlot_with_added_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The non-lot report with a lot quantity copied from the site quantity and a default unit."""
    out = schema.add_column(read_nonlot_report(spark, folder), K.LOT_QTY, K.SITE_QTY)
    out = schema.add_column(out, "std_uom_default", F.lit("EA"))
    return out.select(K.INV_BU, K.ITEM_ID, K.SITE_QTY, K.LOT_QTY, "std_uom_default")


def lot_report_renamed(spark: SparkSession, folder: str) -> DataFrame:
    """The lot report with ``std_price`` renamed to ``price`` and ``business_unit`` to ``inv_bu``."""
    out = schema.rename_column(read_lot_report(spark, folder), "std_price", K.PRICE)
    out = schema.rename_column(out, "business_unit", K.INV_BU)
    return out.select(K.INV_BU, "inv_item_id", K.LOT_ID, K.PRICE)


def nonlot_without_extract_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The non-lot report without its extraction time and last-lot flag."""
    out = schema.drop_column(read_nonlot_report(spark, folder), "extracted_at")
    return schema.drop_column(out, "bu_item_last_lot_depleted")


def canonical_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw site and item id of both reports with its canonical form."""
    lot, nonlot = read_lot_report(spark, folder), read_nonlot_report(spark, folder)
    raw = (
        lot.select(F.lit("site").alias("kind"), F.col("business_unit").alias("raw_id"))
        .unionByName(nonlot.select(F.lit("site").alias("kind"), F.col(K.INV_BU).alias("raw_id")))
        .unionByName(lot.select(F.lit("item").alias("kind"), F.col("inv_item_id").alias("raw_id")))
        .unionByName(nonlot.select(F.lit("item").alias("kind"), F.col(K.ITEM_ID).alias("raw_id")))
    )
    return raw.distinct().select("kind", "raw_id", canonical_id("raw_id").alias("canonical_id"))


def encoded_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row with canonical ids and permission flags as 1 or 0."""
    out = cleaning.encode_flags(cleaning.canonical_ids(stacked_reports(spark, folder)))
    return out.select(*ROW_KEYS, K.CAN_SEND, K.CAN_RECEIVE)


def parsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row with its report, expiry and arrival dates parsed from month-first text."""
    out = cleaning.parse_dates(stacked_reports(spark, folder))
    return out.select(*ROW_KEYS, *K.DATE_COLUMNS)


def _defaulted(spark: SparkSession, folder: str) -> DataFrame:
    out = cleaning.canonical_ids(stacked_reports(spark, folder))
    return cleaning.fill_defaults(cleaning.parse_dates(cleaning.encode_flags(out)))


def defaults_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row after flags, dates and the job's defaults for missing values."""
    return _defaulted(spark, folder).select(
        *ROW_KEYS, K.EXPIRE_DATE, K.SITE_QTY, K.LOT_QTY, K.USE, K.PRICE, K.CAN_SEND, K.CAN_RECEIVE
    )


def lot_report_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """The lot report with missing daily use set to the table mean and missing minimum transfer value to 50."""
    raw = read_lot_report(spark, folder)
    out = cleaning.impute(raw, "avg_daily_use", "mean", flag="filled_use")
    out = cleaning.impute(out, "min_transfer_value", K.DEFAULT_MIN_SHIPMENT)
    return out.select("business_unit", "inv_item_id", K.LOT_ID, "avg_daily_use", "min_transfer_value", "filled_use")


def inactive_sites_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """The lot report where sites whose item status is ``Inactive`` may no longer receive."""
    out = cleaning.replace_where(read_lot_report(spark, folder), "bu_item_status", "Inactive", K.CAN_RECEIVE, "No")
    return out.select("business_unit", "inv_item_id", K.LOT_ID, "bu_item_status", K.CAN_RECEIVE)


def tradable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a positive price at sites allowed to receive."""
    return cleaning.filter_tradable(_defaulted(spark, folder))


def tradable(spark: SparkSession, folder: str) -> DataFrame:
    """The tradable rows' ids, price and flags."""
    return tradable_rows(spark, folder).select(*ROW_KEYS, K.PRICE, K.CAN_SEND, K.CAN_RECEIVE)


def item_site_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites listing each item among the tradable rows."""
    return cleaning.sites_per_item(tradable_rows(spark, folder))


def multi_site_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tradable rows of items listed at two or more sites."""
    return cleaning.filter_multi_site(tradable_rows(spark, folder)).select(*ROW_KEYS, "how_many_bu")


def expired_zeroed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of traded items with already-expired lots set to quantity 0."""
    out = cleaning.zero_expired(cleaning.filter_multi_site(tradable_rows(spark, folder)))
    return out.select(*ROW_KEYS, K.EXPIRE_DATE, K.LOT_QTY, "expired")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked reports after the whole cleaning chain (every column kept)."""
    return cleaning.clean_inventory(stacked_reports(spark, folder))


def cleaned_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned inventory's published columns."""
    return cleaned(spark, folder).select(
        *ROW_KEYS, K.REPORT_DATE, K.EXPIRE_DATE, K.LOT_QTY, K.SITE_QTY, K.PRICE, K.USE, K.CAN_SEND, K.CAN_RECEIVE,
        K.FLAG_NON_LOT, "how_many_bu",
    )


def expiry_days(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days from report date to expiry per cleaned row."""
    out = metrics.days_to_expiry(cleaned(spark, folder))
    return out.select(*ROW_KEYS, K.REPORT_DATE, K.EXPIRE_DATE, "days_to_expire")


def _with_site_qty(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.site_on_hand(cleaned(spark, folder))


def cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days a site's stock lasts at its daily use, on each of its rows."""
    out = metrics.days_of_cover(_with_site_qty(spark, folder))
    return out.select(*ROW_KEYS, K.SITE_QTY, K.USE, "days_of_inventory")


def cover_days_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Reported days of supply, counting stock in transit when the site is below target."""
    out = metrics.days_of_cover_transit(cleaned(spark, folder))
    return out.select(*ROW_KEYS, "delta_doi", "days_of_inventory")


def _balances(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.inventory_balance(_with_site_qty(spark, folder))


def balances(spark: SparkSession, folder: str) -> DataFrame:
    """Units above or below target per site and each lot's share, before idle stock."""
    return _balances(spark, folder).select(*ROW_KEYS, K.LOT_QTY, K.SITE_QTY, "bu_doi_balance", "doi_balance")


def idle_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Lot balances where a site that uses none of an item counts all its stock as surplus."""
    out = metrics.idle_stock(_balances(spark, folder))
    return out.select(*ROW_KEYS, K.USE, K.LOT_QTY, "doi_balance")


def site_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's stock of an item recomputed as the sum of its lots, with the row count."""
    return metrics.site_on_hand_totals(cleaned(spark, folder))


def running_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Running stock per site and item in first-expired-first-out order."""
    out = metrics.running_stock(cleaned(spark, folder))
    return out.select(*ROW_KEYS, K.EXPIRE_DATE, K.LOT_QTY, "cumulative_item_qty")


def running_cover_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Running days of cover per site and item in expiry order."""
    out = metrics.running_cover(metrics.days_of_cover(_with_site_qty(spark, folder)))
    return out.select(*ROW_KEYS, K.EXPIRE_DATE, K.LOT_QTY, "cumulative_doi")


def expiring_unit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each lot that expire before the site uses them."""
    out = metrics.expiring_units(metrics.days_to_expiry(cleaned(spark, folder)))
    return out.select(*ROW_KEYS, K.EXPIRE_DATE, K.LOT_QTY, "items_to_expire")


def lot_rows_with_nonlot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lot rows left-joined with the non-lot rows of the same canonical site and item."""
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({K.INV_BU: canonical_id(K.INV_BU), K.ITEM_ID: canonical_id(K.ITEM_ID)})

    out = join_tables(keyed(_normalized_lot(spark, folder)), keyed(_normalized_nonlot(spark, folder)),
                      [K.INV_BU, K.ITEM_ID], how="left")
    return out.select(K.INV_BU, K.ITEM_ID, "lot_id_x", "price_x", "price_y", "bu_qty_on_hand_y")


def backfilled_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose missing price, flags, target or use are filled from the site's last earlier report of the item.

    Earlier reports give the mean price, target and use and the strictest flags of their latest date that
    states them, joined as ``<name>_backup`` columns and ``real_avg_consumption``; a row's own
    values win. ``filled`` counts the values a row received.
    """
    filled_cols = [K.PRICE, K.CAN_SEND, K.CAN_RECEIVE, K.DOI_TARGET, K.USE]

    def readable(rows: DataFrame) -> DataFrame:
        rows = cleaning.parse_dates(cleaning.canonical_ids(cleaning.nan_to_null(rows)))
        return rows.withColumns({c: F.when(F.col(c).isNotNull(), encode_flag(c)) for c in (K.CAN_SEND, K.CAN_RECEIVE)})

    rows = readable(stacked_reports(spark, folder)).select(*ROW_KEYS, K.REPORT_DATE, *filled_cols)
    earlier = readable(normalized_reports(*(read_table(spark, folder, name) for name in ("lot_history", "nonlot_history"))))
    figures = {c: (F.min if c in (K.CAN_SEND, K.CAN_RECEIVE) else F.avg, f"{c}_backup") for c in filled_cols[:-1]}
    figures[K.USE] = F.avg, "real_avg_consumption"
    backups = history.earlier_figures(rows.unionByName(earlier.select(rows.columns)), figures)
    missing = sum(F.col(c).isNull().cast("int") for c in filled_cols)
    joined = join_tables(rows, backups, [K.INV_BU, K.ITEM_ID, K.REPORT_DATE], how="left").withColumn("_missing", missing)
    out = joined.transform(cleaning.backfill_attributes)
    return out.select(*ROW_KEYS, *filled_cols, (F.col("_missing") - missing).alias("filled"))
