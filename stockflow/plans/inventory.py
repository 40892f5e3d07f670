"""Jobs over the prepared inventory: the published table, metrics, roll-ups and dashboards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.operators import aggregates, history, labels, metrics, network, projection, ranking, reports
from stockflow.plans.prepare import PREPARED_COLUMNS, prepare_by_date, prepare_inventory, write_by_item
from stockflow.session import cut_lineage, run_dir
from stockflow.settings import Settings
from stockflow.sources.tables import folder_state, read_lot_report, read_nonlot_report, read_table

ROW_KEYS = [K.INV_BU, K.ITEM_ID, K.LOT_ID]


# Prepared tables already written in this process, by session, folder and settings.
_WRITTEN: dict = {}
_FIGURES: dict = {}


def prepared_plan(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    """The prepared inventory with every column, as a lazy plan over the raw reports."""
    return prepare_inventory(read_lot_report(spark, folder), read_nonlot_report(spark, folder), settings)


def prepared_table(spark: SparkSession, folder: str, out: str | None = None, settings: Settings = Settings()) -> DataFrame:
    """Write the prepared inventory as a table laid out by item and return it read back.

    The table lands under the session's shared folder unless ``out`` names
    one; reading it back cuts the lineage, so later stages start from the
    written files, their plans stay small, and a lost executor never
    recomputes the cleaning.
    """
    path = out or os.path.join(run_dir(spark, "prepared"), "inventory")
    write_by_item(prepared_plan(spark, folder, settings), path, settings.output_partitions)
    return spark.read.parquet(path).drop("item_bucket")


def prepared(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    """The prepared inventory of ``folder``, written once per session and read back on every call."""
    key = (id(spark.sparkContext), folder_state(spark, folder), settings)
    if key not in _WRITTEN:
        path = os.path.join(run_dir(spark, "prepared"), "inventory")
        prepared_table(spark, folder, path, settings)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key]).drop("item_bucket")


def prepared_figures(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    """The prepared inventory without the descriptions of items and sites, which make up most of its size.

    Written once per session like :func:`prepared`, whose table serves if it is there already.
    """
    key = (id(spark.sparkContext), folder_state(spark, folder), settings)
    if key in _WRITTEN:
        return spark.read.parquet(_WRITTEN[key]).drop("item_bucket")
    if key not in _FIGURES:
        texts = [column for column in K.SITE_TEXT if column != "bu_item_status"]
        _FIGURES[key] = cut_lineage(prepared_plan(spark, folder, settings).drop(*texts))
    return _FIGURES[key]


def prepared_rows(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    """The prepared inventory for a job that goes through it once: the session's table if there is one, else a lazy plan.

    The plan reads, shuffles and works out only the columns that the job asks for, and saves nothing.
    """
    key = (id(spark.sparkContext), folder_state(spark, folder), settings)
    return prepared(spark, folder, settings) if key in _WRITTEN else prepared_plan(spark, folder, settings)


def published_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared inventory's published columns, written as a table partitioned by item."""
    return prepared_table(spark, folder).select(*PREPARED_COLUMNS)


def expiring_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Lots that expire before their site can use them, with units and value at risk."""
    return aggregates.expiring_lot_value(prepared(spark, folder))


def snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The seven-column dashboard snapshot; also written with its display headers."""
    snap = reports.inventory_snapshot(prepared(spark, folder))
    path = out or os.path.join(run_dir(spark, "snapshot"), "inventory_snapshot")
    reports.with_display_headers(snap, K.SNAPSHOT_HEADERS).write.parquet(path)
    return snap


def potential(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, the money rebalancing could move and the value expiring unused."""
    return reports.rebalancing_potential(prepared(spark, folder)).select(K.ITEM_ID, "inventory_balance", "items_to_expire")


def rounded_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Site balance rounded to 2 places and daily use to 7, per prepared row."""
    out = metrics.round_measures(prepared(spark, folder))
    return out.select(*ROW_KEYS, "bu_doi_balance", K.USE, "doi_balance")


def expiry_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each row's days to expiry within its item and site, under four tie rules."""
    out = ranking.rank_in_group(prepared(spark, folder), [K.ITEM_ID, K.INV_BU], "days_to_expire")
    return out.select(*ROW_KEYS, "days_to_expire", "rank_dense", "rank_min", "rank_max", "rank_average")


def importance(spark: SparkSession, folder: str) -> DataFrame:
    """Value of stock per item and its min-max scaled importance."""
    return ranking.item_importance(prepared(spark, folder))


def value_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Items in value deciles with a search budget growing with the decile."""
    return ranking.item_value_deciles(ranking.item_value(prepared(spark, folder)))


def usage_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each lot at a site is the one in use or waits in inventory."""
    return labels.lot_usage_status(prepared(spark, folder))


def item_site_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity, mean price, first and last expiry and row count per item and site."""
    spec = {
        "qty": (K.LOT_QTY, "sum"), "mean_price": (K.PRICE, "mean"), "first_expiry": (K.EXPIRE_DATE, "min"),
        "last_expiry": (K.EXPIRE_DATE, "max"), "rows": (K.ITEM_ID, "count"),
    }
    return aggregates.aggregate_by(prepared(spark, folder), [K.ITEM_ID, K.INV_BU], spec)


def rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site and item with mean terms, strictest flags and a non-lot mark."""
    return aggregates.site_rollup(prepared(spark, folder))


def first_items(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` items in id order with their position (all items when n is 0)."""
    return aggregates.limit_items(prepared(spark, folder), n).withColumn("position", F.col("position").cast("int"))


def expiring_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Expiring units, value and lots per supplier and region."""
    return aggregates.expiring_value_by_supplier(prepared(spark, folder))


def site_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: items short of and over target, with units and value."""
    return aggregates.site_balance_summary(network.receivers(prepared(spark, folder)))


def expiry_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days to expiry of lot stock per region."""
    return aggregates.approx_expiry_quantiles(prepared_rows(spark, folder))


def distinct_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct lots and sites per item, with exact row counts."""
    return aggregates.approx_distinct_lots(prepared(spark, folder))


def _with_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raw lot and non-lot reports, each stacked with its earlier exports."""
    lots = read_lot_report(spark, folder).unionByName(read_table(spark, folder, "lot_history"), allowMissingColumns=True)
    others = read_nonlot_report(spark, folder).unionByName(read_table(spark, folder, "nonlot_history"), allowMissingColumns=True)
    return lots, others


def expiring_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Units and value that expire unused, per report date and item, next to the item's value at the date before."""
    rows = prepare_by_date(*_with_history(spark, folder)).withColumn(K.REPORT_DATE, F.col("reported_on"))
    before = Window.partitionBy(K.ITEM_ID).orderBy(K.REPORT_DATE)
    trend = aggregates.expiring_by_item(rows, K.REPORT_DATE)
    return trend.withColumn("previous_value", F.lag("value_to_expire").over(before))


def real_use(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's real daily use of an item between two reports, beside the use it reports."""
    return history.observed_daily_use(history.reported_lots(_with_history(spark, folder)[0]))


def moved_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Lots that seem to have moved from one site to another between two reports."""
    return history.observed_transfers(history.reported_lots(_with_history(spark, folder)[0]))


def forecast_check(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of expiring units against what was left of those lots at the next report."""
    lots, others = _with_history(spark, folder)
    return history.expiry_forecast_check(prepare_by_date(lots, others), history.reported_lots(lots))


def pick_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every site's lots of an item numbered in the order to use them."""
    return ranking.lot_pick_order(prepared(spark, folder))


def stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's stock of each item through the coming six months: units used, expired and left."""
    return projection.project_stock(prepared_rows(spark, folder))
