"""From the two raw reports to one prepared inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.functions.dates import parse_month_first
from stockflow.functions.ids import canonical_id
from stockflow.operators.cleaning import clean_inventory
from stockflow.operators.metrics import inventory_metrics
from stockflow.operators.schema import normalize_report, union_reports
from stockflow.settings import Settings
from stockflow.sources.tables import item_bucket

# Columns of the published prepared inventory, in order.
PREPARED_COLUMNS = [
    "inv_bu", "item_id", "lot_id", "report_date", "expire_date", "flag_non_lot", "lot_qty_on_hand",
    "bu_qty_on_hand", "price", "average_item_daily_use", "doi_target", "days_to_expire",
    "items_to_expire", "bu_doi_balance", "doi_balance",
]


def normalized_reports(lot_raw: DataFrame, nonlot_raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Both reports normalized and stacked, non-lot rows first."""
    lot = normalize_report(lot_raw, non_lot=False, default_min_shipment=settings.default_min_shipment)
    nonlot = normalize_report(nonlot_raw, non_lot=True, default_min_shipment=settings.default_min_shipment)
    return union_reports(nonlot, lot)


def cleaned_reports(lot_raw: DataFrame, nonlot_raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Stacked reports after the cleaning chain; site quantities still as reported."""
    return clean_inventory(normalized_reports(lot_raw, nonlot_raw, settings), settings.keep_send_only)


def prepare_stacked(stacked: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Clean stacked report rows with the canonical columns and derive every metric."""
    return inventory_metrics(clean_inventory(stacked, settings.keep_send_only), settings.expiry_running_max)


def prepare_inventory(lot_raw: DataFrame, nonlot_raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Normalize, stack and clean both reports, then derive every metric.

    The result has one row per surviving report row (repeats kept) with all
    31 report columns plus ``flag_non_lot``, ``how_many_bu``, ``expired``,
    ``days_to_expire``, ``items_to_expire``, ``days_of_inventory``,
    ``cumulative_doi``, ``cumulative_item_qty``, ``bu_doi_balance`` and
    ``doi_balance``.
    """
    return prepare_stacked(normalized_reports(lot_raw, nonlot_raw, settings), settings)


def _dated_items(report: DataFrame) -> DataFrame:
    """Raw rows with a report date, which becomes part of their item id."""
    def named(column: str) -> str:
        return next(name for name in (column, *K.ALIASES[column]) if name in report.columns)

    date, item = parse_month_first(named(K.REPORT_DATE)), named(K.ITEM_ID)
    return report.filter(date.isNotNull()).withColumn(item, F.concat(date.cast("string"), F.lit("|"), canonical_id(item)))


def prepare_by_date(lot_raw: DataFrame, nonlot_raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Prepare the rows of every report date on their own, all in one pass; ``reported_on`` has the date.

    Preparation compares rows of one item only, so items of different dates that count as different items
    stay apart, however many dates there are.
    """
    rows = prepare_inventory(_dated_items(lot_raw), _dated_items(nonlot_raw), settings)
    date, item = F.substring_index(K.ITEM_ID, "|", 1), F.expr(f"substring({K.ITEM_ID}, 12)")
    return rows.withColumns({"reported_on": date.cast("date"), K.ITEM_ID: item})


def write_by_item(df: DataFrame, path: str, buckets: int = 16, mode: str = "errorifexists", **options: str) -> None:
    """Write a table laid out by item: one folder per hash bucket of the item id.

    Buckets keep the folder count fixed however many items there are, and a
    reader that filters on an item reads one bucket only.
    """
    df.withColumn("item_bucket", item_bucket(buckets)).write.mode(mode).options(**options).partitionBy("item_bucket").parquet(path)
