"""Builders of small raw report tables for tests.

Every site, contact and address here is made up for the tests.  Rows follow
the layout of the exported reports: the lot report uses its alias headers,
the non-lot report canonical ones, and dates are month-first text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_DATE = dt.date(2026, 3, 2)
EXTRACTED = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)

_SHARED = [
    ("bu_qty_on_hand", T.DoubleType()), ("doi_target", T.DoubleType()),
    ("can_transfer_inventory", T.StringType()), ("can_receive_inventory", T.StringType()),
    ("delta_doi", T.DoubleType()), ("bu_oh_transit_days_supply", T.DoubleType()),
    ("bu_oh_days_supply", T.DoubleType()), ("item_descrip", T.StringType()), ("bu_region", T.StringType()),
    ("approver_contact_email", T.StringType()), ("supplier_name", T.StringType()),
    ("onsite_contact_email", T.StringType()), ("std_uom", T.StringType()), ("chart_of_accounts", T.StringType()),
    ("bu_address", T.StringType()), ("bu_descrip", T.StringType()), ("bu_item_status", T.StringType()),
    ("bu_item_qty_in_transfer", T.DoubleType()), ("minimum_days_of_inventory_for_lot", T.DoubleType()),
    ("date_lot_added_to_bu_inv", T.StringType()), ("default_shipment_days", T.DoubleType()),
    ("bu_item_last_lot_depleted", T.StringType()), ("extracted_at", T.TimestampType()),
]

LOT_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("business_unit", T.StringType()), ("inv_item_id", T.StringType()), ("lot_id", T.StringType()),
        ("query_date", T.StringType()), ("expire_date", T.StringType()), ("std_price", T.DoubleType()),
        ("avg_daily_use", T.DoubleType()), ("lot_qty_on_hand", T.DoubleType()),
        ("min_transfer_value", T.DoubleType()),
    ] + _SHARED]
)
NONLOT_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("inv_bu", T.StringType()), ("item_id", T.StringType()), ("report_date", T.StringType()),
        ("price", T.DoubleType()), ("average_item_daily_use", T.DoubleType()),
    ] + _SHARED]
)


def text_date(days: int | None) -> str | None:
    if days is None:
        return None
    d = REPORT_DATE + dt.timedelta(days=days)
    return f"{d.month}/{d.day}/{d.year}"


def _shared(site: str, site_qty: float, use: float, target: float, **over) -> dict:
    supply = site_qty / use if use else 0.0
    row = {
        "bu_qty_on_hand": float(site_qty), "doi_target": float(target), "can_transfer_inventory": "Yes",
        "can_receive_inventory": "Yes", "delta_doi": supply - target, "bu_oh_transit_days_supply": supply,
        "bu_oh_days_supply": supply, "item_descrip": "gauze pad", "bu_region": "north",
        "approver_contact_email": f"approver{site}@example.org", "supplier_name": "acme",
        "onsite_contact_email": f"stock{site}@example.org", "std_uom": "EA", "chart_of_accounts": "4100",
        "bu_address": f"{site} Main St, Springfield, XX", "bu_descrip": f"site {site}", "bu_item_status": "Active",
        "bu_item_qty_in_transfer": 0.0, "minimum_days_of_inventory_for_lot": 7.0,
        "date_lot_added_to_bu_inv": text_date(-30), "default_shipment_days": 2.0,
        "bu_item_last_lot_depleted": None, "extracted_at": EXTRACTED,
    }
    row.update(over)
    return row


def lot_report(spark: SparkSession, rows, item: str = "77", target: float = 30.0, price: float = 10.0,
               **over) -> DataFrame:
    """Lot rows from ``(site, lot, q, d, u)``; the site quantity is the sum of its lots."""
    site_qty: dict = {}
    for site, _lot, q, _d, _u in rows:
        site_qty[site] = site_qty.get(site, 0.0) + q
    out = []
    for site, lot, q, d, u in rows:
        row = {
            "business_unit": site, "inv_item_id": item, "lot_id": lot, "query_date": text_date(0),
            "expire_date": text_date(d), "std_price": price, "avg_daily_use": float(u),
            "lot_qty_on_hand": float(q), "min_transfer_value": 50.0,
        }
        row.update(_shared(site, site_qty[site], u, target, **over))
        out.append(row)
    return spark.createDataFrame([tuple(r[f] for f in LOT_SCHEMA.fieldNames()) for r in out], LOT_SCHEMA)


def nonlot_report(spark: SparkSession, rows, item: str = "88", target: float = 30.0, price: float = 10.0,
                  **over) -> DataFrame:
    """Non-lot rows from ``(site, q, u)``."""
    out = []
    for site, q, u in rows:
        row = {"inv_bu": site, "item_id": item, "report_date": text_date(0), "price": price,
               "average_item_daily_use": float(u)}
        row.update(_shared(site, float(q), u, target, **over))
        out.append(row)
    return spark.createDataFrame([tuple(r[f] for f in NONLOT_SCHEMA.fieldNames()) for r in out], NONLOT_SCHEMA)


def empty_lot(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOT_SCHEMA)


def empty_nonlot(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], NONLOT_SCHEMA)
