"""Canonical column names, alias names, defaults and display headers."""

from __future__ import annotations

import datetime as _dt

# Canonical columns every normalized report carries.
INV_BU = "inv_bu"
ITEM_ID = "item_id"
LOT_ID = "lot_id"
REPORT_DATE = "report_date"
EXPIRE_DATE = "expire_date"
PRICE = "price"
USE = "average_item_daily_use"
SITE_QTY = "bu_qty_on_hand"
LOT_QTY = "lot_qty_on_hand"
DOI_TARGET = "doi_target"
MIN_SHIPMENT = "min_shipment_value"
CAN_SEND = "can_transfer_inventory"
CAN_RECEIVE = "can_receive_inventory"
FLAG_NON_LOT = "flag_non_lot"

# Lot id sentinels: every non-lot row, and a lot row that names no lot.
NONLOT = "NONLOT"
NULL_LOT = "NULL_LOT"

# Expiry given to lot rows without one, and to every non-lot row.
DEFAULT_EXPIRY = _dt.date(2199, 12, 1)
NONLOT_EXPIRY = _dt.date(2100, 1, 1)
DEFAULT_MIN_SHIPMENT = 50.0

# Alias names accepted for canonical columns, used only when the canonical
# name itself is absent from a report.
ALIASES = {
    "inv_bu": ["business_unit", "business_unit_id", "bu_id"],
    "price": ["std_price"],
    "min_shipment_value": ["min_transfer_value"],
    "item_id": ["inv_item_id", "sku_id"],
    "report_date": ["query_date", "month"],
    "average_item_daily_use": [
        "average_daily_use", "avg_daily_use", "avg_day_use", "avg_day_usage", "avg_daily_usage",
        "average_daily_usage", "average_item_daily_usage", "avg_item_daily_usage", "avg_item_daily_use",
        "bu_item_avg_daily_usage",
    ],
}

# Columns every report file must carry after header cleaning and alias lookup.
REQUIRED = [
    "inv_bu", "item_id", "report_date", "price", "average_item_daily_use", "bu_qty_on_hand",
    "doi_target", "can_transfer_inventory", "can_receive_inventory", "delta_doi",
    "bu_oh_transit_days_supply", "bu_oh_days_supply", "item_descrip", "bu_region",
    "approver_contact_email", "supplier_name", "onsite_contact_email", "std_uom",
    "chart_of_accounts", "bu_address", "bu_descrip", "bu_item_status", "bu_item_qty_in_transfer",
    "minimum_days_of_inventory_for_lot", "date_lot_added_to_bu_inv", "default_shipment_days",
    "bu_item_last_lot_depleted",
]
# Columns that may be absent because defaults exist for them.
DEFAULTABLE = ["expire_date", "min_shipment_value", "lot_id"]
# Required when a report carries lot ids.
LOT_REQUIRED = ["lot_qty_on_hand"]

# The 31 columns of a normalized report, in order.
REPORT_COLUMNS = [
    "inv_bu", "item_id", "lot_id", "report_date", "expire_date", "price", "average_item_daily_use",
    "bu_qty_on_hand", "lot_qty_on_hand", "doi_target", "min_shipment_value",
    "can_transfer_inventory", "can_receive_inventory", "delta_doi", "bu_oh_transit_days_supply",
    "bu_oh_days_supply", "item_descrip", "bu_region", "approver_contact_email", "supplier_name",
    "onsite_contact_email", "std_uom", "chart_of_accounts", "bu_address", "bu_descrip",
    "bu_item_status", "bu_item_qty_in_transfer", "minimum_days_of_inventory_for_lot",
    "date_lot_added_to_bu_inv", "default_shipment_days", "bu_item_last_lot_depleted",
]

DOUBLE_COLUMNS = [
    "price", "average_item_daily_use", "bu_qty_on_hand", "lot_qty_on_hand", "doi_target",
    "min_shipment_value", "delta_doi", "bu_oh_transit_days_supply", "bu_oh_days_supply",
    "bu_item_qty_in_transfer", "minimum_days_of_inventory_for_lot", "default_shipment_days",
]
DATE_COLUMNS = ["report_date", "expire_date", "date_lot_added_to_bu_inv"]
STRING_COLUMNS = [c for c in REPORT_COLUMNS if c not in DOUBLE_COLUMNS]

# Site attributes copied into the transfer report.
SITE_TEXT = [
    "item_descrip", "bu_region", "approver_contact_email", "onsite_contact_email", "supplier_name",
    "std_uom", "chart_of_accounts", "bu_address", "bu_descrip", "bu_item_status",
]

# Display headers of the inventory snapshot, by column.
SNAPSHOT_HEADERS = {
    "report_date": "Report Date",
    "inv_bu": "Inv BU",
    "item_id": "Item ID",
    "lot_id": "Lot ID",
    "lot_qty_on_hand": "Lot Qty on Hand",
    "bu_qty_on_hand": "BU Qty on Hand",
    "std_price": "STD Price",
}

# Display headers of the item summary, by column.
SUMMARY_HEADERS = {
    "item_id": "Item ID",
    "inventory_balance": "Inventory Balance",
    "items_to_expire": "Items to Expire",
    "transfer_value": "$ Value of Transfer",
}
