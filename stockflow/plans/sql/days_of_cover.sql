-- Days a site's stock of an item lasts at its daily use, on every lot row.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, bu_qty_on_hand, average_item_daily_use, days_of_inventory FROM metrics
