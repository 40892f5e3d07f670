-- Running stock of each site and item in first-expired-first-out order.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, expire_date, lot_qty_on_hand, cumulative_item_qty FROM metrics
