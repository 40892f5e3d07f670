-- Lots past expiry at the report date with their quantity set to zero.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, expire_date, lot_qty_on_hand, expired FROM metrics
