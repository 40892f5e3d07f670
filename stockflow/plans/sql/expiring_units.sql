-- Units of each lot that expire before its site uses them, first expired first out.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, expire_date, lot_qty_on_hand, items_to_expire FROM metrics
