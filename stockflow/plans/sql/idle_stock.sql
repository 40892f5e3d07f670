-- Lot balances where stock at a site that uses none of the item counts whole as surplus.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, average_item_daily_use, lot_qty_on_hand, doi_balance FROM prepared
