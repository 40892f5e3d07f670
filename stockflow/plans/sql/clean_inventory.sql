-- The cleaned inventory: site quantities still as reported, expired lots zeroed.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, report_date, expire_date, lot_qty_on_hand, reported_site_qty AS bu_qty_on_hand, price,
       average_item_daily_use, can_transfer_inventory, can_receive_inventory, flag_non_lot, how_many_bu FROM zeroed
