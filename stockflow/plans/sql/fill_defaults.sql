-- Report rows with the job's defaults for missing lot ids, quantities, use, price, flags and expiry.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, expire_date, reported_site_qty AS bu_qty_on_hand, lot_raw AS lot_qty_on_hand,
       average_item_daily_use, price, can_transfer_inventory, can_receive_inventory FROM filled
