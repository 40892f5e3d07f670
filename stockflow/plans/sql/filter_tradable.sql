-- Rows with a positive price at sites allowed to receive.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, price, can_transfer_inventory, can_receive_inventory FROM tradable
