-- Per item and site: stock as the sum of its lots after expired lots are zeroed, and the row count.
-- include: _prepared
SELECT item_id, inv_bu, sum(lot_qty_on_hand) AS bu_qty_on_hand, count(*) AS lots
FROM prepared GROUP BY item_id, inv_bu
